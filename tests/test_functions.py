"""Column functions on small hand-made rows: phone forms, number formats, text, lists."""

from __future__ import annotations

import random

import pytest
from leadsmith.functions.names import split_name
from leadsmith.functions.phones import extract_phones, phone_conservative, phone_lenient, phone_strict
from leadsmith.functions.text import is_truthy, strip, text_protect
from leadsmith.functions.urls import normalize_url

# Made-up phone numbers for the test, spelled the ways lead exports spell them.
PHONES = [
    # input, strict, lenient, conservative, extracted
    ("0043 1 503 72 440", "+43150372440", "+43150372440", "+43150372440", ["43150372440"]),
    ("030 / 555-0100", "+49305550100", "+49305550100", "+49305550100", ["49305550100"]),
    ("+49 (0) 30 5550100", "+490305550100", "+490305550100", "+490305550100", ["490305550100"]),
    ("49305550100.0", "+49305550100", "+49305550100", "+49305550100", ["49305550100"]),
    ("4.93055501E+10", "+49305550100", "+49305550100", "4.93055501E+10", ["49305550100"]),
    ("'+41445550100", "+41445550100", "+41445550100", "'+41445550100", ["41445550100"]),
    ("12345", None, "+12345", "12345", []),
    ("+49305550", "+49305550", "+49305550", "+49305550", []),
    ("keine", None, "", "keine", []),
    ("+49 30 5550100 ext 12", "+4930555010012", "+4930555010012", "+49305550100ext12", ["49305550100"]),
    ("+49 30 5550100; +43 1 5550100", "+49305550100+4315550100", "+49305550100+4315550100",
     "+49305550100;+4315550100", ["49305550100", "4315550100"]),
    ("030 5550100, 040 5550101", "+493055501000405550101", "+493055501000405550101",
     "+49305550100,0405550101", ["493055501000405550101"]),
    (None, None, "", None, []),
]


def test_phone_forms(spark):
    df = spark.createDataFrame([(p[0],) for p in PHONES], "v string")
    got = df.select(phone_strict("v"), phone_lenient("v"), phone_conservative("v"), extract_phones("v")).collect()
    for row, (_, strict, lenient, conservative, extracted) in zip(got, PHONES):
        assert tuple(row) == (strict, lenient, conservative, extracted)


NUMBERS = [
    # input, loose, exact, general
    ("8.0", "8", "8", "8"),
    ("8.3", "8,3", "8,3", "8.3"),
    ("8,50", "8,5", "8,5", "8,50"),
    ("007", "007", "7", "7"),
    ("1.000", "1", "1", "1"),
    ("1,234.5", "1234,5", "1234,5", "1,234.5"),
    ("1.234.567", "1.234.567", "1234567", "1.234.567"),
    ("1.234.567,89", "1,23457e+06", "1234567,89", "1.234.567,89"),
    ("1234567", "1234567", "1234567", "1.23457e+06"),
    ("-8.50", "-8,5", "-8.50", "-8.5"),
    ("ca. 8", "ca.8", "ca. 8", "ca. 8"),
    (None, "", None, None),
]


def test_text_helpers(spark):
    # Made-up cells for the test: padded with tabs and no-break spaces.
    df = spark.createDataFrame([("\t a b  ",), ("'x",), ("  ",), (None,)], "v string")
    got = df.select(strip("v"), text_protect("v")).collect()
    assert [tuple(r) for r in got] == [("a b", "'a b"), ("'x", "'x"), ("", ""), (None, None)]


def test_url_and_names(spark):
    # Made-up company URL and contact names for the test.
    df = spark.createDataFrame([("HTTPS://www.Acme.example/de//", "Muster, Erika"),
                                ("acme.example", "Dr. Erika von Muster"), (None, "Muster,")], "u string, n string")
    got = df.select(normalize_url("u"), split_name("n")).collect()
    assert [r[0] for r in got] == ["acme.example/de", "acme.example", ""]
    assert [(r[1]["first"], r[1]["last"]) for r in got] == [("Erika", "Muster"), ("Dr.", "Muster"), ("Muster,", "")]


@pytest.mark.parametrize("mark,expected", [("X", True), (" keep ", True), ("ja", False), ("1.0", False), (None, False)])
def test_truthy(spark, mark, expected):
    assert spark.createDataFrame([(mark,)], "m string").select(is_truthy("m")).first()[0] is expected


def test_phone_forms_run_without_python_workers(spark):
    plan = spark.createDataFrame([("1",)], "v string").select(phone_lenient("v"))._jdf.queryExecution().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
