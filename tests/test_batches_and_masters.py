"""Dialer batches, company masters, covering lists and resumed pitch runs against direct versions."""

from __future__ import annotations

import random


from leadsmith.functions.text import is_blank
from leadsmith.plans import files, reports, review
from leadsmith.sources.tables import read_table


def test_company_master_joins_the_newest_details(spark, sf_dir):
    leads = read_table(spark, sf_dir, "stitched_leads")
    master = {r["company_id"]: r for r in review.company_master(leads).collect()}
    company = {r["seq"]: r["company_id"] for r in review.companies(leads).collect()}
    assert sum(r["company_rows"] for r in master.values()) == len(company)
    blank = [is_blank(c).alias(f"no_{c}") for c in review.MASTER_COLUMNS]
    want = {i: {} for i in master}
    for row in leads.select("seq", "exported_at", *review.MASTER_COLUMNS, *blank).orderBy("exported_at", "seq").collect():
        want[company[row["seq"]]].update({c: row[c] for c in review.MASTER_COLUMNS if not row[f"no_{c}"]})
    for company_id, details in want.items():
        assert {c: master[company_id][c] for c in review.MASTER_COLUMNS} == dict.fromkeys(review.MASTER_COLUMNS) | details
    for row in review.select_call_numbers(spark, sf_dir).collect():
        numbers = master[company[row["seq"]]]["call_numbers"]
        assert numbers == sorted(set(numbers))
        assert not row["first_call_number"] or row["first_call_number"][1:] in numbers


def test_pitch_runs_resume_where_they_broke_off(spark, sf_dir):
    leads = spark.createDataFrame([(1, "a.de", None), (2, " ", "www.B.de/"), (3, None, None), (4, "c.de", "a.de"), (4, "c.de", "a.de")],
                                  "seq long, canonical_entry_url string, given_url string")
    runs = spark.createDataFrame([("http://a.de", "text"), ("a.de", None), ("b.de", " "), (None, "text"), ("", "text")], "url string, sales_pitch string")
    got = sorted((r["seq"], r["has_report"]) for r in reports.without_pitch(leads, runs).collect())
    assert got == [(2, True), (3, False), (4, False), (4, False)]
    assert reports.without_pitch(leads, runs.limit(0)).count() == leads.count()


def test_large_exports_become_lead_tables(spark, tmp_path):
    (tmp_path / "export.csv").write_text("company_name;reasoning\nAcme;nan\n;\"two\nlines\"\n", encoding="utf-8")
    files.write_large_export(spark, str(tmp_path / "export.csv"), str(tmp_path / "leads"))
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "leads")).collect())) == [(1, "Acme", None), (2, None, "two\nlines")]
