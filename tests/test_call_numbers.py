"""Which numbers are chosen for a lead, on made-up leads with worked-out results."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from leadsmith.operators.selection import operational_columns, select_numbers
from leadsmith.plans.review import number_metadata_of

COLUMNS = (
    "top_number_1", "top_type_1", "top_source_url_1", "top_number_2", "top_type_2", "top_source_url_2",
    "top_number_3", "top_type_3", "top_source_url_3", "main_office_number", "main_office_type", "main_office_source_url",
    "suspected_other_org_numbers", "other_relevant_numbers", "company_phone", "phone_number", "llm_extracted_numbers",
    "person_contacts", "best_person_contact_number", "best_person_contact_name", "best_person_contact_role",
    "best_person_contact_department", "sales_pitch",
)
CHOSEN = ("first_call_number", "main_line_backup_number", "backup_number_if_mainline_top1")

# All numbers are made up. Case: cells of the lead, then first call, main line and backup.
CASES = {
    "the first Top number": ({"top_number_1": "030 1234567", "top_number_2": "+49 40 7654321"}, ("'+49301234567", "", "")),
    "a fax is never dialled": ({"top_number_1": "030 1234567", "top_type_1": "Telefax", "top_number_2": "+43 1 234567"}, ("'+431234567", "", "")),
    "another organisation's number is skipped": (
        {"top_number_1": "030 1234567", "suspected_other_org_numbers": '["+49 30 1234567"]', "top_number_3": "0041 44 1234567"},
        ("'+41441234567", "", "")),
    "a Top number abroad gives way to the main office": (
        {"top_number_1": "+1 212 5550100", "main_office_number": "030 999999"}, ("'+4930999999", "'+4930999999", "")),
    "another number of the lead, a named person's first": (
        {"other_relevant_numbers": '["+49 30 1111111", "+49 30 2222222"]', "best_person_contact_number": "030 2222222",
         "best_person_contact_name": "Kim Muster"}, ("'+49302222222", "", "")),
    "the company phone may be abroad": ({"company_phone": "+1 212 5550100"}, ("'+12125550100", "", "")),
    "the company phone comes before the phone number": (
        {"company_phone": "030 5555555", "phone_number": "030 6666666"}, ("'+49305555555", "", "")),
    "Top 1 as main line brings the next different number": (
        {"top_number_1": "030 1234567", "main_office_number": "+49301234567", "top_number_2": "0049 30 1234567", "top_number_3": "030 7777777"},
        ("'+49301234567", "'+49301234567", "'+49307777777")),
    "nothing to dial": ({}, ("", "", "")),
}


@pytest.fixture(scope="module")
def chosen(spark) -> dict[str, tuple]:
    rows = [(name, *[cells.get(c) for c in COLUMNS]) for name, (cells, _) in CASES.items()]
    leads = spark.createDataFrame(rows, "seq string, " + ", ".join(f"{c} string" for c in COLUMNS))
    selected = select_numbers(leads)
    return {r.seq: tuple(r[c] for c in CHOSEN) for r in selected.select("seq", *operational_columns(selected)).collect()}


@pytest.mark.parametrize("case", CASES)
def test_chosen_numbers(chosen, case):
    assert chosen[case] == CASES[case][1]


def test_facts_of_a_number_are_merged(spark):
    # Made-up contact: one number in two sources, each of which knows something else about it.
    extracted = json.dumps([{"number": "030 1234567", "type": "Direct", "source_url": "a.example"}])
    leads = spark.createDataFrame([(1, extracted, "+49 30 1234567", "Kim Muster", "CEO")],
                                  "seq long, llm_extracted_numbers string, best_person_contact_number string, "
                                  "best_person_contact_name string, best_person_contact_role string")
    found = number_metadata_of(leads).select("number", "type", "source_url", "person_name", "person_role", F.col("seq")).collect()
    assert [tuple(r) for r in found] == [("+49301234567", "Direct", "a.example", "Kim Muster", "CEO", 1)]
