"""Renaming columns by a named input profile.

Exports from different tools name the same field differently (``company`` and
``company_name``, ``website`` and ``given_url``). A profile maps each canonical name to
the source columns that feed it, in priority order. When several present columns map to
one name they are merged per row: the first value that is not blank wins, so a file that
already carries the canonical column does not end up with two columns of one name.
Columns outside the profile pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsmith.functions.text import is_blank

# Canonical names of the lead-list pipeline and the export columns that feed each one.
PROFILES: dict[str, dict[str, list[str]]] = {
    "lead_export": {
        "CompanyName": ["company_name", "company"],
        "CanonicalEntryURL": ["canonical_entry_url"],
        "GivenURL": ["given_url", "website"],
        "Description": ["description", "short_german_description"],
        "PhoneNumber": ["phone_number", "found_number"],
        "Company Phone": ["company_phone"],
        "Top_Number_1": ["top_number_1"], "Top_Type_1": ["top_type_1"], "Top_SourceURL_1": ["top_source_url_1"],
        "Top_Number_2": ["top_number_2"], "Top_Type_2": ["top_type_2"], "Top_SourceURL_2": ["top_source_url_2"],
        "Top_Number_3": ["top_number_3"], "Top_Type_3": ["top_type_3"], "Top_SourceURL_3": ["top_source_url_3"],
        "MainOffice_Number": ["main_office_number"], "MainOffice_Type": ["main_office_type"],
        "MainOffice_SourceURL": ["main_office_source_url"],
        "SuspectedOtherOrgNumbers": ["suspected_other_org_numbers"],
        "OtherRelevantNumbers": ["other_relevant_numbers"],
        "LLMExtractedNumbers": ["llm_extracted_numbers"],
        "PersonContacts": ["person_contacts"],
        "BestPersonContactNumber": ["best_person_contact_number"],
        "BestPersonContactName": ["best_person_contact_name"],
        "BestPersonContactRole": ["best_person_contact_role"],
        "BestPersonContactDepartment": ["best_person_contact_department"],
    },
}


def first_non_blank(*cols: Column) -> Column:
    """Per row, the first value that is not blank; null when all are blank."""
    return F.coalesce(*[F.when(~is_blank(c), c) for c in cols])


def rename_by_profile(df: DataFrame, profile: dict[str, list[str]] | str) -> DataFrame:
    """Apply ``profile`` (a mapping or the name of one in :data:`PROFILES`)."""
    mapping = PROFILES[profile] if isinstance(profile, str) else profile
    used: set[str] = set()
    merged: list[Column] = []
    for target, sources in mapping.items():
        present = [s for s in sources if s in df.columns]
        if target in df.columns and target not in present:
            present = [target, *present]
        if not present:
            continue
        used.update(present)
        cols = [F.col(f"`{s}`") for s in present]
        merged.append((cols[0] if len(cols) == 1 else first_non_blank(*cols)).alias(target))
    targets = {m for m in mapping}
    rest = [F.col(f"`{c}`") for c in df.columns if c not in used and c not in targets]
    return df.select(*rest, *merged)
