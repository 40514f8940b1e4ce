"""Choosing which number of a lead to dial: first call, main-line backup and alternatives.

Every candidate number is normalised with :func:`phone_lenient` and must be *callable*:
non-empty, its own type label is not a fax, it is not on the row's list of numbers that
belong to another organisation, and - where required - it is in a DACH country.

Priority for the first call:

1. ``top_number_1..3`` (in-country), type and URL from ``top_type_n``/``top_source_url_n``;
2. ``main_office_number`` (in-country);
3. ``other_relevant_numbers`` items, numbers with a named person first (in-country);
   type and URL from the number metadata, the type defaulting to "Other Relevant";
4. ``company_phone`` then ``phone_number``, in any country, typed "Input Backup".

The main line is ``main_office_number`` when callable in-country. The Top backup exists
only when the first call came from Top 1 and equals the main line: the first callable
in-country Top 2/3 number that differs from it.

Number metadata (type, source URL, person) is merged per number from three sources in
order - ``llm_extracted_numbers``, ``person_contacts``, the ``best_person_contact_*``
columns - keeping for each attribute the first non-empty value.

Everything is built from column, struct and array expressions evaluated per row in
three projections, so no Python runs and no row leaves its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsmith.functions.lists import parse_number_list, parse_object_list
from leadsmith.functions.names import split_name
from leadsmith.functions.numbers import decimal_de_loose
from leadsmith.functions.phones import in_countries, is_fax, phone_lenient
from leadsmith.functions.pitch import dynamic_pitch_text, lead_count_decimal
from leadsmith.functions.text import is_blank, strip

# Label given to fallback numbers taken from the input's own phone columns.
INPUT_BACKUP = "Input Backup"
# Default type of a number taken from the other-relevant list.
OTHER_RELEVANT = "Other Relevant"

# Names of the first-call sources, in priority order.
FIRST_CALL_SOURCES = (
    "top_1", "top_2", "top_3", "main_office", "other_relevant", "company_phone", "phone_number",
)

# Score weights of a duplicate-group member: first call, main line, non-empty pitch.
SCORE_FIRST_CALL = 100
SCORE_MAIN_LINE = 50
SCORE_PITCH = 10

# Numeric text columns rewritten with a German decimal comma before export.
DECIMAL_COLUMNS = ("avg_leads_per_day", "lead_count", "model_score", "cost_usd", "token_cost_usd")

# The 14 columns added by :func:`with_operational_columns`.
OPERATIONAL_COLUMNS = (
    "first_call_number", "first_call_type", "first_call_source_url",
    "first_call_person_name", "first_call_person_role", "first_call_person_department",
    "main_line_backup_number", "main_line_backup_type", "main_line_backup_source_url",
    "backup_number_if_mainline_top1", "backup_number_type", "backup_number_source_url",
    "sales_pitch_excerpt", "sales_pitch_lead_count",
)

_LLM_SCHEMA = (
    "number string, type string, source_url string, associated_person_name string, "
    "associated_person_role string, associated_person_department string"
)
_CONTACT_SCHEMA = (
    "number string, phone string, phone_number string, name string, full_name string, "
    "role string, title string, department string"
)
_META_FIELDS = ("type", "source_url", "name", "role", "department")


def column_or_null(df: DataFrame, name: str) -> Column:
    """The column if the table has it, else a null string (absent inputs are missing)."""
    return F.col(f"`{name}`") if name in df.columns else F.lit(None).cast("string")


def _first_present(*values: Column) -> Column:
    """First value that is not null and not ``""`` (Python truthiness of a text value)."""
    return F.coalesce(*[F.when(v != "", v) for v in values])


def _clean(v: Column) -> Column:
    return F.coalesce(strip(v), F.lit(""))


def metadata_entries(df: DataFrame) -> Column:
    """All ``(num, type, source_url, name, role, department)`` records of a row, in source order.

    ``num`` is the lenient normal form; records without a number are dropped.
    """
    llm = parse_object_list(column_or_null(df, "llm_extracted_numbers"), _LLM_SCHEMA)
    contacts = parse_object_list(column_or_null(df, "person_contacts"), _CONTACT_SCHEMA)
    llm_entries = F.transform(
        llm,
        lambda o: F.struct(
            phone_lenient(o["number"]).alias("num"),
            _clean(o["type"]).alias("type"),
            _clean(o["source_url"]).alias("source_url"),
            _clean(o["associated_person_name"]).alias("name"),
            _clean(o["associated_person_role"]).alias("role"),
            _clean(o["associated_person_department"]).alias("department"),
        ),
    )
    contact_entries = F.transform(
        contacts,
        lambda o: F.struct(
            phone_lenient(_first_present(o["number"], o["phone"], o["phone_number"])).alias("num"),
            F.lit("").alias("type"),
            F.lit("").alias("source_url"),
            _clean(_first_present(o["name"], o["full_name"])).alias("name"),
            _clean(_first_present(o["role"], o["title"])).alias("role"),
            _clean(o["department"]).alias("department"),
        ),
    )
    best_entry = F.array(
        F.struct(
            phone_lenient(column_or_null(df, "best_person_contact_number")).alias("num"),
            F.lit("").alias("type"),
            F.lit("").alias("source_url"),
            _clean(column_or_null(df, "best_person_contact_name")).alias("name"),
            _clean(column_or_null(df, "best_person_contact_role")).alias("role"),
            _clean(column_or_null(df, "best_person_contact_department")).alias("department"),
        )
    )
    return F.filter(F.concat(llm_entries, contact_entries, best_entry), lambda e: e["num"] != "")


def meta_value(entries: Column, number: Column, field: str) -> Column:
    """First non-empty ``field`` among the metadata records of ``number``; ``""`` if none."""
    hit = F.get(F.filter(entries, lambda e: (e["num"] == number) & (e[field] != "")), 0)
    return F.coalesce(hit[field], F.lit(""))


def _top(i: int) -> tuple[str, str, str]:
    return f"top_number_{i}", f"top_type_{i}", f"top_source_url_{i}"


def with_candidates(df: DataFrame) -> DataFrame:
    """Stage 1: normalise every candidate number once and parse the list cells once."""
    extra = {
        "_n_top1": phone_lenient(column_or_null(df, "top_number_1")),
        "_n_top2": phone_lenient(column_or_null(df, "top_number_2")),
        "_n_top3": phone_lenient(column_or_null(df, "top_number_3")),
        "_n_main": phone_lenient(column_or_null(df, "main_office_number")),
        "_n_company": phone_lenient(column_or_null(df, "company_phone")),
        "_n_phone": phone_lenient(column_or_null(df, "phone_number")),
        "_blocked": parse_number_list(column_or_null(df, "suspected_other_org_numbers")),
        "_others": parse_number_list(column_or_null(df, "other_relevant_numbers")),
        "_meta": metadata_entries(df),
    }
    return df.select("*", *[v.alias(k) for k, v in extra.items()])


def is_callable(number: Column, type_label: Column, blocked: Column, need_country: bool) -> Column:
    """Non-empty, not a fax by its own label, not blocked, and in-country when required."""
    test = (number != "") & ~is_fax(type_label) & ~F.array_contains(blocked, number)
    if need_country:
        test = test & in_countries(number)
    return F.coalesce(test, F.lit(False))


def _pick(number: Column, type_label: Column, url: Column, source: str) -> Column:
    return F.struct(
        number.alias("number"),
        F.coalesce(type_label, F.lit("")).alias("type"),
        F.coalesce(url, F.lit("")).alias("source_url"),
        F.lit(source).alias("source"),
    )


def _other_type(meta: Column, x: Column) -> Column:
    t = meta_value(meta, x, "type")
    return F.when(t == "", F.lit(OTHER_RELEVANT)).otherwise(t)


def with_other_relevant_pick(df: DataFrame) -> DataFrame:
    """Stage 2a: ``_other_pick``, the first callable in-country number of the
    other-relevant list with numbers that name a person first, and its type and URL.

    Each step is its own projection that later steps reference by name, so the parsed
    lists and the picked number are computed once per row rather than inlined into
    every expression that uses them.
    """
    blocked, meta = F.col("_blocked"), F.col("_meta")
    if "other_relevant_numbers" not in df.columns:
        return df.withColumn("_other_pick", F.lit(None).cast("struct<number:string,type:string,source_url:string>"))

    def has_person(x: Column) -> Column:
        return meta_value(meta, x, "name") != ""

    others = F.col("_others")
    ranked = df.withColumn("_ranked", F.concat(F.filter(others, has_person), F.filter(others, lambda x: ~has_person(x))))
    picked = ranked.withColumn(
        "_pick", F.get(F.filter("_ranked", lambda x: is_callable(x, _other_type(meta, x), blocked, True)), 0))
    pick = F.col("_pick")
    typed = picked.withColumn("_other_pick", F.when(pick.isNotNull(), F.struct(
        pick.alias("number"), _other_type(meta, pick).alias("type"),
        meta_value(meta, pick, "source_url").alias("source_url"),
    )))
    return typed.drop("_ranked", "_pick")


def with_selection(df: DataFrame) -> DataFrame:
    """Stage 2: add ``_first_call`` and ``_main_line`` structs (null when there is none)."""
    df = with_other_relevant_pick(df)
    blocked = F.col("_blocked")
    choices = []
    for i in (1, 2, 3):
        _, t, u = _top(i)
        n = F.col(f"_n_top{i}")
        choices.append(F.when(is_callable(n, column_or_null(df, t), blocked, True),
                              _pick(n, column_or_null(df, t), column_or_null(df, u), f"top_{i}")))
    main_type = column_or_null(df, "main_office_type")
    main_url = column_or_null(df, "main_office_source_url")
    main_ok = is_callable(F.col("_n_main"), main_type, blocked, True)
    choices.append(F.when(main_ok, _pick(F.col("_n_main"), main_type, main_url, "main_office")))
    other = F.col("_other_pick")
    choices.append(F.when(other.isNotNull(), _pick(other["number"], other["type"], other["source_url"], "other_relevant")))
    for name, source in (("_n_company", "company_phone"), ("_n_phone", "phone_number")):
        n = F.col(name)
        choices.append(F.when(is_callable(n, F.lit(INPUT_BACKUP), blocked, False),
                              _pick(n, F.lit(INPUT_BACKUP), F.lit(""), source)))
    return df.select(
        "*",
        F.coalesce(*choices).alias("_first_call"),
        F.when(main_ok, _pick(F.col("_n_main"), main_type, main_url, "main_office")).alias("_main_line"),
    ).drop("_other_pick")


def with_top_backup(df: DataFrame) -> DataFrame:
    """Stage 3: add ``_top_backup``: only when the first call is Top 1 and equals the main
    line, the first callable in-country Top 2/3 number that differs from it."""
    first, main, blocked = F.col("_first_call"), F.col("_main_line"), F.col("_blocked")
    applies = (first["source"] == "top_1") & main.isNotNull() & (first["number"] == main["number"])
    options = []
    for i in (2, 3):
        _, t, u = _top(i)
        n = F.col(f"_n_top{i}")
        ok = (n != first["number"]) & is_callable(n, column_or_null(df, t), blocked, True)
        options.append(F.when(ok, _pick(n, column_or_null(df, t), column_or_null(df, u), f"top_{i}")))
    return df.withColumn("_top_backup", F.when(F.coalesce(applies, F.lit(False)), F.coalesce(*options)))


def callable_numbers(df: DataFrame) -> Column:
    """Every number of a row that could be its first call, after :func:`with_candidates`."""
    blocked, meta = F.col("_blocked"), F.col("_meta")

    def if_callable(number: str, label: Column, need_country: bool = True) -> Column:
        return F.when(is_callable(F.col(number), label, blocked, need_country), F.col(number))

    single = [if_callable(f"_n_top{i}", column_or_null(df, _top(i)[1])) for i in (1, 2, 3)]
    single.append(if_callable("_n_main", column_or_null(df, "main_office_type")))
    single += [if_callable(n, F.lit(INPUT_BACKUP), False) for n in ("_n_company", "_n_phone")]
    others = F.filter("_others", lambda x: is_callable(x, _other_type(meta, x), blocked, True))
    return F.array_distinct(F.array_compact(F.concat(F.array(*single), others)))


def select_numbers(df: DataFrame) -> DataFrame:
    """All three selection stages; helper columns start with ``_``."""
    return with_top_backup(with_selection(with_candidates(df)))


def with_call_flags(df: DataFrame) -> DataFrame:
    """Add ``_first_call`` and ``_main_line``: true where :func:`select_numbers` finds one, else null.

    Whether there is a number at all does not depend on the order of candidates. So the costly
    ones, the other relevant numbers with their metadata, are parsed only where all others fail.
    """
    names = {"_n_top1": "top_number_1", "_n_top2": "top_number_2", "_n_top3": "top_number_3", "_n_main": "main_office_number",
             "_n_company": "company_phone", "_n_phone": "phone_number"}
    numbers = df.select("*", *[phone_lenient(column_or_null(df, c)).alias(n) for n, c in names.items()],
                        parse_number_list(column_or_null(df, "suspected_other_org_numbers")).alias("_blocked"))
    blocked = F.col("_blocked")
    main_ok = is_callable(F.col("_n_main"), column_or_null(df, "main_office_type"), blocked, True)
    found = F.when(main_ok, True)
    for i in (1, 2, 3):
        found = found.when(is_callable(F.col(f"_n_top{i}"), column_or_null(df, f"top_type_{i}"), blocked, True), True)
    for n in ("_n_company", "_n_phone"):
        found = found.when(is_callable(F.col(n), F.lit(INPUT_BACKUP), blocked, False), True)
    if "other_relevant_numbers" in df.columns:
        others = parse_number_list(F.col("other_relevant_numbers"))
        # The one-element array holds the parsed metadata, so that it is parsed once per row.
        in_others = F.transform(F.array(metadata_entries(df)), lambda meta: F.exists(
            others, lambda x: is_callable(x, _other_type(meta, x), blocked, True)))
        found = found.when(F.get(in_others, 0), True)
    return numbers.withColumns({"_first_call": found, "_main_line": F.when(main_ok, True)}).drop(*names, "_blocked")


def score(df: DataFrame) -> Column:
    """Duplicate-group score: 100 for a first call, 50 for a main line, 10 unless the
    pitch is empty or whitespace (a missing pitch earns the 10)."""
    pitch = column_or_null(df, "sales_pitch")
    has_pitch = pitch.isNull() | ~is_blank(pitch) if "sales_pitch" in df.columns else F.lit(False)
    return (
        F.when(F.col("_first_call").isNotNull(), SCORE_FIRST_CALL).otherwise(0)
        + F.when(F.col("_main_line").isNotNull(), SCORE_MAIN_LINE).otherwise(0)
        + F.when(has_pitch, SCORE_PITCH).otherwise(0)
    ).cast("bigint")


def _protected(number: Column) -> Column:
    return F.coalesce(F.concat(F.lit("'"), number), F.lit(""))


def operational_columns(df: DataFrame) -> list[Column]:
    """The 14 operational columns from the selection structs; absent values are ``""``."""
    first, main, backup, meta = F.col("_first_call"), F.col("_main_line"), F.col("_top_backup"), F.col("_meta")
    e = F.lit("")

    def person(field: str) -> Column:
        return F.when(first.isNotNull(), meta_value(meta, first["number"], field)).otherwise(e)

    pitch = column_or_null(df, "sales_pitch")
    return [
        _protected(first["number"]).alias("first_call_number"),
        F.coalesce(first["type"], e).alias("first_call_type"),
        F.coalesce(first["source_url"], e).alias("first_call_source_url"),
        person("name").alias("first_call_person_name"),
        person("role").alias("first_call_person_role"),
        person("department").alias("first_call_person_department"),
        _protected(main["number"]).alias("main_line_backup_number"),
        F.coalesce(main["type"], e).alias("main_line_backup_type"),
        F.coalesce(main["source_url"], e).alias("main_line_backup_source_url"),
        _protected(backup["number"]).alias("backup_number_if_mainline_top1"),
        F.coalesce(backup["type"], e).alias("backup_number_type"),
        F.coalesce(backup["source_url"], e).alias("backup_number_source_url"),
        dynamic_pitch_text(pitch).alias("sales_pitch_excerpt"),
        lead_count_decimal(pitch).alias("sales_pitch_lead_count"),
    ]


def normalize_decimal_columns(df: DataFrame, columns: tuple[str, ...] = DECIMAL_COLUMNS + ("sales_pitch_lead_count",)) -> DataFrame:
    """Loose German decimal rewrite (see ``decimal_de_loose``) of the columns present.

    The rewrite is a long expression. Stated once, over an array of the columns, it costs Spark a
    fraction of the time to plan.
    """
    present = [c for c in columns if c in df.columns]
    if not present:
        return df
    rewritten = df.withColumn("_decimals", F.transform(F.array(*[F.col(c).cast("string") for c in present]), decimal_de_loose))
    return rewritten.withColumns({c: F.get("_decimals", i) for i, c in enumerate(present)}).drop("_decimals")


def with_operational_columns(df: DataFrame) -> DataFrame:
    """Input columns plus the 14 operational columns (numbers apostrophe-protected), then
    the numeric text columns rewritten with a decimal comma. Keeps the ``_`` helpers."""
    selected = df if "_first_call" in df.columns else select_numbers(df)
    out = selected.select("*", *operational_columns(selected))
    return normalize_decimal_columns(out)


def drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_")])


# ---------------------------------------------------------------------------------------
# Slim call sheet: backup and additional numbers recomputed from a flattened table.

SLIM_COLUMNS = (
    "company", "employees", "industry", "website", "company_linkedin_url", "company_street",
    "company_city", "company_state", "company_country", "company_postal_code", "company_address",
    "model_score", "reasoning",
    "first_call_person_first_name", "first_call_person_last_name", "first_call_number", "first_call_type",
    "backup_number", "backup_number_type",
    "additional_number_1", "additional_number_1_type", "additional_number_1_first_name",
    "additional_number_1_last_name",
    "additional_number_2", "additional_number_2_type", "additional_number_2_first_name",
    "additional_number_2_last_name",
    "sales_pitch_excerpt", "sales_pitch_lead_count", "short_german_description",
    "matched_golden_partner", "match_reasoning",
)


def _unprotect(c: Column) -> Column:
    """Strip, drop one leading apostrophe, strip again; null gives ``""``."""
    return F.coalesce(strip(F.regexp_replace(strip(c), "^'", "")), F.lit(""))


def slim_call_sheet(df: DataFrame) -> DataFrame:
    """The fixed 32-column call sheet (plus ``seq``) of a table with operational columns.

    ``backup_number`` is the main line when it differs from the first call, else the
    first callable in-country Top number that differs from the first call, else ``""``.
    ``additional_number_1``/``_2`` are further distinct callable in-country Top numbers
    in slot order, excluding first call, main line and backup, with the contact name of
    each split into first and last name. Missing inputs become ``""``; no row is dropped. What
    :func:`with_candidates` has parsed is used where the table still has it.
    """
    def text(name: str) -> Column:
        return F.coalesce(column_or_null(df, name), F.lit(""))

    parsed = df if "_meta" in df.columns else df.select(
        "*",
        parse_number_list(column_or_null(df, "suspected_other_org_numbers")).alias("_blocked"),
        metadata_entries(df).alias("_meta"),
        *[phone_lenient(column_or_null(df, _top(i)[0])).alias(f"_n_top{i}") for i in (1, 2, 3)],
    )
    stage = parsed.select(
        "*",
        _unprotect(column_or_null(df, "first_call_number")).alias("_fc"),
        _unprotect(column_or_null(df, "main_line_backup_number")).alias("_ml"),
    )
    blocked = F.col("_blocked")
    tops = F.array(*[
        F.struct(
            F.when(is_callable(F.col(f"_n_top{i}"), column_or_null(df, _top(i)[1]), blocked, True),
                   F.col(f"_n_top{i}")).otherwise(F.lit("")).alias("n"),
            F.coalesce(column_or_null(df, _top(i)[1]), F.lit("")).alias("t"),
        )
        for i in (1, 2, 3)
    ])
    stage = stage.withColumn("_tops", tops)
    fc, ml = F.col("_fc"), F.col("_ml")
    top_backup = F.get(F.filter("_tops", lambda x: (x["n"] != "") & (x["n"] != fc)), 0)
    stage = stage.withColumn(
        "_backup",
        F.when((ml != "") & (ml != fc), F.struct(ml.alias("n"), text("main_line_backup_type").alias("t")))
        .when(top_backup.isNotNull(), top_backup)
        .otherwise(F.struct(F.lit("").alias("n"), F.lit("").alias("t"))),
    )
    used = F.filter(F.array(fc, ml, F.col("_backup")["n"]), lambda x: x != "")
    remaining = F.filter("_tops", lambda x: (x["n"] != "") & ~F.array_contains(used, x["n"]))
    distinct = F.filter(remaining, lambda x, i: ~F.exists(F.slice(remaining, 1, i), lambda y: y["n"] == x["n"]))
    stage = stage.withColumn("_adds", distinct)

    def additional(k: int) -> list[Column]:
        item = F.get(F.col("_adds"), k - 1)
        n = F.coalesce(item["n"], F.lit(""))
        name = split_name(F.when(n != "", meta_value(F.col("_meta"), n, "name")))
        return [
            F.when(n != "", F.concat(F.lit("'"), n)).otherwise(F.lit("")).alias(f"additional_number_{k}"),
            F.coalesce(strip(item["t"]), F.lit("")).alias(f"additional_number_{k}_type"),
            F.when(n != "", name["first"]).otherwise(F.lit("")).alias(f"additional_number_{k}_first_name"),
            F.when(n != "", name["last"]).otherwise(F.lit("")).alias(f"additional_number_{k}_last_name"),
        ]

    first_name = split_name(column_or_null(df, "first_call_person_name"))
    backup = F.col("_backup")
    company = F.coalesce(*[column_or_null(df, c) for c in ("company", "company_name")], F.lit(""))
    columns = {
        "company": company,
        **{c: text(c) for c in SLIM_COLUMNS[1:13]},
        "first_call_person_first_name": first_name["first"],
        "first_call_person_last_name": first_name["last"],
        "first_call_number": text("first_call_number"),
        "first_call_type": text("first_call_type"),
        "backup_number": F.when(backup["n"] != "", F.concat(F.lit("'"), backup["n"])).otherwise(F.lit("")),
        "backup_number_type": backup["t"],
    }
    adds = additional(1) + additional(2)
    tail = {c: text(c) for c in SLIM_COLUMNS[27:]}
    seq = [F.col("seq")] if "seq" in df.columns else []
    return stage.select(*seq, *[v.alias(k) for k, v in columns.items()], *adds, *[v.alias(k) for k, v in tail.items()])
