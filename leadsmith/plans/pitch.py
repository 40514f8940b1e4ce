"""Pitch text and numeric-text repairs on the lead table, and the lead-table profile.

Jobs:

* ``extract_pitch_fields`` - the dynamic middle part of each pitch and its lead count;
* ``fix_pitch_placeholders`` / ``placeholder_audit`` - fill ``{programmatic placeholder}``
  and blank lead counts from the daily lead average, and count what changed;
* ``normalize_avg_leads`` / ``decimal_audit`` - exact German decimal of the daily average;
* ``normalize_numeric_text`` - loose German decimal of the numeric text columns;
* ``column_profile`` - display width of every text column;
* ``ingest_lead_exports`` - raw export rows to the lead table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from leadsmith.functions.numbers import decimal_de_exact, decimal_de_loose, format_general
from leadsmith.functions.pitch import PLACEHOLDER, dynamic_pitch_text, lead_count_int
from leadsmith.functions.text import is_blank
from leadsmith.operators.selection import DECIMAL_COLUMNS
from leadsmith.plans import sqlparts
from leadsmith.sources.tables import null_missing_tokens, read_raw, read_table, require_columns

IDENTITY_COLUMNS = ("company_name", "canonical_entry_url", "given_url")


def extract_pitch_fields(df: DataFrame, pitch: str = "sales_pitch") -> DataFrame:
    """Set ``dynamic_pitch_text`` and ``lead_count`` where the former is blank or absent.

    Rows that already hold a non-empty excerpt are left alone, so a rerun changes
    nothing. On the other rows an existing ``lead_count`` is overwritten, even by null.
    """
    text = F.col(pitch) if pitch in df.columns else F.lit(None).cast("string")
    todo = F.col("dynamic_pitch_text").isNull() | (F.col("dynamic_pitch_text") == "") \
        if "dynamic_pitch_text" in df.columns else F.lit(True)
    old_text = F.col("dynamic_pitch_text") if "dynamic_pitch_text" in df.columns else F.lit(None).cast("string")
    old_count = F.col("lead_count").try_cast("bigint") if "lead_count" in df.columns else F.lit(None).cast("bigint")
    return df.withColumns({
        "dynamic_pitch_text": F.when(todo, dynamic_pitch_text(text)).otherwise(old_text),
        "lead_count": F.when(todo, lead_count_int(text)).otherwise(old_count),
    })


def fix_placeholders(df: DataFrame, text: str = "sales_pitch", value: str = "avg_leads_per_day",
                     count: str = "lead_count", token: str = PLACEHOLDER) -> DataFrame:
    """Replace each literal placeholder in ``text`` by the general format of ``value``
    (no value, no change) and fill a blank ``count`` from it. Adds ``_old_*`` columns."""
    require_columns(df, [text, value], "lead table")
    g = format_general(F.col(value))
    staged = df.withColumn("_g", g).withColumn("_old_text", F.col(text))
    staged = staged.withColumn("_old_count", F.col(count) if count in df.columns else F.lit(None).cast("string"))
    fixed_text = F.when(F.col("_g").isNotNull(), F.replace(F.col(text), F.lit(token), F.col("_g"))).otherwise(F.col(text))
    fixed_count = F.when(is_blank("_old_count") & F.col("_g").isNotNull(), F.col("_g")).otherwise(F.col("_old_count"))
    return staged.withColumn(text, fixed_text).withColumn(count, fixed_count).drop("_g")


def placeholder_audit_of(fixed: DataFrame, text: str = "sales_pitch", count: str = "lead_count",
                         token: str = PLACEHOLDER) -> DataFrame:
    changed_text = ~F.col(text).eqNullSafe(F.col("_old_text"))
    changed_count = ~F.col(count).eqNullSafe(F.col("_old_count"))
    return fixed.agg(
        F.count_if(changed_text).alias("pitches_fixed"),
        F.count_if(changed_count).alias("counts_filled"),
        F.count_if(F.coalesce(F.col(text).contains(token), F.lit(False))).alias("still_placeholder"),
        F.count_if(is_blank(count)).alias("still_missing_count"),
    )


def decimal_audit_of(df: DataFrame, column: str = "avg_leads_per_day") -> DataFrame:
    new = decimal_de_exact(F.col(column))
    staged = df.select(F.col(column).alias("_old"), new.alias("_new"))
    return staged.agg(
        F.count_if(~F.col("_new").eqNullSafe(F.col("_old"))).alias("changed_cells"),
        F.count_if(F.coalesce(F.col("_new").rlike(r"[0-9]\.[0-9]"), F.lit(False))).alias("still_dot_decimal"),
        F.count_if(F.coalesce(F.col("_new").endswith(".0"), F.lit(False))).alias("still_trailing_zero"),
    )


def column_widths(df: DataFrame, exclude: tuple[str, ...] = ("seq", "exported_at")) -> DataFrame:
    """Per string column: max(length of the name, longest value) + 2, a null counting as
    the three characters ``nan``. One aggregation over all columns, then an unpivot."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]
    longest = df.agg(*[F.max(F.length(F.coalesce(F.col(f"`{c}`"), F.lit("nan")))).alias(f"c{i}")
                       for i, c in enumerate(cols)])
    stacked = longest.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("longest")) for i, c in enumerate(cols)
    ])).alias("w"))
    width = F.greatest(F.length("w.column_name"), F.coalesce("w.longest", F.lit(0))) + 2
    return stacked.select(F.col("w.column_name").alias("column_name"), width.cast("bigint").alias("width"))


# ---------------------------------------------------------------------------------------
# Jobs over a folder of tables.

def extract_pitch_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = extract_pitch_fields(read_table(spark, data_dir, "stitched_leads"))
    return out.select("seq", "dynamic_pitch_text", "lead_count")


def write_pitch_fields(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the lead table with ``dynamic_pitch_text`` and ``lead_count`` filled in."""
    extract_pitch_fields(read_table(spark, data_dir, "stitched_leads")).write.mode("errorifexists").parquet(out_dir)


def fix_pitch_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    return fix_placeholders(read_table(spark, data_dir, "stitched_leads")).select("seq", "sales_pitch", "lead_count")


def placeholder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return placeholder_audit_of(fix_placeholders(read_table(spark, data_dir, "stitched_leads")))


def normalize_avg_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    leads = read_table(spark, data_dir, "stitched_leads")
    return leads.select("seq", decimal_de_exact(F.col("avg_leads_per_day")).alias("avg_leads_per_day"))


def decimal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return decimal_audit_of(read_table(spark, data_dir, "stitched_leads"))


def normalize_numeric_text(spark: SparkSession, data_dir: str) -> DataFrame:
    leads = read_table(spark, data_dir, "stitched_leads")
    return leads.select("seq", *[decimal_de_loose(F.col(c)).alias(c) for c in DECIMAL_COLUMNS])


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_widths(read_table(spark, data_dir, "stitched_leads"))


def ingest_leads(raw: DataFrame) -> DataFrame:
    """Raw export rows as the lead table: missing-value tokens become null, nothing else
    changes; the identity columns must exist."""
    require_columns(raw, IDENTITY_COLUMNS, "lead export")
    return null_missing_tokens(raw, keep=("source_file",))


def ingest_lead_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_leads(read_raw(spark, data_dir, "stitched_leads"))


def _loads(spark: SparkSession, table_path: str) -> DataFrame:
    """``source_file`` and ``load`` of every completed load of a lead table; none before the first."""
    schema = "source_file string, load string"
    try:
        return spark.read.schema(schema).json(f"{table_path}/loads")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def ingest_into(spark: SparkSession, raw: DataFrame, table_path: str) -> int:
    """Add export rows to a stored lead table, skipping export files that it already holds.
    Returns the number of files added.

    The rows of a load go to a folder of their own. Only when all are written, its files are
    listed as loaded, in a single file. What a broken run leaves behind is therefore never
    read, and running again loads exactly the missing files.
    """
    todo = ingest_leads(raw).join(_loads(spark, table_path), "source_file", "left_anti")
    load = f"run-{uuid.uuid4().hex}"
    rows = f"{table_path}/rows/load={load}"
    todo.write.mode("errorifexists").parquet(rows)
    files = spark.read.schema(todo.schema).parquet(rows).select("source_file").distinct().withColumn("load", F.lit(load))
    added = files.count()
    if added:
        files.coalesce(1).write.mode("append").json(f"{table_path}/loads")
    return added


def ingested_leads(spark: SparkSession, table_path: str) -> DataFrame:
    """The lead table that :func:`ingest_into` keeps: the rows of all completed loads."""
    complete = _loads(spark, table_path).select("load").distinct()
    return spark.read.parquet(f"{table_path}/rows").join(complete, "load", "left_semi").drop("load")


# ---------------------------------------------------------------------------------------
# The same results stated in DuckDB SQL, for cross-checking the Spark plans.

# Text columns of the lead table as exported.
LEAD_TEXT_COLUMNS = [
    "source_file", "company_name", "canonical_entry_url", "given_url",
    "top_number_1", "top_type_1", "top_source_url_1", "top_number_2", "top_type_2", "top_source_url_2",
    "top_number_3", "top_type_3", "top_source_url_3",
    "main_office_number", "main_office_type", "main_office_source_url",
    "suspected_other_org_numbers", "other_relevant_numbers", "company_phone", "phone_number",
    "found_number", "secondary_number_1", "llm_extracted_numbers", "person_contacts",
    "best_person_contact_number", "best_person_contact_name", "best_person_contact_role",
    "best_person_contact_department", "sales_pitch", "description",
    "avg_leads_per_day", "lead_count", "model_score", "cost_usd", "token_cost_usd",
    "company", "employees", "industry", "website", "company_linkedin_url", "company_street", "company_city",
    "company_state", "company_country", "company_postal_code", "company_address",
    "reasoning", "short_german_description", "matched_golden_partner", "match_reasoning",
]

LEAD_TABLE_SQL = sqlparts.select_nulled("stitched_leads", ["seq", "exported_at", "source_file"], LEAD_TEXT_COLUMNS[1:])

_PITCH_TEXT_SQL, _PITCH_COUNT_SQL = sqlparts.pitch_fields("sales_pitch")

PITCH_FIELDS_SQL = f"""
WITH l AS ({LEAD_TABLE_SQL})
SELECT seq, {_PITCH_TEXT_SQL} AS dynamic_pitch_text, {_PITCH_COUNT_SQL} AS lead_count FROM l
"""

_FLOAT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _general_sql(x: str) -> str:
    """DuckDB form of :func:`format_general`."""
    s = sqlparts.strip(x)
    return (f"CASE WHEN {s} = '' THEN NULL WHEN regexp_matches({s}, '{_FLOAT}') AND TRY_CAST({s} AS DOUBLE) IS NOT NULL "
            f"THEN printf('%g', TRY_CAST({s} AS DOUBLE)) ELSE {s} END")


_FIXED = f"""
WITH l AS ({LEAD_TABLE_SQL}),
g AS (SELECT seq, sales_pitch, lead_count, {_general_sql('avg_leads_per_day')} AS g FROM l)
SELECT seq,
       CASE WHEN g IS NOT NULL THEN replace(sales_pitch, '{PLACEHOLDER}', g) ELSE sales_pitch END AS sales_pitch,
       CASE WHEN {sqlparts.blank('lead_count')} AND g IS NOT NULL THEN g ELSE lead_count END AS lead_count,
       sales_pitch AS old_pitch, lead_count AS old_count
FROM g
"""

FIXED_PLACEHOLDERS_SQL = f"SELECT seq, sales_pitch, lead_count FROM ({_FIXED})"

PLACEHOLDER_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE sales_pitch IS DISTINCT FROM old_pitch)::BIGINT AS pitches_fixed,
       count(*) FILTER (WHERE lead_count IS DISTINCT FROM old_count)::BIGINT AS counts_filled,
       count(*) FILTER (WHERE contains(coalesce(sales_pitch, ''), '{PLACEHOLDER}'))::BIGINT AS still_placeholder,
       count(*) FILTER (WHERE {sqlparts.blank('lead_count')})::BIGINT AS still_missing_count
FROM ({_FIXED})
"""


def _exact_decimal_sql(x: str) -> str:
    """DuckDB form of :func:`decimal_de_exact`."""
    s = f"replace(replace({sqlparts.strip(x)}, ' ', ''), chr(160), '')"
    canon = (
        f"CASE WHEN regexp_matches({s}, '^[0-9]+$') THEN {s} "
        f"WHEN regexp_matches({s}, '^[0-9]+,[0-9]+$') THEN replace({s}, ',', '.') "
        f"WHEN regexp_matches({s}, '^[0-9]+\\.[0-9]+$') THEN {s} "
        f"WHEN regexp_matches({s}, '^[0-9]{{1,3}}(\\.[0-9]{{3}})+(,[0-9]+)?$') THEN replace(replace({s}, '.', ''), ',', '.') "
        f"WHEN regexp_matches({s}, '^[0-9]{{1,3}}(,[0-9]{{3}})+(\\.[0-9]+)?$') THEN replace({s}, ',', '') "
        f"WHEN contains({s}, ',') AND contains({s}, '.') AND strpos(reverse({s}), ',') < strpos(reverse({s}), '.') "
        f"THEN replace(replace({s}, '.', ''), ',', '.') "
        f"WHEN contains({s}, ',') AND contains({s}, '.') THEN replace({s}, ',', '') END"
    )
    return canon


EXACT_DECIMALS_SQL = f"""
WITH l AS ({LEAD_TABLE_SQL}),
c AS (SELECT seq, avg_leads_per_day AS old, {_exact_decimal_sql('avg_leads_per_day')} AS canon FROM l),
v AS (SELECT seq, old, CASE WHEN regexp_matches(canon, '^([0-9]+\\.?[0-9]*|\\.[0-9]+)$') THEN canon END AS canon FROM c),
p AS (SELECT seq, old, canon,
             coalesce(nullif(ltrim(split_part(canon, '.', 1), '0'), ''), '0') AS i,
             rtrim(CASE WHEN contains(canon, '.') THEN split_part(canon, '.', 2) ELSE '' END, '0') AS f FROM v)
SELECT seq, old,
       CASE WHEN canon IS NOT NULL THEN (CASE WHEN f = '' THEN i ELSE i || ',' || f END)
            ELSE {sqlparts.strip('old')} END AS avg_leads_per_day
FROM p
"""

DECIMAL_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE avg_leads_per_day IS DISTINCT FROM old)::BIGINT AS changed_cells,
       count(*) FILTER (WHERE regexp_matches(avg_leads_per_day, '[0-9]\\.[0-9]'))::BIGINT AS still_dot_decimal,
       count(*) FILTER (WHERE ends_with(avg_leads_per_day, '.0'))::BIGINT AS still_trailing_zero
FROM ({EXACT_DECIMALS_SQL})
"""


def _loose_decimal_sql(x: str) -> str:
    """DuckDB form of :func:`decimal_de_loose`."""
    s = f"replace(replace({sqlparts.strip(f'coalesce({x}, {chr(39)}{chr(39)})')}, ' ', ''), chr(160), '')"
    simple = f"regexp_matches({s}, '^-?[0-9]+[.,][0-9]+$')"
    i = f"regexp_extract({s}, '^(-?[0-9]+)[.,]([0-9]+)$', 1)"
    f = f"rtrim(regexp_extract({s}, '^(-?[0-9]+)[.,]([0-9]+)$', 2), '0')"
    both = f"(contains({s}, ',') AND contains({s}, '.'))"
    comma_last = f"strpos(reverse({s}), ',') < strpos(reverse({s}), '.')"
    cand = (f"CASE WHEN {both} AND {comma_last} THEN replace(replace({s}, '.', ''), ',', '.') "
            f"WHEN {both} THEN replace({s}, ',', '') ELSE replace({s}, ',', '.') END")
    parsed = f"CASE WHEN regexp_matches({cand}, '{_FLOAT}') THEN TRY_CAST({cand} AS DOUBLE) END"
    return (f"CASE WHEN regexp_matches({s}, '^[0-9]+$') THEN {s} "
            f"WHEN {simple} THEN CASE WHEN {f} = '' THEN {i} ELSE {i} || ',' || {f} END "
            f"WHEN {parsed} IS NOT NULL THEN replace(printf('%g', {parsed}), '.', ',') ELSE {s} END")


LOOSE_DECIMALS_SQL = f"""
WITH l AS ({LEAD_TABLE_SQL})
SELECT seq, {', '.join(f"{_loose_decimal_sql(c)} AS {c}" for c in DECIMAL_COLUMNS)} FROM l
"""

COLUMN_WIDTHS_SQL = f"""
WITH l AS ({LEAD_TABLE_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, (greatest({len(c)}, max(length(coalesce({c}, 'nan')))) + 2)::BIGINT AS width FROM l"
    for c in LEAD_TEXT_COLUMNS
)
