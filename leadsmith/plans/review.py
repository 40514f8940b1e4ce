"""Lead review: duplicate groups, call numbers, survivors, hand-made marks and call sheets.

Jobs over ``stitched_leads`` (plus ``review_marks`` and ``company_descriptions``):

* ``generate_review`` - every lead row with its duplicate group, score and the
  recommended survivor; ``suggest_survivors`` / ``review_summary`` - the outcome of each
  row without marks, and the run counters;
* ``apply_review`` / ``apply_summary`` - the same with hand-edited keep and drop marks;
* ``select_call_numbers`` / ``number_metadata`` / ``first_call_sources`` - the numbers
  chosen for dialling, the per-number contact facts, and the mix of first-call sources;
* ``export_call_sheet`` / ``write_call_sheets`` - the slim call sheet of kept rows and
  its per-country workbooks;
* ``latest_row_per_company`` / ``largest_duplicate_groups`` / ``groups_awaiting_review``
  - overlays and views of the duplicate groups;
* ``enrich_descriptions`` / ``preview_rows``.

Skew: one company owns about a tenth of the rows and every row without name and URL
shares the key ``||``. Group facts come from grouped aggregations (partial aggregation
before the shuffle, one small row per group), and per-row decisions are joined back on
the unique ``seq``; no window ever holds a whole duplicate group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsmith.functions.phones import phone_lenient
from leadsmith.functions.text import is_blank, strip
from leadsmith.functions.urls import normalize_company, normalize_url
from leadsmith.operators.components import connected_components
from leadsmith.operators import lookups
from leadsmith.operators.ordering import positions_within
from leadsmith.operators.review import (
    DROPPED_NO_PHONE,
    KEPT,
    apply_outcomes,
    call_list,
    group_facts,
    keyed_leads,
    lead_dedupe_key,
    review_from_keyed,
    scored_leads,
    suggest_outcomes,
    with_group_facts,
    with_marks,
)
from leadsmith.operators.selection import (
    FIRST_CALL_SOURCES,
    SLIM_COLUMNS,
    callable_numbers,
    drop_helpers,
    meta_value,
    metadata_entries,
    operational_columns,
    select_numbers,
    slim_call_sheet,
    with_candidates,
    with_operational_columns,
)
from leadsmith.plans import sqlparts
from leadsmith.session import new_run_dir, shared_dir
from leadsmith.sources.workbooks import write_workbooks
from leadsmith.sources.tables import read_raw, read_table, require_columns

REVIEW_COLUMNS = ["seq", "dedupe_key", "dedupe_group_size", "review_needed", "dedupe_score", "recommended_keep"]
# Largest number of data rows on one worksheet (the sheet row limit minus the header).
SHEET_ROW_LIMIT = 1_048_575


def _leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stitched_leads")


def _marks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_marks")


# ---------------------------------------------------------------------------------------
# Review without marks.

def generate_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_group_facts(scored_leads(_leads(spark, data_dir))).select(*REVIEW_COLUMNS)


def suggest_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    return suggest_outcomes(scored_leads(_leads(spark, data_dir))).select("seq", "outcome")


def review_summary_of(keyed: DataFrame) -> DataFrame:
    """Run counters from the group facts alone: every group has exactly one recommended
    row, so kept and dropped-for-no-phone are counts of groups."""
    facts = group_facts(keyed)
    return facts.agg(
        F.coalesce(F.sum("dedupe_group_size"), F.lit(0)).cast("bigint").alias("input_rows"),
        F.count("*").alias("dedupe_groups"),
        F.coalesce(F.sum(F.when(F.col("dedupe_group_size") > 1, F.col("dedupe_group_size"))), F.lit(0))
        .cast("bigint").alias("rows_with_review_needed"),
        F.count_if("recommended_has_first_call").alias("suggested_rows_kept"),
        F.count_if(~F.col("recommended_has_first_call")).alias("suggested_rows_dropped_no_usable_phone"),
    ).withColumn("suggested_rows_dropped_no_dach", F.col("suggested_rows_dropped_no_usable_phone"))


def review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_summary_of(scored_leads(_leads(spark, data_dir)))


def write_review(spark: SparkSession, data_dir: str, out_dir: str, history: str | None = None) -> DataFrame:
    """Write the review table, the suggested call list and the suggested rows without a
    usable phone; append the run counters to ``history`` when given. Returns the counters.

    The keyed table is checkpointed once so the three outputs share one computation.
    """
    from leadsmith.sources.sinks import write_run_summary

    shared_dir(spark)
    keyed = keyed_leads(_leads(spark, data_dir)).checkpoint()
    review_from_keyed(keyed).transform(drop_helpers).write.mode("errorifexists").parquet(f"{out_dir}/review")
    outcomes = suggest_outcomes(keyed)
    kept = call_list(outcomes.where(F.col("outcome") == KEPT).drop("outcome", "_recommended"))
    kept.write.mode("errorifexists").parquet(f"{out_dir}/suggested")
    no_phone = call_list(outcomes.where(F.col("outcome") == DROPPED_NO_PHONE).drop("outcome", "_recommended"))
    no_phone.write.mode("errorifexists").parquet(f"{out_dir}/suggested_no_usable_phone")
    summary = review_summary_of(keyed)
    if history:
        write_run_summary(spark, summary, history, "generate_review", {"input": data_dir, "output": out_dir})
    return summary


# ---------------------------------------------------------------------------------------
# Review with hand-made marks.

def marked_outcomes(leads: DataFrame, marks: DataFrame) -> DataFrame:
    """Lead rows with number selection, marks joined on ``seq`` and ``outcome``."""
    require_columns(marks, ["seq"], "review marks")
    return apply_outcomes(with_marks(keyed_leads(leads), marks))


def row_outcomes(leads: DataFrame, marks: DataFrame) -> DataFrame:
    """``seq`` and ``outcome`` of every lead after marks."""
    require_columns(marks, ["seq"], "review marks")
    return apply_outcomes(with_marks(scored_leads(leads), marks)).select("seq", "outcome")


def apply_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_outcomes(_leads(spark, data_dir), _marks(spark, data_dir))


def apply_summary_of(outcomes: DataFrame) -> DataFrame:
    o = F.col("outcome")
    return outcomes.agg(
        F.count("*").alias("review_rows"),
        F.count_if(o.isin(KEPT, DROPPED_NO_PHONE)).alias("kept_after_dedupe"),
        F.count_if(o == DROPPED_NO_PHONE).alias("dropped_no_usable_phone"),
        F.count_if(o == DROPPED_NO_PHONE).alias("dropped_no_dach"),
        F.count_if(o == KEPT).alias("final_rows"),
    )


def apply_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_summary_of(row_outcomes(_leads(spark, data_dir), _marks(spark, data_dir)))


def kept_leads(leads: DataFrame, marks: DataFrame) -> DataFrame:
    """The lead rows kept after marks, with their own columns."""
    kept = row_outcomes(leads, marks).where(F.col("outcome") == KEPT).select("seq")
    return leads.join(kept, "seq", "left_semi")


def screen_numbers(leads: DataFrame, marks: DataFrame, suppressed: DataFrame) -> DataFrame:
    """For every kept lead, whether a do-not-contact list blocks it by URL or by a number that
    would be dialled. Empty URLs and numbers never match; repeated suppressed rows do not matter."""
    selected = select_numbers(kept_leads(leads, marks))
    url = F.substring_index(lead_dedupe_key(selected), "||", -1)
    numbers = ("first_call_number", "main_line_backup_number", "backup_number_if_mainline_top1")
    rows = selected.select("seq", url.alias("_url"), *operational_columns(selected)).select(
        "seq", "_url", F.array(*[F.regexp_replace(F.coalesce(c, F.lit("")), "^'", "") for c in numbers]).alias("_numbers"))
    urls = suppressed.select(normalize_url("url").alias("_url")).where("_url != ''").distinct()
    blocked_numbers = suppressed.select(phone_lenient("number").alias("_number")).where("_number != ''").distinct()
    by_url = rows.join(urls, "_url", "left_semi").select("seq", F.lit(True).alias("url_blocked"))
    dialled = rows.select("seq", F.explode(F.array_distinct("_numbers")).alias("_number"))
    by_number = dialled.join(blocked_numbers, "_number", "left_semi").select("seq", F.lit(True).alias("number_blocked")).distinct()
    joined = rows.select("seq").join(by_url, "seq", "left").join(by_number, "seq", "left")
    return joined.select("seq", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("url_blocked", "number_blocked")]).withColumn(
        "blocked", F.col("url_blocked") | F.col("number_blocked"))


def screen_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return screen_numbers(_leads(spark, data_dir), _marks(spark, data_dir), read_table(spark, data_dir, "suppression_list"))


def write_screened_call_list(leads: DataFrame, marks: DataFrame, suppressed: DataFrame, out_dir: str) -> None:
    """Write the final call list without blocked leads, and the blocked ones as an audit table."""
    shared_dir(leads.sparkSession)
    screened = screen_numbers(leads, marks, suppressed).checkpoint()
    leads.join(screened.where("NOT blocked").select("seq"), "seq", "left_semi").write.parquet(f"{out_dir}/call_list")
    leads.join(screened.where("blocked"), "seq").write.parquet(f"{out_dir}/blocked")


def write_applied_review(spark: SparkSession, data_dir: str, out_dir: str, history: str | None = None) -> DataFrame:
    """Write the final call list and the dropped-no-phone audit table; append the apply
    counters to ``history`` when given. Returns the counters."""
    from leadsmith.sources.sinks import write_run_summary

    shared_dir(spark)
    outcomes = marked_outcomes(_leads(spark, data_dir), _marks(spark, data_dir)).checkpoint()
    for outcome, name in ((KEPT, "final"), (DROPPED_NO_PHONE, "dropped_no_usable_phone")):
        part = call_list(outcomes.where(F.col("outcome") == outcome).drop("outcome", "_recommended"))
        part.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    summary = apply_summary_of(outcomes)
    if history:
        write_run_summary(spark, summary, history, "apply_review", {"input": data_dir, "output": out_dir})
    return summary


def groups_awaiting_review(spark: SparkSession, data_dir: str) -> DataFrame:
    marked = with_marks(_leads(spark, data_dir).withColumn("dedupe_key", lead_dedupe_key(_leads(spark, data_dir))),
                        _marks(spark, data_dir))
    from leadsmith.functions.text import is_truthy

    facts = marked.groupBy("dedupe_key").agg(
        F.count("*").alias("dedupe_group_size"),
        F.bool_or(is_truthy("review_keep") | is_truthy("review_drop")).alias("_marked"),
    )
    return facts.where((F.col("dedupe_group_size") > 1) & ~F.col("_marked")).select("dedupe_key", "dedupe_group_size")


# ---------------------------------------------------------------------------------------
# Number selection.

def select_call_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    selected = select_numbers(_leads(spark, data_dir))
    return selected.select("seq", *[c for c in operational_columns(selected)]).select(
        "seq", "first_call_number", "first_call_type", "first_call_source_url",
        "main_line_backup_number", "backup_number_if_mainline_top1",
    )


def number_metadata_of(leads: DataFrame) -> DataFrame:
    """One row per lead and distinct normalised number of its contact sources, with the
    first non-empty type, source URL and person facts. All work stays inside the row."""
    entries = leads.select("seq", metadata_entries(leads).alias("_meta"))
    numbers = entries.select("seq", "_meta", F.explode(F.array_distinct(F.transform("_meta", lambda e: e["num"]))).alias("number"))
    meta, n = F.col("_meta"), F.col("number")
    return numbers.select(
        "seq", "number",
        meta_value(meta, n, "type").alias("type"),
        meta_value(meta, n, "source_url").alias("source_url"),
        meta_value(meta, n, "name").alias("person_name"),
        meta_value(meta, n, "role").alias("person_role"),
        meta_value(meta, n, "department").alias("person_department"),
    )


def number_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return number_metadata_of(_leads(spark, data_dir))


def first_call_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per first-call source, all eight sources present. The source list is a fixed
    dimension of eight names, so it is broadcast."""
    selected = select_numbers(_leads(spark, data_dir))
    source = F.coalesce(F.col("_first_call")["source"], F.lit("none"))
    counts = selected.groupBy(source.alias("source")).agg(F.count("*").alias("rows"))
    names = selected.sparkSession.createDataFrame([(s,) for s in (*FIRST_CALL_SOURCES, "none")], "source string")
    return F.broadcast(names).join(counts, "source", "left").select(
        "source", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


# ---------------------------------------------------------------------------------------
# Overlays and views of duplicate groups.

def latest_per_key(leads: DataFrame) -> DataFrame:
    """Per dedupe key the most recently exported row (then the highest ``seq``)."""
    keyed = leads.withColumn("dedupe_key", lead_dedupe_key(leads))
    latest = keyed.groupBy("dedupe_key").agg(
        F.max_by(F.struct("seq", "exported_at"), F.struct("exported_at", "seq")).alias("_row"))
    return latest.select("dedupe_key", "_row.seq", "_row.exported_at")


def latest_row_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_per_key(_leads(spark, data_dir))


def companies(leads: DataFrame) -> DataFrame:
    """``company_id`` (lowest ``seq``) and ``company_rows`` for every lead row.

    Rows belong together if they share a name or a URL, or are connected by a chain of such
    rows. Each name and URL is linked to its first row only, so a frequent one adds as many
    links as it has rows, not as many as it has pairs.
    """
    keys = [F.concat(F.lit("name:"), normalize_company("company_name")),
            *[F.concat(F.lit("url:"), normalize_url(c)) for c in ("canonical_entry_url", "given_url")]]
    named = leads.select("seq", F.explode(F.array_distinct(F.array(*keys))).alias("_key")).where(~F.col("_key").isin("name:", "url:"))
    firsts = named.groupBy("_key").agg(F.min("seq").alias("_first")).withColumnRenamed("_key", "_own")
    links = named.join(firsts, F.col("_key").eqNullSafe(F.col("_own"))).where("seq != _first").select("seq", "_first")
    found = connected_components(links)
    rows = leads.select("seq").join(found, F.col("seq") == F.col("node"), "left").select(
        "seq", F.coalesce("component", "seq").alias("company_id"))
    sizes = rows.groupBy("company_id").agg(F.count("*").alias("company_rows")).withColumnRenamed("company_id", "_id")
    return rows.join(sizes, F.col("company_id").eqNullSafe(F.col("_id"))).select("seq", "company_id", "company_rows")


def resolve_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return companies(_leads(spark, data_dir))


MASTER_COLUMNS = ("company_name", "website", "industry", "employees", "short_german_description")


def company_master(leads: DataFrame) -> DataFrame:
    """One row per company of :func:`companies`: the newest known value of each detail, whichever
    of its rows has it, and every number that it can be called on.

    Values are reduced within each task before they are brought together, and numbers are made
    distinct, so a company with very many rows costs little more than others.
    """
    shared_dir(leads.sparkSession)
    found = companies(leads).checkpoint()
    rows = leads.join(found, "seq")
    newest = F.struct("exported_at", "seq")
    details = rows.groupBy("company_id", "company_rows").agg(
        *[F.max_by(c, F.when(~is_blank(c), newest)).alias(c) for c in MASTER_COLUMNS])
    candidates = with_candidates(leads)
    numbers = candidates.select("seq", F.explode(callable_numbers(candidates)).alias("_number")).join(found, "seq").select(
        "company_id", "_number").distinct().groupBy("company_id").agg(F.sort_array(F.collect_list("_number")).alias("call_numbers"))
    return details.join(numbers, "company_id", "left").withColumn("call_numbers", F.coalesce("call_numbers", F.array().cast("array<string>")))


def build_company_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return company_master(_leads(spark, data_dir))


def largest_groups(leads: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` keys with the most rows; ties broken by key ascending."""
    counts = leads.groupBy(lead_dedupe_key(leads).alias("dedupe_key")).agg(F.count("*").alias("rows"))
    head = counts.orderBy(F.desc("rows"), F.asc("dedupe_key")).limit(top)
    # ``head`` holds at most ``top`` rows, so numbering it in one partition is cheap.
    from pyspark.sql import Window

    rank = F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("dedupe_key")))
    return head.select("dedupe_key", "rows", rank.cast("bigint").alias("rank"))


def largest_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return largest_groups(_leads(spark, data_dir))


def enrich_from_descriptions(leads: DataFrame, descriptions: DataFrame,
                             value: str = "short_german_description") -> DataFrame:
    """Fill a blank ``value`` on the leads from the first description row with the same
    key: ``canonical_entry_url`` when both tables have it, else ``given_url``, else the
    stripped company name plus website. No-op when the source lacks ``value``."""
    if value not in descriptions.columns:
        return leads
    if value not in leads.columns:
        leads = leads.withColumn(value, F.lit(None).cast("string"))
    both = [c for c in ("canonical_entry_url", "given_url") if c in leads.columns and c in descriptions.columns]
    if both:
        tkey, skey = F.col(both[0]), F.col(both[0])
    else:
        require_columns(descriptions, ["company", "website"], "description table")

        def composite(df: DataFrame) -> Column:
            name = "company" if "company" in df.columns else "company_name"
            return F.concat(strip(F.coalesce(F.col(name), F.lit(""))), F.lit("||"),
                            strip(F.coalesce(F.col("website"), F.lit(""))))
        tkey, skey = composite(leads), composite(descriptions)
    out = lookups.enrich_blank(leads, tkey, descriptions, skey, F.col(value), "row_no", value)
    return lookups.drop_lookup_helpers(out)


def enrich_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    out = enrich_from_descriptions(_leads(spark, data_dir), read_table(spark, data_dir, "company_descriptions"))
    return out.select("seq", "canonical_entry_url", "short_german_description")


def preview(df: DataFrame, columns: list[str], n: int = 5, order: str = "seq") -> DataFrame:
    """The first ``n`` rows by ``order`` of the chosen columns (a top-n, not a full sort)."""
    require_columns(df, columns, "table")
    return df.select(*columns).orderBy(order).limit(n)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    leads = read_raw(spark, data_dir, "stitched_leads")
    return preview(leads, ["seq", "company_name", "found_number", "sales_pitch"])


# ---------------------------------------------------------------------------------------
# Call sheets.

def sheet_rows(leads: DataFrame, marks: DataFrame, descriptions: DataFrame) -> DataFrame:
    """The rows kept after review as :func:`slim_call_sheet` takes them.

    Descriptions are joined first. From there on no row moves, and the lists and numbers that are
    parsed to select a number serve the call sheet too.
    """
    return with_operational_columns(enrich_from_descriptions(kept_leads(leads, marks), descriptions))


def call_sheet(leads: DataFrame, marks: DataFrame, descriptions: DataFrame) -> DataFrame:
    """The slim 32-column call sheet (plus ``seq``) of the rows kept after review."""
    return slim_call_sheet(sheet_rows(leads, marks, descriptions))


def export_call_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    sheet = call_sheet(_leads(spark, data_dir), _marks(spark, data_dir),
                       read_table(spark, data_dir, "company_descriptions"))
    return sheet.select(
        "seq", "first_call_person_first_name", "first_call_person_last_name", "first_call_number",
        "backup_number", "additional_number_1", "additional_number_2", "short_german_description",
    )


def write_call_sheet(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the call sheet as a table of its 32 columns in their fixed order, all text."""
    sheet = call_sheet(_leads(spark, data_dir), _marks(spark, data_dir), read_table(spark, data_dir, "company_descriptions"))
    sheet.select(*[F.col(c).cast("string").alias(c) for c in SLIM_COLUMNS]).write.mode("errorifexists").parquet(out_dir)


def country_of(c: Column | str) -> Column:
    """Country group of a call-sheet row: the stripped country, blank as ``""``."""
    return F.when(is_blank(c), F.lit("")).otherwise(strip(c))


def chunk_manifest(kept: DataFrame, country: str = "company_country", limit: int = SHEET_ROW_LIMIT) -> DataFrame:
    """One row per (country, chunk) with its row count, from the per-country counts only:
    chunk k of a country with n rows holds min(limit, n - k * limit) rows."""
    counts = kept.groupBy(country_of(country).alias("country")).agg(F.count("*").alias("_n"))
    chunks = counts.select("country", "_n", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / limit).cast("int")))
                           .alias("chunk"))
    rows = F.least(F.lit(limit), F.col("_n") - F.col("chunk") * limit)
    return chunks.select("country", F.col("chunk").cast("bigint").alias("chunk"), rows.cast("bigint").alias("rows"))


def write_call_sheet_workbooks(kept: DataFrame, out_dir: str, limit: int = SHEET_ROW_LIMIT) -> DataFrame:
    """Write the slim call sheet of ``kept`` as one workbook per (country, chunk) and
    return the manifest ``(country, chunk, rows, path)``. Every cell, the phone columns
    included, is stored as text."""
    sheet = slim_call_sheet(kept).withColumn("_country", country_of("company_country"))
    parts = chunked(sheet, "company_country", limit)
    columns = [c for c in sheet.columns if c not in ("seq", "_country")]
    manifest = write_workbooks(parts, out_dir, ["_country"], "_chunk", columns)
    return manifest.select(F.col("_country").alias("country"), F.col("_chunk").alias("chunk"), "rows", "path")


def write_call_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the final call list as per-country workbooks below the shared folder and
    return the manifest of what was written."""
    kept = sheet_rows(_leads(spark, data_dir), _marks(spark, data_dir), read_table(spark, data_dir, "company_descriptions"))
    out_dir = new_run_dir(spark, "call-sheets")
    manifest = write_call_sheet_workbooks(kept, out_dir).checkpoint()
    return manifest.select("country", "chunk", "rows")


def chunked(kept: DataFrame, country: str = "company_country", limit: int = SHEET_ROW_LIMIT) -> DataFrame:
    """Rows with ``country`` group and ``chunk`` number: consecutive blocks of at most
    ``limit`` rows per country in ``seq`` order."""
    with_country = kept if "_country" in kept.columns else kept.withColumn("_country", country_of(country))
    positioned = positions_within(with_country, "_country", "seq", "_position")
    return positioned.withColumn("_chunk", F.floor(F.col("_position") / limit).cast("bigint")).drop("_position")


# ---------------------------------------------------------------------------------------
# The same results stated in DuckDB SQL, for cross-checking the Spark plans.

_KEYED_SQL = f"""
SELECT seq, exported_at, {sqlparts.dedupe_key('company_name', 'canonical_entry_url', 'given_url')} AS dedupe_key
FROM ({sqlparts.select_nulled('stitched_leads', ['seq', 'exported_at'], ['company_name', 'canonical_entry_url', 'given_url'])})
"""

LATEST_PER_KEY_SQL = f"""
SELECT dedupe_key, seq, exported_at FROM ({_KEYED_SQL})
QUALIFY row_number() OVER (PARTITION BY dedupe_key ORDER BY exported_at DESC, seq DESC) = 1
"""

LARGEST_GROUPS_SQL = f"""
SELECT dedupe_key, rows, row_number() OVER (ORDER BY rows DESC, dedupe_key)::BIGINT AS rank
FROM (SELECT dedupe_key, count(*)::BIGINT AS rows FROM ({_KEYED_SQL}) GROUP BY dedupe_key
      ORDER BY rows DESC, dedupe_key LIMIT 20)
"""


def _truthy_sql(x: str) -> str:
    return f"coalesce(lower({sqlparts.strip(x)}) IN ('1', 'true', 'yes', 'y', 'x', 'keep', 'k'), false)"


UNMARKED_GROUPS_SQL = f"""
WITH k AS ({_KEYED_SQL}),
m AS ({sqlparts.select_nulled('review_marks', ['seq'], ['review_keep', 'review_drop'])})
SELECT dedupe_key, count(*)::BIGINT AS dedupe_group_size FROM k LEFT JOIN m USING (seq)
GROUP BY dedupe_key
HAVING count(*) > 1 AND NOT bool_or({_truthy_sql('m.review_keep')} OR {_truthy_sql('m.review_drop')})
"""

FILLED_DESCRIPTIONS_SQL = f"""
WITH l AS ({sqlparts.select_nulled('stitched_leads', ['seq'], ['canonical_entry_url', 'short_german_description'])}),
d AS (SELECT canonical_entry_url, short_german_description AS v, true AS matched
      FROM ({sqlparts.select_nulled('company_descriptions', ['row_no'], ['canonical_entry_url', 'short_german_description'])})
      QUALIFY row_number() OVER (PARTITION BY canonical_entry_url ORDER BY row_no) = 1)
SELECT l.seq, l.canonical_entry_url,
       CASE WHEN {sqlparts.blank('l.short_german_description')} AND d.matched THEN d.v
            ELSE l.short_german_description END AS short_german_description
FROM l LEFT JOIN d ON l.canonical_entry_url IS NOT DISTINCT FROM d.canonical_entry_url
"""

FIRST_ROWS_SQL = """
SELECT seq, company_name, found_number, sales_pitch FROM stitched_leads ORDER BY seq LIMIT 5
"""
