"""Address-list hygiene: deduplication, duplicate audits, suppression and name repair.

Jobs over ``address_list`` (``row_no`` is the file position) and ``suppression_list``:

* ``dedupe_list`` / ``duplicate_rows`` - first row per raw URL, and the log of the rest;
* ``full_row_duplicates`` - rows repeating an earlier row in every column;
* ``duplicate_profile`` - surplus rows for the whole row and per column;
* ``duplicate_log_by_key`` - one audit of repeats over name, URL and number;
* ``cascaded_dedupe`` - dedupe by name, then URL, then number;
* ``suppress_list`` / ``suppression_matches`` / ``suppression_summary`` - remove
  companies already on a do-not-contact list, matching on the raw URL;
* ``fill_company_names`` - fill missing names from the registrable part of the URL.

Values compare exactly as stored; null equals null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsmith.functions.text import is_blank, strip
from leadsmith.functions.urls import with_base_domain
from leadsmith.operators import dedupe, lookups
from leadsmith.plans import sqlparts
from leadsmith.sources.sinks import stored_with_counts, write_unless_empty
from leadsmith.sources.tables import read_raw, read_table

ADDRESS_COLUMNS = ["row_no", "company_name", "url", "number"]
ADDRESS_KEYS = ["company_name", "url", "number"]


def _addresses(spark: SparkSession, data_dir: str, name: str = "address_list") -> DataFrame:
    return read_table(spark, data_dir, name).select(*ADDRESS_COLUMNS)


def dedupe_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.dedupe_first(_addresses(spark, data_dir), ["url"], "row_no")


def write_deduplicated_list(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the first row of each URL and, if there are any, the removed rows as a log.
    Returns the rows in, kept and removed, counted in the pass that tells them apart."""
    first = F.col("row_no") == F.col("first_row_no")
    rows, counts = stored_with_counts(dedupe.with_first_row(_addresses(spark, data_dir), ["url"], "row_no"),
                                      rows_in=F.count("*"), rows_kept=F.count_if(first), rows_removed=F.count_if(~first))
    rows.where(first).drop("first_row_no").write.mode("errorifexists").parquet(f"{out_dir}/kept")
    write_unless_empty(rows.where(~first), f"{out_dir}/removed_duplicates")
    return counts


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    dups = dedupe.duplicate_rows(_addresses(spark, data_dir), ["url"], "row_no")
    return dups.select("row_no", "url", "first_row_no")


def full_row_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    dups = dedupe.duplicate_rows(_addresses(spark, data_dir), ADDRESS_KEYS, "row_no")
    return dups.select("row_no", "first_row_no")


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    key_sets = {"row": ADDRESS_KEYS, **{k: [k] for k in ADDRESS_KEYS}}
    return dedupe.duplicate_profile(_addresses(spark, data_dir), key_sets)


def duplicate_log_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.duplicate_log_by_key(_addresses(spark, data_dir), ADDRESS_KEYS, "row_no")


def cascaded_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.cascaded_dedupe(_addresses(spark, data_dir), ADDRESS_KEYS, "row_no")


def _suppression(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return lookups.suppress(_addresses(spark, data_dir), _addresses(spark, data_dir, "suppression_list"),
                            "url", "row_no")


def suppress_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return _suppression(spark, data_dir)[0]


def write_suppressed_list(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the rows that suppression keeps and, if there are any, the removed rows as an
    audit table. Returns the counters of :func:`suppression_summary`.

    Each list is read once and reduced to one row per URL, with its first row and its size.
    """
    mine = _addresses(spark, data_dir).groupBy("url").agg(F.min_by(F.struct(*ADDRESS_COLUMNS), "row_no").alias("_row"), F.count("*").alias("_n"))
    other = _addresses(spark, data_dir, "suppression_list").groupBy(F.col("url").alias("_url")).agg(F.count("*").alias("_others"))
    rows, counts = stored_with_counts(mine.join(other, F.col("url").eqNullSafe(F.col("_url")), "full"), **suppression_counters())
    parts = rows.where("_row IS NOT NULL").select("_row.*", F.col("_others").isNotNull().alias("_suppressed"))
    parts.where("NOT _suppressed").drop("_suppressed").write.mode("errorifexists").parquet(f"{out_dir}/kept")
    write_unless_empty(parts.where("_suppressed").drop("_suppressed"), f"{out_dir}/suppressed")
    return counts


def suppression_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return _suppression(spark, data_dir)[1].select("row_no", "url")


def suppression_summary_of(mine: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Rows in, internal duplicates on each side, rows kept and removed, in one row.

    Both lists are counted per key in one grouping; everything else follows from these counts.
    """
    sides = mine.select(key, F.lit(1).alias("_mine")).unionByName(other.select(key, F.lit(0).alias("_mine")))
    per_key = sides.groupBy(key).agg(F.sum("_mine").alias("_n"), F.sum(1 - F.col("_mine")).alias("_others"))
    return per_key.agg(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(n) for n, c in suppression_counters().items()])


def suppression_counters() -> dict[str, F.Column]:
    """Counters over one row per key, from its rows ``_n`` in the list and ``_others`` in the other."""
    n, others = (F.coalesce(c, F.lit(0)) for c in ("_n", "_others"))
    return {
        "rows_in": F.sum(n),
        "internal_duplicates_list": F.sum(F.greatest(n - 1, F.lit(0))),
        "internal_duplicates_other": F.sum(F.greatest(others - 1, F.lit(0))),
        "rows_kept": F.count_if((n > 0) & (others == 0)),
        "rows_removed": F.count_if((n > 0) & (others > 0)),
    }


def suppression_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return suppression_summary_of(_addresses(spark, data_dir), _addresses(spark, data_dir, "suppression_list"), "url")


def name_is_missing(name: str) -> F.Column:
    """Blank, or ``nan``/``none`` in any case."""
    return is_blank(name) | F.coalesce(F.lower(strip(name)).isin("nan", "none"), F.lit(False))


def fill_names(df: DataFrame, suffixes: DataFrame, name: str = "company_name", url: str = "url") -> DataFrame:
    """A missing ``name`` becomes the registrable name of ``url`` when there is one.
    Adds ``name_filled`` (boolean) so the caller can report how many were filled."""
    withdomain = with_base_domain(df, url, suffixes, "_domain")
    fill = name_is_missing(name) & F.col("_domain").isNotNull()
    return withdomain.withColumn("name_filled", fill).withColumn(
        name, F.when(fill, F.col("_domain")).otherwise(F.col(name))).drop("_domain")


def fill_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    filled = fill_names(_addresses(spark, data_dir), read_raw(spark, data_dir, "public_suffixes"))
    return filled.select("row_no", "company_name")


def company_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, names filled from the URL, and names still missing."""
    filled = fill_names(_addresses(spark, data_dir), read_raw(spark, data_dir, "public_suffixes"))
    return filled.agg(
        F.count("*").alias("rows"),
        F.count_if("name_filled").alias("names_filled"),
        F.count_if(name_is_missing("company_name") & ~F.col("name_filled")).alias("names_still_missing"),
    )


# ---------------------------------------------------------------------------------------
# The same results stated in DuckDB SQL, for cross-checking the Spark plans.

_ADDR = sqlparts.select_nulled("address_list", ["row_no"], ADDRESS_KEYS)
_SUPP = sqlparts.select_nulled("suppression_list", ["row_no"], ADDRESS_KEYS)

FIRST_ROW_PER_URL_SQL = f"""
WITH a AS ({_ADDR})
SELECT a.* FROM a JOIN (SELECT min(row_no) AS row_no FROM a GROUP BY url) f USING (row_no)
"""

URL_REPEATS_SQL = f"""
WITH a AS ({_ADDR}), g AS (SELECT url, min(row_no) AS first_row_no FROM a GROUP BY url)
SELECT a.row_no, a.url, g.first_row_no FROM a JOIN g ON a.url IS NOT DISTINCT FROM g.url
WHERE a.row_no > g.first_row_no
"""

FULL_ROW_REPEATS_SQL = f"""
WITH a AS ({_ADDR}),
g AS (SELECT company_name, url, number, min(row_no) AS first_row_no FROM a GROUP BY ALL)
SELECT a.row_no, g.first_row_no FROM a JOIN g
  ON a.company_name IS NOT DISTINCT FROM g.company_name AND a.url IS NOT DISTINCT FROM g.url
 AND a.number IS NOT DISTINCT FROM g.number
WHERE a.row_no > g.first_row_no
"""

SURPLUS_ROWS_SQL = f"""
WITH a AS ({_ADDR})
SELECT 'row' AS key_set, count(*)::BIGINT AS rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT company_name, url, number FROM a)))::BIGINT AS surplus_rows
FROM a
UNION ALL
SELECT 'company_name', count(*), (count(*) - (SELECT count(*) FROM (SELECT DISTINCT company_name FROM a))) FROM a
UNION ALL
SELECT 'url', count(*), (count(*) - (SELECT count(*) FROM (SELECT DISTINCT url FROM a))) FROM a
UNION ALL
SELECT 'number', count(*), (count(*) - (SELECT count(*) FROM (SELECT DISTINCT number FROM a))) FROM a
"""

REPEATS_BY_KEY_SQL = f"""
WITH a AS ({_ADDR}),
r AS (
  SELECT row_no, 'company_name' AS duplicate_key, company_name AS key_value,
         row_number() OVER (PARTITION BY company_name ORDER BY row_no) AS rn FROM a
  UNION ALL
  SELECT row_no, 'url', url, row_number() OVER (PARTITION BY url ORDER BY row_no) FROM a
  UNION ALL
  SELECT row_no, 'number', number, row_number() OVER (PARTITION BY number ORDER BY row_no) FROM a
)
SELECT row_no, duplicate_key, key_value FROM r WHERE rn > 1
"""

CASCADED_FIRST_ROWS_SQL = f"""
WITH a AS ({_ADDR}),
s1 AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY company_name ORDER BY row_no) = 1),
s2 AS (SELECT * FROM s1 QUALIFY row_number() OVER (PARTITION BY url ORDER BY row_no) = 1)
SELECT * FROM s2 QUALIFY row_number() OVER (PARTITION BY number ORDER BY row_no) = 1
"""

_SUPPRESSION_SIDES = f"""
a AS ({_ADDR}), s AS ({_SUPP}),
ad AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY url ORDER BY row_no) = 1),
sd AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY url ORDER BY row_no) = 1)
"""

SUPPRESSED_KEPT_SQL = f"""
WITH {_SUPPRESSION_SIDES}
SELECT * FROM ad WHERE NOT EXISTS (SELECT 1 FROM sd WHERE sd.url IS NOT DISTINCT FROM ad.url)
"""

SUPPRESSED_MATCHES_SQL = f"""
WITH {_SUPPRESSION_SIDES}
SELECT row_no, url FROM ad WHERE EXISTS (SELECT 1 FROM sd WHERE sd.url IS NOT DISTINCT FROM ad.url)
"""

SUPPRESSION_COUNTS_SQL = f"""
WITH {_SUPPRESSION_SIDES}
SELECT (SELECT count(*) FROM a)::BIGINT AS rows_in,
       ((SELECT count(*) FROM a) - (SELECT count(*) FROM ad))::BIGINT AS internal_duplicates_list,
       ((SELECT count(*) FROM s) - (SELECT count(*) FROM sd))::BIGINT AS internal_duplicates_other,
       (SELECT count(*) FROM ad WHERE NOT EXISTS (SELECT 1 FROM sd WHERE sd.url IS NOT DISTINCT FROM ad.url))::BIGINT
         AS rows_kept,
       (SELECT count(*) FROM ad WHERE EXISTS (SELECT 1 FROM sd WHERE sd.url IS NOT DISTINCT FROM ad.url))::BIGINT
         AS rows_removed
"""

_HOST = (
    f"CASE WHEN NOT {sqlparts.blank('url')} THEN "
    f"lower(regexp_extract({sqlparts.strip('url')}, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*://)?([^/]*)', 1)) END"
)

FILLED_NAMES_SQL = f"""
WITH a AS ({_ADDR}),
h AS (SELECT row_no, company_name, {_HOST} AS host FROM a),
sfx AS (SELECT DISTINCT lower({sqlparts.strip('suffix')}) AS suffix FROM public_suffixes
        WHERE {sqlparts.strip('suffix')} <> ''),
m AS (
  SELECT h.row_no, arg_max(sfx.suffix, length(sfx.suffix) - length(replace(sfx.suffix, '.', ''))) AS suffix
  FROM h JOIN sfx ON h.host = sfx.suffix OR ends_with(h.host, '.' || sfx.suffix)
  GROUP BY h.row_no
),
d AS (
  SELECT h.row_no, h.company_name,
         CASE WHEN m.suffix IS NOT NULL AND h.host <> m.suffix
              THEN nullif(list_last(string_split(left(h.host, length(h.host) - length(m.suffix) - 1), '.')), '')
         END AS domain
  FROM h LEFT JOIN m USING (row_no)
)
SELECT row_no,
       CASE WHEN ({sqlparts.blank('company_name')} OR lower({sqlparts.strip('company_name')}) IN ('nan', 'none'))
                 AND domain IS NOT NULL THEN domain ELSE company_name END AS company_name
FROM d
"""
