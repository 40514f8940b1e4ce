"""Stitching report rows onto a base table, with orphan counts on both sides.

Sales outreach reports carry pitch fields for leads of a base table. Stitching reduces
the reports to one row per key (the last report row wins, by a partially aggregated
``max_by``), left-joins them onto the base and counts what did not match: base rows
without a report, report rows whose key is not in the base, and report rows without a
key at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsmith.functions.text import is_blank


def stitch_reports(base: DataFrame, base_key: Column, reports: DataFrame, report_key: Column,
                   order: str, fields: list[str]) -> tuple[DataFrame, DataFrame]:
    """Return ``(stitched, summary)``.

    ``stitched`` is every base row with ``fields`` from the last report row of its key
    (null when none) and ``_matched``; ``summary`` is one row of counters. Blank keys
    never match.
    """
    keyed_reports = reports.select(report_key.alias("_key"), F.col(order).alias("_order"), *fields)
    latest = keyed_reports.where(~is_blank("_key")).groupBy("_key").agg(F.max_by(F.struct(*fields), "_order").alias("_r"))
    keyed_base = base.withColumn("_key", F.when(~is_blank(base_key), base_key))
    # Comparing null-safely gives the join a shuffle of its own, which Spark splits at frequent keys.
    reported = latest.withColumnRenamed("_key", "_report_key")
    stitched = keyed_base.join(reported, keyed_base["_key"].eqNullSafe(reported["_report_key"]), "left").select(
        *[F.col(f"`{c}`") for c in base.columns if c not in fields],
        *[F.col("_r")[f].alias(f) for f in fields],
        F.col("_r").isNotNull().alias("_matched"),
    )
    # Both sides are counted per key in one grouping; every counter follows from these counts.
    sides = keyed_base.select("_key", F.lit(1).alias("_base")).unionByName(
        keyed_reports.select(F.when(~is_blank("_key"), F.col("_key")).alias("_key"), F.lit(0).alias("_base")))
    per_key = sides.groupBy("_key").agg(F.sum("_base").alias("_n"), F.sum(1 - F.col("_base")).alias("_reports"))
    n, report_rows, has_key = F.col("_n"), F.col("_reports"), F.col("_key").isNotNull()
    counters = {
        "input_rows": n,
        "sales_rows": report_rows,
        "input_rows_matched": F.when(has_key & (report_rows > 0), n),
        "input_rows_no_sales_match": F.when(~has_key | (report_rows == 0), n),
        "sales_rows_no_input_match": F.when(has_key & (n == 0), report_rows),
        "sales_rows_no_url": F.when(~has_key, report_rows),
    }
    return stitched, per_key.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name) for name, c in counters.items()])
