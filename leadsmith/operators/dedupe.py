"""Deduplication on exact keys, with file order deciding which row survives.

Design for skew: one key can hold a large share of all rows (a big company, or every
row without a URL). Where only first rows are wanted, a window keeps rank 1; Spark then
drops all but one row per key in each task before the shuffle. The jobs that log
duplicates find first rows with a grouped ``min`` and join back, on the unique ordering
column or on the key; adaptive execution splits skewed partitions of that join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_on(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    """Join condition that treats null as equal to null for every ``(left, right)`` pair."""
    return reduce(lambda a, b: a & b, [left[lc].eqNullSafe(right[rc]) for lc, rc in pairs])


def first_per_key(df: DataFrame, keys: list[str], order: str = "seq", out: str = "_first") -> DataFrame:
    """One row per distinct key (null is a value): the key and its lowest ``order``."""
    return df.groupBy(*keys).agg(F.min(order).alias(out))


def dedupe_first(df: DataFrame, keys: list[str], order: str = "seq") -> DataFrame:
    """Keep the first row (lowest ``order``) per exact key; all-null keys form one group."""
    first = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    return df.withColumn("_rank", first).where("_rank = 1").drop("_rank")


def duplicate_rows(df: DataFrame, keys: list[str], order: str = "seq") -> DataFrame:
    """The second and later rows per exact key, with ``first_<order>`` of their group."""
    return with_first_row(df, keys, order).where(F.col(order) > F.col(f"first_{order}"))


def with_first_row(df: DataFrame, keys: list[str], order: str = "seq") -> DataFrame:
    """Every row with ``first_<order>``, the lowest ``order`` of its exact key."""
    firsts = first_per_key(df, keys, order)
    renamed = firsts.select(*[F.col(k).alias(f"_k_{i}") for i, k in enumerate(keys)], "_first")
    cond = null_safe_on(df, renamed, [(k, f"_k_{i}") for i, k in enumerate(keys)])
    joined = df.join(renamed, cond, "inner")
    return joined.drop(*[f"_k_{i}" for i in range(len(keys))]).withColumnRenamed("_first", f"first_{order}")


def duplicate_log_by_key(df: DataFrame, keys: list[str], order: str = "seq") -> DataFrame:
    """One row per (row, key column) where the row repeats an earlier row's value of that
    column: ``order``, ``duplicate_key`` (the column) and ``key_value``."""
    parts = []
    for k in keys:
        firsts = first_per_key(df, [k], order).select(F.col("_first").alias(order))
        repeats = df.join(firsts, on=order, how="left_anti")
        parts.append(repeats.select(order, F.lit(k).alias("duplicate_key"), F.col(k).cast("string").alias("key_value")))
    return reduce(DataFrame.unionByName, parts)


def cascaded_dedupe(df: DataFrame, keys: list[str], order: str = "seq") -> DataFrame:
    """Deduplicate by each key in turn; the order of ``keys`` is part of the result."""
    return reduce(lambda acc, k: dedupe_first(acc, [k], order), keys, df)


def duplicate_profile(df: DataFrame, key_sets: dict[str, list[str]]) -> DataFrame:
    """Per named key set: total rows and surplus rows (rows minus distinct values, with
    null counted as a value). Each key set is its own pre-aggregated grouping."""
    parts = []
    for name, keys in key_sets.items():
        counts = df.groupBy(*keys).count()
        parts.append(
            counts.agg(
                F.lit(name).alias("key_set"),
                F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("rows"),
                (F.coalesce(F.sum("count"), F.lit(0)) - F.count("*")).cast("bigint").alias("surplus_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
