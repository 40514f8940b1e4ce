"""Carrying values from one list to another: lookups, suppression and appends.

Every lookup first reduces its source to one row per key - the first or last row in
file order wins, even when its value is null - so a lookup never multiplies target rows.
The reduction is a grouped ``min_by``/``max_by`` (partially aggregated before the
shuffle); the target then left-joins it. Keys compare null-safely, so missing keys match
each other, as they do in the spreadsheets these lists come from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsmith.functions.text import is_blank
from leadsmith.operators.dedupe import dedupe_first


def reduce_source(source: DataFrame, key: Column, value: Column, order: str, last: bool = False) -> DataFrame:
    """One row per key: ``_lk_key``, the winning ``_lk_value`` and ``_lk_matched`` = true."""
    pick = F.max_by if last else F.min_by
    rows = source.select(key.alias("_lk_key"), value.alias("_lk_value"), F.col(order).alias("_lk_order"))
    return rows.groupBy("_lk_key").agg(pick("_lk_value", "_lk_order").alias("_lk_value")).withColumn(
        "_lk_matched", F.lit(True)
    )


def lookup(target: DataFrame, target_key: Column, source: DataFrame, source_key: Column, value: Column,
           order: str, last: bool = False) -> DataFrame:
    """Target rows with ``_lk_value`` (winner's value or null) and ``_lk_matched`` (never null)."""
    reduced = reduce_source(source, source_key, value, order, last)
    keyed = target.withColumn("_lk_tkey", target_key)
    joined = keyed.join(reduced, keyed["_lk_tkey"].eqNullSafe(reduced["_lk_key"]), "left")
    return joined.drop("_lk_tkey", "_lk_key").withColumn(
        "_lk_matched", F.coalesce(F.col("_lk_matched"), F.lit(False))
    )


def lookup_overwrite(target: DataFrame, target_key: Column, source: DataFrame, source_key: Column,
                     value: Column, order: str, out: str) -> DataFrame:
    """``out`` becomes the first source row's value; unmatched rows get null."""
    return lookup(target, target_key, source, source_key, value, order).withColumn(out, F.col("_lk_value"))


def lookup_update(target: DataFrame, target_key: Column, source: DataFrame, source_key: Column,
                  value: Column, order: str, out: str) -> DataFrame:
    """``out`` becomes the last source row's value when matched and not null; else unchanged."""
    joined = lookup(target, target_key, source, source_key, value, order, last=True)
    return joined.withColumn(out, F.coalesce(F.col("_lk_value"), F.col(out)))


def lookup_replace_matched(target: DataFrame, target_key: Column, source: DataFrame, source_key: Column,
                           value: Column, order: str, out: str) -> DataFrame:
    """``out`` becomes the last source row's value on every matched row, even ``""``."""
    joined = lookup(target, target_key, source, source_key, value, order, last=True)
    return joined.withColumn(out, F.when(F.col("_lk_matched"), F.col("_lk_value")).otherwise(F.col(out)))


def enrich_blank(target: DataFrame, target_key: Column, source: DataFrame, source_key: Column,
                 value: Column, order: str, out: str) -> DataFrame:
    """A blank ``out`` becomes the first source row's value; non-blank values are kept."""
    joined = lookup(target, target_key, source, source_key, value, order)
    fill = is_blank(out) & F.col("_lk_matched")
    return joined.withColumn(out, F.when(fill, F.col("_lk_value")).otherwise(F.col(out)))


def drop_lookup_helpers(df: DataFrame) -> DataFrame:
    return df.drop("_lk_value", "_lk_matched")


def suppress(df: DataFrame, other: DataFrame, key: str, order: str) -> tuple[DataFrame, DataFrame]:
    """Deduplicate both sides on ``key`` (first row wins), then split ``df`` into rows whose
    raw key is absent from ``other`` and rows whose key is present (null matches null)."""
    mine = dedupe_first(df, [key], order)
    theirs = dedupe_first(other, [key], order).select(F.col(key).alias("_sup_key"))
    cond = mine[key].eqNullSafe(theirs["_sup_key"])
    return mine.join(theirs, cond, "left_anti"), mine.join(theirs, cond, "left_semi")


def rows_not_in(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` does not occur in ``other`` (null-safe); no dedupe."""
    keys = other.select(F.col(key).alias("_other_key"))
    return df.join(keys, df[key].eqNullSafe(keys["_other_key"]), "left_anti")


def rows_matching(df: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs among ``other[other_key]``; each row at most once."""
    keys = other.select(F.col(other_key).alias("_other_key"))
    return df.join(keys, df[key].eqNullSafe(keys["_other_key"]), "left_semi")


def append_missing(target: DataFrame, extras: DataFrame, key: str, flag: str = "from_extras") -> DataFrame:
    """Target rows, then extra rows whose ``key`` the target lacks, over both schemas.

    ``flag`` tells which side a row came from; repeated new rows stay.
    """
    new_rows = rows_not_in(extras, target, key)
    return target.withColumn(flag, F.lit(False)).unionByName(
        new_rows.withColumn(flag, F.lit(True)), allowMissingColumns=True
    )
