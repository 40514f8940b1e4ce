"""Exact deduplication that treats very frequent texts apart from the rest.

Most texts occur once or a few times; a shuffle by digest brings their copies together. A
boilerplate text can make up a large share of all rows, and that shuffle would send all of
them to one task. So a Misra-Gries summary first names every digest above a set share of all
rows. There are few by construction. Their exact counts and survivors are found by a
pre-aggregated grouping and broadcast, and their copies are resolved where they lie.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadsmith.llm.tables import keep
from leadsmith.sources.tables import read_raw

FREQUENT_SHARE = 0.001


def text_digest(text: str = "text") -> Column:
    """SHA-256 in hexadecimal of the text with A-Z lower-cased; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase), 256)


def copy_groups(docs: DataFrame, frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """``doc_id``, ``text_sha256``, ``keep_id``, ``group_size`` and ``kept`` for every row.

    Of equal texts, the row with the largest ``doc_id`` stays. Repeated rows of that id all
    count as kept; a row without an id is kept only where no copy has one. Other columns of
    ``docs`` are not read, and an empty table gives an empty result.
    """
    digests = keep(docs.select("doc_id", text_digest().alias("text_sha256")), "digests")
    least = max(2, int(frequent_share * digests.count()))
    # At most 1 / frequent_share digests, none above that share missing.
    suspects = digests.freqItems(["text_sha256"], frequent_share).select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    winners = (
        digests.join(F.broadcast(suspects), "text_sha256")
        .groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where(F.col("group_size") >= least)
    )
    marked = digests.join(F.broadcast(winners), "text_sha256", "left")
    same = Window.partitionBy("text_sha256")
    rare = marked.where("group_size IS NULL").withColumns(
        {"keep_id": F.max("doc_id").over(same), "group_size": F.count("*").over(same)})
    return marked.where("group_size IS NOT NULL").unionByName(rare).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each distinct text, with all its columns."""
    def row_key(digest: Column) -> Column:
        return F.concat_ws(":", digest, F.col("doc_id").cast("string"))

    survivors = copy_groups(docs).where("kept").select(row_key(F.col("text_sha256")).alias("_row_key"))
    return docs.withColumn("_row_key", row_key(text_digest())).join(survivors, "_row_key", "left_semi").dropDuplicates(
        ["_row_key"]).select(docs.columns)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of ``folder`` are copies, and which copy of each text stays."""
    return copy_groups(read_raw(spark, folder, "documents")).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
