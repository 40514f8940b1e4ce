"""A bounded, repeatable sample of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_ONE_IN = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all ids that no classifier learns from (a null id counts as '')."""
    as_text = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    return F.crc32(as_text) % HELD_OUT_ONE_IN == 0


def training_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                   max_chars: int) -> tuple[list[str], list[int]]:
    """Up to ``per_class`` distinct texts for each value 0 and 1 of ``label``.

    Documents are taken in hash order of their id, never from the held-out fifth. Of a
    text above ``max_chars`` characters, a piece of that length from anywhere in it is taken,
    so at most ``2 * per_class * max_chars`` characters reach the driver. Null labels and labels
    without a document are skipped; of several labels of one document the highest counts.
    """
    known = labels.where(~held_out() & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("_label"))
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.where("_label = 0").orderBy(*by_hash).limit(per_class).unionByName(
        known.where("_label = 1").orderBy(*by_hash).limit(per_class))
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("_text") - max_chars + 1, F.lit(1))) + 1
    found = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", F.substr("_text", start.cast("int"), F.lit(max_chars)).alias("_text"), "_label")
        .collect()
    )
    distinct = {r["_text"]: r["_label"] for r in sorted(found, key=lambda r: (r["doc_id"], r["_text"], r["_label"]))}
    return list(distinct), list(distinct.values())
