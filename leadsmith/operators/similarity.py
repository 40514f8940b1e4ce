"""Shortlisting reference partners for each lead by TF-IDF cosine similarity.

The partner descriptions form the corpus: a term's weight is ``tf * idf`` with the
smoothed ``idf = ln((1 + N) / (1 + df)) + 1`` over the N partners, and every vector is
scaled to unit length, so a dot product is the cosine similarity. A lead's text is
weighted with the partners' idf and only its terms that occur in the partner vocabulary
count, as when a vectoriser is fitted on the partners and applied to the leads.

The join is an inverted index: ``(lead, term, weight)`` meets ``(term, partner, weight)``
on the term, the products are summed per ``(lead, partner)`` and the ``k`` best partners
per lead are kept. No pair of lead and partner without a shared term is ever formed,
and the per-lead ranking only sees that lead's candidate partners. Terms are letter runs
of two or more characters, lower-cased.

A lead's pairs are summed and ranked in one task. Leads are dealt out by id over as many
tasks as their pairs need, so a longer lead table gives more tasks, not larger ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Partner lists with up to this many (term, partner) weights, some megabytes, are shipped to
# every task, so that no frequent term gathers its rows in one; larger lists are shuffled.
BROADCAST_WEIGHTS = 100_000

# A task sums the scores of about this many pairs of lead and partner, some 100 MB of memory.
PAIRS_PER_TASK = 250_000
# So many tasks at most; beyond that, each sums more pairs and spills what memory does not hold.
MOST_TASKS = 10_000


def terms(text: Column) -> Column:
    """Lower-cased letter runs of two or more characters."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+")
    return F.filter(words, lambda w: F.length(w) >= 2)


def _unit_weights(docs: DataFrame, id_col: str, idf: DataFrame) -> DataFrame:
    """``(id, term, w)`` with tf-idf weights scaled to unit length per document."""
    tf = docs.select(id_col, F.explode(terms(F.col("_text"))).alias("term")).groupBy(id_col, "term").count()
    weighted = tf.where(F.col(id_col).isNotNull()).join(idf, "term").withColumn("w", F.col("count") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(id_col)))
    return weighted.select(id_col, "term", (F.col("w") / norm).alias("w"))


def _tasks_for(docs: DataFrame, partners: int) -> int:
    """How many tasks the leads need: a lead brings a row per partner or per term, whichever are more.
    A term takes three characters at least, with the one that separates it."""
    rows = docs.agg(F.sum(F.greatest(F.lit(partners), F.length("_text") / 3))).first()[0] or 0
    return min(MOST_TASKS, math.ceil(rows / PAIRS_PER_TASK) or 1)


def shortlist(leads: DataFrame, lead_id: str, lead_text: Column, partners: DataFrame, partner_id: str,
              partner_text: Column, k: int = 10) -> DataFrame:
    """``(lead_id, partner_id, score, rank)``: the ``k`` most similar partners per lead
    (cosine of tf-idf vectors), ties broken by partner id; leads without a shared term
    get no row."""
    pdocs = partners.select(F.col(partner_id).alias("_pid"), partner_text.alias("_text"))
    n = pdocs.count()
    df = pdocs.select("_pid", F.explode(F.array_distinct(terms(F.col("_text")))).alias("term")) \
        .groupBy("term").agg(F.count("*").alias("df"))
    idf = df.select("term", (F.log(F.lit(1 + n) / (1 + F.col("df"))) + 1).alias("idf"))
    small = (df.agg(F.sum("df")).first()[0] or 0) <= BROADCAST_WEIGHTS
    vocab = F.broadcast(idf) if small else idf
    p = _unit_weights(pdocs, "_pid", vocab).withColumnRenamed("w", "_pw")
    ldocs = leads.select(F.col(lead_id).alias("_lid"), lead_text.alias("_text"))
    tasks = _tasks_for(ldocs, n)
    if small:  # nothing moves a lead's rows after this
        pairs = _unit_weights(ldocs.repartition(tasks, "_lid"), "_lid", vocab).join(F.broadcast(p), "term")
    else:
        pairs = _unit_weights(ldocs, "_lid", vocab).join(p, "term").repartition(tasks, "_lid")
    scores = pairs.groupBy("_lid", "_pid").agg(F.sum(F.col("w") * F.col("_pw")).alias("score"))
    rank = F.row_number().over(Window.partitionBy("_lid").orderBy(F.desc("score"), F.asc("_pid")))
    top = scores.withColumn("rank", rank).where(F.col("rank") <= k)
    return top.select(F.col("_lid").alias(lead_id), F.col("_pid").alias(partner_id), "score",
                      F.col("rank").cast("bigint").alias("rank"))
