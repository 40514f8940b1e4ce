"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up one weight per term. A factorization machine also gives each term
a short vector, and every pair of terms in a text adds the product of their vectors. A
mild insult next to the mention of a group can then score high although neither term does
so alone. The sum over all pairs costs no more than one pass over the terms.

Terms are the text's distinct words, lower-cased, and the first letters of each word, so
that inflected forms share evidence. They are hashed into a fixed number of slots, which
bounds the model whatever the vocabulary. Slots that are about as frequent in toxic as in
clean examples take no part: in a long text their small random weights would add up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from leadsmith.llm.labelled import held_out, training_texts
from leadsmith.sources.tables import read_raw

SLOTS = 1 << 18
STEM_LENGTHS = (4, 5)
HASHED_AT_ONCE = 500
NOT_WORD = r"[^\pL\pN_]+"


def term_slots(texts: pa.Array, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct slots of each text, as two arrays: positions of texts and their slots.

    Every distinct word of the batch is hashed once. ``used`` marks the slots that count;
    without it, all do. Null and empty texts have no slots.
    """
    words = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")), NOT_WORD)
    coded = words.flatten().dictionary_encode()
    owners, slots = [], []
    for n, word in enumerate(coded.dictionary.to_pylist()):
        for term in (word, *(f"{word[:k]}*" for k in STEM_LENGTHS if len(word) >= k)) if word else ():
            owners.append(n)
            slots.append(xxh32_intdigest(term) % SLOTS)
    owner, slot = np.array(owners, dtype=np.int64), np.array(slots, dtype=np.int64)
    if used is not None:
        owner, slot = owner[used[slot]], slot[used[slot]]
    first = np.searchsorted(owner, np.arange(len(coded.dictionary) + 1))
    codes = coded.indices.to_numpy()
    text_of_word = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy())
    counts = (first[1:] - first[:-1])[codes]
    text_of_word, codes, counts = text_of_word[counts > 0], codes[counts > 0], counts[counts > 0]
    within = np.arange(counts.sum()) - np.repeat(counts.cumsum() - counts, counts)
    both = np.unique(np.repeat(text_of_word, counts) * SLOTS + slot[np.repeat(first[codes], counts) + within])
    return both // SLOTS, both % SLOTS


@dataclass(frozen=True)
class FactorizationMachine:
    """``bias + sum of weights + sum over pairs of the factors' products``, as a probability."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    used: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """One probability per text."""
        owner, slots = term_slots(texts, self.used)

        def total(values: np.ndarray) -> np.ndarray:
            return np.bincount(owner, values, minlength=len(texts))

        pairs = sum(total(v) ** 2 - total(v**2) for v in self.factors[slots].T)
        return 1 / (1 + np.exp(-np.clip(self.bias + total(self.weights[slots]) + 0.5 * pairs, -30, 30)))


def telling_slots(rows: list[np.ndarray], y: np.ndarray, least_z: float = 4.0, least_texts: int = 4) -> np.ndarray:
    """Mark the slots whose share of toxic texts differs from their share of clean ones by
    at least ``least_z`` standard errors, among those that occur in ``least_texts`` texts."""
    toxic, clean = (
        np.bincount(np.concatenate([np.empty(0, np.int64), *(r for r, v in zip(rows, y, strict=True) if v == kind)]), minlength=SLOTS)
        for kind in (1, 0))
    n1, n0 = max(1.0, float((y == 1).sum())), max(1.0, float((y == 0).sum()))
    share = (toxic + clean) / (n1 + n0)
    error = np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0)) + 1e-12
    return (np.abs(toxic / n1 - clean / n0) / error >= least_z) & (toxic + clean >= least_texts)


def fit(texts: list[str], labels: list[int], rank: int = 4, epochs: int = 20, batch: int = 64,
        rate: float = 0.05, decay: float = 1e-3, seed: int = 7) -> FactorizationMachine:
    """Fit by adaptive gradient steps on the logistic loss, with ``decay`` pulling to zero.

    Without examples of both labels the model holds the smoothed share of label 1 only.
    """
    rng = np.random.default_rng(seed)
    y = np.asarray(labels, dtype=np.float64)
    weights, factors = np.zeros(SLOTS), rng.normal(0, 0.01, (SLOTS, rank))
    share = (y.sum() + 1) / (len(y) + 2)
    bias = float(np.log(share / (1 - share)))
    if len(set(labels)) < 2:
        return FactorizationMachine(bias, weights, np.zeros((SLOTS, rank)), np.zeros(SLOTS, dtype=bool))
    rows: list[np.ndarray] = []
    for start in range(0, len(texts), HASHED_AT_ONCE):
        part = pa.array(texts[start:start + HASHED_AT_ONCE])
        owner, slots = term_slots(part)
        rows.extend(np.split(slots.astype(np.int32), np.searchsorted(owner, np.arange(1, len(part)))))
    used = telling_slots(rows, y)
    rows = [r[used[r]] for r in rows]
    seen_w, seen_f, seen_b = np.full(SLOTS, 1e-6), np.full((SLOTS, rank), 1e-6), 1e-6
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for start in range(0, len(order), batch):
            picked = [i for i in order[start:start + batch] if len(rows[i])]
            if not picked:
                continue
            ids = np.concatenate([rows[i] for i in picked])
            lengths = np.array([len(rows[i]) for i in picked])
            starts = np.concatenate([[0], lengths.cumsum()[:-1]])
            own = factors[ids]
            sums = np.add.reduceat(own, starts)
            pairs = 0.5 * (sums**2 - np.add.reduceat(own**2, starts)).sum(axis=1)
            raw = bias + np.add.reduceat(weights[ids], starts) + pairs
            error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - y[picked]
            each = np.repeat(error, lengths)
            touched, where = np.unique(ids, return_inverse=True)
            grad_w = np.bincount(where, each) + decay * weights[touched] * len(picked)
            per_pair = each[:, None] * (np.repeat(sums, lengths, axis=0) - own)
            grad_f = np.stack([np.bincount(where, per_pair[:, k]) for k in range(rank)], axis=1) + decay * factors[touched] * len(picked)
            seen_w[touched] += grad_w**2
            seen_f[touched] += grad_f**2
            seen_b += error.sum() ** 2
            weights[touched] -= rate * grad_w / np.sqrt(seen_w[touched])
            factors[touched] -= 0.2 * rate * grad_f / np.sqrt(seen_f[touched])
            bias -= rate * float(error.sum()) / float(np.sqrt(seen_b))
    return FactorizationMachine(bias, weights.astype(np.float32), factors.astype(np.float32), used)


def train(docs: DataFrame, labels: DataFrame, per_class: int = 4000, max_chars: int = 20_000) -> FactorizationMachine:
    """Fit on at most ``per_class`` labelled documents of each kind, none of them held out."""
    return fit(*training_texts(docs, labels, "toxic", per_class, max_chars))


def score_toxicity(docs: DataFrame, model: FactorizationMachine, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``toxicity`` (0 to 1) and ``toxic`` for every row of ``docs``.

    Whole texts are scored. Null and empty texts get the model's base rate, repeated rows
    are scored one by one, and further columns of ``docs`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(shared.value.score(b.column(1)))], ["doc_id", "toxicity"])

    plain = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return plain.mapInArrow(scored, "doc_id bigint, toxicity double").withColumn("toxic", F.col("toxicity") >= threshold)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score as clean, with all their columns.

    Only the ids of rejected documents are joined back; a document without an id stays.
    """
    rejected = score_toxicity(docs, train(docs, labels)).where("toxic").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document in ``folder``, learned from its ``labels`` table."""
    docs, labels = read_raw(spark, folder, "documents"), read_raw(spark, folder, "labels")
    return score_toxicity(docs, train(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), F.col("toxic").cast("int").alias("predicted"))
