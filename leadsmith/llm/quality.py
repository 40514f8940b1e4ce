"""Text quality from how well two compression dictionaries fit.

One zstandard dictionary is built from texts labelled good, one from texts labelled bad. A
text compresses better with the dictionary of the kind that it resembles. The difference
of both sizes, divided by their sum, is the evidence; a logistic curve fitted on labelled
texts that neither dictionary has seen turns it into a probability.

Texts are compressed in pieces of a few kilobytes: within a long text the compressor would
soon learn from the text itself, and the dictionaries would no longer matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsmith.llm.labelled import held_out, training_texts
from leadsmith.sources.tables import read_raw

DICTIONARY_BYTES = 112_640
PIECE_BYTES = 4096
LEVEL = 3


@dataclass(frozen=True)
class CompressionModel:
    """Both dictionaries and the curve; without dictionaries, every text gets the curve's base."""

    good: bytes
    bad: bytes
    slope: float
    base: float


class Evidence:
    """Normalised size difference of a text; compressors are made once per task."""

    def __init__(self, good: bytes, bad: bytes) -> None:
        self.good, self.bad = (
            zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False)
            for d in (good, bad))

    def of_text(self, text: str | None) -> float:
        data = (text or "").encode("utf-8", "replace")
        pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        good, bad = (sum(len(c.compress(p)) for p in pieces) for c in (self.good, self.bad))
        return (bad - good) / max(1, bad + good)


def _dictionary(texts: list[str]) -> bytes:
    """A trained dictionary, or the joined texts themselves where there are too few to train on."""
    samples = [p for t in texts for d in [t.encode("utf-8", "replace")] for p in (d[i:i + PIECE_BYTES] for i in range(0, len(d), PIECE_BYTES))]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def fit(texts: list[str], labels: list[int], steps: int = 50) -> CompressionModel:
    """Build the dictionaries from every other text and fit the curve on the remaining ones."""
    y = np.asarray(labels, dtype=np.float64)
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    good, bad = ([t for t, v in zip(texts, labels, strict=True) if v == kind and t] for kind in (1, 0))
    if len(good) < 2 or len(bad) < 2:
        return CompressionModel(b"", b"", 0.0, base)
    dictionaries = _dictionary(good[::2]), _dictionary(bad[::2])
    evidence = Evidence(*dictionaries)
    rest = [(evidence.of_text(t), v) for kind, v in ((good, 1.0), (bad, 0.0)) for t in kind[1::2]]
    x, target = np.array(rest).T
    scale = float(np.abs(x).mean()) or 1.0
    columns, found = np.stack([x / scale, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(steps):  # Newton steps on the logistic loss, with a slight pull to zero
        p = 1 / (1 + np.exp(-np.clip(columns @ found, -30, 30)))
        hessian = (columns * (p * (1 - p))[:, None]).T @ columns + 0.1 * np.eye(2)
        found -= np.linalg.solve(hessian, columns.T @ (p - target) + 0.1 * found)
    return CompressionModel(*dictionaries, float(found[0]) / scale, float(found[1]))


def train(docs: DataFrame, labels: DataFrame, per_class: int = 4000, max_chars: int = 20_000) -> CompressionModel:
    """Fit on at most ``per_class`` labelled documents of each kind, none of them held out."""
    return fit(*training_texts(docs, labels, "quality", per_class, max_chars))


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """``doc_id`` and ``quality`` (0 to 1) for every row of ``docs``.

    Whole texts are compressed. Null and empty texts hold no evidence and get the curve's
    base, repeated rows are scored one by one, and further columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        evidence = Evidence(m.good, m.bad) if m.good else None
        for b in batches:
            x = np.array([evidence.of_text(t.as_py()) if evidence else 0.0 for t in b.column(1)])
            p = 1 / (1 + np.exp(-np.clip(m.slope * x + m.base, -30, 30)))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(p, pa.float64())], ["doc_id", "quality"])

    plain = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return plain.mapInArrow(scored, "doc_id bigint, quality double")


def quality_scores(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document in ``folder``, learned from its ``labels`` table."""
    docs, labels = read_raw(spark, folder, "documents"), read_raw(spark, folder, "labels")
    return score_quality(docs, train(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= threshold).cast("int").alias("predicted"))
