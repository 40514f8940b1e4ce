"""Scanning texts for spans: the part that every scanner shares."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Span = tuple[int, int, int]
SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def scan_texts(docs: DataFrame, find: Callable[[str], list[Span]], kinds: tuple[str, ...]) -> DataFrame:
    """``doc_id`` and ``spans`` (an array of kind, start and end) for every row of ``docs``.

    ``find`` gives the spans of one text as (start, number of the kind in ``kinds``, end), in
    order. Whole texts are read and a null text is an empty one. Repeated rows are scanned one
    by one, ids may be null, and other columns are not read.
    """
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            spans = [[{"kind": kinds[k], "start": s, "end": e} for s, k, e in find(t.as_py() or "")] for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(spans, pa.list_(SPAN))], ["doc_id", "spans"])

    plain = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return plain.mapInArrow(scanned, "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>")


def listed(spans: str | Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def counted(kind: str) -> Column:
    """How many of ``spans`` are of this kind, as column ``n_<kind>``."""
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
