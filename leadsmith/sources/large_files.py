"""One delimited file, read by many tasks.

A very large file cannot be parsed from start to end by one task, and it cannot be cut at any
line end either: a quoted cell may hold line breaks. But a line end ends a record exactly if the
number of quotes before it is even. So the splits of the file first count their quotes. From
these counts follows for each split whether it starts inside a quoted cell and which record
comes next, and with that it parses its own records. A record that lies across splits comes from
them in pieces; these few are joined and parsed at the end.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsmith.sources.delimited import delimiter_of

SPLIT_BYTES = 128 << 20
Place = tuple[int, int]  # whether a split starts inside a quoted cell, and the number of its next record


def _lines(spark: SparkSession, path: str, split_bytes: int) -> DataFrame:
    """``split`` (its first byte) and ``value`` of every line; in file order within a split.

    The session of its own keeps the splits alike on every read, however many executors there are.
    """
    reader = spark.newSession()
    reader.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    reader.conf.set("spark.sql.files.minPartitionNum", "1")
    return reader.read.text(path, lineSep="\n").select(F.col("_metadata.file_block_start").alias("split"), "value")


def _by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array]]:
    """The lines of each batch, apart for each split that it has lines of."""
    for b in batches:
        splits = b.column(0).to_numpy()
        cuts = np.flatnonzero(np.diff(splits)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(splits)], strict=True):
            if end > start:
                yield int(splits[start]), b.column(1).slice(start, end - start)


def _read_quotes(lines: pa.Array, before: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many quotes precede and how many end with each line, and which lines hold anything."""
    quotes = pc.count_substring(lines, '"').to_numpy().astype(np.int64)
    after = before + quotes.cumsum()
    return after - quotes, after, ~pc.is_in(lines, pa.array(["", "\r"])).to_numpy(zero_copy_only=False)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each split: its quotes, and how many records start in it if the quotes before it are
    even in number, and if they are odd."""
    found: dict[int, list[int]] = {}
    for split, lines in _by_split(batches):
        total = found.setdefault(split, [0, 0, 0])
        before, after, filled = _read_quotes(lines, total[0])
        total[0] = int(after[-1])
        total[1] += int((filled & (before % 2 == 0)).sum())
        total[2] += int((filled & (before % 2 == 1)).sum())
    columns = zip(*((split, *total) for split, total in found.items()), strict=True) if found else [[]] * 4
    yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], ["split", "quotes", "even", "odd"])


def _places(lines: DataFrame) -> tuple[dict[int, Place], list[int]]:
    """Where each split stands, and the splits that start or end inside a record.

    The driver takes one small row for each split of the file.
    """
    places, cut = {}, set()
    inside = record = last = 0
    for split, quotes, even, odd in sorted(map(tuple, lines.mapInArrow(_count, "split bigint, quotes bigint, even bigint, odd bigint").collect())):
        places[split] = inside, record
        if inside:
            cut |= {last, split}
        record += odd if inside else even
        inside, last = (inside + quotes) % 2, split
    return places, sorted(cut)


def _records(lines: Iterable[str], delimiter: str) -> Iterator[list[str]]:
    csv.field_size_limit(sys.maxsize)
    return (cells for cells in csv.reader((line + "\n" for line in lines), delimiter=delimiter) if cells)


def _whole_and_cut(batches: Iterator[pa.RecordBatch], places: dict[int, Place]) -> Iterator[tuple[int, int, list[str], bool]]:
    """The split, the number of the first record, lines, and whether they are whole records or a
    piece of one that lies across splits."""
    current, quotes, record, own = None, 0, 0, True
    held: list[str] = []  # lines of the record that is still open
    for split, lines in _by_split(batches):
        if split != current:
            if held:
                yield current, record - 1, held, False
            (quotes, record), current, held = places[split], split, []
            own = not quotes  # whether the open record began in this split
        before, after, filled = _read_quotes(lines, quotes)
        values, quotes, ends, start = lines.to_pylist(), int(after[-1]), np.flatnonzero(after % 2 == 0), 0
        if len(ends):
            if not own:
                start, own = int(ends[0]) + 1, True
                yield split, record - 1, held + values[:start], False
                held = []
            end = int(ends[-1]) + 1
            yield split, record - bool(held), held + values[start:end], True
            held, start = [], end
        held += values[start:]
        record += int((filled & (before % 2 == 0)).sum())
    if held:
        yield current, record - 1, held, False


def _header(lines: DataFrame, tie: str) -> tuple[list[str], str]:
    """The names in the file's first record, and its delimiter."""
    count = 1
    while True:  # a name may hold line breaks, too
        found = [r["value"] for r in lines.where("split = 0").head(count)]
        if len(found) < count or (any(line.strip("\r") for line in found) and "".join(found).count('"') % 2 == 0):
            break
        count += 1
    delimiter = delimiter_of(found[0], tie) if found else tie
    return next(_records(found, delimiter), []), delimiter


def read_large_file(spark: SparkSession, path: str, tie: str = ";", split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """``record_no`` (from 1, in file order) and all columns of one delimited file, as text.

    The result is that of :func:`leadsmith.sources.delimited.parse_file`, whatever ``split_bytes``
    is and wherever a split ends. Quotes must be well-formed: cells that hold one are quoted, and
    it is doubled. Short records end in nulls, cells beyond the header are left out.
    """
    lines = _lines(spark, path, split_bytes)
    names, delimiter = _header(lines, tie)
    places, cut = _places(lines)
    schema = ", ".join(["record_no bigint", *("`" + n.replace("`", "``") + "` string" for n in names)])
    shared = spark.sparkContext.broadcast(places)

    def table(first: int, rows: list[list[str]]) -> pa.RecordBatch:
        rows = [(row + [None] * (len(names) - len(row)))[:len(names)] for row in rows]
        cells = [pa.array(c, pa.string()) for c in zip(*rows, strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(range(first, first + len(rows)), pa.int64()), *cells], ["record_no", *names])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, first, text, complete in _whole_and_cut(batches, shared.value):
            if complete and (rows := list(_records(text, delimiter))):
                yield table(first, rows)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, record, text, complete in _whole_and_cut(batches, shared.value):
            if not complete:
                yield pa.RecordBatch.from_pydict({"record_no": [record], "split": [split], "text": ["\n".join(text)]})

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for record, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                yield table(record, list(_records(text.split("\n"), delimiter)))

    at_cuts = lines.join(F.broadcast(spark.createDataFrame([(c,) for c in cut], "split bigint")), "split", "left_semi")
    across = at_cuts.mapInArrow(pieces, "record_no bigint, split bigint, text string").groupBy("record_no").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("split", "text"))), lambda p: p["text"]), "\n").alias("text"))
    return lines.mapInArrow(whole, schema).unionByName(across.mapInArrow(joined, schema)).where("record_no > 0")
