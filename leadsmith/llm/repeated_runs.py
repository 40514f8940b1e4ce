"""Passages that repeat back to back, found through maximal pairs.

A run is a stretch of words with a period: "a b c a b c a b" has period three. Its words from
the first on equal those from the fourth on, and no further word on either side does: a maximal
pair of equal stretches. The other way round, any maximal pair whose distance is not above its
length spans a run, whole. So nothing has to be extended.

Maximal pairs come from the suffixes of a text, sorted. Neighbours in that order share a number
of first words, and these numbers nest the suffixes in intervals, a tree that is walked from the
deepest interval up. Where two parts of an interval meet, their suffixes differ after the shared
words; a pair is maximal if the words before it differ as well. Each interval keeps its places
in text order, as the shortest period of a run lies between neighbouring places.

A run of twelve words has stretches of six equal words at least, so only places whose next six
words occur again in the same text are sorted.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 12
GROUP_WORDS = 1 << 20
Run = tuple[int, int, int]


def ranked(*columns: np.ndarray) -> np.ndarray:
    """Numbers for rows, in the order of their columns; equal rows share one."""
    found = columns[0]
    for column in columns[1:]:
        found = np.unique(found, return_inverse=True)[1] * (column.max(initial=0) + 1) + column
    return np.unique(found, return_inverse=True)[1]


def repeated_places(words: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose next ``width`` words occur again in the same text, and numbers for these words."""
    at = np.arange(max(0, len(words) - width + 1))
    at = at[owner[at] == owner[at + width - 1]]
    mixed = owner[at].astype(np.uint64)
    for k in range(width):  # a hash sorts out most places, and exact numbers settle the rest
        mixed = (mixed ^ words[at + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    ordered = np.sort(mixed)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(twice):
        near = np.minimum(np.searchsorted(twice, mixed), len(twice) - 1)
        at = at[twice[near] == mixed]
    else:
        at = at[:0]
    return at, ranked(owner[at], *(words[at + k] for k in range(width)))


def sorted_suffixes(places: np.ndarray, symbols: np.ndarray, end: int) -> tuple[list[int], list[int]]:
    """The suffixes that start at ``places``, sorted by their symbols, and how many symbols each
    shares with the one before it. Places between them hold symbols that occur once."""
    n = len(places)
    once = n + np.arange(end + 1)  # larger than any rank below
    rank, step = once.copy(), 1
    rank[places] = symbols
    while True:
        following = rank[np.minimum(places + step, end)]
        order = np.lexsort((following, rank[places]))
        first, second = rank[places][order], following[order]
        fresh = np.concatenate([[False], (first[1:] != first[:-1]) | (second[1:] != second[:-1])]).cumsum()
        rank[places[order]] = fresh
        if fresh[-1] == n - 1:
            break
        step *= 2
    text = once
    text[places] = symbols
    signs, spot, starts, shared, same = text.tolist(), rank.tolist(), places[order].tolist(), [0] * n, 0
    for place in places.tolist():  # a suffix shares at most one symbol less than the one before it in the text
        at = spot[place]
        if at:
            other = starts[at - 1]
            while signs[place + same] == signs[other + same]:
                same += 1
            shared[at], same = same, max(same - 1, 0)
        else:
            same = 0
    return starts, shared


def maximal_runs(words: np.ndarray, owner: np.ndarray, least: int = LEAST_WORDS) -> list[Run]:
    """Runs as (start, length, period), in order.

    ``words`` holds the numbered words of one or more texts, ``owner`` the text of each word in
    ascending order. A run has at least ``least`` words and twice its period, and its period is
    the shortest one.
    """
    width = (least + 1) // 2
    places, symbols = repeated_places(words, owner, width)
    if not len(places):
        return []
    starts, shared = sorted_suffixes(places, symbols, len(words))
    # The word before each place; texts begin with a word of their own.
    before = np.concatenate([[-1], np.where(owner[1:] == owner[:-1], words[:-1], -1 - np.arange(1, len(words)))]).tolist()
    found: dict[tuple[int, int], int] = {}

    def joined(one: list[int], other: list[int], depth: int) -> list[int]:
        """The places of both parts of an interval, after a look at the pairs between them."""
        many, few = (one, other) if len(one) >= len(other) else (other, one)
        length = depth + width - 1
        for place in few:
            at = bisect(many, place)
            for near in many[max(at - 1, 0):at + 1]:
                start, period = min(place, near), abs(place - near)
                if period <= length and period + length >= least and before[place] != before[near]:
                    key = start, period + length
                    found[key] = min(found.get(key, period), period)
        for place in few:
            insort(many, place)
        return many

    open_parts: list[tuple[int, list[int]]] = []
    for start, depth in zip(starts, [*shared[1:], 0], strict=True):
        part = [start]
        while open_parts and open_parts[-1][0] >= max(depth, 1):
            inner, earlier = open_parts.pop()
            part = joined(earlier, part, inner)
        if depth:
            open_parts.append((depth, part))
    return sorted((start, length, period) for (start, length), period in found.items())


def _groups(lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``GROUP_WORDS`` words; a longer text stands alone."""
    first = total = 0
    for i, n in enumerate(lengths.tolist()):
        if total and total + n > GROUP_WORDS:
            yield first, i
            first, total = i, 0
        total += n
    yield first, len(lengths)


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
SCHEMA = "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"


def _lists(counts: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], counts.cumsum()]).astype(np.int32)), values)


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``runs`` and ``text`` without its repeats, for every row of ``docs``.

    Words are separated by ASCII white space and numbered from 0. ``runs`` holds start, length
    and shortest period of every run of at least ``least`` words and two periods, by start. Of
    each run, the first period stays in ``text``; the words that remain are joined by one space.
    Null and empty texts become empty. Repeated rows are treated one by one, ids may be null, and
    other columns are not read.
    """
    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            split = pc.ascii_split_whitespace(pc.fill_null(b.column(1).cast(pa.large_string()), ""))
            values, owner = split.flatten(), np.repeat(np.arange(b.num_rows), pc.list_value_length(split).to_numpy())
            real = pc.not_equal(values, "")  # white space at either end of a text leaves an empty word
            values, owner = values.filter(real), owner[real.to_numpy(zero_copy_only=False)]
            lengths = np.bincount(owner, minlength=b.num_rows)
            ends = lengths.cumsum()
            for low, high in _groups(lengths):
                start, end = ends[low] - lengths[low], ends[high - 1]
                part, texts = values.slice(start, end - start), owner[start:end] - low
                runs = maximal_runs(part.dictionary_encode().indices.to_numpy().astype(np.int64), texts, least) if len(part) else []
                kept = np.ones(len(part), dtype=bool)
                for first, length, period in runs:
                    kept[first + period:first + length] = False
                found = np.array(runs, dtype=np.int64).reshape(-1, 3)
                holder = texts[found[:, 0]]
                found[:, 0] -= (ends - lengths)[low + holder] - start
                yield pa.RecordBatch.from_arrays([
                    b.column(0).slice(low, high - low),
                    _lists(np.bincount(holder, minlength=high - low), pa.StructArray.from_arrays(list(map(pa.array, found.T)), fields=list(RUN))),
                    pc.binary_join(_lists(np.bincount(texts[kept], minlength=high - low), part.filter(pa.array(kept)).cast(pa.string())), " "),
                ], ["doc_id", "runs", "text"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(collapsed, SCHEMA)


def run_digests(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: how many runs it has, the longest of them, and digests of
    all runs and of the text without repeats.

    Of runs of equal length the first counts, then the one with the shorter period; without any
    run its columns are null. ``exponent_milli`` says how often the period fits, in thousandths.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("_run"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
    return found.select(
        "doc_id", "n_runs", (-F.col("_run.start")).alias("start"), "_run.length", (-F.col("_run.period")).alias("period"),
        F.expr("1000 * _run.length div -_run.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
