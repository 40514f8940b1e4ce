"""Near-duplicate documents by SimHash, found through the code words of a covering code.

A SimHash fingerprint has 64 bits, and near copies differ in few of them. Comparing all pairs
is out of the question, so fingerprints meet at anchors. If two fingerprints differ in at most
three bits, one of their halves differs in at most one. The anchors of a half are the words of
a code in which every 32-bit value lies within one bit of an anchor: the Hamming code over 31
bits, and the last bit as it is. A fingerprint goes to every anchor within two bits, the
covering radius plus the difference allowed in a half. So any two near copies meet at the
anchor next to one of them, 17 rows for each half suffice, and there are 2^27 anchors to spread
the rows over.

At an anchor, fingerprints are compared bit by bit. What leaves it is not every close pair but
a tree that connects what is close, so a thousand copies of one page yield 999 links.

Pages made from one template can agree in a half and crowd its anchor. Their other halves still
differ in at most three bits if they are near copies, so one of its four bytes is the same. The
fingerprints of a crowded anchor are therefore dealt out once more by these bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from leadsmith.llm.tables import keep
from leadsmith.operators.components import connected_components
from leadsmith.sources.tables import read_raw

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
CHUNK = 1 << 16
CROWD = 1 << 14


def fingerprint(text: str | None, words_each: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: bit by bit, the majority among the hashes of its shingles.

    Words are separated by ASCII white space and A-Z counts as a-z. A text with fewer words
    than a shingle is one shingle; a text without words has the fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    starts = max(1, len(words) - words_each + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, starts, CHUNK):  # a very long text takes no more memory than a chunk
        part = words[at:at + CHUNK + words_each - 1]
        shingles = zip(*(part[i:] for i in range(words_each)), strict=False) if len(words) >= words_each else [words]
        hashes = np.array([xxh64_intdigest(b" ".join(s), SEED) for s in shingles], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > starts).tobytes(), "big")


def fingerprints(docs: DataFrame, words_each: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit number, for every row."""
    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bits = np.array([fingerprint(t.as_py(), words_each) for t in b.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(computed, "doc_id bigint, bits bigint")


def _steps() -> np.ndarray:
    """For each Hamming syndrome, the bits to flip for each code word within two bits.

    The syndrome of a value is the exclusive or of the positions (1 to 31) of its set bits.
    Row 0 holds code words, which have no other code word that near: their places repeat 0.
    """
    bit = [0, *(1 << (p - 1) for p in range(1, 32))]
    rows = [[0] * 16]
    for s in range(1, 32):
        rows.append([bit[s], *(bit[i] ^ bit[i ^ s] for i in range(1, 32) if i < i ^ s)])
    return np.array(rows, dtype=np.uint64)


STEPS = _steps()


def anchors(half: np.ndarray) -> np.ndarray:
    """The 17 anchors of each 32-bit value, the one next to it first; some may repeat."""
    low, top = half & np.uint64(0x7FFFFFFF), half & np.uint64(0x80000000)
    syndrome = np.zeros(len(half), dtype=np.int64)
    for place in range(5):
        mask = np.uint64(sum(1 << (p - 1) for p in range(1, 32) if p >> place & 1))
        syndrome |= (np.bitwise_count(low & mask).astype(np.int64) & 1) << place
    near = (low[:, None] ^ STEPS[syndrome]) | top[:, None]
    return np.concatenate([near, near[:, :1] ^ np.uint64(0x80000000)], axis=1)


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        bits = b.column(0).to_numpy().view(np.uint64)
        for side, half in enumerate((bits >> np.uint64(32), bits & np.uint64(0xFFFFFFFF))):
            places = anchors(half)
            places[:, 1:][places[:, 1:] == places[:, :1]] = np.iinfo(np.uint64).max
            fresh = places != np.iinfo(np.uint64).max
            anchor = (places[fresh] | np.uint64(side << 32)).view(np.int64)
            owner = np.broadcast_to(bits[:, None], places.shape)[fresh].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(owner)], ["anchor", "bits"])


def _tree(bits: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect all of ``bits`` that a chain of close pairs connects."""
    left = np.unique(bits)
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            close = np.bitwise_count(left ^ one) <= max_bits
            found, left = left[close], left[~close]
            reached.extend(found)
            yield from ((int(one), int(other)) for other in found)


def close_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect any two values of ``bits`` at most ``max_bits`` apart,
    directly or through others that are as close."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}: two halves of which one differs in one bit at most")

    spread = distinct.select("bits").mapInArrow(_to_anchors, "anchor bigint, bits bigint")
    met = keep(_meet(spread, max_bits, CROWD), "anchor-links")
    dealt = met.where("part is not null").select(F.col("part").alias("anchor"), F.col("a").alias("bits"))
    return met.where("part is null").unionByName(_meet(dealt, max_bits, None)).select("a", "b").distinct()


def _meet(spread: DataFrame, max_bits: int, crowd: int | None) -> DataFrame:
    """Links ``a``, ``b`` between close fingerprints of each ``anchor``.

    An anchor with more than ``crowd`` rows yields no links but its rows, as ``a`` with the
    ``part`` that each is to be compared in. So a task never holds more than ``crowd`` and a batch.
    """
    def settled(anchor: int, bits: np.ndarray, full: bool) -> pa.RecordBatch:
        return _dealt(anchor, bits) if full else _links(list(_tree(bits, max_bits)))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_anchor, held, full = 0, np.empty(0, dtype=np.uint64), False
        for b in batches:
            if not b.num_rows:
                continue
            anchor, bits = b.column(0).to_numpy(), b.column(1).to_numpy().view(np.uint64)
            cuts = np.flatnonzero(np.diff(anchor)) + 1
            starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(anchor)]])
            if anchor[0] == open_anchor:
                held = np.concatenate([held, bits[:ends[0]]])
                starts, ends = starts[1:], ends[1:]
            full = full or (crowd is not None and len(held) > crowd)
            if len(starts):  # the anchor that was open is complete
                yield settled(open_anchor, held, full)
                links: list[tuple[int, int]] = []
                for i in np.flatnonzero(ends[:-1] - starts[:-1] > 1):
                    if crowd is not None and ends[i] - starts[i] > crowd:
                        yield _dealt(anchor[starts[i]], bits[starts[i]:ends[i]])
                    else:
                        links.extend(_tree(bits[starts[i]:ends[i]], max_bits))
                yield _links(links)
                open_anchor, held, full = anchor[-1], bits[starts[-1]:], False
            elif full:
                yield _dealt(open_anchor, held)
                held = held[:0]
        yield settled(open_anchor, held, full)

    met = spread.repartition("anchor").sortWithinPartitions("anchor")
    return met.mapInArrow(compared, "a bigint, b bigint, part bigint")


def _dealt(anchor: int, bits: np.ndarray) -> pa.RecordBatch:
    """Each fingerprint once for every byte of the half that ``anchor`` does not stand for."""
    other = bits if int(anchor) >> 32 == 0 else bits >> np.uint64(32)
    parts = [(int(anchor) << 10 | place << 8) + (other >> np.uint64(8 * place) & np.uint64(255)).astype(np.int64) for place in range(4)]
    return _rows(np.tile(bits, 4).view(np.int64), pa.nulls(4 * len(bits), pa.int64()), pa.array(np.concatenate(parts)))


def _links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = np.array(pairs, dtype=np.uint64).reshape(-1, 2).view(np.int64)
    return _rows(ends[:, 0], pa.array(ends[:, 1]), pa.nulls(len(ends), pa.int64()))


def _rows(a: np.ndarray, b: pa.Array, part: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), b, part], ["a", "b", "part"])


def near_copy_groups(docs: DataFrame, words_each: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id``, the smallest id among all near copies.

    Documents are linked where their fingerprints differ in at most ``max_bits`` bits, and
    links of links count. Null and empty texts are near copies of each other. Repeated rows
    stay, a row without an id is never the smallest, and other columns are not read.
    """
    prints = keep(fingerprints(docs, words_each), "fingerprints")
    firsts = keep(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    joined = connected_components(close_links(firsts, max_bits))
    grouped = firsts.join(joined, firsts["bits"] == joined["node"], "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component"))
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = grouped.join(least, "component").select("bits", "component_id")
    return prints.join(classes, "bits").select("doc_id", "bits", "component_id")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    All columns stay. Documents without an id take part in no group and stay.
    """
    dropped = near_copy_groups(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document in ``folder``."""
    return near_copy_groups(read_raw(spark, folder, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
