"""How the sources of each language differ in the terms they use.

A language keeps the terms that enough of its documents hold. Their list is far smaller than the
text but still grows with it, so it is stored as minimal acyclic transducers: automata that share
the beginnings and the endings of terms and give each term its place in the sorted list. Text
runs through them once more and comes out as numbers, so what is counted and shuffled from there
on are numbers, and a tie between terms is a comparison of two places.

A transducer holds a slice of the list, and a pass over the text takes as many slices as fit in
memory. So no list is too long: a longer one takes more passes.
"""

from __future__ import annotations

import pickle
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadsmith.llm.tables import keep
from leadsmith.operators.ordering import positions_within
from leadsmith.sources.tables import read_raw

LEAST_DOCUMENTS = 10
SLICE_TERMS = 1 << 18
PASS_SLICES = 16
BLOCK_TERMS = 1 << 10
TOP_TERMS = 10
PIECE_BYTES = 1 << 23

# What each byte of a text becomes: A-Z lower-cased, other ASCII than letters a blank.
LETTERS = np.array([b if chr(b) in string.ascii_lowercase or b > 127 else ord(chr(b).lower()) if chr(b) in string.ascii_uppercase else 32
                    for b in range(256)], dtype=np.uint8)


@dataclass(frozen=True)
class Transducer:
    """Sorted terms as a minimal automaton; steps are sorted by state and byte."""

    first: int
    steps: np.ndarray  # state * 256 + byte
    target: np.ndarray
    passed: np.ndarray  # how many terms come before those that take the step
    final: np.ndarray
    start: int

    @staticmethod
    def of(terms: Iterable[bytes], first: int = 0) -> Transducer:
        """Terms must be distinct, not empty and in byte order. The first one gets number ``first``."""
        states: dict[tuple, int] = {}  # whether a term ends here, and the steps: equal states are one

        def closed(state: list) -> int:
            return states.setdefault(tuple(state), len(states))

        path, last = [[False]], b""
        for term in [*terms, b""]:
            shared = next((i for i, (a, b) in enumerate(zip(term, last)) if a != b), min(len(term), len(last)))
            while len(path) > shared + 1:  # nothing can be added to these states any more
                done = closed(path.pop())
                path[-1].append((last[len(path) - 1], done))
            path += [[False] for _ in term[shared:]]
            if term:
                path[-1][0] = True
            last = term
        start = closed(path[0])
        below, steps, target, passed = [], [], [], []
        for number, (ends, *following) in enumerate(states):
            count = int(ends)
            for byte, state in following:
                steps.append(number << 8 | byte)
                target.append(state)
                passed.append(count)
                count += below[state]
            below.append(count)
        final = np.array([s[0] for s in states])
        return Transducer(first, np.array(steps, np.int64), np.array(target, np.int32), np.array(passed, np.int32), final, start)

    def places(self, terms: pa.Array) -> np.ndarray:
        """The number of each term, -1 for others. All terms take their next step together."""
        offsets = np.frombuffer(terms.buffers()[1], np.int32)[terms.offset:terms.offset + len(terms) + 1].astype(np.int64)
        data = np.frombuffer(terms.buffers()[2] or b"", np.uint8)
        found, left = np.full(len(terms), -1), np.arange(len(terms) if len(self.steps) else 0)
        at, ends = offsets[:-1].copy(), offsets[1:]
        state, place = np.full(len(left), self.start), np.full(len(left), self.first)
        while len(left):
            over = at[left] == ends[left]
            whole = over & self.final[state]
            found[left[whole]] = place[whole]
            left, state, place = left[~over], state[~over], place[~over]
            wanted = state.astype(np.int64) << 8 | data[at[left]]
            step = np.minimum(np.searchsorted(self.steps, wanted), len(self.steps) - 1)
            known = self.steps[step] == wanted
            left, step = left[known], step[known]
            state, place = self.target[step], place[known] + self.passed[step]
            at[left] += 1
        return found


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The text and the number of every term in ``texts``, and the distinct terms that are numbered."""
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = filled.buffers()
    letters = pa.py_buffer(LETTERS[np.frombuffer(data or b"", np.uint8)])
    split = pc.ascii_split_whitespace(pa.LargeStringArray.from_buffers(len(filled), offsets, letters, offset=filled.offset))
    words, owner = split.flatten(), np.repeat(np.arange(len(filled)), pc.list_value_length(split).to_numpy())
    real = pc.not_equal(words, "")
    coded = words.filter(real).dictionary_encode()
    return owner[real.to_numpy(zero_copy_only=False)], coded.indices.to_numpy().astype(np.int64), coded.dictionary.cast(pa.string())


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of ``lang``, ``source`` and ``text`` with about ``PIECE_BYTES`` of text; a longer text stands alone."""
    for b in batches:
        size = pc.fill_null(pc.binary_length(b.column(2)), 0).to_numpy().astype(np.int64).cumsum()
        cuts = np.flatnonzero(np.diff(size // PIECE_BYTES)) + 1
        for start, end in zip([0, *cuts], [*cuts, b.num_rows], strict=True):
            yield b.slice(start, end - start)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of a batch each term occurs, by language."""
    for b in _pieces(batches):
        langs = b.column(0).dictionary_encode()
        owner, codes, terms = _terms(b.column(2))
        size = max(len(terms), 1)
        owner, codes = np.divmod(np.unique(owner * size + codes), size)
        pairs, documents = np.unique(langs.indices.to_numpy().astype(np.int64)[owner] * size + codes, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(pairs // size)), terms.take(pa.array(pairs % size)), pa.array(documents)], ["lang", "term", "n"])


def kept_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang``, ``term`` and ``place``: the terms that at least ``least`` documents of a language
    hold, numbered from 0 in byte order."""
    counted = docs.select("lang", "source", "text").mapInArrow(_document_counts, "lang string, term string, n bigint")
    return positions_within(counted.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least).drop("n"), "lang", "term", "place")


def _built(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """The transducer of one slice of a language's terms."""
    ordered = rows.sort_by("place")
    made = Transducer.of((t.as_buffer().to_pybytes() for t in ordered.column("term")), ordered.column("place")[0].as_py())
    return pa.table({"lang": [key[0].as_py()], "slice": [key[1].as_py()], "terms": [len(rows)], "data": [pickle.dumps(made)]})


def count_terms(docs: DataFrame, slices: DataFrame, per_pass: int = PASS_SLICES) -> DataFrame:
    """``lang``, ``source``, ``place`` and ``n``: how often each kept term occurs in each source.

    ``slices`` holds the transducers. The driver takes ``per_pass`` of them at a time and sends
    them to all tasks; every pass reads the texts of the languages that it has terms of.
    """
    spark = docs.sparkSession
    keys = [(r["lang"], r["slice"]) for r in slices.select("lang", "slice").orderBy("lang", "slice").collect()]

    def one_pass(chosen: list[tuple[str, int]]) -> DataFrame:
        wanted = spark.createDataFrame(chosen, "lang string, slice bigint")
        by_lang = defaultdict(list)
        for row in slices.join(F.broadcast(wanted), ["lang", "slice"]).collect():
            by_lang[row["lang"]].append(bytes(row["data"]))
        shared = spark.sparkContext.broadcast(dict(by_lang))

        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = {lang: [pickle.loads(t) for t in found] for lang, found in shared.value.items()}
            for b in _pieces(batches):
                langs, sources = b.column(0).to_numpy(zero_copy_only=False), b.column(1).dictionary_encode()
                owner, codes, terms = _terms(b.column(2))
                source = sources.indices.to_numpy().astype(np.int64)[owner]
                for lang, transducers in known.items():
                    here = (langs == lang)[owner]
                    pairs, n = np.unique(source[here] * len(terms) + codes[here], return_counts=True)
                    used, which = np.unique(pairs % max(len(terms), 1), return_inverse=True)
                    asked = terms.take(pa.array(used))
                    place = reduce(np.maximum, (t.places(asked) for t in transducers))[which]
                    kept = place >= 0
                    yield pa.RecordBatch.from_arrays([
                        pa.repeat(lang, int(kept.sum())), sources.dictionary.take(pa.array(pairs[kept] // max(len(terms), 1))),
                        pa.array(place[kept]), pa.array(n[kept])], ["lang", "source", "place", "n"])

        texts = docs.where(F.col("lang").isin([*by_lang])).select("lang", "source", "text")
        return texts.mapInArrow(counted, "lang string, source string, place bigint, n bigint")

    passes = [one_pass(keys[i:i + per_pass]) for i in range(0, len(keys), per_pass)]
    empty = spark.createDataFrame([], "lang string, source string, place bigint, n bigint")
    return reduce(DataFrame.unionByName, passes, empty).groupBy("lang", "source", "place").agg(F.sum("n").alias("n"))


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * counts / total), by long division: the product may not fit 64 bits."""
    found, rest = np.divmod(counts, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        found = found * 1000 + digits
    return 1 + found


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """How far two shares lie apart, relative to their size."""
    return (p - q) ** 2 // (p + q)


def _compared(key: tuple[pa.Scalar, ...], rows: pa.Table, block_terms: int) -> pa.Table:
    """Sources of one language over one block of its terms: the sums for each pair of sources, and
    the terms that stand out most in each source."""
    facts = rows.filter(pc.is_null(rows.column("place"))).sort_by("source")
    sources, cells = facts.column("source").combine_chunks(), rows.filter(pc.is_valid(rows.column("place")))
    total, all_total, terms = (facts.column(c).to_numpy() for c in ("total", "lang_total", "terms"))
    first = key[1].as_py() * block_terms
    counts = np.zeros((len(sources), min(block_terms, terms[0] - first)), dtype=np.int64)
    counts[pc.index_in(cells.column("source"), sources).to_numpy(), cells.column("place").to_numpy() - first] = cells.column("n").to_numpy()
    own = shares(counts + 2, (total + 2 * terms)[:, None])
    whole = shares(counts.sum(axis=0) + 2, all_total[:1] + 2 * terms[:1])
    found = []
    for i in range(len(sources)):
        sums = divergence(own, own[i]).sum(axis=1)
        others = np.flatnonzero(np.arange(len(sources)) != i)
        found.append((np.full(len(others), i), others, np.full(len(others), -1), sums[others]))
        more = np.flatnonzero((counts[i] > 0) & (own[i] > whole))
        value = divergence(own[i, more], whole[more])
        top = np.lexsort((more, -value))[:TOP_TERMS]
        found.append((np.full(len(top), i), np.full(len(top), -1), more[top] + first, value[top]))
    source, other, place, value = (np.concatenate(c) for c in zip(*found, strict=True))
    return pa.table({
        "lang": pa.repeat(key[0], len(source)), "source": sources.take(pa.array(source)),
        "other": sources.take(pa.array(other, mask=other < 0)), "place": pa.array(place, mask=place < 0), "value": value})


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, slice_terms: int = SLICE_TERMS, per_pass: int = PASS_SLICES,
                      block_terms: int = BLOCK_TERMS) -> DataFrame:
    """How far each source lies from the others of its language, and by which terms.

    Terms are runs of letters, of which A-Z count as a-z and every character beyond ASCII is one. A
    source's share of a term is 1 + floor(10^9 * (count + 2) / (all its counts + 2 * kept terms)),
    which gives terms that it lacks a small share too. Result: ``lang``, ``source``, ``part``,
    ``item``, ``value`` and ``rank``. Rows of part "pair" hold another source and the sum of
    (p - q)^2 / (p + q), each rounded down, over all terms. Rows of part "term" hold the ten terms
    that stand out most against the whole language. Ties go to the lesser item in byte order.

    Null languages, sources and texts count as ''. A language without kept terms has pairs of value
    0, repeated rows count again, and an empty table gives an empty result.

    A transducer holds ``slice_terms`` terms, and a pass over the text ``per_pass`` transducers. One
    task compares the sources of a language over ``block_terms`` terms, so a language may have tens
    of thousands of sources.
    """
    plain = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    vocabulary = keep(kept_terms(plain, least), "kept-terms")
    slices = keep(vocabulary.withColumn("slice", F.expr(f"place div {slice_terms}")).groupBy("lang", "slice").applyInArrow(
        _built, "lang string, slice bigint, terms bigint, data binary"), "transducers")
    counts = keep(count_terms(plain, slices, per_pass), "term-counts")
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    facts = (
        plain.select("lang", "source").distinct()
        .join(totals, ["lang", "source"], "left")
        .join(totals.groupBy("lang").agg(F.sum("total").alias("lang_total")), "lang", "left")
        .join(slices.groupBy("lang").agg(F.sum("terms").alias("terms")), "lang", "left").fillna(0, ["total", "lang_total", "terms"])
        .withColumn("block", F.explode(F.expr(f"sequence(0, greatest(0, (terms - 1) div {block_terms}))")))
    )

    def compared_block(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return _compared(key, rows, block_terms)

    compared = keep(counts.withColumn("block", F.expr(f"place div {block_terms}")).unionByName(facts, allowMissingColumns=True).groupBy(
        "lang", "block").applyInArrow(compared_block, "lang string, source string, other string, place bigint, value bigint"), "compared-sources")

    def ranked(rows: DataFrame, tie: str, most: int | None = None) -> DataFrame:
        placed = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), tie)))
        return placed.where(F.col("rank") <= most) if most else placed

    pairs = compared.where("place IS NULL").groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value"))
    terms = ranked(compared.where("place IS NOT NULL"), "place", TOP_TERMS).join(vocabulary, ["lang", "place"]).withColumnRenamed("term", "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return ranked(pairs, "item").withColumn("part", F.lit("pair")).select(columns).unionByName(
        terms.withColumn("part", F.lit("term")).select(columns))


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of ``documents`` in ``folder`` differ in their terms."""
    return source_divergence(read_raw(spark, folder, "documents"))
