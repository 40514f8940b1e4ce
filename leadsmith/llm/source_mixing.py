"""Mixing sources to target weights by packing words into blocks and drawing the blocks.

The words of each source are laid end to end and cut into blocks of equal length, shorter ones if
the source is small, so that it can come near its target, too. The mix has
a fixed number of slots for each source. A multinomial draw deals a source's slots over the
output shards, so that every shard holds the sources in about their target shares. Slots run
through the source's blocks in a pseudorandom order, and start over in a new order when all
were taken. So a source that is wanted 1.3 times has every block once and three tenths of them
twice, and which block fills which slot is arithmetic: blocks and slots are joined by index.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadsmith.llm.tables import keep
from leadsmith.sources.tables import read_raw

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
BLOCK_WORDS = 512
LEAST_BLOCKS = 100
RUN_WORDS = 1 << 20
SHARD_SLOTS = 4096
SEED = 11
BATCH_CHARS = 1 << 23


@dataclass(frozen=True)
class Mix:
    """``rows``: every document with its place; ``pieces``: its words by block; ``slots``: the draw."""

    rows: DataFrame
    pieces: DataFrame
    slots: DataFrame


def targets(sizes: list[int], weights: list[float], total: float, most: float = 2.0) -> list[float]:
    """Share ``total`` by weight, none above ``most`` times its size; what is cut off goes to
    the others by weight, again and again until none is above."""
    found, free = [0.0] * len(sizes), {i for i, s in enumerate(sizes) if s > 0}
    while free:
        left = total - sum(found)
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit > most * sizes[i]}
        for i in full or free:
            found[i] = most * sizes[i] if full else weights[i] * unit
        if not full:
            break
        free -= full
    return found


def shuffled(index: np.ndarray, size: int, key: np.ndarray) -> np.ndarray:
    """Where each ``index`` below ``size`` goes in a pseudorandom order of all of them.

    Four Feistel rounds permute the next power of four; values that land outside are permuted
    on until they fall inside. ``key`` holds one order's number for each index.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    found, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right, k = found[todo] >> half, found[todo] & mask, key[todo].astype(np.uint64)
        for step in range(4):
            mixed = (right + k * np.uint64(0x9E3779B97F4A7C15) + np.uint64(step + 1)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(33)) & mask)
        found[todo] = (left << half) | right
        todo = todo[found[todo] >= size]
    return found.astype(np.int64)


def _deal(sources: Iterator[pd.DataFrame], shards: int, seed: int) -> Iterator[pd.DataFrame]:
    """The slots of each source in each output shard, by a multinomial draw."""
    for frame in sources:
        for s in frame.itertuples():
            counts = np.random.default_rng([seed, s.source_no]).multinomial(s.wanted, np.full(shards, 1 / shards))
            yield pd.DataFrame({"source_no": s.source_no, "blocks": s.blocks, "shard": np.arange(shards),
                                "first_slot": counts.cumsum() - counts, "n": counts})


def _draw(runs: Iterator[pd.DataFrame], seed: int) -> Iterator[pd.DataFrame]:
    """One row for each slot: its output shard and the block that fills it."""
    for frame in runs:
        for r in frame.itertuples():
            slot = np.arange(r.first_slot, r.first_slot + r.n)
            order = slot // r.blocks + (np.int64(r.source_no) << 20) + (seed << 40)
            yield pd.DataFrame({"source_no": r.source_no, "block": shuffled(slot % r.blocks, r.blocks, order),
                                "shard": r.shard, "slot": slot})


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
             block_words: int = BLOCK_WORDS, seed: int = SEED) -> Mix:
    """Lay out all words of ``docs`` and draw the mix.

    Sources, in code-point order with null last, take ``weights`` in turn and share ``share``
    times the words there are; none is taken more than ``most`` times. A null text has no
    words. Only one row per source reaches the session's driver; the same input gives the same
    mix on every run. Other columns are not read. Blocks have ``block_words`` words, or as few as it
    takes to cut a source into ``LEAST_BLOCKS``.
    """
    spark = docs.sparkSession
    sized = keep(docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("bigint").alias("size")), "sizes")
    found = sized.groupBy("source").agg(F.sum("size").alias("n")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["n"] for r in found]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), most)
    sources = spark.createDataFrame(
        [(r["source"], i, n, float(t), max(1, -(-n // RUN_WORDS)), min(block_words, max(1, n // LEAST_BLOCKS)))
         for i, (r, n, t) in enumerate(zip(found, sizes, wanted, strict=True))],
        "source string, source_no int, source_size bigint, target double, runs bigint, block_words bigint")
    # A source is laid out in runs of bounded size, so that no task holds all of a large one.
    placed = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).drop(sources["source"]).withColumn(
        "run", F.pmod(F.xxhash64("doc_id"), "runs"))
    in_run = Window.partitionBy("source_no", "run").orderBy("doc_id", "size")
    rows = keep(placed.withColumns({
        "row": F.row_number().over(in_run),
        "end": F.sum("size").over(in_run.rowsBetween(Window.unboundedPreceding, 0)),
    }).drop("runs"), "layout")
    runs = rows.groupBy("source_no", "run").agg(F.ceil(F.max(F.col("end") / F.col("block_words"))).alias("n"))
    first = F.sum("n").over(Window.partitionBy("source_no").orderBy("run")) - F.col("n")
    runs = runs.select("source_no", "run", first.alias("first_block"), "n")
    blocks = {r["source_no"]: r["n"] for r in runs.groupBy("source_no").agg(F.sum("n").alias("n")).collect()}
    slots_of = {i: round(t * blocks[i] / n) for i, (n, t) in enumerate(zip(sizes, wanted, strict=True)) if n}
    shards = max(1, -(-sum(slots_of.values()) // SHARD_SLOTS))
    per_source = spark.createDataFrame([(i, blocks[i], k) for i, k in slots_of.items()], "source_no int, blocks bigint, wanted bigint")
    dealt = per_source.repartition("source_no").mapInPandas(
        lambda f: _deal(f, shards, seed), "source_no int, blocks bigint, shard bigint, first_slot bigint, n bigint")
    slots = dealt.where("n > 0").repartition("source_no", "shard").mapInPandas(
        lambda f: _draw(f, seed), "source_no int, block bigint, shard bigint, slot bigint")
    start, length = F.col("end") - F.col("size"), F.col("block_words")
    pieces = (
        rows.where("size > 0").join(runs, ["source_no", "run"])
        .withColumn("at", F.explode(F.sequence(F.floor(start / length), F.floor((F.col("end") - 1) / length))))
        .select("source_no", "run", "row", "doc_id", (F.col("first_block") + F.col("at")).alias("block"),
                (F.greatest(start, F.col("at") * length) - start).alias("from_word"),
                (F.least("end", (F.col("at") + 1) * length) - start).alias("to_word"))
    )
    return Mix(rows, pieces, slots)


def words_taken(mix: Mix) -> DataFrame:
    """Every document with its size, its source's size and target, and the words the mix takes."""
    times = mix.slots.groupBy("source_no", "block").agg(F.count("*").alias("times"))
    key = ["source_no", "run", "row"]
    taken = mix.pieces.join(times, ["source_no", "block"]).groupBy(*key).agg(
        F.sum((F.col("to_word") - F.col("from_word")) * F.col("times")).alias("taken"))
    return mix.rows.join(taken, key, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))


def mixed_texts(docs: DataFrame, mix: Mix) -> DataFrame:
    """The mix itself: a row for each document part in each slot, with all columns of ``docs``
    (``text`` cut to the part, ``n_chars`` its length if there is one), ``shard`` and ``slot``.

    A part begins with the white space before its first word, as tokenizers want it, and the last
    one ends with the text. So the parts of a document that is taken once add up to it. Documents without words or without an
    id have no part in it. Ids must be unique: rows that share one cannot be told apart.
    """
    uses = mix.pieces.join(mix.slots, ["source_no", "block"]).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("from_word", "to_word", "shard", "slot"))).alias("_uses"))
    own = [f for f in docs.schema.fields if f.name not in ("shard", "slot", "text")]
    text_type = docs.schema["text"]
    schema = T.StructType([*own, text_type, T.StructField("shard", T.LongType()), T.StructField("slot", T.LongType())])
    word = re.compile(WORD)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows: list[tuple[int, str, int, int]] = []
            size = 0

            def finished() -> pa.RecordBatch:
                row, text, shard, slot = (list(x) for x in zip(*rows, strict=True))
                columns = {f.name: b.column(k).take(pa.array(row)) for k, f in enumerate(own)}
                if "n_chars" in columns:
                    columns["n_chars"] = pa.array([len(t) for t in text]).cast(columns["n_chars"].type)
                return pa.RecordBatch.from_pydict(columns | {"text": pa.array(text), "shard": pa.array(shard), "slot": pa.array(slot)})

            for i, (whole, parts) in enumerate(zip(b.column("_text"), b.column("_uses"), strict=True)):
                text = whole.as_py() or ""
                cuts = [0, *[m.end() for m in word.finditer(text)][:-1], len(text)]
                for use in parts.as_py():
                    rows.append((i, text[cuts[use["from_word"]]:cuts[use["to_word"]]], use["shard"], use["slot"]))
                    size += len(rows[-1][1])
                    if size >= BATCH_CHARS:
                        yield finished()
                        rows.clear()
                        size = 0
            if rows:
                yield finished()

    return docs.select(*[f.name for f in own], F.col("text").alias("_text"), F.col("doc_id").alias("_id")).join(
        uses.withColumnRenamed("doc_id", "_id"), "_id").drop("_id").mapInArrow(cut, schema)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document in ``folder`` the mix of its sources takes."""
    return words_taken(plan_mix(read_raw(spark, folder, "documents")))
