"""Nearest vectors by inner product, from vantage-point trees over shards of the table.

A vantage-point tree splits vectors by their distance to one of them, the vantage point. The
triangle inequality then tells which half cannot hold anything nearer than what a search has
already found. That needs a distance, which an inner product is not. One more component, chosen
so that all vectors get equal length, makes them one: the largest inner product is then the
smallest Euclidean distance.

The same rule keeps queries away from whole shards. A bounded sample of the vectors serves as
shared vantage points, and each vector belongs to the cell of the nearest one. Cells are cut
into shards of bounded size, however many vectors crowd around one point. A query first searches
one shard of its own cell. The nearest it finds there bound its reach, and it then visits only
the cells that come within that reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadsmith.llm.tables import keep
from leadsmith.sources.tables import read_raw

SHARD_ROWS = 16_384
LEAF_ROWS = 512
VANTAGE_POINTS = 1024
SCORE_SLACK = 1e-11  # rounding of an inner product, as a share of the lengths of its vectors
REACH_SLACK = 1e-6  # rounding of a distance, as a share of the same lengths


def lift(vectors: np.ndarray, longest: float) -> np.ndarray:
    """``vectors`` with one more component, so that each has the squared length ``longest``."""
    return np.hstack([vectors, np.sqrt(np.maximum(0, longest - (vectors**2).sum(axis=1)))[:, None]])


def reach(squares: np.ndarray, longest: float, bar: np.ndarray) -> np.ndarray:
    """The distance at which a lifted vector scores ``bar`` with queries of squared length ``squares``."""
    return np.sqrt(np.maximum(0, squares + longest - 2 * bar)) + REACH_SLACK * np.sqrt(squares + longest)


@dataclass
class Node:
    """A leaf's rows, or a vantage point with two halves and the distances that each spans."""

    rows: slice
    vantage: np.ndarray | None = None
    halves: list[tuple[float, float, Node]] = field(default_factory=list)


@dataclass
class Best:
    """The best matches of a block of queries so far: scores and ids, nearest first.

    ``known`` is a score that as many matches in other shards reach already.
    """

    scores: np.ndarray
    ids: np.ndarray
    known: np.ndarray

    def bar(self, which: np.ndarray) -> np.ndarray:
        return np.maximum(self.scores[which, -1], self.known[which])

    def add(self, which: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        both = np.concatenate([self.scores[which], scores], axis=1), np.concatenate([self.ids[which], ids], axis=1)
        order = np.lexsort((both[1], -both[0]), axis=1)[:, :self.ids.shape[1]]
        self.scores[which], self.ids[which] = (np.take_along_axis(x, order, axis=1) for x in both)


class VantageTree:
    """A tree over one shard; ``ids`` and ``vectors`` are reordered so that leaves are slices."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.longest = float((vectors**2).sum(axis=1).max(initial=0.0))
        self.ids, self.vectors, self.lifted = ids, vectors, lift(vectors, self.longest)
        self.root = self._split(0, len(ids))

    def _split(self, start: int, end: int) -> Node:
        node = Node(slice(start, end))
        if end - start <= LEAF_ROWS:
            return node
        node.vantage = self.lifted[start + (end - start) // 2].copy()
        away = np.sqrt(((self.lifted[start:end] - node.vantage) ** 2).sum(axis=1))
        order, middle = np.argsort(away, kind="stable"), (end - start) // 2
        away = away[order]
        for own in (self.ids, self.vectors, self.lifted):
            own[start:end] = own[start:end][order]
        for a, b in ((0, middle), (middle, end - start)):
            node.halves.append((float(away[a]), float(away[b - 1]), self._split(start + a, start + b)))
        return node

    def search(self, ids: np.ndarray, queries: np.ndarray, known: np.ndarray, k: int, factor: float) -> Best:
        best = Best(np.full((len(ids), k), -np.inf), np.full((len(ids), k), np.iinfo(np.int64).max), known)
        lifted = np.hstack([queries, np.zeros((len(ids), 1))])
        self._visit(self.root, np.arange(len(ids)), ids, queries, lifted, (queries**2).sum(axis=1), best, factor)
        return best

    def _visit(self, node: Node, which: np.ndarray, ids: np.ndarray, queries: np.ndarray, lifted: np.ndarray,
               squares: np.ndarray, best: Best, factor: float) -> None:
        if not len(which):
            return
        if node.vantage is None:
            self._compare(node.rows, which, ids, queries, squares, best)
            return
        away = np.sqrt(((lifted[which] - node.vantage) ** 2).sum(axis=1))
        # Every query first visits the half it lies nearer to, then the other if that can still help.
        inner_first = away <= (node.halves[0][1] + node.halves[1][0]) / 2
        for first in (True, False):
            for place, (low, high, half) in enumerate(node.halves):
                turn = (inner_first == (place == 0)) == first
                least = np.maximum(low - away, away - high)  # the least distance possible in this half
                useful = least * factor <= reach(squares[which], self.longest, best.bar(which))
                self._visit(half, which[turn & useful], ids, queries, lifted, squares, best, factor)

    def _compare(self, rows: slice, which: np.ndarray, ids: np.ndarray, queries: np.ndarray, squares: np.ndarray,
                 best: Best) -> None:
        rough = queries[which] @ self.vectors[rows].T
        rough[ids[which][:, None] == self.ids[rows][None, :]] = -np.inf
        near = rough >= (best.bar(which) - SCORE_SLACK * np.sqrt(squares[which] * self.longest))[:, None]
        near &= np.isfinite(rough)
        one, other = np.nonzero(near)
        if not len(one):
            return
        # Products summed in one fixed order, so that equal vectors get equal scores.
        exact = (queries[which][one] * self.vectors[rows][other]).sum(axis=1)
        scores = np.full(rough.shape, -np.inf)
        scores[one, other] = exact
        k = best.ids.shape[1]
        some = np.flatnonzero(near.any(axis=1))
        found = np.where(near, self.ids[rows][None, :], np.iinfo(np.int64).max)[some]
        order = np.lexsort((found, -scores[some]), axis=1)[:, :k]
        best.add(which[some], np.take_along_axis(scores[some], order, axis=1), np.take_along_axis(found, order, axis=1))


class Cells:
    """Shared vantage points, numbered from 0. A vector belongs to the nearest of its own length.

    Vectors of a length that no vantage point has belong to cell -1, which every search visits.
    """

    def __init__(self, points: list[list[float]], longest: float) -> None:
        self.longest, self.points, start = longest, {}, 0
        for n in sorted({len(p) for p in points}):
            matrix = lift(np.array([p for p in points if len(p) == n]), longest)
            self.points[n] = (start, matrix)
            start += len(matrix)

    def distances(self, lifted: np.ndarray) -> np.ndarray:
        """From every row of ``lifted`` to every vantage point of its length."""
        points = self.points[lifted.shape[1] - 1][1]
        return np.sqrt(np.maximum(0, (lifted**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * lifted @ points.T))

    def place(self, vectors: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each vector and its distance to the vantage point there."""
        cell, away = np.full(len(vectors), -1, dtype=np.int32), np.zeros(len(vectors))
        for n, own in _by_length(vectors):
            if n in self.points:
                far = self.distances(lift(np.stack([vectors[i] for i in own]), self.longest))
                cell[own], away[own] = self.points[n][0] + far.argmin(axis=1), far.min(axis=1)
        return cell, away

    def within(self, vectors: list[np.ndarray], bars: np.ndarray, spans: dict[int, tuple[float, float]],
               factor: float) -> list[np.ndarray]:
        """The cells in which a query can find a score of its ``bars`` or more.

        ``spans`` holds the least and largest distance to the vantage point in each cell in use.
        """
        found = [np.array([c for c in spans if c < 0], dtype=np.int32)] * len(vectors)
        for n, own in _by_length(vectors):
            if n not in self.points:
                continue
            queries, start = np.stack([vectors[i] for i in own]), self.points[n][0]
            used = np.array([c for c in spans if start <= c < start + len(self.points[n][1])], dtype=np.int32)
            low, high = np.array([spans[c] for c in used]).reshape(-1, 2).T
            away = self.distances(np.hstack([queries, np.zeros((len(own), 1))]))[:, used - start]
            least = np.maximum(low - away, away - high)
            useful = least * factor <= reach((queries**2).sum(axis=1), self.longest, bars[own])[:, None]
            for i, row in zip(own, useful, strict=True):
                found[i] = np.concatenate([found[i], used[row]])
        return found


def usable(vector: str) -> Column:
    """True for vectors that are not null or zero and hold finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0, block: int = 1024) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both hold ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; ties go to the smaller id and a query never finds its own id. A ``factor`` of
    1 searches exactly; above 1, cells and halves are skipped that many times sooner, which is
    faster and may miss some. Null, zero and non-finite vectors take no part, nor do rows without
    an id; vectors of another length than a query's are not compared with it. Of rows that share
    an id, the one whose vector sorts last counts.
    """
    if factor < 1:
        raise ValueError("factor must be 1 (exact) or more")

    def plain(df: DataFrame) -> DataFrame:
        wide = df.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        return wide.where(F.col("vec_id").isNotNull() & usable("embedding"))

    held, asked = plain(vectors), _one_each(plain(queries))
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    rows, ids, longest = held.agg(F.count("*"), F.count_distinct("vec_id"), F.max(square)).first()
    if ids < rows:
        held = _one_each(held)
    sample = held.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(VANTAGE_POINTS, -(-ids // SHARD_ROWS)))
    cells = Cells([r["embedding"] for r in sample.select("embedding").collect()], longest or 0.0)

    placed = keep(_placed(held, cells), "placed-vectors")
    sizes = placed.groupBy("cell").agg(F.count("*").alias("size"), F.min("away").alias("low"), F.max("away").alias("high")).collect()
    spans, shards, total = {r["cell"]: (r["low"], r["high"]) for r in sizes}, [], 0
    for r in sizes:
        parts = -(-r["size"] // SHARD_ROWS)
        shards.append((r["cell"], total, parts))
        total += parts
    # At most one row for each vantage point, and one for cell -1.
    layout = F.broadcast(held.sparkSession.createDataFrame(shards, "cell int, first int, parts int"))
    own = (F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("parts"))).cast("int")
    dealt = placed.join(layout, "cell").select(own.alias("shard"), "vec_id", "embedding")
    # A query whose cell is empty has no shard of its own and visits all that it can reach.
    at_home = _placed(asked, cells).join(layout, "cell", "left").select(own.alias("home"), "vec_id", "embedding")

    first = at_home.where("home is not null").select(F.col("home").alias("shard"), "vec_id", "embedding", F.lit(-np.inf).alias("bar"))
    found = _searched(dealt, first, total, k, factor, block)
    if total > 1:
        found = keep(found, "nearest-at-home")
        bars = found.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("bar"))
        bounded = at_home.join(bars, "vec_id", "left").withColumn("bar", F.coalesce("bar", F.lit(-np.inf)))
        found = found.unionByName(_searched(dealt, further_visits(bounded, cells, spans, layout, factor, block), total, k, factor, block))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _one_each(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _placed(vectors: DataFrame, cells: Cells) -> DataFrame:
    """``vectors`` with their ``cell`` and the distance ``away`` from its vantage point."""
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            cell, away = cells.place(_lists(b.column(1)))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(cell), pa.array(away)], ["vec_id", "embedding", "cell", "away"])

    return vectors.select("vec_id", "embedding").mapInArrow(placed, "vec_id bigint, embedding array<double>, cell int, away double")


def further_visits(queries: DataFrame, cells: Cells, spans: dict[int, tuple[float, float]], layout: DataFrame,
                   factor: float, block: int) -> DataFrame:
    """One row for each query and each ``shard`` that can hold a score of its ``bar``, but for its ``home``."""
    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, block):
                b = whole.slice(start, block)
                found = cells.within(_lists(b.column(2)), b.column(3).to_numpy(), spans, factor)
                offsets = np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([*b.columns, lists], ["home", "vec_id", "embedding", "bar", "cells"])

    reached = queries.select("home", "vec_id", "embedding", "bar").mapInArrow(
        bounded, "home int, vec_id bigint, embedding array<double>, bar double, cells array<int>")
    by_cell = reached.withColumn("cell", F.explode("cells")).join(layout, "cell")
    by_shard = by_cell.withColumn("shard", F.explode(F.expr("sequence(first, first + parts - 1)")))
    return by_shard.where("not shard <=> home").select("shard", "vec_id", "embedding", "bar")


def _searched(dealt: DataFrame, visits: DataFrame, shards: int, k: int, factor: float, block: int) -> DataFrame:
    """The ``k`` best of each shard for the queries that visit it, as far as they reach their ``bar``."""
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, ids, parts, trees = None, [], [], {}
        for b in batches:
            for run in _runs(b):
                if run["shard"] != shard:
                    shard, ids, parts, trees = run["shard"], [], [], {}
                if not run["asks"]:
                    ids.append(run["ids"])
                    parts.append(run["vectors"])
                    continue
                if ids:
                    trees = _trees(ids, parts)
                    ids, parts = [], []
                for start in range(0, len(run["ids"]), block):
                    some = slice(start, start + block)
                    yield _answers(trees, run["ids"][some], run["vectors"][some], run["bars"][some], k, factor)

    order = ["shard", "asks", "vec_id"]
    held = dealt.withColumns({"asks": F.lit(False), "bar": F.lit(-np.inf)})
    met = held.unionByName(visits.withColumn("asks", F.lit(True)))
    spread = met.repartitionById(max(1, shards), F.col("shard")).sortWithinPartitions(*order)
    return spread.select(*order, "embedding", "bar").mapInArrow(searched, "query_id bigint, vec_id bigint, score double")


def _lists(column: pa.ListArray) -> list[np.ndarray]:
    offsets, flat = column.offsets.to_numpy(), column.values.to_numpy()
    return [flat[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]


def _by_length(vectors: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Each length of vector with the places of those that have it."""
    lengths = np.array([len(v) for v in vectors], dtype=np.int64)
    for n in np.unique(lengths):
        yield int(n), np.flatnonzero(lengths == n)


def _runs(b: pa.RecordBatch) -> Iterator[dict]:
    """The consecutive rows of one shard and kind, with their vectors as lists of arrays."""
    shard, asks, ids = b.column(0).to_numpy(), b.column(1).to_numpy(zero_copy_only=False), b.column(2).to_numpy()
    vectors, bars = _lists(b.column(3)), b.column(4).to_numpy()
    cuts = np.flatnonzero((np.diff(shard) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
    for start, end in zip([0, *cuts], [*cuts, b.num_rows], strict=True) if b.num_rows else ():
        yield {"shard": shard[start], "asks": asks[start], "ids": ids[start:end], "vectors": vectors[start:end], "bars": bars[start:end]}


def _trees(ids: list[np.ndarray], parts: list[list[np.ndarray]]) -> dict[int, VantageTree]:
    """One tree for each length of vector."""
    every, vectors = np.concatenate(ids), [v for p in parts for v in p]
    return {n: VantageTree(every[own], np.stack([vectors[i] for i in own])) for n, own in _by_length(vectors)}


def _answers(trees: dict[int, VantageTree], ids: np.ndarray, vectors: list[np.ndarray], bars: np.ndarray, k: int,
             factor: float) -> pa.RecordBatch:
    columns = ([], [], [])
    for n, own in _by_length(vectors):
        if n in trees:
            best = trees[n].search(ids[own], np.stack([vectors[i] for i in own]), bars[own], k, factor)
            there = np.isfinite(best.scores)
            for column, values in zip(columns, (np.repeat(ids[own], there.sum(axis=1)), best.ids[there], best.scores[there]), strict=True):
                column.append(values)
    arrays = [np.concatenate([np.empty(0, t), *c]) for t, c in zip((np.int64, np.int64, np.float64), columns, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], ["query_id", "vec_id", "score"])


def nearest_to_every_twentieth(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of each one in ``folder`` whose id is divisible by 20."""
    vectors = read_raw(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
