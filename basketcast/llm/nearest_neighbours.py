"""Approximate nearest neighbours by inner product, found through a few random projections.

One more component gives all vectors the same length, so that the largest inner product is the smallest distance.
Projections on random normal directions keep distances in proportion: the squared projected distance of two vectors,
divided by their squared distance, follows a chi-square distribution.  A kd-tree cuts the projected space into regions of
nearby rows, and a smaller one cuts each region into leaves.  A query verifies the rows of its own region first, leaf by leaf in
the order of their projected distance, then those of the other regions.  It stops when a row as near as the worst one it
holds would have been projected nearer than all remaining leaves with probability ``confidence``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, factorial, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketcast.llm.vectors import matrix, rows_at_once, search_places, sound_vectors
from basketcast.session import materialize

PROJECTIONS = 8
CONFIDENCE = 0.98
SAMPLE = 32768  # rows that place the borders of the regions
ROWS_PER_BORDER = 16
LEAF = 128


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Value that a chi-square variable of an even number of ``degrees`` stays below with ``probability``."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        below = 1 - exp(-middle / 2) * sum((middle / 2) ** j / factorial(j) for j in range(degrees // 2))
        low, high = (middle, high) if below < probability else (low, middle)
    return high


@dataclass
class Tree:
    """A kd-tree in heap order: ``axis`` and ``border`` of every inner node, and the box of every leaf."""

    axis: np.ndarray
    border: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, depth: int) -> Tree:
        """Halve ``points`` at the median of their widest axis, ``depth`` times over."""
        inner, width = 2 ** depth - 1, points.shape[1]
        tree = cls(np.zeros(inner, int), np.zeros(inner), np.full((2 * inner + 1, width), -np.inf),
                   np.full((2 * inner + 1, width), np.inf))
        held = {0: points}
        for node in range(inner):
            own = held.pop(node)
            if len(own):
                tree.axis[node] = np.argmax(np.ptp(own, axis=0))
                tree.border[node] = np.median(own[:, tree.axis[node]])
            axis, right = tree.axis[node], own[:, tree.axis[node]] > tree.border[node]
            for child, part in ((2 * node + 1, own[~right]), (2 * node + 2, own[right])):
                held[child] = part
                tree.low[child], tree.high[child] = tree.low[node], tree.high[node]
            tree.high[2 * node + 1, axis] = tree.low[2 * node + 2, axis] = tree.border[node]
        tree.low, tree.high = tree.low[inner:], tree.high[inner:]
        return tree

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Number of the leaf that each point is in."""
        node = np.zeros(len(points), int)
        for _ in range(int(log2(len(self.axis) + 1))):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axis[node]] > self.border[node])
        return node - len(self.axis)

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distance of each point to each leaf's box."""
        out = np.zeros((len(points), len(self.low)))
        for axis in range(points.shape[1]):
            own = points[:, axis, None]
            out += np.maximum(np.maximum(self.low[:, axis] - own, own - self.high[:, axis]), 0) ** 2
        return out


@dataclass
class Space:
    """Projections of vectors of ``size`` components whose greatest length is ``longest``."""

    size: int
    longest: float

    def directions(self) -> np.ndarray:
        return np.random.default_rng(2).standard_normal((self.size + 1, PROJECTIONS))

    def of_rows(self, vectors: np.ndarray) -> np.ndarray:
        missing = np.sqrt(np.maximum(self.longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        return np.column_stack([vectors, missing]) @ self.directions()

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors * (self.longest / np.linalg.norm(vectors, axis=1))[:, None]) @ self.directions()[:-1]

    def reach(self, vectors: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Squared distance of each query to a row whose inner product with it is its score."""
        return np.maximum(2 * self.longest ** 2 - 2 * self.longest * scores / np.linalg.norm(vectors, axis=1), 0)


class Nearest:
    """The ``k`` best rows found so far for each of several queries; equal scores go to the smaller id."""

    def __init__(self, n: int, k: int):
        self.scores = np.full((n, k), -np.inf)
        self.ids = np.full((n, k), np.iinfo(np.int64).max)

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = np.hstack([self.scores[queries], scores])
        ids = np.hstack([self.ids[queries], np.broadcast_to(ids, (len(queries), len(ids)))])
        best = np.lexsort((ids, -scores), axis=1)[:, :self.scores.shape[1]]
        self.scores[queries] = np.take_along_axis(scores, best, axis=1)
        self.ids[queries] = np.take_along_axis(ids, best, axis=1)


def _search(space: Space, k: int, limit: float):
    """Function that verifies the leaves of one group of rows for one group of queries."""

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = Nearest(queries.num_rows, k)
        own_ids = queries.column("vec_id").to_numpy()
        if rows.num_rows and queries.num_rows:
            vectors, ids, asked = matrix(rows.column("vector")), rows.column("vec_id").to_numpy(), matrix(queries.column("vector"))
            spots = space.of_rows(vectors)
            tree = Tree.grow(spots, max(0, round(log2(len(ids) / LEAF))))
            leaf = tree.leaves(spots)
            order = np.argsort(leaf, kind="stable")
            members = np.split(order, np.searchsorted(leaf[order], np.arange(1, len(tree.low))))
            away = tree.distances(space.of_queries(asked))
            visits = np.argsort(away, axis=1, kind="stable")
            held = queries.column("worst").to_numpy()
            for turn in range(visits.shape[1]):
                next_leaf = visits[:, turn]
                worst = np.fmax(held, found.scores[:, -1])
                active = away[np.arange(len(away)), next_leaf] <= limit * space.reach(asked, worst)
                if not active.any():
                    break
                for place in np.unique(next_leaf[active]):
                    here, there = np.flatnonzero(active & (next_leaf == place)), members[place]
                    if len(there):
                        scores = np.einsum("qd,rd->qr", asked[here], vectors[there])
                        scores[own_ids[here][:, None] == ids[there]] = -np.inf
                        found.add(here, scores, ids[there])
            found.scores[found.scores < held[:, None]] = -np.inf
        real = found.scores > -np.inf
        return pa.table({"query_id": np.repeat(own_ids, real.sum(axis=1)), "vec_id": found.ids[real],
                         "score": found.scores[real]})

    return search


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(rows: DataFrame, queries: str, k: int = 20, confidence: float = CONFIDENCE) -> DataFrame:
    """The ``k`` rows (vec_id, embedding) with the largest inner product for each row that meets the condition ``queries``.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id, and a row is never its own neighbour.
    A query with fewer than ``k`` others gets all of them.  A true neighbour is missed with a probability of at most
    1 - ``confidence``.  Vectors of zeros take no part; see ``sound_vectors`` for the other rows that do not.  Of rows with equal
    vectors only the ``k`` + 1 with the smallest ids can be neighbours of anything, so the others are only asked for theirs.
    """
    sound = materialize(sound_vectors(rows).where(F.exists("vector", lambda x: x != 0)), "vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    n, longest, size = sound.agg(F.count("*"), F.max(length), F.max(F.size("vector"))).first()
    if not n:
        return sound.selectExpr("vec_id query_id", "int(0) rank", "vec_id", "double(0) score")
    space, limit = Space(size, longest), chi_square_quantile(confidence, PROJECTIONS)
    sample = sound.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()
    most = len(sample) / ROWS_PER_BORDER
    regions = Tree.grow(space.of_rows(matrix(sample.column(0))), max(0, round(log2(min(most, n / rows_at_once(n)) or 1))))

    def place_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                spots = space.of_rows(matrix(pa.chunked_array([batch.column("vector")])))
                yield pa.RecordBatch.from_arrays([pa.array(regions.leaves(spots)), *batch.columns], ["place", *batch.schema.names])

    def place_queries(elsewhere: bool):
        """Each query in the region that it falls into, or in all others that may hold something better."""
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    asked = matrix(pa.chunked_array([batch.column("vector")]))
                    spots = space.of_queries(asked)
                    own = regions.leaves(spots)[:, None] == np.arange(len(regions.low))
                    if elsewhere:
                        reach = space.reach(asked, batch.column("worst").to_numpy())
                        own = ~own & (regions.distances(spots) <= limit * reach[:, None])
                    query, region = np.nonzero(own)
                    yield pa.RecordBatch.from_arrays([pa.array(region), *batch.take(pa.array(query)).columns],
                                                     ["place", *batch.schema.names])
        return place

    kind = sound.schema["vector"].dataType.simpleString()
    copies = Window.partitionBy("vector").orderBy("vec_id")
    targets = sound.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("vec_id", "vector")
    placed = materialize(targets.mapInArrow(place_rows, f"place long, vec_id long, vector {kind}"), "vector-regions")
    asked = sound.where(queries)

    def ask(with_worst: DataFrame, elsewhere: bool) -> DataFrame:
        sent = with_worst.select("vec_id", "vector", "worst").mapInArrow(
            place_queries(elsewhere), f"place long, vec_id long, vector {kind}, worst double")
        return search_places(placed, sent, rows_at_once(n), _search(space, k, limit), "query_id long, vec_id long, score double")

    near = materialize(_best(ask(asked.withColumn("worst", F.lit(float("-inf"))), False), k), "near-vectors")
    worst = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("worst"))
    further = ask(asked.join(worst, "vec_id", "left").withColumn("worst", F.coalesce("worst", F.lit(float("-inf")))), True)
    return _best(near.drop("rank").unionByName(further), k).select("query_id", "rank", "vec_id", "score")
