"""Searches of many query vectors against all rows of a table of vectors.

Rows and queries that have to meet share a ``place``.  A place with many rows or queries is split into a grid of groups:
every group sees some of the rows and some of the queries, so that no group outgrows a task however crowded a place is.
"""

from __future__ import annotations

from collections.abc import Callable
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERIES_AT_ONCE = 4096


def rows_at_once(n: int) -> int:
    """Rows that one group compares: about a root of all ``n``, so that copies of queries grow slower than the rows."""
    return int(min(65536, max(1024, 16 * sqrt(n))))


def sound_vectors(rows: DataFrame, *more: str) -> DataFrame:
    """Rows (vec_id, vector, ``more``) of ``rows`` (vec_id, embedding, ...) whose vector has nothing but finite numbers.

    Rows without an id take no part.  Of rows that share an id, the one with the smallest vector and ``more`` counts.  If
    vectors differ in length, only those of the most frequent length (the smallest such) take part.
    """
    vector = F.col("embedding")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    sound = rows.where(F.col("vec_id").isNotNull() & (F.size(vector) > 0) & finite).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct(vector.alias("vector"), *more)).alias("row")).select(
        "vec_id", "row.*")
    lengths = sound.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"))
    usual = lengths.agg(F.max_by("length", F.struct("n", -F.col("length"))).alias("usual"))
    return sound.join(F.broadcast(usual), F.size("vector") == F.col("usual")).drop("usual")


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix in double precision."""
    flat = pa.concat_arrays([chunk.flatten() for chunk in column.chunks]).to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(column), -1)


def search_places(rows: DataFrame, queries: DataFrame, at_once: int, search: Callable[[pa.Table, pa.Table], pa.Table],
                  schema: str, queries_at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """Union of ``search(rows, queries)`` over the groups of all places.

    Both tables have the columns ``place`` and ``vec_id``.  Each query meets each row of its place exactly once.
    """

    queries = queries.select(*[F.col(c).alias(c) for c in queries.columns])  # apart from the rows that they were taken from

    def parts(table: DataFrame, most: int, name: str) -> DataFrame:
        return table.groupBy("place").agg(F.ceil(F.count("*") / most).alias(name))

    grid = parts(rows, at_once, "row_parts").join(parts(queries, queries_at_once, "query_parts"), "place")

    def deal(table: DataFrame, own: str, other: str) -> DataFrame:
        copies: Column = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_parts") - 1))
        return table.join(grid, "place").withColumn(f"{own}_part", F.pmod(F.xxhash64("vec_id"), f"{own}_parts")).withColumn(
            f"{other}_part", copies).drop("row_parts", "query_parts")

    group = ["place", "row_part", "query_part"]
    return deal(rows, "row", "query").groupBy(*group).cogroup(deal(queries, "query", "row").groupBy(*group)).applyInArrow(
        search, schema)
