"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.session import materialize


def connect(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: rows (node, root), from rows (a, b).

    Each pass hangs the larger neighbours of every node, then its smaller ones, under its smallest neighbour, until
    all nodes hang directly under the smallest node of their component.  A node's neighbours are never gathered:
    their minimum is an aggregate that is joined back.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        pairs = materialize(pairs, "components")
        seen = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = seen
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        above = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = above.groupBy("a").agg(F.min("b").alias("m"))
        below = above.join(lowest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = below.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct()
