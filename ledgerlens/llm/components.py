"""Connected components of a link table of any size, by alternating star contraction.

Each step hangs every node's larger neighbours, then its smaller ones, below the smallest
node next to it.  Both are a grouped minimum and a join, so no component, however large, is
gathered in one place, and the number of steps grows with the logarithm of its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import cut


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    least = both.groupBy("hi").agg(F.least("hi", F.min("lo")).alias("root"))
    return (both.join(least, "hi").where(F.col("lo") > F.col("hi"))
            .select(F.col("lo").alias("hi"), F.col("root").alias("lo")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("hi").agg(F.min("lo").alias("root"))
    moved = (edges.join(least, "hi").where(F.col("lo") != F.col("root"))
             .select(F.col("lo").alias("hi"), F.col("root").alias("lo")))
    return moved.unionByName(least.select("hi", F.col("root").alias("lo"))).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node``, ``component``: for every node that a link joins to another one, the smallest
    node reachable from it.  Links may repeat, run either way, or join a node to itself."""
    edges = cut(links.where(F.col(left) != F.col(right))
                .select(F.greatest(left, right).alias("hi"), F.least(left, right).alias("lo")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        edges = cut(_small_star(_large_star(edges)))
    return (edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .unionByName(edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()))
