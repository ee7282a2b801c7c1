"""Connected components of a graph held in a DataFrame.

Every round lets each node point its larger neighbours, and then its smaller
ones, at the least node it knows. Chains halve each time, so the rounds grow
with the logarithm of the longest path. Edges stay distributed; each round is
written to the shared folder, which keeps plans short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.scratch import Scratch


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))


def _large(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.join(_least(both), "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _small(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    joined = down.join(_least(down), "a")
    return (joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(joined.select("a", F.col("least").alias("b"))).where("a <> b").distinct())


def connected_components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``node, root`` for every node with an edge; ``root`` is the least node reachable."""
    edges = scratch.save(edges.select("a", "b").where("a <> b").distinct(), f"{name}-0")
    mark, turn = None, 0
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == mark:
            break
        mark, turn = tuple(found), turn + 1
        edges = scratch.save(_small(_large(edges)), f"{name}-{turn}")
        scratch.drop(f"{name}-{turn - 2}")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
