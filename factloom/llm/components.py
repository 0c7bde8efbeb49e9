"""Connected components of a large graph by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factloom.llm.shared import saved


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie the larger neighbours of every node to its smallest neighbour."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
    return moved.union(least).distinct()


def connected(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (two id columns).

    The component is its smallest node.  Each step is a grouping and a join,
    so a node with very many edges is never gathered in one place.  The
    number of steps grows with the logarithm of the largest component.
    """
    a, b = edges.columns
    state = saved(edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "edges")
    mark = None
    while True:
        now = state.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark or not now[0]:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                state.select("b", "b").distinct())
        mark = now
        state = saved(_small_star(_large_star(state)), "edges")
