"""Connected components of a graph held in a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.sinks.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from every node that has an edge.

    ``edges`` has the long columns ``a`` and ``b``; direction, repeats and loops do not
    matter. Returns ``node`` and ``component``. Each round hangs every node's larger
    neighbours, then its smaller ones, below the smallest node known around it, so the
    number of rounds grows with the logarithm of the longest path. Edges stay distributed;
    the driver sees one row of counts per round.
    """
    forest = stage(_downward(edges, "a", "b"), "components")
    before = None
    while True:
        now = forest.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return forest.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                forest.select("b", "b").distinct()
            )
        before = now
        forest = stage(_hang_smaller(_hang_larger(forest)), "components")


def _downward(df: DataFrame, x: str, y: str) -> DataFrame:
    """Distinct edges from the larger node ``a`` to the smaller node ``b``, without loops."""
    return (
        df.filter(F.col(x) != F.col(y))
        .select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
        .distinct()
    )


def _hang_larger(forest: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = forest.select("a", "b").union(forest.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
    least = least.select("hub", F.least("hub", "low").alias("low"))
    # Every edge a > b lists a as the larger neighbour of b.
    return _downward(forest.join(least, forest.b == least.hub), "a", "low")


def _hang_smaller(forest: DataFrame) -> DataFrame:
    """Link each node's smaller neighbours, and the node itself, to the smallest of them."""
    least = forest.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
    joined = forest.join(least, forest.a == least.hub)
    return _downward(
        joined.select(F.col("b").alias("x"), "low").union(least.select("hub", "low")), "x", "low"
    )
