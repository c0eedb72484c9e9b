"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.groups import with_group
from riskloom.session import materialize


def _to_lowest(edges: DataFrame, number: int) -> DataFrame:
    """Tie the higher neighbours of each node to the lowest node among its neighbours and itself."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("edges"))
    higher = with_group(both.filter("b > a"), lowest, ["a"], "edges", 2 * number, "inner")
    return higher.select(F.col("b").alias("a"), F.least("a", "low").alias("b"))


def _lower_together(edges: DataFrame, number: int) -> DataFrame:
    """Tie each node and its lower neighbours to the lowest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("edges"))
    lower = with_group(edges, lowest, ["a"], "edges", number, "inner").filter("b > low")
    return lower.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", F.col("low").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """(node, root) of every node that has an edge (a, b); the root is the component's lowest node.

    Both steps keep components together and shorten paths, so that the number of rounds grows with
    the logarithm of the longest path.  No step gathers the neighbours of a node in one place.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    edges, before = materialize(edges, "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = materialize(_to_lowest(edges, state[0]).distinct(), "edges")
        edges = materialize(_lower_together(edges, edges.count()).distinct(), "edges")
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
