"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): each node of `edges` (a, b) with the smallest node that it is linked to.

    Every step hangs the neighbours of each node on the smallest of them,
    first the larger ones, then the smaller ones, until the graph is a set of
    stars. The number of steps grows with the logarithm of the longest chain.
    Links stay in tables: only a count and a checksum reach the driver. Nodes
    without links do not appear; an empty table gives no rows.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before, after = None, _fingerprint(edges)
    while before != after:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        edges = (
            smaller.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b"))).where("a != b").distinct().checkpoint()
        )
        before, after = after, _fingerprint(edges)
    found = edges.groupBy("a").agg(F.min("b").alias("component"))
    return found.select(F.col("a").alias("node"), "component").union(found.select("component", "component").distinct())
