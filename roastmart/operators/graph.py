"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastmart.sources.tables import stored


def _state(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and the least node of its component, for every node of ``links`` (``a``, ``b``).

    Two steps take turns until nothing changes: every node hands its larger neighbours, then
    its smaller ones, to the least node it knows.  The number of turns grows with the
    logarithm of the longest chain.  Steps are joins and minima, so a node with very many
    neighbours is no group in memory.  Nodes linked to none but themselves are components too.
    """
    ordered = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    alone = ordered.where("a = b").select("a")
    edges = ordered.where("a != b")
    before, state = None, _state(edges)
    while state[0] and state != before:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        small = large.join(large.groupBy("a").agg(F.min("b").alias("m")), "a")
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", "m")).where("a != b").distinct()
        edges = stored(small, "links")
        before, state = state, _state(edges)
    hung = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = edges.select("b").union(alone).distinct().join(edges.select(F.col("a").alias("b")), "b", "left_anti")
    return hung.unionByName(roots.select(F.col("b").alias("node"), F.col("b").alias("root")))
