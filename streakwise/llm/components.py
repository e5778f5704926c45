"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streakwise.llm import staging


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node that has a link.

    ``links`` has long columns ``a`` and ``b``.  Two steps alternate until
    nothing changes: each node hands its larger neighbours, then its smaller
    ones, to the smallest neighbour it knows.  Links only ever shrink towards
    stars, the number of rounds grows with the logarithm of the longest
    chain, and each round's table is kept in the shared folder.
    """

    def hooked(edges: DataFrame, larger: bool) -> DataFrame:
        """Link neighbours of each node to the smallest of the node and its neighbours."""
        if larger:
            both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        else:
            both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("m", "a"))
        moved = both.join(least, "a")
        if larger:
            moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            moved = moved.select("b", F.col("m")).toDF("a", "b").union(least.select("a", "m").toDF("a", "b"))
        return moved.where(F.col("a") != F.col("b")).distinct()

    def summary(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())

    edges = staging.staged(links.select("a", "b").where("a != b").distinct())
    before = None
    while (now := summary(edges)) != before:
        before = now
        edges = staging.staged(hooked(hooked(edges, larger=True), larger=False))
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(roots.select("root", "root").distinct())
