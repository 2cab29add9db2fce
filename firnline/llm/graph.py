"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firnline.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for all nodes of ``edges`` (a, b), of type long.

    Alternates large-star and small-star steps, which hang every node on the
    smallest neighbour it knows, until the edges no longer change.
    """
    def stars(pairs: DataFrame) -> DataFrame:
        """Each node with all its neighbours, and the smallest of them and itself."""
        least = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        return pairs.join(least, "a")

    def mark(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "component_edges")
    before = None
    while (now := mark(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = stars(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = stars(large)
        small = small.select("b", "least").unionByName(small.select(F.col("a").alias("b"), "least"))
        edges = stored(small.filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .distinct(), "component_edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
