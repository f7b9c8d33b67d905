"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intake.llm.tables import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b: long) to (node, component): the smallest node that each node reaches.

    Alternates the large-star and small-star steps: every node hands its
    neighbours to its smallest neighbour, until each component is a star around
    its smallest node.  The rounds grow with the logarithm of the longest path.
    Minima are aggregated before the shuffle and joined back, so a node with very
    many links is never gathered in one task.  Nodes without links are absent;
    links from a node to itself and repeated links change nothing.
    """
    edges = stage(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links")
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if mark == before or not mark[0]:
            break
        before = mark
        edges = stage(_small_star(_large_star(edges)), "links")
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(edges.select("v", "v").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest of its neighbours and itself."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy(F.col("u").alias("w")).agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (both.join(least, F.col("u") == F.col("w")).where("v > u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    least = edges.groupBy(F.col("u").alias("w")).agg(F.min("v").alias("m"))
    moved = edges.join(least, F.col("u") == F.col("w")).where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("w", "m")).distinct()
