"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.session import stored


def _towards_smallest(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Each node's ``neighbours`` and the node itself, tied to the smallest of them."""
    least = neighbours.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved, least.select("a", F.col("low").alias("b"))


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """The smallest node reachable from each node of ``links`` (columns a, b): columns node, component.

    Works by alternating two steps until nothing changes: tie every larger neighbour of a node to
    the smallest node around it, then do the same with the smaller neighbours. The number of
    steps grows with the logarithm of the longest path. A node with very many links is only ever
    summarised and joined, never gathered in one place. Nodes without a link to another node are
    not returned.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
            ).distinct()
        seen = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large, _ = _towards_smallest(both.where("b > a"), both)
        large = large.where("a <> b").distinct()
        small, own = _towards_smallest(large, large)
        edges = stored(small.union(own).where("a <> b").distinct(), name)
