"""Connected components of a graph given as links between 64-bit node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.saved import saved


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``): the smallest node it can reach.

    Alternates two rewrites of the links until nothing changes: every larger neighbour of a
    node is tied to the smallest neighbour, then every smaller one is. Chains shorten by half,
    so the passes grow with the logarithm of the longest chain. A node's links meet its
    smallest neighbour in a join, never in one list, so a node may have any number of them.
    """

    def retied(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges if not larger else edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
        least = least.select("node", F.least("node", "m").alias("m"))
        near = both.join(least, both["a"] == least["node"])
        if larger:
            return near.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        tied = near.select(F.col("b").alias("a"), F.col("m").alias("b"))
        return tied.union(least.select("node", "m")).where("a > b").distinct()

    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state = None
    while True:
        edges = saved(retied(retied(edges, larger=True), larger=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
