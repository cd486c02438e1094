"""Connected components of a table of links, in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.workspace import checkpointed


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for all nodes of links ``a``, ``b``.

    Each round links every node's neighbours to the smallest of them, first
    its larger ones and then its smaller ones, until nothing changes.  The
    number of links never grows, and a node with many links costs one
    aggregate row per task.
    """

    def toward_smallest(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.unionAll(edges.select("b", "a")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        kept = both.where("other > node") if larger else both.where("other < node").unionAll(
            edges.select(F.greatest("a", "b").alias("node"), F.greatest("a", "b").alias("other")).distinct()
        )
        moved = kept.join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
        return moved.where("a != b").distinct()

    edges = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    while True:
        moved = checkpointed(toward_smallest(toward_smallest(edges, True), False))
        if moved.exceptAll(edges).isEmpty() and edges.exceptAll(moved).isEmpty():
            break
        edges = moved
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionAll(edges.select("b", "b").distinct())
