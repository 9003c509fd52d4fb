"""Connected components of a link table, in DataFrame steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.plans.common import write_and_read


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b): root is the lowest node that links lead to.

    Each round moves every node's links to its lowest neighbour, first for higher neighbours and then for lower
    ones, until nothing changes: the links then form stars. Rounds are written, so a lost executor repeats one at most.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = write_and_read(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links")
    before = state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.withColumnRenamed("low", "b")).distinct())
        edges = write_and_read(small, "links")
        if (after := state(edges)) == before:
            roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = after
