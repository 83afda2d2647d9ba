"""Connected components of a link table by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ticksmith.llm.shared_store import saved


def _large_star(links: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at the smallest node next to it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(
        "a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"),
                                                        F.col("low").alias("b")).where("a <> b")


def _small_star(links: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.withColumnRenamed("low", "b")).where("a <> b")


def components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of links (a, b); root is its smallest reachable node.

    Nodes that are their own root have no row. Each round is written to the shared
    folder; the number of rounds grows with the logarithm of the graph's size.
    """
    current, before = links.select("a", "b").where("a <> b"), None
    while True:
        current = saved(_small_star(_large_star(current)).distinct(), "stars")
        state = current.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
