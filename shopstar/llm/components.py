"""Connected components of a graph with few links per node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm.common import attach, stored


def connected(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each linked node can reach.

    `links` has columns a and b. In every round a node takes the smallest root
    among its neighbours and the root of its own root, so paths of length n
    take about log n rounds. Each round is written to the shared folder; nodes
    are never gathered. Roots with many nodes are looked up by broadcast.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = stored(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
        .select("node", F.least("node", "b").alias("root"), F.lit(True).alias("changed")),
        "roots",
    )
    total = roots.count()
    while not roots.where("changed").isEmpty():
        now = roots.select("node", "root")
        near = (
            both.join(now.select(F.col("node").alias("b"), F.col("root").alias("near")), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        )
        above = now.groupBy("root").agg(F.count("*").alias("n")).join(
            now.select(F.col("node").alias("root"), F.col("root").alias("above")), "root")
        roots = stored(
            attach(now, above, "root", "n", total).join(near, "node")
            .select("node", F.least("root", "near", "above").alias("to"), "root")
            .select("node", F.col("to").alias("root"), (F.col("to") != F.col("root")).alias("changed")),
            "roots",
        )
    return roots.select("node", "root")
