"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmlens.plans.storage import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``, two long columns.

    A component is named by its smallest node.  Each round, every node takes the smallest
    name among its own and its neighbours', then the name of the node so named, which
    shortens long chains quickly.  Rounds are checkpointed, so a lost executor costs one
    round at most.  An empty table of links gives an empty result; a node linked only
    with itself is its own component.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    named = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    named = named.select("node", F.least("node", "component").alias("component")).checkpoint()
    while True:
        around = (
            both.join(named.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        nearest = named.join(around, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("component")
        )
        parents = named.select(F.col("node").alias("component"), F.col("component").alias("parent"))
        after = (
            nearest.join(parents, "component")
            .select("node", "before", F.least("component", "parent").alias("component"))
            .checkpoint()
        )
        named = after.select("node", "component")
        if after.filter("component <> before").isEmpty():
            return named
