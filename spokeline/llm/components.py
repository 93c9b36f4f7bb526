"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Every round each node takes the smallest label among its neighbours, then the label of that
    label, so long chains shorten quickly. Labels are minima, combined before they are shuffled: a
    node with very many links is never gathered in one task.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("near"))
    both = both.union(both.select("near", "node")).where("node != near").distinct().checkpoint()
    labels = both.groupBy("node").agg(F.min("near").alias("near")).select("node", F.least("node", "near").alias("component")).checkpoint()
    while True:
        of_near = labels.select(F.col("node").alias("near"), F.col("component").alias("seen"))
        seen = both.join(of_near, "near").groupBy("node").agg(F.min("seen").alias("seen"))
        lower = labels.join(seen, "node").select("node", F.col("component").alias("old"), F.least("component", "seen").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("beyond"))
        new = lower.join(jump, "component", "left").select("node", "old", F.least("component", "beyond").alias("component")).checkpoint()
        if new.where("component < old").isEmpty():
            return new.select("node", "component")
        labels = new.select("node", "component")
