"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.llm.lineage import cut


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``(node, component)``: each linked node with the smallest node it can reach.

    Every round gives a node the smallest label among its neighbours and then
    that label's own label, so labels travel ever longer ways.  Rounds end when
    no label changes.  A link of a node to itself makes it a component.
    """
    both = links.select(F.col(left).alias("node"), F.col(right).alias("other"))
    both = cut(both.union(both.select("other", "node")).distinct())
    labels = cut(both.groupBy("node").agg(F.min("other").alias("least"))
                 .select("node", F.least("node", "least").alias("component")))
    while True:
        seen = (both.join(labels.select(F.col("node").alias("other"), "component"), "other")
                .groupBy("node").agg(F.min("component").alias("near")))
        nearer = labels.join(seen, "node").select("node", "component", F.least("component", "near").alias("near"))
        onward = labels.select(F.col("node").alias("near"), F.col("component").alias("onward"))
        moved = cut(nearer.join(onward, "near").select(
            "node", F.least("near", "onward").alias("component"), (F.least("near", "onward") < F.col("component")).alias("moved")))
        labels = moved.select("node", "component")
        if moved.where("moved").isEmpty():
            return labels
