"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.frames import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (a, b): node, component.

    In every round a node, and the node it points to, take the smallest
    label among the node's neighbours; then labels are followed one step. The
    number of rounds grows with the logarithm of the graph's width. Each round
    is written to the shared checkpoint folder, so lineage stays short.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "graph-edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "graph-labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("component").alias("low"))
        near = labels.join(near, labels.node == near.a).select("node", "component", "low")
        offers = near.select("node", F.least("component", "low").alias("offer")).union(
            near.filter("low < component").select("component", "low"))
        new = offers.groupBy("node").agg(F.min("offer").alias("to"))
        after = new.select(F.col("node").alias("to"), F.col("to").alias("next"))
        moved = new.join(after, "to").join(labels, "node").select(
            "node", F.col("next").alias("component"), (F.col("next") != F.col("component")).alias("moved"))
        moved = stored(moved, "graph-labels")
        labels = moved.select("node", "component")
        if moved.filter("moved").isEmpty():
            return labels
