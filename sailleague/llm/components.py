"""Connected components of an edge table, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sailleague.llm.packed import write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node reachable from each node of the edges (``a``, ``b``), as ``node`` and ``label``.

    Each round gives a node the least label among its neighbours, then the label
    of that label, so distances halve.  Labels are written after each round.
    """
    both = write_table(edges.select("a", "b").union(edges.select("b", "a")).filter("a != b").distinct(), "edges")
    labels = write_table(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("label")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        nearer = labels.join(near, labels["node"] == near["a"]).select("node", "label", F.least("label", "near").alias("new"))
        further = labels.select(F.col("node").alias("new"), F.col("label").alias("next"))
        found = nearer.join(further, "new").select("node", F.col("label").alias("old"), F.least("new", "next").alias("label"))
        found = write_table(found, "labels")
        labels = found.select("node", "label")
        if found.filter("old != label").isEmpty():
            return labels
