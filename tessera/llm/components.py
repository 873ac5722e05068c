"""Connected components of a large undirected graph, as joins over its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.ordering import checkpointed


def _roots(parents: DataFrame) -> DataFrame:
    """Follow ``node -> parent`` links (parents are smaller) to their ends, doubling the reach each time."""
    while True:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        jumped = checkpointed(parents.join(up, "parent", "left"))
        parents = jumped.select("node", F.coalesce("above", "parent").alias("parent"))
        if jumped.where("above is not null").isEmpty():
            return parents


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges(a, b)`` that is not the smallest of its component.

    Every node hangs itself under its smallest neighbour, trees shrink to their
    roots, and edges between different trees are handled again, so the number of
    steps grows with the logarithm of the graph's size.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    labels = None
    while True:
        parents = _roots(checkpointed(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))))
        if labels is None:
            labels = parents.select("node", F.col("parent").alias("root"))
        else:
            moved = parents.select(F.col("node").alias("root"), F.col("parent").alias("new_root"))
            kept = labels.join(moved, "root", "left").select("node", F.coalesce("new_root", "root").alias("root"))
            labels = kept.unionByName(parents.select("node", F.col("parent").alias("root"))
                                      .join(labels.select("node"), "node", "left_anti"))
        labels = checkpointed(labels)
        for end in ("a", "b"):
            to = parents.select(F.col("node").alias(end), F.col("parent").alias("to"))
            links = links.join(to, end, "left").withColumn(end, F.coalesce("to", end)).drop("to")
        links = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                             .where("a > b").distinct())
        if links.isEmpty():
            return labels
