"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.corpus import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a long, b long``).

    The component is the smallest node that can be reached. Large-star and
    small-star steps alternate until each node hangs directly below the
    smallest node of its component. Both steps are a minimum by key and a
    join, so a node with any number of neighbours is never gathered in one
    place; every round is stored, and only counts reach the driver.

    Edges may repeat and come in either direction; loops and edges with a
    null end are ignored. Without edges the result is empty.
    """
    tree = stored(
        edges.select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent"))
        .where("a is not null and b is not null and a <> b").distinct(), "edges")
    while True:
        # Large star: what hangs below a node moves to that node's smallest neighbour.
        lowest = tree.groupBy(F.col("child").alias("parent")).agg(F.min("parent").alias("least"))
        tree = (
            tree.join(lowest, "parent", "left")
            .select("child", F.coalesce("least", "parent").alias("parent")).distinct()
        )
        # Small star: a node and its smaller neighbours move below the smallest of them.
        lowest = tree.groupBy("child").agg(F.min("parent").alias("least"))
        tree = stored(
            tree.join(lowest, "child")
            .select(F.explode(F.array("child", "parent")).alias("child"), F.col("least").alias("parent"))
            .where("child <> parent").distinct(), "stars")
        shape = tree.agg(F.count("*").alias("edges"), F.count_distinct("child").alias("children")).first()
        if shape["edges"] == shape["children"]:
            inner = tree.join(tree.select(F.col("child").alias("parent")), "parent", "left_semi")
            if inner.isEmpty():
                break
    roots = tree.select(F.col("parent").alias("node")).distinct()
    return tree.select(F.col("child").alias("node"), F.col("parent").alias("component")).unionByName(
        roots.withColumn("component", F.col("node")))
