"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.storage import stored


def fewer_edges(edges: DataFrame) -> DataFrame:
    """Edges (a, b) that connect the same nodes, without most of those inside a dense group.

    Of its smaller neighbours a node stays linked with the smallest alone, and the others are linked
    with that one instead.  Nodes of a group have most neighbours in common, so these links coincide.
    """
    ordered = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    smallest = ordered.withColumn("least", F.min("a").over(Window.partitionBy("b")))
    return smallest.select(F.col("least").alias("a"), F.when(F.col("a") == F.col("least"), F.col("b")).otherwise(F.col("a")).alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it is connected to.

    Each round a node takes the smallest label among its neighbours, then that label's own
    label, so labels travel over doubling distances.  Rounds end when none changes.  Labels are
    stored after each round; nodes without an edge have no row.
    """
    few = stored(fewer_edges(fewer_edges(edges)), "edges")
    both = few.union(few.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).withColumnRenamed("a", "node"), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        step = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("label").alias("old"), F.least("label", "near").alias("new"))
        jump = labels.select(F.col("node").alias("new"), F.col("label").alias("further"))
        moved = stored(step.join(jump, "new", "left").select("node", "old", F.least("new", F.coalesce("further", "new")).alias("label")), "labels")
        labels = moved.select("node", "label")
        if moved.where("old <> label").isEmpty():
            return labels
