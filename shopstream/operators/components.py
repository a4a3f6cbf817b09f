"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Label each node of ``edges`` (a, b) with the smallest node it is connected to.

    Nodes may be of any type that sorts.  Every round takes the smallest label
    among the neighbours and then that node's own label, so long chains
    shorten by halves; the last round is the one in which no label falls.
    Each round is written below ``folder``, a new folder on shared storage,
    which keeps plans short and lets lost executors be replaced.  Returns
    (node, component).
    """
    spark = edges.sparkSession
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    both = both.union(both.select("other", "node")).where("node != other")
    both.write.parquet(f"{folder}/edges")
    both = spark.read.schema(both.schema).parquet(f"{folder}/edges")
    near = both.groupBy("node").agg(F.min("other").alias("low"))
    labels = near.select("node", F.col("node").alias("was"), F.least("node", "low").alias("component"))
    step = 0
    while True:
        parents = labels.select(F.col("node").alias("component"), F.col("component").alias("parent"))
        labels = labels.join(parents, "component").select(
            "node", F.col("parent").alias("component"), (F.col("parent") < F.col("was")).alias("fell"))
        labels.write.parquet(f"{folder}/round-{step}")
        labels = spark.read.schema(labels.schema).parquet(f"{folder}/round-{step}")
        if labels.where("fell").isEmpty():
            return labels.select("node", "component")
        step += 1
        near = (both.join(labels.select(F.col("node").alias("other"), "component"), "other")
                .groupBy("node").agg(F.min("component").alias("low")))
        labels = labels.join(near, "node").select(
            "node", F.col("component").alias("was"), F.least("component", "low").alias("component"))
