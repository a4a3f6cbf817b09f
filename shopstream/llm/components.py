"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Label each node of ``edges`` (a, b) with the smallest node it is connected to.

    Every round takes the smallest label among the neighbours and then that
    node's own label, so long chains shorten by halves.  Each round is written
    below ``folder``, a new folder on shared storage, which keeps plans short
    and lets lost executors be replaced.  Returns (node, component).
    """
    spark = edges.sparkSession
    # Both directions come from one row: edges that are worked out twice can differ between the two.
    both = edges.where("a != b").select(F.inline(F.array(*(
        F.struct(F.col(x).alias("node"), F.col(y).alias("other")) for x, y in ("ab", "ba")))))
    both.write.parquet(f"{folder}/edges")
    both = spark.read.schema("node long, other long").parquet(f"{folder}/edges")
    labels = both.groupBy("node").agg(F.min("other").alias("low")).select(
        "node", F.least("node", "low").alias("component"))
    done, total, step = False, None, 0
    while not done:
        if step:
            near = (both.join(labels.withColumnRenamed("node", "other"), "other")
                    .groupBy("node").agg(F.min("component").alias("low")))
            labels = labels.join(near, "node").select("node", F.least("component", "low").alias("component"))
        parents = labels.select(F.col("node").alias("component"), F.col("component").alias("parent"))
        labels = labels.join(parents, "component").select("node", F.col("parent").alias("component"))
        labels.write.parquet(f"{folder}/round-{step}")
        labels = spark.read.schema("node long, component long").parquet(f"{folder}/round-{step}")
        # Labels only ever fall, so an unchanged sum means that nothing moved.
        now = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        done, total, step = now == total, now, step + 1
    return labels


def components_of_sets(rows: DataFrame, classes: DataFrame, groups: DataFrame, folder: str,
                       most_frequent: int = 1000) -> DataFrame:
    """Add to each row (id, n_shingles, set_a, set_b) the ``component_id`` of its set.

    ``classes`` has (n_shingles, set_a, set_b, class, members) for each set that
    is not empty, and ``groups`` (node, component) for linked classes.  A row of
    neither a linked nor a repeated set is alone.  Sets with more than one in
    ``most_frequent`` of all rows are fewer than that many and are broadcast, so
    that their rows need not meet in one task.  ``folder`` is a new folder.
    """
    spark, same = rows.sparkSession, ["n_shingles", "set_a", "set_b"]
    named = (classes.select(*same, "class", "members").join(groups.withColumnRenamed("node", "class"), "class", "left")
             .where("members > 1 OR component IS NOT NULL")
             .select(*same, "members", F.coalesce("component", "class").alias("component")))
    named.write.parquet(folder)
    named = spark.read.schema(named.schema).parquet(folder)
    frequent = F.col("members") > rows.count() / most_frequent
    often = named.where(frequent).select(*same, F.col("component").alias("often"))
    others = named.where(~frequent).select(*(F.col(c).alias(f"_{c}") for c in same), "component")
    # Rows that need no further look get keys of their own, which match nothing and spread evenly.
    done = F.col("often").isNotNull() | (F.col("n_shingles") == 0)
    keyed = rows.select("id", *same).join(F.broadcast(often), same, "left").select(
        "id", "n_shingles", "often", F.when(done, -1).otherwise(F.col("n_shingles")).alias("_n_shingles"),
        F.when(done, F.col("id")).otherwise(F.col("set_a")).alias("_set_a"), F.col("set_b").alias("_set_b"))
    return keyed.join(others, [f"_{c}" for c in same], "left").select(
        "id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("often", "component", "id")).alias("component_id"))
