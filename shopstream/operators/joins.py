"""Joins of clicks to user tables on the user id string.

User ids are compared as exact strings: ``'01'`` does not match ``'1'`` and
an empty id (an anonymous click) matches nothing.  Anonymous clicks are
removed before the join; they are the largest group of the log (crawler
traffic has no user id), so keeping them out also keeps the join free of
that hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.session import new_version

JOIN_COLUMNS = ["uid", "guid", "url", "label"]


def _users(users: DataFrame) -> DataFrame:
    return (users.select(F.col("uid").cast("string").alias("uid"),
                         F.col("label").cast("string").alias("label"))
            .where(F.col("uid") != ""))


def join_clicks_users(clicks: DataFrame, users: DataFrame, *,
                      small_users: bool = False) -> DataFrame:
    """Inner join of clicks (uid, guid, url) to users (uid, label).

    ``small_users=True`` broadcasts the user side; use it only for a table
    of known, bounded size (such as one built from literal values).  A
    growing user table is left to the planner, which broadcasts it only when
    its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
    (checked again at run time by adaptive execution) and otherwise plans a
    sort-merge join with skew splitting.
    """
    c = clicks.select("uid", "guid", "url").where(F.col("uid") != "")
    u = _users(users)
    if small_users:
        u = F.broadcast(u)
    return c.join(u, "uid", "inner").select(*JOIN_COLUMNS)


def users_from_values(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    """A small (uid, label) table built from literal values."""
    return spark.createDataFrame(rows, "uid string, label string")


#: A user id with more than this share of the clicks is stored apart from the buckets.
FREQUENT_SHARE = 0.01


def frequent_users(clicks: DataFrame, share: float = FREQUENT_SHARE) -> list[str]:
    """User ids with more than ``share`` of all clicks that have one; there are at most 1 / ``share``."""
    counts = clicks.where("uid != ''").groupBy("uid").count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    return sorted(r.uid for r in counts.where(F.col("count") > share * total).select("uid").collect())


def store_clicks_bucketed(clicks: DataFrame, table: str, base: str, buckets: int = 10,
                          frequent: list[str] | None = None) -> str:
    """Store clicks once, hash-bucketed by uid, as catalog table ``table``.

    The files go to a new version folder under ``base`` (returned); a rerun
    points the table at the new version and leaves the old files in place.
    ``date`` is kept, so daily reports can use the store too.  Later joins on
    uid read the buckets in place and shuffle only the other side.

    Two kinds of clicks would overfill their bucket and get partitions of
    their own.  Anonymous clicks (``has_uid = false``) are not read by uid
    joins.  Clicks of ``frequent`` users (``is_frequent = true``; by default
    those that ``frequent_users`` finds) join to so few users that these can
    be broadcast, and so spread over any number of tasks.
    """
    path = new_version(base)
    frequent = frequent_users(clicks) if frequent is None else frequent
    (_in_buckets(clicks, buckets, frequent).write.mode("overwrite").format("parquet")
     .partitionBy("has_uid", "is_frequent").bucketBy(buckets, "uid").sortBy("uid")
     # Overwrite replaces only the catalog entry: the table is external, its
     # earlier version's files stay where they are, and ``path`` is new.
     .option("path", path).saveAsTable(table))
    return path


def _in_buckets(clicks: DataFrame, buckets: int, frequent: list[str]) -> DataFrame:
    # Gathered by bucket first, a bucket is a few files and not one for each task of the scan.
    return (clicks.select("uid", "date", "guid", "url", (F.col("uid") != "").alias("has_uid"),
                          F.col("uid").isin(frequent).alias("is_frequent"),
                          F.pmod(F.hash("uid"), F.lit(buckets)).alias("_bucket"))
            .hint("rebalance", "has_uid", "is_frequent", "_bucket").drop("_bucket"))


def add_clicks_bucketed(clicks: DataFrame, table: str, buckets: int = 10) -> None:
    """Add new clicks to the stored ones, which are left as they are.

    User ids stay where they are: only those already frequent count as such.
    """
    stored = clicks.sparkSession.table(table)
    frequent = [r.uid for r in stored.where("has_uid AND is_frequent").select("uid").distinct().collect()]
    (_in_buckets(clicks, buckets, frequent).write.mode("append").format("parquet")
     .partitionBy("has_uid", "is_frequent").bucketBy(buckets, "uid").sortBy("uid").saveAsTable(table))


def join_bucketed_clicks(clicks: DataFrame, users: DataFrame) -> DataFrame:
    """Join the stored, bucketed clicks to users without reshuffling the clicks."""
    users = _users(users)
    often = clicks.where("has_uid AND is_frequent")
    # At most 1 / FREQUENT_SHARE users.
    few = users.join(often.select("uid").distinct(), "uid", "left_semi")
    return (clicks.where("has_uid AND NOT is_frequent").join(users, "uid", "inner").select(*JOIN_COLUMNS)
            .union(often.join(F.broadcast(few), "uid", "inner").select(*JOIN_COLUMNS)))
