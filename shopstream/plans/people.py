"""Who is behind the visitor cookies: cookies of one person, and what registered users do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators.components import connected_components
from shopstream.plans.click_store import buckets_for, stored_clicks
from shopstream.plans.reports import TRACK_CLICKS_SQL, track_clicks
from shopstream.session import run_dir, table_path
from shopstream.sources.warehouse import read_track_log


def cookie_identities(clicks: DataFrame) -> DataFrame:
    """Each cookie with each user id and session id that it was seen with, once (guid, identity)."""
    ids = F.array(F.concat(F.lit("user "), F.nullif("uid", F.lit(""))),
                  F.concat(F.lit("session "), F.nullif("sessionid", F.lit(""))))
    # A busy visitor has very many clicks but few of these, so they are counted out before anything is joined.
    return (clicks.where("guid != ''").select("guid", F.explode(ids).alias("identity"))
            .where("identity IS NOT NULL").distinct())


def shared_identities(seen: DataFrame) -> DataFrame:
    """Links (a, b) between cookies that share an identity in ``seen`` (guid, identity).

    All cookies of an id are tied to the smallest of them, which connects the
    same cookies as all pairs would, with one link each.
    """
    shared = (seen.groupBy("identity").agg(F.min("guid").alias("a"), F.max("guid").alias("top"))
              .where("a < top").drop("top"))
    return seen.join(shared, "identity").where("guid != a").select("a", F.col("guid").alias("b")).distinct()


def group_cookies(clicks: DataFrame, folder: str) -> DataFrame:
    """Each cookie of ``clicks`` with its person, named by the smallest cookie, and that person's number of cookies.

    ``folder`` is a new folder on shared storage for the rounds of the search.
    """
    cookie_identities(clicks).write.parquet(f"{folder}/identities")
    seen = clicks.sparkSession.read.schema("guid STRING, identity STRING").parquet(f"{folder}/identities")
    people = connected_components(shared_identities(seen), folder).select(
        F.col("node").alias("guid"), F.col("component").alias("person_id"))
    cookies = clicks.where("guid != ''").select("guid").distinct()
    named = cookies.join(people, "guid", "left").select("guid", F.coalesce("person_id", "guid").alias("person_id"))
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("guids"))
    return named.join(sizes, "person_id", "left").select(
        "guid", "person_id", F.coalesce("guids", F.lit(1)).cast("bigint").alias("guids"))


def visitor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor cookie of the log with the person it belongs to, by shared user ids and sessions."""
    return group_cookies(track_clicks(spark, data_dir), run_dir(spark, "visitor_identity_groups", data_dir))


def user_activity(users: DataFrame, clicks: DataFrame, log: DataFrame) -> DataFrame:
    """Every user with page views, active days and orders; users without any have zeros."""
    views = (clicks.where("uid != '' AND url != ''").groupBy("uid", "date").agg(F.count(F.lit(1)).alias("views"))
             .groupBy("uid").agg(F.sum("views").alias("page_views"), F.count(F.lit(1)).alias("active_days"),
                                 F.min("date").alias("first_date"), F.max("date").alias("last_date")))
    orders = (log.where("enduserid != '' AND ordercode != ''").select(F.col("enduserid").alias("uid"), "ordercode")
              .distinct().groupBy("uid").agg(F.count(F.lit(1)).alias("orders")))

    def count(name):
        return F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return (users.select("uid", "label").join(views, "uid", "left").join(orders, "uid", "left")
            .select("uid", "label", count("page_views"), count("active_days"), "first_date", "last_date",
                    count("orders")))


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views, active days and orders of every registered user, from clicks stored once by user id."""
    return user_activity(spark.read.parquet(table_path(data_dir, "site_users")),
                         stored_clicks(spark, data_dir, buckets_for(spark, data_dir)).where("has_uid"),
                         read_track_log(spark, table_path(data_dir, "track_log")))


# The profile in DuckDB SQL.
USER_ACTIVITY_SQL = f"""
WITH v AS (SELECT uid, count(*) AS page_views, count(DISTINCT date) AS active_days, min(date) AS first_date,
                  max(date) AS last_date FROM ({TRACK_CLICKS_SQL}) c WHERE url <> '' AND uid <> '' GROUP BY uid),
o AS (SELECT enduserid AS uid, count(DISTINCT ordercode) AS orders FROM track_log
      WHERE ordercode <> '' AND enduserid <> '' GROUP BY ALL)
SELECT u.uid, label, coalesce(page_views, 0) AS page_views, coalesce(active_days, 0) AS active_days,
       first_date, last_date, coalesce(orders, 0) AS orders
FROM site_users u LEFT JOIN v ON u.uid = v.uid LEFT JOIN o ON u.uid = o.uid
"""
