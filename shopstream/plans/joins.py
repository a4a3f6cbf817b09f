"""Jobs joining parsed clicks of the raw log to user tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import joins
from shopstream.operators.preview import preview
from shopstream.operators.traffic import daily_pv_uv
from shopstream.plans.click_store import stored_clicks
from shopstream.plans.reports import track_clicks
from shopstream.session import table_path

# The seven literal users of the small-table join: (uid, label).
LITERAL_USERS = [("1", "1str"), ("2", "2str"), ("3", "3str"), ("4", "4str"),
                 ("5", "5str"), ("6", "6str"), ("7", "7str")]


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "site_users"))


def click_user_join_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed click (page view or not) joined to ``site_users`` on uid."""
    return joins.join_clicks_users(track_clicks(spark, data_dir), _users(spark, data_dir))


def click_user_join_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click-to-user join against clicks stored once in 10 uid buckets.

    The store serves all further joins on uid, also those of later sessions.
    """
    return joins.join_bucketed_clicks(stored_clicks(spark, data_dir), _users(spark, data_dir))


def click_join_literal_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks joined to a seven-row user table built from literal values."""
    users = joins.users_from_values(spark, LITERAL_USERS)
    return joins.join_clicks_users(track_clicks(spark, data_dir), users, small_users=True)


def join_preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 20 rows of the click-to-user join, in no defined order."""
    return preview(click_user_join_report(spark, data_dir), 20)


_CLICKS_SQL = """
    SELECT coalesce(p[19], '') AS uid, p[6] AS guid, p[2] AS url
    FROM (SELECT string_split(value, chr(9)) AS p FROM track_lines WHERE length(value) > 0) s
    WHERE length(p[18]) >= 10
"""

CLICK_USER_JOIN_SQL = f"""
SELECT c.uid, c.guid, c.url, u.label
FROM ({_CLICKS_SQL}) c JOIN site_users u ON c.uid = u.uid
WHERE c.uid <> ''
"""

CLICK_JOIN_LITERAL_USERS_SQL = f"""
SELECT c.uid, c.guid, c.url, u.label
FROM ({_CLICKS_SQL}) c
JOIN (VALUES ('1', '1str'), ('2', '2str'), ('3', '3str'), ('4', '4str'),
             ('5', '5str'), ('6', '6str'), ('7', '7str')) u(uid, label)
  ON c.uid = u.uid
"""


def label_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and visitors per day and membership label.

    Clicks are joined to ``site_users`` on the exact uid string; labels are
    trimmed and lower-cased, and users without one count as ``unlabelled``.
    Anonymous clicks and clicks of unknown users are left out.
    """
    clicks = track_clicks(spark, data_dir).where(F.col("url") != "")
    users = _users(spark, data_dir).select(
        "uid", F.coalesce(F.nullif(F.lower(F.trim("label")), F.lit("")),
                          F.lit("unlabelled")).alias("label"))
    joined = clicks.where(F.col("uid") != "").join(users, "uid", "inner")
    return daily_pv_uv(joined, ("date", "label")).select("date", "label", "uv", "pv")


LABEL_TRAFFIC_REPORT_SQL = """
SELECT date, coalesce(nullif(lower(trim(u.label)), ''), 'unlabelled') AS label,
       count(DISTINCT guid) AS uv, count(*) AS pv
FROM (SELECT substr(p[18], 1, 10) AS date, p[6] AS guid, p[2] AS url,
             coalesce(p[19], '') AS uid
      FROM (SELECT string_split(value, chr(9)) AS p FROM track_lines
            WHERE length(value) > 0) s
      WHERE length(p[18]) >= 10) c
JOIN site_users u ON c.uid = u.uid
WHERE c.url <> '' AND c.uid <> ''
GROUP BY 1, 2
"""
