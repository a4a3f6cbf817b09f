"""Traffic reports over page views: visitors, page views and sessions.

Input rows are page views with at least ``guid`` and ``sessionid`` plus the
report keys (``date``, and ``hour`` for hourly reports).  A session is a
(keys, sessionid) group; it belongs to its greatest guid in code-point
order, so a session shared by two visitors counts for one of them.  NULL
session ids (warehouse data) form one group that counts page views but is
not a visit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.campaign import campaign_name
from shopstream.functions.text import utc_timestamp_from_text

# Log2 of the number of buckets of the distinct-visitor sketches: 2^14
# buckets give about 0.8% standard error, keeping every estimate well inside
# 5% of the exact count, in at most 16 KiB per group.
SKETCH_LG_K = 14


def distinct_estimate(col: str, lg_k: int = SKETCH_LG_K):
    """Estimated number of distinct values of ``col`` (HyperLogLog sketch).

    Values are prefixed with one character before sketching because the
    sketch skips empty strings, while an empty value is a value here.  The
    sketch starts sparse, so small groups stay small and cheap.
    """
    return F.hll_sketch_estimate(
        F.hll_sketch_agg(F.concat(F.lit("v"), F.col(col)), lg_k)).cast("double")


def session_rollup(page_views: DataFrame, keys: Sequence[str] = ("date",)) -> DataFrame:
    """One row per (keys, sessionid): the session's greatest guid and its page views.

    The guids of a session are first reduced to distinct (session, guid)
    pairs with counts, a hash aggregation that collapses repeated page views
    on the map side; only those pairs reach the string ``max``.
    """
    k = list(keys) + ["sessionid"]
    pairs = page_views.groupBy(*k, "guid").agg(F.count(F.lit(1)).alias("pv"))
    return pairs.groupBy(*k).agg(F.max("guid").alias("guid"),
                                 F.sum("pv").cast("bigint").alias("pv"))


def session_lengths(page_views: DataFrame, keys: Sequence[str] = ("date",)) -> DataFrame:
    """Per key: sessions, single-page sessions, and the average and longest
    session length in seconds, from each session's first to last page view.

    Event times are exact ``YYYY-MM-DD HH:MM:SS`` strings read as UTC; page
    views with other times count as views but not toward a length.
    """
    ts = utc_timestamp_from_text("tracktime")
    sessions = (page_views.groupBy(*keys, "sessionid")
                .agg(F.count(F.lit(1)).alias("pv"),
                     (F.unix_seconds(F.max(ts)) - F.unix_seconds(F.min(ts))).alias("seconds")))
    return sessions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("pv") == 1, F.lit(1))).alias("single_page_sessions"),
        F.avg("seconds").alias("avg_seconds"),
        F.max("seconds").alias("max_seconds"))


def visit_stats(sessions: DataFrame, keys: Sequence[str] = ("date",)) -> DataFrame:
    """Roll sessions up to uv, pv, second_num (sessions with >= 2 page views), visits."""
    return sessions.groupBy(*keys).agg(
        F.countDistinct("guid").alias("uv"),
        F.sum("pv").cast("bigint").alias("pv"),
        F.count(F.when(F.col("pv") >= 2, F.col("sessionid"))).alias("second_num"),
        F.count("sessionid").alias("visits"))


def daily_visit_stats(page_views: DataFrame, keys: Sequence[str] = ("date",)) -> DataFrame:
    """The daily visit report: uv, pv, second_num and visits per key."""
    return visit_stats(session_rollup(page_views, keys), keys)


def daily_pv_uv(page_views: DataFrame, keys: Sequence[str] = ("date",)) -> DataFrame:
    """Exact distinct visitors and page views per key, without sessions."""
    return page_views.groupBy(*keys).agg(
        F.countDistinct("guid").alias("uv"), F.count(F.lit(1)).alias("pv"))


def approx_pv_uv(page_views: DataFrame, keys: Sequence[str] = ("date",),
                 lg_k: int = SKETCH_LG_K) -> DataFrame:
    """HyperLogLog visitor estimate and exact page views per key.

    Sketches of bounded size are merged map-side, so a hot visitor or a huge
    day costs no more memory or shuffle than a small one.
    """
    return page_views.groupBy(*keys).agg(
        distinct_estimate("guid", lg_k).alias("uv_estimate"),
        F.count(F.lit(1)).alias("pv"))


def filter_url_like(page_views: DataFrame, pattern: str = "%sale%") -> DataFrame:
    """Rows whose URL matches a SQL ``LIKE`` pattern, case-sensitively.

    A ``%text%`` pattern becomes a plain substring test, which is cheap
    enough to run before any regular expression.
    """
    return page_views.where(F.col("url").like(pattern))


def campaign_views(page_views: DataFrame) -> DataFrame:
    """Page views of URLs containing 'sale' (case-sensitive), with their campaign.

    URLs with 'sale' but no campaign segment keep a NULL campaign.
    """
    return filter_url_like(page_views, "%sale%").withColumn("campaign", campaign_name("url"))


def campaign_traffic(page_views: DataFrame, keys: Sequence[str] = ("date",)) -> DataFrame:
    """Exact visitors and page views per key and campaign."""
    return daily_pv_uv(campaign_views(page_views), list(keys) + ["campaign"])


def approx_campaign_traffic(page_views: DataFrame, keys: Sequence[str] = ("date",),
                            lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated visitors and exact page views per key and campaign."""
    return approx_pv_uv(campaign_views(page_views), list(keys) + ["campaign"], lg_k)
