"""Traffic reports over the raw tracking log (``track_lines``).

Each job reads the log from ``<data_dir>/track_lines.parquet``, parses it
with the declared layout (malformed lines are quarantined, not counted) and
returns one report.  The ``*_SQL`` constants state the same reports in
DuckDB SQL over a ``track_lines`` view; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.campaign import register_campaign_function
from shopstream.operators import traffic
from shopstream.sources.track_lines import page_views, parse_track_lines, read_log, track_log_path


def track_clicks(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid clicks of the raw log in ``data_dir``, a table or a folder of text files."""
    return parse_track_lines(read_log(spark, track_log_path(spark, data_dir)), keep=keep)


def track_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_views(track_clicks(spark, data_dir))


def daily_visit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily visitors, page views, multi-page sessions and sessions (the flagship report)."""
    return traffic.daily_visit_stats(track_page_views(spark, data_dir))


def daily_pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact daily distinct visitors and page views, without sessions."""
    return traffic.daily_pv_uv(track_page_views(spark, data_dir))


def hourly_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors and page views per event day and hour of the raw log.

    The hour is characters 12-13 of the event time (``''`` for a date-only
    time); compare with the warehouse report, which keys on load time.
    """
    return traffic.daily_pv_uv(track_page_views(spark, data_dir), ("date", "hour")).select(
        "date", "hour", "uv", "pv")


def session_length_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: sessions, single-page sessions, average and longest session
    length in seconds (first to last page view of a day's session id)."""
    return traffic.session_lengths(track_page_views(spark, data_dir)).select(
        "date", "sessions", "single_page_sessions", "avg_seconds", "max_seconds")


def session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day and session id: owning visitor and page views."""
    return (traffic.session_rollup(track_page_views(spark, data_dir))
            .select("date", "sessionid", "guid", "pv"))


def campaign_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors and page views per day and campaign, through the SQL campaign function."""
    fn = register_campaign_function(spark)
    track_page_views(spark, data_dir).createOrReplaceTempView("page_views")
    return spark.sql(f"""
        SELECT date, {fn}(url) AS campaign, count(DISTINCT guid) AS uv, count(url) AS pv
        FROM page_views
        WHERE url LIKE '%sale%'
        GROUP BY date, {fn}(url)""")


def url_campaign_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct page-view URL with its campaign, from the registered SQL function."""
    fn = register_campaign_function(spark)
    urls = track_page_views(spark, data_dir).select("url").distinct()
    return urls.select("url", F.expr(f"{fn}(url)").alias("campaign"))


def approx_daily_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated daily visitors (HyperLogLog sketch) with exact page views."""
    return traffic.approx_pv_uv(track_page_views(spark, data_dir))


def approx_campaign_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated visitors and exact page views per day and campaign."""
    return (traffic.approx_campaign_traffic(track_page_views(spark, data_dir))
            .select("date", "campaign", "uv_estimate", "pv"))


# DuckDB SQL: valid clicks of the raw log (tab split; list indexes are 1-based).
TRACK_CLICKS_SQL = """
    SELECT log_file, line_no,
           substr(p[18], 1, 10) AS date,
           CASE WHEN length(p[18]) >= 13 THEN substr(p[18], 12, 2) ELSE '' END AS hour,
           p[18] AS tracktime, p[2] AS url, p[6] AS guid, p[11] AS sessionid,
           coalesce(p[19], '') AS uid
    FROM (SELECT log_file, line_no, string_split(value, chr(9)) AS p
          FROM track_lines WHERE length(value) > 0) s
    WHERE length(p[18]) >= 10
"""

DAILY_VISIT_REPORT_SQL = f"""
WITH pv AS (SELECT * FROM ({TRACK_CLICKS_SQL}) c WHERE url <> ''),
sessions AS (SELECT date, sessionid, max(guid) AS guid, count(*) AS pv
             FROM pv GROUP BY date, sessionid)
SELECT date, count(DISTINCT guid) AS uv, CAST(sum(pv) AS BIGINT) AS pv,
       count(CASE WHEN pv >= 2 THEN sessionid END) AS second_num,
       count(sessionid) AS visits
FROM sessions GROUP BY date
"""

DAILY_PV_UV_SQL = f"""
SELECT date, count(DISTINCT guid) AS uv, count(*) AS pv
FROM ({TRACK_CLICKS_SQL}) c WHERE url <> '' GROUP BY date
"""

HOURLY_TRAFFIC_REPORT_SQL = f"""
SELECT date, hour, count(DISTINCT guid) AS uv, count(*) AS pv
FROM ({TRACK_CLICKS_SQL}) c WHERE url <> '' GROUP BY date, hour
"""

SESSION_LENGTH_REPORT_SQL = f"""
WITH s AS (
  SELECT date, sessionid, count(*) AS pv,
         epoch(max(t)) - epoch(min(t)) AS seconds
  FROM (SELECT *, CASE WHEN regexp_full_match(tracktime,
                         '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                       THEN CAST(try_strptime(tracktime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
                  END AS t
        FROM ({TRACK_CLICKS_SQL}) c WHERE url <> '') v
  GROUP BY date, sessionid)
SELECT date, count(*) AS sessions, count(CASE WHEN pv = 1 THEN 1 END) AS single_page_sessions,
       avg(seconds) AS avg_seconds, CAST(max(seconds) AS BIGINT) AS max_seconds
FROM s GROUP BY date
"""

SESSION_ROLLUP_SQL = f"""
SELECT date, sessionid, max(guid) AS guid, count(*) AS pv
FROM ({TRACK_CLICKS_SQL}) c WHERE url <> '' GROUP BY date, sessionid
"""

# DuckDB: campaign segment after the first 'sale/' followed by letters or digits.
CAMPAIGN_SQL_EXPR = "lower(nullif(regexp_extract(url, 'sale/([a-zA-Z0-9]+)', 1), ''))"

CAMPAIGN_TRAFFIC_REPORT_SQL = f"""
SELECT date, {CAMPAIGN_SQL_EXPR} AS campaign, count(DISTINCT guid) AS uv, count(*) AS pv
FROM ({TRACK_CLICKS_SQL}) c WHERE url <> '' AND url LIKE '%sale%'
GROUP BY 1, 2
"""

URL_CAMPAIGN_LOOKUP_SQL = f"""
SELECT url, {CAMPAIGN_SQL_EXPR} AS campaign
FROM (SELECT DISTINCT url FROM ({TRACK_CLICKS_SQL}) c WHERE url <> '') u
"""
