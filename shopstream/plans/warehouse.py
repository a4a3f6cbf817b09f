"""Reports over the warehouse log table and the daily report load.

The warehouse log is partitioned by load day ``ds`` and ``hour``; reports
here key on the load time, not the event time.  The daily report table
``daily_visit`` (uv, pv, second_num, visits, partitioned by ``date``) is
created when absent and loaded one day at a time: a load reads only the
partition it needs and replaces only that day's partition once the new one is
complete, so reruns are idempotent, other days are never touched and a load
that fails leaves the old report readable.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import traffic
from shopstream.plans.published import publish, restore_published
from shopstream.session import run_dir, run_name, table_path
from shopstream.sources.warehouse import read_track_log, warehouse_page_views

REPORT_COLUMNS = ["date", "uv", "pv", "second_num", "visits"]
REPORT_TABLE_DDL = "uv BIGINT, pv BIGINT, second_num BIGINT, visits BIGINT, date STRING"

# The day and hour the daily load job reports.
LOAD_DATE = "2026-03-01"
LOAD_HOUR = "18"


def _track_log(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return read_track_log(spark, table_path(data_dir, "track_log"), **filters)


def warehouse_daily_stats(track_log: DataFrame) -> DataFrame:
    pv = warehouse_page_views(track_log).select(F.col("ds").alias("date"), "sessionid", "guid")
    return traffic.daily_visit_stats(pv, ("date",)).select(*REPORT_COLUMNS)


def daily_visit_stats_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily visit report by load day from the warehouse log."""
    return warehouse_daily_stats(_track_log(spark, data_dir))


def hourly_visit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visit report for every load day and hour; sessions split by hour."""
    pv = (warehouse_page_views(_track_log(spark, data_dir))
          .select(F.col("ds").alias("date"), "hour", "sessionid", "guid"))
    return (traffic.daily_visit_stats(pv, ("date", "hour"))
            .select("date", "hour", "uv", "pv", "second_num", "visits"))


def campaign_traffic_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors and page views per load day and campaign from the warehouse log."""
    pv = (warehouse_page_views(_track_log(spark, data_dir))
          .select(F.col("ds").alias("date"), "url", "guid"))
    return traffic.campaign_traffic(pv).select("date", "campaign", "uv", "pv")


def create_report_table(spark: SparkSession, table: str, path: str,
                        history: DataFrame | None = None) -> None:
    """Create ``table`` partitioned by date at ``path`` if absent, for ``load_daily_report`` with the same path.

    A table over a location that already holds report files picks up their
    partitions; a new, empty table is initialised from ``history`` (rows
    with date, uv, pv, second_num, visits), e.g. the report table it
    replaces.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({REPORT_TABLE_DDL}) "
              f"USING parquet PARTITIONED BY (date) LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    except Py4JJavaError as err:
        # A new location does not exist until the first write: nothing to recover.
        if "java.io.FileNotFoundException" not in err.java_exception.toString():
            raise
    restore_published(spark, table, path)
    if history is not None and spark.table(table).limit(1).count() == 0:
        (history.select("uv", "pv", "second_num", "visits", "date")
         .write.insertInto(table))


def load_daily_report(spark: SparkSession, table: str, path: str, track_log: DataFrame,
                      date: str, hour: str | None = None) -> None:
    """Compute one day's report from load day ``date`` (optionally one hour)
    and replace that day's partition of ``table`` only."""
    src = track_log.where(F.col("ds") == date)
    if hour is not None:
        src = src.where(F.col("hour") == hour)
    pv = warehouse_page_views(src).select(F.lit(date).alias("date"), "sessionid", "guid")
    publish(traffic.daily_visit_stats(pv, ("date",)).select(*REPORT_COLUMNS), table, path, [date])


def daily_visit_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load 2026-03-01 from hour 18 into the report table; return the whole table."""
    base = run_dir(spark, "daily_visit", data_dir)
    table = f"daily_visit_{run_name(base)}"
    path = f"{base}/table"
    history = spark.read.parquet(table_path(data_dir, "visit_history"))
    create_report_table(spark, table, path, history)
    track_log = _track_log(spark, data_dir, ds=LOAD_DATE, hour=LOAD_HOUR)
    load_daily_report(spark, table, path, track_log, LOAD_DATE, LOAD_HOUR)
    return spark.table(table).select(*REPORT_COLUMNS)


# DuckDB SQL over a ``track_log`` view (and ``visit_history`` for the load).
def _visit_stats_sql(keys: str, where: str = "url <> ''") -> str:
    return f"""
WITH s AS (SELECT {keys}, sessionid, max(guid) AS guid, count(*) AS pv
           FROM (SELECT ds AS date, * EXCLUDE (ds) FROM track_log) t WHERE {where}
           GROUP BY {keys}, sessionid)
SELECT {keys}, count(DISTINCT guid) AS uv, CAST(sum(pv) AS BIGINT) AS pv,
       count(CASE WHEN pv >= 2 THEN sessionid END) AS second_num,
       count(sessionid) AS visits
FROM s GROUP BY {keys}
"""


DAILY_VISIT_STATS_WAREHOUSE_SQL = _visit_stats_sql("date")
HOURLY_VISIT_STATS_SQL = _visit_stats_sql("date, hour")

CAMPAIGN_TRAFFIC_WAREHOUSE_SQL = """
SELECT ds AS date, lower(nullif(regexp_extract(url, 'sale/([a-zA-Z0-9]+)', 1), '')) AS campaign,
       count(DISTINCT guid) AS uv, count(*) AS pv
FROM track_log WHERE url <> '' AND url LIKE '%sale%'
GROUP BY 1, 2
"""

DAILY_VISIT_LOAD_SQL = f"""
WITH s AS (SELECT sessionid, max(guid) AS guid, count(*) AS pv FROM track_log
           WHERE ds = '{LOAD_DATE}' AND hour = '{LOAD_HOUR}' AND url <> ''
           GROUP BY sessionid),
new_day AS (SELECT '{LOAD_DATE}' AS date, count(DISTINCT guid) AS uv,
                   CAST(sum(pv) AS BIGINT) AS pv,
                   count(CASE WHEN pv >= 2 THEN sessionid END) AS second_num,
                   count(sessionid) AS visits
            FROM s HAVING count(*) > 0)
SELECT date, uv, pv, second_num, visits FROM visit_history WHERE date <> '{LOAD_DATE}'
UNION ALL SELECT * FROM new_day
"""
