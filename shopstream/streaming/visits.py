"""Visits and visitor runs from click messages, which carry no session ids.

Both streams write, for every micro-batch, a small summary without state; the
checkpoint keeps the offsets.  Readers merge the summaries, so neither late
messages nor the way in which messages are cut into batches change a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.text import utc_timestamp_from_text
from shopstream.plans.messages import VALID_CLICKS_SQL
from shopstream.schemas import struct
from shopstream.session import run_dir, table_path
from shopstream.sources.messages import parse_click_messages, with_click_fields
from shopstream.sources.topics import read_topic_stream
from shopstream.streaming.sinks import appended_rows, run_to_completion, write_batch

VISIT_SCHEMA = struct(("guid", "string"), ("session_start", "timestamp"), ("session_end", "timestamp"),
                      ("clicks", "bigint"))
RUN_VISITOR_SCHEMA = struct(("run_date", "string"), ("guid", "string"), ("messages", "bigint"))
#: A visitor's next click this many seconds later begins a new visit.
GAP_SECONDS = 1800


def _merge(visits: DataFrame, keys: list, gap: int) -> DataFrame:
    """Merge visits, or parts of them, that are less than ``gap`` seconds apart among rows with equal ``keys``."""
    order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    before = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_seconds("session_start") - F.unix_seconds(before) >= gap
    number = F.count_if("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (visits.withColumn("_new", F.coalesce(apart, F.lit(True))).withColumn("_number", number)
            .groupBy(*keys, "_number")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("clicks").alias("clicks")))


def merge_within_days(visits: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Merge the visits of each visitor and day.

    A day has room for few visits, so afterwards no visitor has many rows,
    whatever the number of clicks.
    """
    day = F.floor(F.unix_seconds("session_start") / 86400)
    return _merge(visits.withColumn("_day", day), ["guid", "_day"], gap).select(*VISIT_SCHEMA.names)


def start_click_sessions(clicks: DataFrame, base: str, trigger: dict | None = None,
                         gap: int = GAP_SECONDS) -> StreamingQuery:
    """Write the visits, cut at midnight, that each micro-batch shows by itself to ``base/out``."""
    def sink(df: DataFrame, batch_id: int) -> None:
        seconds = (df.where("guid != ''").select("guid", utc_timestamp_from_text("event_time").alias("session_start"))
                   .where("session_start IS NOT NULL").groupBy("guid", "session_start")
                   .agg(F.count(F.lit(1)).alias("clicks")).withColumn("session_end", F.col("session_start")))
        write_batch(merge_within_days(seconds, gap), f"{base}/out", batch_id)
    return run_to_completion(clicks.writeStream.foreachBatch(sink), f"{base}/checkpoint", trigger)


def click_sessions_result(spark: SparkSession, base: str, gap: int = GAP_SECONDS) -> DataFrame:
    """The visits so far: guid, session_start, session_end, clicks."""
    parts = appended_rows(spark, f"{base}/out", VISIT_SCHEMA)
    return _merge(merge_within_days(parts, gap), ["guid"], gap).select(*VISIT_SCHEMA.names)


def stream_click_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``click_feed``; return each visitor's visits, which 30 minutes without a click end."""
    base = run_dir(spark, "stream_click_sessions", data_dir)
    feed = read_topic_stream(spark, table_path(data_dir, "click_feed"))
    start_click_sessions(parse_click_messages(feed), base)
    return click_sessions_result(spark, base)


def start_visitor_runs(feed: DataFrame, base: str, trigger: dict | None = None) -> StreamingQuery:
    """Write each micro-batch's messages per arrival day and visitor (NULL for unreadable messages) to ``base/out``."""
    def sink(df: DataFrame, batch_id: int) -> None:
        day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
        visitors = with_click_fields(df).groupBy(
            day.cast("string").alias("run_date"), F.when(F.col("_reason").isNull(), F.col("guid")).alias("guid"))
        write_batch(visitors.agg(F.count(F.lit(1)).alias("messages")), f"{base}/out", batch_id)
    return run_to_completion(feed.writeStream.foreachBatch(sink), f"{base}/checkpoint", trigger)


def visitor_runs_result(spark: SparkSession, base: str) -> DataFrame:
    """Per arrival day: messages, distinct visitors, and those of them whom no earlier day had."""
    daily = (appended_rows(spark, f"{base}/out", RUN_VISITOR_SCHEMA).groupBy("guid", "run_date")
             .agg(F.sum("messages").alias("messages")))
    first = F.col("run_date") == F.min("run_date").over(Window.partitionBy("guid"))
    return (daily.withColumn("first", first).groupBy("run_date")
            .agg(F.sum("messages").alias("messages"), F.count("guid").alias("uv"),
                 F.count_if(F.col("first") & F.col("guid").isNotNull()).alias("new_uv")))


def stream_new_visitor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``click_feed``; return each arrival day's messages, visitors and first-time visitors."""
    base = run_dir(spark, "stream_new_visitor_runs", data_dir)
    start_visitor_runs(read_topic_stream(spark, table_path(data_dir, "click_feed")), base)
    return visitor_runs_result(spark, base)


# The same results in DuckDB SQL.
CLICK_SESSIONS_SQL = f"""
WITH c AS (SELECT guid, try_strptime(event_time, '%Y-%m-%d %H:%M:%S') AS t FROM ({VALID_CLICKS_SQL}) v
           WHERE guid <> '' AND regexp_full_match(event_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9:]{{8}}')),
n AS (SELECT guid, t, coalesce(t - lag(t) OVER (PARTITION BY guid ORDER BY t) >= INTERVAL 30 MINUTE, true) AS new
      FROM c WHERE t IS NOT NULL),
s AS (SELECT guid, t, sum(CAST(new AS INT)) OVER (PARTITION BY guid ORDER BY t ROWS UNBOUNDED PRECEDING) AS k FROM n)
SELECT guid, min(t) AS session_start, max(t) AS session_end, count(*) AS clicks FROM s GROUP BY guid, k
"""

NEW_VISITOR_RUNS_SQL = f"""
WITH m AS (SELECT strftime("timestamp", '%Y-%m-%d') AS run_date, count(*) AS messages FROM click_feed GROUP BY ALL),
v AS (SELECT DISTINCT strftime(arrival, '%Y-%m-%d') AS run_date, guid FROM ({VALID_CLICKS_SQL}) c),
f AS (SELECT guid, min(run_date) AS run_date FROM v GROUP BY guid)
SELECT run_date, messages, (SELECT count(*) FROM v WHERE v.run_date = m.run_date) AS uv,
       (SELECT count(*) FROM f WHERE f.run_date = m.run_date) AS new_uv
FROM m
"""
