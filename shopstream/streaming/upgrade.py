"""Replacing the running visitor stream by a version for a new message layout.

A stream's checkpoint fits only the job that wrote it.  Instead of deleting it
and losing all visitors so far, the new version reads the visitors out of the
old state once, when it first starts, and counts from there.  The old
checkpoint is only read, so the old version can be started again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.schemas import struct
from shopstream.session import names_in, run_dir, table_path
from shopstream.sources.messages import parse_click_messages, parse_sourced_click_messages
from shopstream.sources.topics import read_topic_stream
from shopstream.streaming.sinks import appended_rows, run_to_completion, write_batch
from shopstream.streaming.visitors import start_daily_uv

VISITOR_SCHEMA = struct(("date", "string"), ("guid", "string"))
COUNT_SCHEMA = struct(("date", "string"), ("new_visitors", "bigint"), ("new_sourced", "bigint"))
#: When the message layout changed (UTC): the old version takes what arrived before.
LAYOUT_CHANGE = dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc)


def take_over_visitors(spark: SparkSession, old: str, base: str) -> None:
    """Store the visitors per day that the stopped stream in the job folder ``old`` has seen, unless ``base`` has them."""
    if names_in(spark, f"{base}/inherited-commits"):
        return
    state = spark.read.format("statestore").load(f"{old}/checkpoint")
    write_batch(state.select("key.date", "key.guid"), f"{base}/inherited", 0)


def _first_sightings(clicks: DataFrame) -> DataFrame:
    """For each visitor and day of a micro-batch, whether it is new, and whether it is new among those with a source.

    ``current_timestamp()`` is the time of the micro-batch: something is new
    if its first time is the present one.
    """
    seen = clicks.withColumn("now", F.current_timestamp())
    with_source = F.when(F.col("source").isNotNull(), F.col("now"))
    times = seen.groupBy("date", "guid").agg(
        F.min("now").alias("first"), F.max("now").alias("now"), F.min(with_source).alias("first_sourced"))
    return times.select("date", "guid", (F.col("first") == F.col("now")).alias("new"),
                        F.coalesce(F.col("first_sourced") == F.col("now"), F.lit(False)).alias("new_sourced"))


def start_sourced_uv(clicks: DataFrame, old: str, base: str, trigger: dict | None = None) -> StreamingQuery:
    """Count daily visitors of ``clicks`` (date, guid, source), going on from the stream in the job folder ``old``.

    ``clicks`` must begin where the old stream stopped.
    """
    take_over_visitors(clicks.sparkSession, old, base)

    def sink(df: DataFrame, batch_id: int) -> None:
        inherited = appended_rows(df.sparkSession, f"{base}/inherited", VISITOR_SCHEMA)
        df.persist()
        try:
            known = df.where("new").join(inherited, ["date", "guid"], "left_anti").select("date", F.lit(1).alias("n"), F.lit(0).alias("s"))
            sourced = df.where("new_sourced").select("date", F.lit(0).alias("n"), F.lit(1).alias("s"))
            write_batch(known.union(sourced).groupBy("date").agg(F.sum("n").alias("new_visitors"), F.sum("s").alias("new_sourced")),
                        f"{base}/out", batch_id)
        finally:
            df.unpersist()
    writer = _first_sightings(clicks).writeStream.outputMode("update").foreachBatch(sink)
    return run_to_completion(writer, f"{base}/checkpoint", trigger)


def sourced_uv_result(spark: SparkSession, base: str) -> DataFrame:
    """Visitors per date so far under both versions, and those with a source."""
    inherited = appended_rows(spark, f"{base}/inherited", VISITOR_SCHEMA).groupBy("date").agg(
        F.count(F.lit(1)).alias("new_visitors"), F.lit(0).cast("bigint").alias("new_sourced"))
    return inherited.union(appended_rows(spark, f"{base}/out", COUNT_SCHEMA)).groupBy("date").agg(
        F.sum("new_visitors").cast("bigint").alias("uv"), F.sum("new_sourced").cast("bigint").alias("source_uv"))


def stream_layout_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``click_feed``: the old version up to the change of layout, then the new one, which takes over its visitors."""
    base = run_dir(spark, "stream_layout_upgrade", data_dir)
    change = F.lit(LAYOUT_CHANGE).cast("timestamp")
    feed = lambda: read_topic_stream(spark, table_path(data_dir, "click_feed"))
    start_daily_uv(parse_click_messages(feed().where(F.col("timestamp") < change)), f"{base}/old")
    start_sourced_uv(parse_sourced_click_messages(feed().where(F.col("timestamp") >= change)), f"{base}/old", f"{base}/new")
    return sourced_uv_result(spark, f"{base}/new")


# The same counts in DuckDB SQL.
LAYOUT_UPGRADE_SQL = """
WITH p AS (SELECT "timestamp" >= TIMESTAMPTZ '2026-03-08 00:00:00+00' AS new,
                  string_split(regexp_replace(value, ',+$', ''), ',') AS p FROM click_feed WHERE value IS NOT NULL)
SELECT substr(p[1], 1, 10) AS date, count(DISTINCT p[2]) AS uv, count(DISTINCT CASE WHEN len(p) = 4 THEN p[2] END) AS source_uv
FROM p WHERE length(p[1]) >= 10 AND (len(p) = 3 OR new AND len(p) = 4) GROUP BY ALL
"""
