"""Distinct-visitor streams over click messages.

* exact daily visitors so far;
* the same with a two-day watermark on the day, so old days' state is
  dropped (and messages later than that are ignored);
* a HyperLogLog sketch of bounded size per day instead of exact state;
* visitors per day within the latest 2-second arrival batch holding the day.

The exact daily streams keep one state row per (day, visitor) and count each
visitor once, in the micro-batch that first sees it.  They use a streaming
aggregation rather than ``dropDuplicates`` because an aggregation combines
rows on the map side before its shuffle: a visitor holding a large share of
the traffic (a crawler) reaches the state store as one row per task instead
of all its messages landing on one partition.  Each micro-batch writes the
number of new visitors per day; a day's visitors so far are the sum of its
batches' counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators.traffic import SKETCH_LG_K, distinct_estimate
from shopstream.plans.messages import VALID_CLICKS_SQL
from shopstream.schemas import struct
from shopstream.session import run_dir, table_path
from shopstream.sources.messages import parse_click_messages
from shopstream.sources.topics import read_topic_stream
from shopstream.streaming.quarantine import split_future_days
from shopstream.streaming.sinks import (batch_table_sink, latest_per_key, read_batches,
                                        run_to_completion, write_batch)

NEW_VISITORS_SCHEMA = struct(("date", "string"), ("new_visitors", "bigint"))
BATCH_VISITORS_SCHEMA = struct(("date", "string"), ("batch_time", "timestamp"), ("guid", "string"))
APPROX_UV_SCHEMA = struct(("date", "string"), ("uv_estimate", "double"))
BATCH_SECONDS = 2


def _clicks(spark: SparkSession, path: str) -> DataFrame:
    return parse_click_messages(read_topic_stream(spark, path))


def _day_ts(date_col: str = "date"):
    return F.try_to_timestamp(F.concat(F.col(date_col), F.lit(" 00:00:00+0000")),
                              F.lit("yyyy-MM-dd HH:mm:ssZ"))


def first_sightings(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Streaming aggregation marking, for each key a micro-batch touches,
    whether that batch is the first to see it (``_new``).

    In a stream ``current_timestamp()`` is the micro-batch's time, the same
    for all its rows; a key is new when the earliest and latest batch times
    that saw it are equal.  Min and max combine partially before the shuffle.
    """
    seen = rows.select(*keys).withColumn("_seen", F.current_timestamp())
    return (seen.groupBy(*keys)
            .agg(F.min("_seen").alias("_first"), F.max("_seen").alias("_last"))
            .select(*keys, (F.col("_first") == F.col("_last")).alias("_new")))


def new_visitor_sink(path: str, count_keys: Sequence[str]):
    """``foreachBatch`` function writing the batch's new visitors per ``count_keys``."""
    def sink(df: DataFrame, batch_id: int) -> None:
        counts = (df.where(F.col("_new")).groupBy(*count_keys)
                  .agg(F.count(F.lit(1)).alias("new_visitors")))
        write_batch(counts, path, batch_id)
    return sink


def _start_new_visitors(rows: DataFrame, keys: Sequence[str], count_keys: Sequence[str],
                        base: str, trigger: dict | None) -> StreamingQuery:
    writer = first_sightings(rows, keys).writeStream.outputMode("update").foreachBatch(
        new_visitor_sink(f"{base}/out", count_keys))
    return run_to_completion(writer, f"{base}/checkpoint", trigger)


def start_daily_uv(clicks: DataFrame, base: str, trigger: dict | None = None) -> StreamingQuery:
    """Exact daily visitors: each batch writes its new visitors per date."""
    return _start_new_visitors(clicks, ["date", "guid"], ["date"], base, trigger)


def daily_uv_result(spark: SparkSession, base: str) -> DataFrame:
    """Visitors per date so far: the sum of every batch's new visitors."""
    rows = read_batches(spark, f"{base}/out", NEW_VISITORS_SCHEMA)
    return rows.groupBy("date").agg(F.sum("new_visitors").cast("bigint").alias("uv"))


def run_daily_uv(spark: SparkSession, source: str, base: str,
                 trigger: dict | None = None) -> DataFrame:
    """Run (or resume, from ``base/checkpoint``) the daily visitor stream over
    the message folder ``source`` and return the visitors per date so far."""
    start_daily_uv(_clicks(spark, source), base, trigger)
    return daily_uv_result(spark, base)


def stream_daily_uv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``click_feed``; return exact distinct visitors per day."""
    base = run_dir(spark, "stream_daily_uv_job", data_dir)
    return run_daily_uv(spark, table_path(data_dir, "click_feed"), base)


def start_daily_uv_watermarked(clicks: DataFrame, base: str, trigger: dict | None = None,
                               late_after: str = "2 days") -> StreamingQuery:
    """Daily visitors with a watermark on the day: state for days older than
    ``late_after`` behind the newest day seen is dropped, and messages for
    such days are ignored.  Clicks dated more than a day after their arrival
    go to ``base/rejects``, as one of them would close all present days."""
    keyed = (clicks.withColumn("day", _day_ts()).where(F.col("day").isNotNull()))
    keyed = split_future_days(keyed, "arrival", base, trigger).withWatermark("day", late_after)
    return _start_new_visitors(keyed, ["day", "date", "guid"], ["date"], base, trigger)


def stream_daily_uv_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``click_feed`` through the watermarked daily visitor stream."""
    base = run_dir(spark, "stream_daily_uv_watermarked", data_dir)
    start_daily_uv_watermarked(_clicks(spark, table_path(data_dir, "click_feed")), base)
    return daily_uv_result(spark, base)


def start_approx_daily_uv(clicks: DataFrame, base: str, trigger: dict | None = None,
                          lg_k: int = SKETCH_LG_K) -> StreamingQuery:
    """Estimated daily visitors; the state per date is one sketch of bounded
    size, and a redelivered message cannot change a sketch."""
    est = clicks.groupBy("date").agg(distinct_estimate("guid", lg_k).alias("uv_estimate"))
    writer = est.writeStream.outputMode("update").foreachBatch(batch_table_sink(f"{base}/out", ["date"]))
    return run_to_completion(writer, f"{base}/checkpoint", trigger)


def approx_stream_daily_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``click_feed``; return the estimated visitors per day."""
    base = run_dir(spark, "approx_stream_daily_uv", data_dir)
    start_approx_daily_uv(_clicks(spark, table_path(data_dir, "click_feed")), base)
    return latest_per_key(spark, f"{base}/out", APPROX_UV_SCHEMA, ["date"])


def latest_batch_visitors(clicks: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Distinct visitors of each date in the latest arrival interval that holds the date."""
    micros = batch_seconds * 1_000_000
    batch_time = F.timestamp_seconds(F.floor(F.unix_micros("arrival") / micros) * batch_seconds)
    timed = clicks.withColumn("batch_time", batch_time)
    last = timed.groupBy("date").agg(F.max("batch_time").alias("batch_time"))
    return timed.join(last, ["date", "batch_time"]).select(*BATCH_VISITORS_SCHEMA.names).distinct()


def start_latest_batch_uv(clicks: DataFrame, base: str, trigger: dict | None = None,
                          batch_seconds: int = BATCH_SECONDS) -> StreamingQuery:
    """Write, for every micro-batch, the visitors of each date's latest arrival interval in it.

    No state is kept.  The latest interval of all is the latest one of some
    micro-batch, so no other interval is ever needed.
    """
    def sink(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            write_batch(latest_batch_visitors(df, batch_seconds), f"{base}/out", batch_id)
        finally:
            df.unpersist()
    return run_to_completion(clicks.writeStream.foreachBatch(sink), f"{base}/checkpoint", trigger)


def latest_batch_uv_result(spark: SparkSession, base: str) -> DataFrame:
    """Per date, the latest arrival interval holding it and its distinct visitors."""
    rows = read_batches(spark, f"{base}/out", BATCH_VISITORS_SCHEMA)
    per_batch = rows.groupBy("date", "batch_time").agg(F.count_distinct("guid").alias("uv"))
    newest = per_batch.groupBy("date").agg(
        F.max_by(F.struct("batch_time", "uv"), "batch_time").alias("b"))
    return newest.select("date", "b.batch_time", "b.uv")


def stream_latest_batch_uv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the visitors of the latest 2-second batch that had that date."""
    base = run_dir(spark, "stream_latest_batch_uv_job", data_dir)
    start_latest_batch_uv(_clicks(spark, table_path(data_dir, "click_feed")), base)
    return latest_batch_uv_result(spark, base)


# DuckDB SQL for the final results of the exact visitor streams.
STREAM_DAILY_UV_SQL = (
    f"SELECT date, count(DISTINCT guid) AS uv FROM ({VALID_CLICKS_SQL}) c GROUP BY date")

STREAM_LATEST_BATCH_UV_SQL = f"""
WITH b AS (SELECT date, guid,
                  to_timestamp(CAST(floor(epoch(arrival) / 2) * 2 AS BIGINT)) AS batch_time
           FROM ({VALID_CLICKS_SQL}) c),
last AS (SELECT date, max(batch_time) AS batch_time FROM b GROUP BY date)
SELECT b.date, b.batch_time, count(DISTINCT b.guid) AS uv
FROM b JOIN last USING (date, batch_time) GROUP BY b.date, b.batch_time
"""
