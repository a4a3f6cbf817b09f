"""Order sales streams: running totals, sliding windows and watermarked totals.

All read order messages, keep the valid ones (see ``sources.messages``) and
sum amounts as 64-bit integers.  Order ids are ignored; a redelivered
message counts again, as the totals are defined over deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.text import utc_timestamp_from_text
from shopstream.operators.sales import area_sales, with_day_area
from shopstream.plans.messages import VALID_ORDERS_SQL
from shopstream.schemas import struct
from shopstream.session import run_dir, table_path
from shopstream.sources.messages import parse_order_messages
from shopstream.sources.topics import read_topic_stream
from shopstream.streaming.landing import start_order_quarantine
from shopstream.streaming.quarantine import split_future_days
from shopstream.streaming.sinks import (batch_table_sink, last_complete_result, latest_per_key,
                                        read_batches, run_to_completion, write_batch)

RUNNING_SALES_SCHEMA = struct(
    ("date", "string"), ("area_id", "string"), ("day_area", "string"), ("total", "bigint"))
WINDOW_SALES_SCHEMA = struct(
    ("window_start", "timestamp"), ("window_end", "timestamp"), ("date", "string"),
    ("area_id", "string"), ("total", "bigint"))
AREA_SALES_SCHEMA = struct(
    ("date", "string"), ("area_id", "string"), ("total", "bigint"))

# Sliding window of the windowed sales report: 10 seconds long, every 2 seconds.
LENGTH_SECONDS, SLIDE_SECONDS = 10, 2
WINDOW_LENGTH = f"{LENGTH_SECONDS} seconds"
WINDOW_SLIDE = f"{SLIDE_SECONDS} seconds"


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_order_messages(read_topic_stream(spark, table_path(data_dir, "order_feed")))


# ---- running totals, every key on every batch --------------------------------

def start_running_sales(orders: DataFrame, base: str, trigger: dict | None = None) -> StreamingQuery:
    """Running total per day and area; every batch emits all keys (complete mode).

    State is one row per (day, area), so it stays small; for very many keys
    use the watermarked update-mode job instead.
    """
    totals = with_day_area(area_sales(orders)).select(*RUNNING_SALES_SCHEMA.names)
    writer = totals.writeStream.outputMode("complete").foreachBatch(
        batch_table_sink(f"{base}/out", []))
    return run_to_completion(writer, f"{base}/checkpoint", trigger)


def stream_area_running_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``order_feed``; return the running totals after all messages.

    A second query on the same topic quarantines invalid messages under
    ``quarantine/rejects`` with its own checkpoint.
    """
    base = run_dir(spark, "stream_area_running_sales_job", data_dir)
    feed = table_path(data_dir, "order_feed")
    start_order_quarantine(read_topic_stream(spark, feed), f"{base}/quarantine")
    start_running_sales(_orders(spark, data_dir), base)
    return last_complete_result(spark, f"{base}/out", RUNNING_SALES_SCHEMA)


# ---- sliding windows ----------------------------------------------------------

def window_sales(orders: DataFrame, time_col: str, length: str = WINDOW_LENGTH,
                 slide: str = WINDOW_SLIDE) -> DataFrame:
    """Sums per (window, date, area_id) over sliding windows of ``time_col``.

    Only windows holding an order produce a row.
    """
    window = F.window(time_col, length, slide)
    if orders.isStreaming:  # state is dropped by the end of its window
        start, end = F.col("w.start"), F.col("w.end")
    else:  # the start tells windows apart, and makes shuffled rows shorter
        window, start = window["start"], F.col("w")
        end = start + F.expr(f"interval {length}")
    sums = orders.where(F.col(time_col).isNotNull()).groupBy(window.alias("w"), "date", "area_id").agg(
        F.sum("amount").cast("bigint").alias("total"))
    return sums.select(start.alias("window_start"), end.alias("window_end"), "date", "area_id", "total")


def start_window_sales(orders: DataFrame, base: str, time_col: str, trigger: dict | None = None,
                       late_after: str | None = None) -> StreamingQuery:
    """Write the sales of each slide interval (a pane); ``window_sales_result`` builds the windows.

    Without ``late_after`` every micro-batch writes its own sums and no state
    is kept, so no order is lost however late it or its topic partition is.
    With it, a pane closes that long after the newest time seen in any topic
    partition, and later orders for it are ignored.
    """
    if late_after:
        panes = window_sales(orders.withWatermark(time_col, late_after), time_col, WINDOW_SLIDE)
        writer = panes.writeStream.outputMode("update").foreachBatch(
            batch_table_sink(f"{base}/totals", ["window_start", "window_end", "date", "area_id"]))
    else:
        def sink(df: DataFrame, batch_id: int) -> None:
            write_batch(window_sales(df, time_col, WINDOW_SLIDE), f"{base}/out", batch_id, rebalance=False)
        writer = orders.writeStream.foreachBatch(sink)
    return run_to_completion(writer, f"{base}/checkpoint", trigger)


def _windows_of_panes(panes: DataFrame) -> DataFrame:
    """Total of every sliding window that holds a pane; a pane may come in several rows.

    A pane lies in several windows.  For each of them it adds up the panes
    near it, and a window's first pane gives its row.  So only panes are
    shuffled, not the larger number of windows.  They are dealt out by the
    hour in which windows start, which spreads an area with very many orders;
    the first panes of an hour also lie in windows of the hour before.
    """
    pane, before = F.unix_seconds("window_start"), LENGTH_SECONDS - SLIDE_SECONDS
    hours = F.array_distinct(F.array(F.floor((pane - before) / 3600), F.floor(pane / 3600)))
    near = Window.partitionBy("hour", "date", "area_id").orderBy("pane")
    # Named by the seconds from the start of the window to the pane.
    totals = {str(s): F.sum("total").over(near.rangeBetween(-s, before - s))
              for s in range(0, LENGTH_SECONDS, SLIDE_SECONDS)}
    windows = (panes.select(pane.alias("pane"), "date", "area_id", "total", F.explode(hours).alias("hour"))
               .withColumns({**totals, "previous": F.lag("pane").over(near)})
               .unpivot(["hour", "date", "area_id", "pane", "previous"], list(totals), "seconds", "total")
               .withColumn("start", F.col("pane") - F.col("seconds").cast("bigint")))
    return (windows.where((F.floor(F.col("start") / 3600) == F.col("hour"))
                          & (F.col("previous").isNull() | (F.col("start") > F.col("previous"))))
            .select(F.timestamp_seconds("start").alias("window_start"),
                    F.timestamp_seconds(F.col("start") + LENGTH_SECONDS).alias("window_end"), "date", "area_id", "total"))


def window_sales_result(spark: SparkSession, base: str) -> DataFrame:
    """Total of every sliding window, from the panes written so far.

    Sums of single micro-batches (``out``) add up; of totals kept in state
    (``totals``) the newest of each pane counts.
    """
    keys = ["window_start", "date", "area_id"]
    parts = read_batches(spark, f"{base}/out", WINDOW_SALES_SCHEMA).select(*keys, "total")
    kept = latest_per_key(spark, f"{base}/totals", WINDOW_SALES_SCHEMA, keys).select(*keys, "total")
    return _windows_of_panes(parts.union(kept))


def stream_area_window_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 10 s / 2 s sales per day and area on order time (exact times only)."""
    base = run_dir(spark, "stream_area_window_sales_job", data_dir)
    orders = _orders(spark, data_dir).withColumn(
        "order_ts", utc_timestamp_from_text("order_time"))
    start_window_sales(orders, base, "order_ts")
    return window_sales_result(spark, base)


def stream_area_window_sales_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 10 s / 2 s sales per day and area on arrival time."""
    base = run_dir(spark, "stream_area_window_sales_arrival", data_dir)
    start_window_sales(_orders(spark, data_dir), base, "timestamp")
    return window_sales_result(spark, base)


# ---- watermarked running totals -------------------------------------------------

def start_watermarked_sales(orders: DataFrame, base: str, trigger: dict | None = None,
                            late_after: str = "2 days") -> StreamingQuery:
    """Running totals per day and area in update mode with a day-level watermark.

    The key carries the day as a timestamp; once the watermark passes a day
    its totals are final, its state is dropped and later orders for it are
    ignored.  Only keys changed by a batch are emitted.  Orders dated more
    than a day after their arrival go to ``base/rejects``, as one of them
    would otherwise close all present days.
    """
    day = F.try_to_timestamp(F.concat(F.col("date"), F.lit(" 00:00:00+0000")),
                             F.lit("yyyy-MM-dd HH:mm:ssZ"))
    keyed = orders.withColumn("day", day).where(F.col("day").isNotNull())
    keyed = split_future_days(keyed, "timestamp", base, trigger)
    totals = (keyed.withWatermark("day", late_after)
              .groupBy("day", "date", "area_id")
              .agg(F.sum("amount").cast("bigint").alias("total"))
              .select("date", "area_id", "total"))
    writer = totals.writeStream.outputMode("update").foreachBatch(
        batch_table_sink(f"{base}/out", ["date", "area_id"]))
    return run_to_completion(writer, f"{base}/checkpoint", trigger)


def stream_area_sales_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``order_feed`` through the watermarked totals; newest total per key."""
    base = run_dir(spark, "stream_area_sales_watermarked", data_dir)
    start_watermarked_sales(_orders(spark, data_dir), base)
    return latest_per_key(spark, f"{base}/out", AREA_SALES_SCHEMA, ["date", "area_id"])


# DuckDB SQL for the final results of the sales streams.
STREAM_AREA_RUNNING_SALES_SQL = f"""
SELECT date, area_id, date || '_' || area_id AS day_area, CAST(sum(amount) AS BIGINT) AS total
FROM ({VALID_ORDERS_SQL}) o GROUP BY date, area_id
"""


def _window_sales_sql(epoch_expr: str, where: str) -> str:
    """Windows [s, s + 10) with s a multiple of 2 covering each order's second."""
    return f"""
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end, date, area_id,
       CAST(sum(amount) AS BIGINT) AS total
FROM (SELECT *, CAST(floor({epoch_expr} / 2) * 2 AS BIGINT) - 2 * k AS s
      FROM ({VALID_ORDERS_SQL}) o, range(0, 5) r(k) WHERE {where}) w
GROUP BY 1, 2, 3, 4
"""


_EXACT_ORDER_TIME = ("regexp_full_match(order_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} "
                     "[0-9]{2}:[0-9]{2}:[0-9]{2}') "
                     "AND try_strptime(order_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL")
_ORDER_EPOCH = "epoch(CAST(try_strptime(order_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP))"

STREAM_AREA_WINDOW_SALES_SQL = _window_sales_sql(_ORDER_EPOCH, _EXACT_ORDER_TIME)
STREAM_AREA_WINDOW_SALES_ARRIVAL_SQL = _window_sales_sql('epoch("timestamp")', "true")
