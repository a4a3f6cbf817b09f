"""Batch jobs over the message topics: quarantines, totals, words, labels, publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.time_labels import time_labels
from shopstream.operators import sales, words
from shopstream.plans.landing import TRACK_LINE_REJECTS_SQL
from shopstream.session import run_dir, table_path
from shopstream.sources import messages as msg
from shopstream.sources.track_lines import read_track_lines, track_line_rejects
from shopstream.sources.topics import (CLICK_TOPIC, ORDER_TOPIC, publish_messages,
                                       published_messages, read_topic)
from shopstream.sources.warehouse import read_track_log


def _feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_topic(spark, table_path(data_dir, name))


def click_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click messages without the 'time,guid,url' shape, with the reason."""
    return msg.click_message_rejects(_feed(spark, data_dir, "click_feed"))


def order_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order messages that cannot be read, with the reason."""
    return msg.order_message_rejects(_feed(spark, data_dir, "order_feed"))


def area_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total order amount per day and area over the whole order topic."""
    orders = msg.parse_order_messages(_feed(spark, data_dir, "order_feed"))
    return sales.area_sales(orders).select("date", "area_id", "total")


def area_seeded_totals_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid order message, the running total of its day-and-area key from
    the seed totals, recomputed in batch over the whole order topic."""
    orders = msg.parse_order_messages(_feed(spark, data_dir, "order_feed"))
    seeds = spark.read.parquet(table_path(data_dir, "area_seed"))
    return sales.seeded_running_totals(orders, seeds)


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of each word message, with its position."""
    return words.tokens(_feed(spark, data_dir, "word_feed"))


def word_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word over the whole word topic."""
    return words.word_count(words.tokens(_feed(spark, data_dir, "word_feed"), keep=()))


def click_time_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full time, 12-hour clock time and day label of each click message's arrival."""
    feed = _feed(spark, data_dir, "click_feed")
    return feed.select("partition", "offset",
                       *time_labels(F.col("timestamp")))


def click_message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every warehouse log row as a 'time,guid,url' message and publish it.

    Without a broker the messages go to a message folder; the published
    messages are returned.
    """
    track_log = read_track_log(spark, table_path(data_dir, "track_log"))
    folder = f"{run_dir(spark, 'published', data_dir)}/topics"
    publish_messages(msg.click_messages_from_log(track_log), CLICK_TOPIC, folder=folder)
    return published_messages(spark, folder, CLICK_TOPIC)


def order_message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish valid orders in canonical form with a full order time."""
    orders = msg.parse_order_messages(_feed(spark, data_dir, "order_feed"))
    folder = f"{run_dir(spark, 'published', data_dir)}/topics"
    publish_messages(msg.canonical_order_messages(orders), ORDER_TOPIC, folder=folder)
    return published_messages(spark, folder, ORDER_TOPIC)


# DuckDB SQL.  ``split_trailing`` of a value on ',' (Java split semantics).
def _split_sql(v: str, sep: str) -> str:
    return (f"(CASE WHEN {v} = '' THEN [''] "
            f"WHEN rtrim({v}, '{sep}') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({v}, '{sep}'), '{sep}') END)")


_CLICK_P = _split_sql("value", ",")
_ORDER_P = _split_sql("value", ",")
_INT32 = "(regexp_full_match(p[3], '[+-]?[0-9]+') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL)"

CLICK_MESSAGE_REJECTS_SQL = f"""
SELECT partition, "offset", value, reason FROM (
  SELECT partition, "offset", value,
         CASE WHEN value IS NULL THEN 'null'
              WHEN len(p) <> 3 THEN 'field_count'
              WHEN length(p[1]) < 10 THEN 'bad_time' END AS reason
  FROM (SELECT *, {_CLICK_P} AS p FROM click_feed) s) r
WHERE reason IS NOT NULL
"""

ORDER_MESSAGE_REJECTS_SQL = f"""
SELECT partition, "offset", value, reason FROM (
  SELECT partition, "offset", value,
         CASE WHEN value IS NULL THEN 'null'
              WHEN len(p) < 4 THEN 'field_count'
              WHEN NOT {_INT32} THEN 'bad_amount'
              WHEN length(p[4]) < 10 THEN 'bad_time' END AS reason
  FROM (SELECT *, {_ORDER_P} AS p FROM order_feed) s) r
WHERE reason IS NOT NULL
"""

# Valid orders as (partition, offset, timestamp, area_id, order_id, amount, order_time, date).
VALID_ORDERS_SQL = f"""
SELECT partition, "offset", "timestamp", p[1] AS area_id, p[2] AS order_id,
       CAST(p[3] AS BIGINT) AS amount, p[4] AS order_time, substr(p[4], 1, 10) AS date
FROM (SELECT *, {_ORDER_P} AS p FROM order_feed WHERE value IS NOT NULL) s
WHERE len(p) >= 4 AND {_INT32} AND length(p[4]) >= 10
"""

# Valid clicks as (partition, offset, arrival, event_time, date, guid, url).
VALID_CLICKS_SQL = f"""
SELECT partition, "offset", "timestamp" AS arrival, p[1] AS event_time,
       substr(p[1], 1, 10) AS date, p[2] AS guid, p[3] AS url
FROM (SELECT *, {_CLICK_P} AS p FROM click_feed WHERE value IS NOT NULL) s
WHERE len(p) = 3 AND length(p[1]) >= 10
"""

AREA_DAILY_SALES_SQL = f"""
SELECT date, area_id, CAST(sum(amount) AS BIGINT) AS total
FROM ({VALID_ORDERS_SQL}) o GROUP BY date, area_id
"""

_WORD_P = _split_sql("value", " ")

WORD_TOKENS_SQL = f"""
SELECT partition, "offset", CAST(i - 1 AS INTEGER) AS position, p[i] AS word
FROM (SELECT partition, "offset", {_WORD_P} AS p FROM word_feed WHERE value IS NOT NULL) s,
     range(1, len(p) + 1) r(i)
"""

WORD_COUNT_BATCH_SQL = f"""
SELECT word, count(*) AS count FROM ({WORD_TOKENS_SQL}) t GROUP BY word
"""

CLICK_MESSAGE_PUBLISH_SQL = """
SELECT CAST(NULL AS VARCHAR) AS key,
       coalesce(tracktime, '') || ',' || coalesce(guid, '') || ',' || coalesce(url, '') AS value
FROM track_log
"""

ORDER_MESSAGE_PUBLISH_SQL = f"""
SELECT CAST(NULL AS VARCHAR) AS key,
       area_id || ',' || order_id || ',' || CAST(amount AS VARCHAR) || ',' || order_time AS value
FROM ({VALID_ORDERS_SQL}) o
"""

_UTC = 'timezone(\'UTC\', "timestamp")'

CLICK_TIME_LABELS_SQL = f"""
SELECT partition, "offset",
       strftime({_UTC}, '%Y-%m-%d %H:%M:%S') AS full_time,
       CAST(hour({_UTC}) % 12 AS VARCHAR) || ':' || strftime({_UTC}, '%M') || ' ' ||
         CASE WHEN hour({_UTC}) < 12 THEN 'AM' ELSE 'PM' END AS clock_time,
       strftime({_UTC}, '%A, %B ') || CAST(day({_UTC}) AS VARCHAR) AS day_label
FROM click_feed
"""


def track_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined inputs per source and reason: the raw log's malformed lines
    and the click and order topics' unreadable messages."""
    track = track_line_rejects(read_track_lines(spark, table_path(data_dir, "track_lines")))
    parts = [
        track.select(F.lit("track_lines").alias("source"), "reason"),
        msg.click_message_rejects(_feed(spark, data_dir, "click_feed"))
           .select(F.lit("click_feed").alias("source"), "reason"),
        msg.order_message_rejects(_feed(spark, data_dir, "order_feed"))
           .select(F.lit("order_feed").alias("source"), "reason"),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rejects"))


TRACK_REJECT_SUMMARY_SQL = f"""
SELECT source, reason, count(*) AS rejects FROM (
  SELECT 'track_lines' AS source, reason FROM ({TRACK_LINE_REJECTS_SQL}) a
  UNION ALL SELECT 'click_feed', reason FROM ({CLICK_MESSAGE_REJECTS_SQL}) b
  UNION ALL SELECT 'order_feed', reason FROM ({ORDER_MESSAGE_REJECTS_SQL}) c) r
GROUP BY source, reason
"""
