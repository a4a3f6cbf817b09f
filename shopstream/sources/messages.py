"""Parsing and quarantine of topic messages (clicks and orders).

Messages are comma-separated text.  They are split on ',' dropping trailing
empty pieces, so ``'t,g,'`` has two pieces and ``'t,g,u,'`` has three.
Every message is either parsed or quarantined with a reason; nothing fails
the job.  The same functions serve batch reads of a topic and streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.messages import encode_message
from shopstream.operators.projection import project_once
from shopstream.functions.text import day_key, is_int32_text, split_fields

# Click message: 'time,guid,url'.  Order message: 'area_id,order_id,amount,order_time'.
CLICK_FIELDS = 3
ORDER_MIN_FIELDS = 4
MIN_TIME_CHARS = 10

REASON_NULL = "null"
REASON_FIELD_COUNT = "field_count"
REASON_BAD_AMOUNT = "bad_amount"
REASON_BAD_TIME = "bad_time"


def _click_reason(value, p):
    return (F.when(value.isNull(), F.lit(REASON_NULL))
            .when(F.size(p) != CLICK_FIELDS, F.lit(REASON_FIELD_COUNT))
            .when(F.length(F.get(p, 0)) < MIN_TIME_CHARS, F.lit(REASON_BAD_TIME)))


def _order_reason(value, p):
    return (F.when(value.isNull(), F.lit(REASON_NULL))
            .when(F.size(p) < ORDER_MIN_FIELDS, F.lit(REASON_FIELD_COUNT))
            .when(~is_int32_text(F.get(p, 2)), F.lit(REASON_BAD_AMOUNT))
            .when(F.length(F.get(p, 3)) < MIN_TIME_CHARS, F.lit(REASON_BAD_TIME)))


def _split_once(feed: DataFrame) -> DataFrame:
    """The feed's columns plus ``_p``, the value's pieces, split once per message."""
    return project_once(feed, feed.columns, _p=split_fields("value", ","))


def with_click_fields(feed: DataFrame) -> DataFrame:
    """Add ``_reason`` (NULL when valid) and click fields event_time, date, guid, url."""
    p = F.col("_p")
    return (_split_once(feed)
            .select(*feed.columns,
                    _click_reason(F.col("value"), p).alias("_reason"),
                    F.get(p, 0).alias("event_time"),
                    day_key(F.get(p, 0)).alias("date"),
                    F.get(p, 1).alias("guid"),
                    F.get(p, 2).alias("url")))


def _fail_on_reject(df: DataFrame, strict: bool, what: str) -> DataFrame:
    """With ``strict``, a rejected message fails the job, naming its reason."""
    if not strict:
        return df
    message = F.concat(F.lit(f"unreadable {what} message: "), F.col("_reason"))
    # A CASE keeps the check from being merged away with the validity filter.
    return df.where(F.when(F.col("_reason").isNotNull(), F.raise_error(message))
                    .otherwise(F.lit(True)))


def parse_click_messages(feed: DataFrame, strict: bool = False) -> DataFrame:
    """Valid click messages: partition, offset, arrival, event_time, date, guid, url.

    Invalid messages are left out (see ``click_message_rejects``); with
    ``strict=True`` the first one fails the job instead.
    """
    return (_fail_on_reject(with_click_fields(feed), strict, "click")
            .where(F.col("_reason").isNull())
            .select("partition", "offset", F.col("timestamp").alias("arrival"),
                    "event_time", "date", "guid", "url"))


def parse_sourced_click_messages(feed: DataFrame) -> DataFrame:
    """Valid click messages of the layout that may end with the click's source: date, guid, source.

    ``'time,guid,url'`` has a null source, ``'time,guid,url,source'`` its own.
    """
    p = F.col("_p")
    return (_split_once(feed)
            .where(F.size(p).isin(CLICK_FIELDS, CLICK_FIELDS + 1) & (F.length(F.get(p, 0)) >= MIN_TIME_CHARS))
            .select(day_key(F.get(p, 0)).alias("date"), F.get(p, 1).alias("guid"), F.get(p, CLICK_FIELDS).alias("source")))


def click_message_rejects(feed: DataFrame) -> DataFrame:
    """Click messages without the 'time,guid,url' shape: partition, offset, value, reason."""
    return (_split_once(feed)
            .select("partition", "offset", "value",
                    _click_reason(F.col("value"), F.col("_p")).alias("reason"))
            .where(F.col("reason").isNotNull()))


def with_order_fields(feed: DataFrame) -> DataFrame:
    """Add ``_reason`` (NULL when valid) and order fields."""
    p = F.col("_p")
    return (_split_once(feed)
            .select(*feed.columns,
                    _order_reason(F.col("value"), p).alias("_reason"),
                    F.get(p, 0).alias("area_id"),
                    F.get(p, 1).alias("order_id"),
                    F.get(p, 2).try_cast("bigint").alias("amount"),
                    F.get(p, 3).alias("order_time"),
                    day_key(F.get(p, 3)).alias("date")))


def parse_order_messages(feed: DataFrame, strict: bool = False) -> DataFrame:
    """Valid order messages with typed amounts.

    Columns: partition, offset, timestamp, date, area_id, order_id, amount, order_time.
    Area and order ids are kept as written; order ids repeat and are not
    deduplicated.  Invalid messages are left out (see
    ``order_message_rejects``); with ``strict=True`` the first one fails the
    job instead.
    """
    return (_fail_on_reject(with_order_fields(feed), strict, "order")
            .where(F.col("_reason").isNull())
            .select("partition", "offset", "timestamp", "date", "area_id", "order_id",
                    "amount", "order_time"))


def order_message_rejects(feed: DataFrame) -> DataFrame:
    """Order messages that cannot be read, with the first failing rule as reason."""
    return (_split_once(feed)
            .select("partition", "offset", "value",
                    _order_reason(F.col("value"), F.col("_p")).alias("reason"))
            .where(F.col("reason").isNotNull()))


def canonical_order_messages(orders: DataFrame) -> DataFrame:
    """Re-encode parsed orders as 'area_id,order_id,amount,order_time' with a NULL key.

    The amount is written in plain decimal; fields after the fourth are gone.
    """
    return orders.select(
        F.lit(None).cast("string").alias("key"),
        encode_message(["area_id", "order_id", F.col("amount").cast("string"),
                        "order_time"]).alias("value"))


def click_messages_from_log(track_log: DataFrame) -> DataFrame:
    """Encode warehouse click rows as 'time,guid,url' messages with a NULL key."""
    return track_log.select(
        F.lit(None).cast("string").alias("key"),
        encode_message(["tracktime", "guid", "url"]).alias("value"))
