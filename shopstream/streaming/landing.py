"""Streams landing click and order messages as tables, with quarantines.

Each micro-batch is split into parsed rows and rejects and both are written
through the idempotent batch sink; offsets live in the job's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopstream.plans.messages import VALID_CLICKS_SQL, VALID_ORDERS_SQL
from shopstream.schemas import struct
from shopstream.session import run_dir, table_path
from shopstream.sources import messages as msg
from shopstream.sources.topics import read_topic_stream
from shopstream.streaming.sinks import appended_rows, run_to_completion, split_sink

CLICK_TABLE_SCHEMA = struct(
    ("partition", "int"), ("offset", "bigint"), ("arrival", "timestamp"),
    ("event_time", "string"), ("date", "string"), ("guid", "string"), ("url", "string"))
ORDER_TABLE_SCHEMA = struct(
    ("partition", "int"), ("offset", "bigint"), ("date", "string"), ("area_id", "string"),
    ("order_id", "string"), ("amount", "bigint"), ("order_time", "string"))
REJECT_SCHEMA = struct(
    ("partition", "int"), ("offset", "bigint"), ("value", "string"), ("reason", "string"))


def start_click_landing(feed: DataFrame, base: str, trigger: dict | None = None) -> StreamingQuery:
    """Land a click message stream under ``base`` (``clicks``, ``rejects``, ``checkpoint``)."""
    sink = split_sink({
        "clicks": (f"{base}/clicks", msg.parse_click_messages),
        "rejects": (f"{base}/rejects", msg.click_message_rejects),
    })
    return run_to_completion(feed.writeStream.foreachBatch(sink), f"{base}/checkpoint", trigger)


def start_order_landing(feed: DataFrame, base: str, trigger: dict | None = None) -> StreamingQuery:
    """Land an order message stream under ``base`` (``orders``, ``rejects``, ``checkpoint``)."""
    sink = split_sink({
        "orders": (f"{base}/orders",
                   lambda df: msg.parse_order_messages(df).select(*ORDER_TABLE_SCHEMA.names)),
        "rejects": (f"{base}/rejects", msg.order_message_rejects),
    })
    return run_to_completion(feed.writeStream.foreachBatch(sink), f"{base}/checkpoint", trigger)


def start_order_quarantine(feed: DataFrame, base: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Write the unreadable messages of an order stream to ``base/rejects``.

    Runs beside jobs whose own sink sees only aggregates (such as the
    running totals), so invalid orders are kept rather than silently lost.
    """
    sink = split_sink({"rejects": (f"{base}/rejects", msg.order_message_rejects)})
    return run_to_completion(feed.writeStream.foreachBatch(sink), f"{base}/checkpoint", trigger)


def stream_click_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``click_feed`` through the landing stream; return the click table."""
    base = run_dir(spark, "stream_click_landing", data_dir)
    start_click_landing(read_topic_stream(spark, table_path(data_dir, "click_feed")), base)
    return appended_rows(spark, f"{base}/clicks", CLICK_TABLE_SCHEMA)


def stream_order_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``order_feed`` through the landing stream; return the order table."""
    base = run_dir(spark, "stream_order_landing", data_dir)
    start_order_landing(read_topic_stream(spark, table_path(data_dir, "order_feed")), base)
    return appended_rows(spark, f"{base}/orders", ORDER_TABLE_SCHEMA)


# DuckDB SQL for the landed tables (valid messages, redeliveries included).
STREAM_CLICK_LANDING_SQL = VALID_CLICKS_SQL
STREAM_ORDER_LANDING_SQL = (
    f"SELECT partition, \"offset\", date, area_id, order_id, amount, order_time "
    f"FROM ({VALID_ORDERS_SQL}) o")
