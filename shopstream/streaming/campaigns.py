"""Campaign traffic from the click topic as a stream.

Per day and campaign page: exact distinct visitors and page views of valid
click messages whose URL contains 'sale' (case-sensitive), the campaign
named as in the batch reports (NULL when the URL names none).  One
streaming aggregation on (date, campaign, guid) keeps each visitor's
message count; it combines rows map-side, so a crawler visitor reaches the
state store as one row per task.  Each micro-batch writes the visitors it
touched with their counts so far; reading the result counts the visitors
and sums their newest counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.campaign import campaign_name
from shopstream.operators.traffic import filter_url_like
from shopstream.plans.messages import VALID_CLICKS_SQL
from shopstream.plans.reports import CAMPAIGN_SQL_EXPR
from shopstream.schemas import struct
from shopstream.session import run_dir, table_path
from shopstream.sources.messages import parse_click_messages
from shopstream.sources.topics import read_topic_stream
from shopstream.streaming.sinks import batch_table_sink, read_batches, run_to_completion

VISITOR_COUNTS_SCHEMA = struct(
    ("date", "string"), ("campaign", "string"), ("guid", "string"),
    ("messages", "bigint"))


def start_campaign_traffic(clicks: DataFrame, base: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Per micro-batch, write each touched (date, campaign, guid) with its
    message count so far."""
    views = filter_url_like(clicks, "%sale%").withColumn("campaign", campaign_name("url"))
    counts = (views.groupBy("date", "campaign", "guid")
              .agg(F.count(F.lit(1)).alias("messages")))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        batch_table_sink(f"{base}/out"))
    return run_to_completion(writer, f"{base}/checkpoint", trigger)


def campaign_traffic_result(spark: SparkSession, base: str) -> DataFrame:
    """Visitors and page views per day and campaign so far."""
    rows = read_batches(spark, f"{base}/out", VISITOR_COUNTS_SCHEMA)
    # A visitor's newest count is its largest; both aggregations combine map-side.
    per_visitor = rows.groupBy("date", "campaign", "guid").agg(
        F.max("messages").alias("messages"))
    return per_visitor.groupBy("date", "campaign").agg(
        F.count(F.lit(1)).alias("uv"), F.sum("messages").cast("bigint").alias("pv"))


def stream_campaign_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``click_feed``; return visitors and page views per day and campaign."""
    base = run_dir(spark, "stream_campaign_traffic", data_dir)
    clicks = parse_click_messages(read_topic_stream(spark, table_path(data_dir, "click_feed")))
    start_campaign_traffic(clicks, base)
    return campaign_traffic_result(spark, base)


# DuckDB SQL for the final result.
STREAM_CAMPAIGN_TRAFFIC_SQL = f"""
SELECT date, {CAMPAIGN_SQL_EXPR} AS campaign, count(DISTINCT guid) AS uv, count(*) AS pv
FROM ({VALID_CLICKS_SQL}) c WHERE url LIKE '%sale%'
GROUP BY 1, 2
"""
