"""Running sales per day, area and city, with subtotals, from order messages that name the city.

Every micro-batch writes its own sums and the unreadable messages; no state is
kept, and a restart continues from the checkpoint.  Readers add the sums up
and form the subtotals, so these always fit the rows below them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.text import split_fields
from shopstream.schemas import struct
from shopstream.session import run_dir, table_path
from shopstream.sources.messages import with_order_fields
from shopstream.sources.topics import read_topic_stream
from shopstream.streaming.sinks import read_batches, run_to_completion, write_batch

CITY_FEED_SCHEMA = struct(("message_id", "bigint"), ("timestamp", "timestamp"), ("value", "string"))
CITY_SALES_SCHEMA = struct(("date", "string"), ("area_id", "string"), ("city", "string"),
                           ("orders", "bigint"), ("total", "bigint"))


def start_city_sales(feed: DataFrame, base: str, trigger: dict | None = None) -> StreamingQuery:
    """Write sums to ``base/out`` and unreadable messages, with the reason, to ``base/rejects``."""
    def sink(df: DataFrame, batch_id: int) -> None:
        read = with_order_fields(df)
        city = F.coalesce(F.get(split_fields("value", ","), 4), F.lit("")).alias("city")
        sums = read.where(F.col("_reason").isNull()).groupBy("date", "area_id", city).agg(
            F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("total"))
        write_batch(sums, f"{base}/out", batch_id)
        write_batch(read.where(F.col("_reason").isNotNull())
                    .select("message_id", "value", F.col("_reason").alias("reason")), f"{base}/rejects", batch_id)
    return run_to_completion(feed.writeStream.foreachBatch(sink), f"{base}/checkpoint", trigger)


def city_sales_result(spark: SparkSession, base: str) -> DataFrame:
    """Orders and totals so far on the levels 'city', 'area' and 'day'."""
    level = F.grouping_id()
    return (read_batches(spark, f"{base}/out", CITY_SALES_SCHEMA).rollup("date", "area_id", "city")
            .agg(level.alias("_above"), F.sum("orders").alias("orders"), F.sum("total").alias("total"))
            .where("_above < 7")
            .select(F.when(F.col("_above") == 0, "city").when(F.col("_above") == 1, "area").otherwise("day").alias("level"),
                    "date", "area_id", "city", "orders", "total"))


def stream_city_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``city_order_feed``; return sales per day, area and city with their subtotals."""
    base = run_dir(spark, "stream_city_sales_job", data_dir)
    start_city_sales(read_topic_stream(spark, table_path(data_dir, "city_order_feed"), schema=CITY_FEED_SCHEMA), base)
    return city_sales_result(spark, base)


# DuckDB SQL for the final result.
STREAM_CITY_SALES_SQL = """
WITH s AS (SELECT CASE WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN []
                       ELSE string_split(rtrim(value, ','), ',') END AS p
           FROM city_order_feed WHERE value IS NOT NULL),
o AS (SELECT substr(p[4], 1, 10) AS date, p[1] AS area_id, coalesce(p[5], '') AS city, CAST(p[3] AS BIGINT) AS amount
      FROM s WHERE len(p) >= 4 AND regexp_full_match(p[3], '[+-]?[0-9]+') AND try_cast(p[3] AS INTEGER) IS NOT NULL
        AND length(p[4]) >= 10)
SELECT 'city' AS level, date, area_id, city, count(*) AS orders, CAST(sum(amount) AS BIGINT) AS total FROM o GROUP BY ALL
UNION ALL SELECT 'area', date, area_id, NULL, count(*), CAST(sum(amount) AS BIGINT) FROM o GROUP BY ALL
UNION ALL SELECT 'day', date, NULL, NULL, count(*), CAST(sum(amount) AS BIGINT) FROM o GROUP BY ALL
"""
