"""Word counts per 2-second batch of the word topic.

A batch is the set of messages whose arrival timestamp lies in
``[t, t + 2 s)`` with ``t`` a multiple of 2 seconds; counts never carry over
from one batch to the next.  The stream keeps no state: every micro-batch
writes its own counts for each arrival interval, and readers add them up.  So
the result does not depend on how the engine cuts micro-batches, and topic
partitions may lag behind each other by any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators.words import tokens
from shopstream.plans.messages import WORD_TOKENS_SQL
from shopstream.schemas import struct
from shopstream.session import run_dir, table_path
from shopstream.sources.topics import read_topic_stream
from shopstream.streaming.sinks import has_one_batch, read_batches, run_to_completion, write_batch

BATCH_SECONDS = 2
WORD_COUNT_SCHEMA = struct(
    ("batch_time", "timestamp"), ("word", "string"), ("count", "bigint"))


def batch_word_counts(feed: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Counts per (batch_time, word) of the given messages."""
    start = F.window("timestamp", f"{batch_seconds} seconds")["start"].alias("batch_time")
    return tokens(feed, keep=("timestamp",)).groupBy(start, "word").agg(F.count(F.lit(1)).alias("count"))


def start_batch_word_count(feed: DataFrame, base: str, trigger: dict | None = None,
                           batch_seconds: int = BATCH_SECONDS) -> StreamingQuery:
    """Write the counts of every micro-batch to ``base/out``."""
    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(batch_word_counts(df, batch_seconds), f"{base}/out", batch_id, rebalance=False)
    return run_to_completion(feed.writeStream.foreachBatch(sink), f"{base}/checkpoint", trigger)


def batch_word_count_result(spark: SparkSession, base: str) -> DataFrame:
    """Word counts of every arrival interval, over all micro-batches.

    The replay of a topic is one micro-batch, whose counts are complete as they are.
    """
    counts = read_batches(spark, f"{base}/out", WORD_COUNT_SCHEMA)
    if has_one_batch(spark, f"{base}/out"):
        return counts.select(*WORD_COUNT_SCHEMA.names)
    return counts.groupBy("batch_time", "word").agg(F.sum("count").cast("bigint").alias("count"))


def stream_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``word_feed``; return the word counts of every 2-second batch."""
    base = run_dir(spark, "stream_word_count_job", data_dir)
    start_batch_word_count(read_topic_stream(spark, table_path(data_dir, "word_feed")), base)
    return batch_word_count_result(spark, base)


# DuckDB SQL for the per-batch word counts.
STREAM_WORD_COUNT_SQL = f"""
SELECT to_timestamp(CAST(floor(epoch(w."timestamp") / 2) * 2 AS BIGINT)) AS batch_time,
       t.word, count(*) AS count
FROM ({WORD_TOKENS_SQL}) t JOIN word_feed w USING (partition, "offset")
GROUP BY 1, 2
"""
