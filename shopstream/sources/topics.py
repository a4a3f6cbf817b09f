"""Topic transports: read and publish messages as (key, value) rows.

A topic message has the columns ``topic, partition, offset, timestamp, key,
value``.  Two transports carry it: a Kafka broker (``format("kafka")``,
which needs the Kafka connector on the classpath) and a folder of Parquet
message files, used for replays and when no broker is reachable.  Both give
the same schema, so every job runs unchanged on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from shopstream.session import path_kind

TOPIC_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("key", StringType()),
    StructField("value", StringType()),
])

# Topic names used by the jobs.
CLICK_TOPIC = "site_clicks"
ORDER_TOPIC = "shop_orders"
WORD_TOPIC = "word_lines"


def _folder_and_glob(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A message folder, or one file given as its folder plus a name filter, in any store that Spark reads."""
    if path_kind(spark, path) == "file":
        folder, _, name = path.rpartition("/")
        return folder or ".", name
    return path, None


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a folder (or file) of Parquet topic messages."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def read_topic_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None,
                      schema: StructType = TOPIC_SCHEMA) -> DataFrame:
    """Stream the messages of a Parquet message folder as files arrive.

    Offsets are the processed file names, kept in the query's checkpoint, so
    a restart reads each file once.
    """
    folder, glob = _folder_and_glob(spark, path)
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_kafka_stream(spark: SparkSession, servers: str, topics: str,
                      starting_offsets: str = "earliest",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to comma-separated Kafka topics; values and keys as strings."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def publish_messages(messages: DataFrame, topic: str, *, folder: str | None = None,
                     servers: str | None = None) -> None:
    """Publish (key, value) rows to a topic.

    With ``servers`` the rows go to Kafka; otherwise they are added as
    Parquet message files under ``folder/<topic>``.  As with a broker,
    publishing the same rows again adds them again.
    """
    rows = messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
    if servers:
        (rows.write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
        return
    if not folder:
        raise ValueError("give either servers or folder")
    rows.write.mode("append").parquet(f"{folder.rstrip('/')}/{topic}")


def published_messages(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Read back messages published to a message folder."""
    return spark.read.schema("key string, value string").parquet(
        f"{folder.rstrip('/')}/{topic}")
