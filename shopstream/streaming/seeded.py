"""Seeded running totals per order.

For every valid order message the job gives the running total of its
``<date>_<area>`` key: the seeded starting total plus the amounts of this
and all earlier messages of the key.  Messages of a key are ordered by
arrival timestamp, then partition, then offset.  Seed keys that never see a
message give nothing.

The running total of each key is state of its own: the seeds are loaded when
the job first starts, each micro-batch starts from the totals that the one
before left, and no old amount is read again, also after a restart.  Within a
micro-batch totals are taken in chunks of a key (see
``operators.sales.running_totals``), so no task holds all messages of a busy
key.

Topic partitions may lag behind each other.  A message that comes before one of
an earlier micro-batch changes totals already given.  Its key is marked, and
readers take the totals of marked keys from all their amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructField, StructType

from shopstream.operators.sales import running_totals, with_day_area
from shopstream.plans.messages import VALID_ORDERS_SQL
from shopstream.schemas import struct
from shopstream.session import names_in, run_dir, table_path
from shopstream.sources.messages import parse_order_messages
from shopstream.sources.topics import read_topic_stream
from shopstream.streaming.sinks import appended_rows, latest_per_key, run_to_completion, write_batch

PLACE = ("timestamp", "partition", "offset")
TOTAL_SCHEMA = struct(("partition", "int"), ("offset", "bigint"), ("timestamp", "timestamp"),
                      ("day_area", "string"), ("amount", "bigint"), ("total", "bigint"))
STATE_SCHEMA = StructType([*struct(("day_area", "string"), ("seed", "bigint"), ("total", "bigint")).fields,
                           StructField("last", struct(("timestamp", "timestamp"), ("partition", "int"), ("offset", "bigint"))),
                           StructField("reordered", BooleanType())])
#: The batch number under which the seeds are stored.
SEED_BATCH = -1


def load_seeds(seeds: DataFrame, base: str) -> None:
    """Store ``seeds`` (key, total) as the first state of the job in ``base``, unless it has one already."""
    spark = seeds.sparkSession
    if names_in(spark, f"{base}/state-commits"):
        return
    total = F.coalesce("total", F.lit(0)).cast("bigint")
    first = seeds.where("key IS NOT NULL").select(
        F.col("key").alias("day_area"), total.alias("seed"), total.alias("total"),
        F.lit(None).cast(STATE_SCHEMA["last"].dataType).alias("last"), F.lit(False).alias("reordered"))
    write_batch(first, f"{base}/state", SEED_BATCH, ["day_area"])


def _add_batch(df: DataFrame, batch_id: int, base: str) -> None:
    """Give the totals of a micro-batch, starting from the state that the one before left, and store the new state."""
    state = latest_per_key(df.sparkSession, f"{base}/state", STATE_SCHEMA, ["day_area"], before=batch_id)
    orders = with_day_area(df).select("day_area", *PLACE, "amount").persist()
    try:
        known = state.select("day_area", F.col("total").alias("_before"))
        totals = running_totals(orders, "day_area", PLACE, "amount").join(known, "day_area", "left")
        write_batch(totals.withColumn("total", F.col("running_total") + F.coalesce("_before", F.lit(0)))
                    .select(*TOTAL_SCHEMA.names), f"{base}/out", batch_id)
        sums = orders.groupBy("day_area").agg(F.sum("amount").alias("_sum"), F.min(F.struct(*PLACE)).alias("_from"),
                                              F.max(F.struct(*PLACE)).alias("_to"))
        late = F.coalesce("reordered", F.lit(False)) | F.coalesce(F.col("_from") < F.col("last"), F.lit(False))
        changed = sums.join(state, "day_area", "left").select(
            "day_area", F.coalesce("seed", F.lit(0)).alias("seed"),
            (F.coalesce("total", F.lit(0)) + F.col("_sum")).cast("bigint").alias("total"),
            F.greatest("last", "_to").alias("last"), late.alias("reordered"))
        write_batch(changed, f"{base}/state", batch_id, ["day_area"])
    finally:
        orders.unpersist()


def start_seeded_totals(orders: DataFrame, seeds: DataFrame | None, base: str, trigger: dict | None = None) -> StreamingQuery:
    """Write the running total after every order below ``base``; ``seeds`` count at the first start only."""
    if seeds is not None:
        load_seeds(seeds, base)
    writer = orders.select("date", "area_id", *PLACE, "amount").writeStream.foreachBatch(
        lambda df, batch_id: _add_batch(df, batch_id, base))
    return run_to_completion(writer, f"{base}/checkpoint", trigger)


def seeded_totals_result(spark: SparkSession, base: str) -> DataFrame:
    """Running total after every order so far: partition, offset, day_area, total."""
    given = appended_rows(spark, f"{base}/out", TOTAL_SCHEMA)
    state = latest_per_key(spark, f"{base}/state", STATE_SCHEMA, ["day_area"]).where("reordered").select("day_area", "seed")
    columns = ["partition", "offset", "day_area", "total"]
    if state.isEmpty():
        return given.select(*columns)
    again = running_totals(given.drop("total").join(state, "day_area"), "day_area", PLACE, "amount").withColumn(
        "total", F.col("running_total") + F.col("seed"))
    return given.join(state, "day_area", "left_anti").select(*columns).union(again.select(*columns))


def stream_area_seeded_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``order_feed`` seeded from ``area_seed``; one running total per message."""
    base = run_dir(spark, "stream_area_seeded_total_job", data_dir)
    orders = parse_order_messages(read_topic_stream(spark, table_path(data_dir, "order_feed")))
    start_seeded_totals(orders, spark.read.parquet(table_path(data_dir, "area_seed")), base)
    return seeded_totals_result(spark, base)


# DuckDB SQL: running total per message, from the seed.
STREAM_AREA_SEEDED_TOTAL_SQL = f"""
SELECT o.partition, o."offset", o.day_area,
       CAST(coalesce(s.total, 0) + sum(o.amount) OVER (
              PARTITION BY o.day_area ORDER BY o."timestamp", o.partition, o."offset"
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM (SELECT *, date || '_' || area_id AS day_area FROM ({VALID_ORDERS_SQL}) v) o
LEFT JOIN area_seed s ON s.key = o.day_area
"""
