"""Order sales totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.text import day_area_key


def area_sales(orders: DataFrame, keys: Sequence[str] = ("date", "area_id")) -> DataFrame:
    """Sum of amounts per key as 64-bit integers; order ids are not deduplicated.

    Keys default to day and area; pass e.g. ``("date", "city_id")`` for
    other rollups.
    """
    return orders.groupBy(*keys).agg(F.sum("amount").cast("bigint").alias("total"))


def with_day_area(df: DataFrame) -> DataFrame:
    """Add the ``<date>_<area>`` label column ``day_area``."""
    return df.withColumn("day_area", day_area_key("date", "area_id"))


def running_totals(rows: DataFrame, key: str, order: Sequence[str], value: str,
                   chunk_seconds: int = 60) -> DataFrame:
    """Add ``running_total``: the sum of ``value`` over this and all earlier
    rows of the same ``key`` in ``order`` (whose first column is a timestamp).

    A key's rows are cut into chunks of ``chunk_seconds`` of that timestamp.
    Running sums are taken within each (key, chunk), and each chunk adds the
    total of the key's earlier chunks, taken from the small table of chunk
    totals.  So no task holds more than one chunk of a key, however much of
    the data one key has.
    """
    first = order[0]
    micros = chunk_seconds * 1_000_000
    chunked = rows.withColumn("_chunk", F.floor(F.unix_micros(first) / micros))
    within = (Window.partitionBy(key, "_chunk").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = chunked.withColumn("_local", F.sum(value).over(within))
    earlier = (Window.partitionBy(key).orderBy("_chunk")
               .rowsBetween(Window.unboundedPreceding, -1))
    # Chunk totals are summed map-side from the input, so this branch shuffles
    # one row per (task, key, chunk), not the rows themselves.
    offsets = (chunked.groupBy(key, "_chunk").agg(F.sum(value).alias("_chunk_total"))
               .select(key, "_chunk",
                       F.coalesce(F.sum("_chunk_total").over(earlier), F.lit(0)).alias("_before")))
    return (local.join(offsets, [key, "_chunk"])
            .withColumn("running_total", (F.col("_local") + F.col("_before")).cast("bigint"))
            .drop("_chunk", "_local", "_before"))


def seeded_running_totals(orders: DataFrame, seeds: DataFrame,
                          order: Sequence[str] = ("timestamp", "partition", "offset"),
                          chunk_seconds: int = 60) -> DataFrame:
    """Per order: the running total of its ``<date>_<area>`` key, starting from
    the seed total of that key (``seeds``: key, total; absent or NULL is 0).

    Columns: partition, offset, day_area, total.  The batch counterpart of the
    seeded running-total stream, for backfills and for checking the stream.
    """
    keyed = orders.select(day_area_key("date", "area_id").alias("day_area"), *order, "amount")
    totals = running_totals(keyed, "day_area", order, "amount", chunk_seconds)
    seed = seeds.select(F.col("key").alias("day_area"), F.col("total").alias("_seed"))
    return (totals.join(seed, "day_area", "left")
            .select("partition", "offset", "day_area",
                    (F.col("running_total") + F.coalesce(F.col("_seed"), F.lit(0)))
                    .cast("bigint").alias("total")))
