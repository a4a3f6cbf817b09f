"""Messages that a watermark must not see."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.schemas import struct
from shopstream.streaming.sinks import batch_table_sink, run_to_completion

FUTURE_SCHEMA = struct(("partition", "int"), ("offset", "bigint"), ("date", "string"), ("reason", "string"))


def split_future_days(rows: DataFrame, arrival_col: str, base: str, trigger: dict | None = None) -> DataFrame:
    """Keep rows whose ``day`` is at most one day after their arrival.

    A watermark follows the newest day seen, so one message dated years ahead
    would make every later message late.  Such messages are written to
    ``base/rejects`` by a stream of their own.
    """
    future = F.coalesce(F.col("day") > F.col(arrival_col) + F.expr("INTERVAL 1 DAY"), F.lit(False))
    rejects = rows.where(future).select("partition", "offset", "date", F.lit("future_date").alias("reason"))
    run_to_completion(rejects.writeStream.foreachBatch(batch_table_sink(f"{base}/rejects")),
                      f"{base}/rejects-checkpoint", trigger)
    return rows.where(~future)
