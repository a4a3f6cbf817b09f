"""Previews of a result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """At most ``n`` rows of ``df``, in no defined order (like ``show()``).

    The limit is the point of a preview: Spark stops reading once it has
    ``n`` rows.
    """
    return df.limit(n)


def console_preview(stream: DataFrame, n: int = 10) -> DataStreamWriter:
    """A writer printing the first ``n`` rows of every micro-batch to the console."""
    return (stream.writeStream.format("console").option("numRows", str(n))
            .option("truncate", "false"))
