"""Encoding rows as delimited text messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_message(columns: list[Column | str], sep: str = ",") -> Column:
    """Join columns into one delimited message.

    NULL fields become empty strings so that later fields keep their
    positions (``concat_ws`` alone would skip them and shift the rest left).
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
             for c in columns]
    return F.concat_ws(sep, *parts)
