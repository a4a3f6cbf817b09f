"""Tokenizing word messages and counting words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.text import split_fields


def tokens(messages: DataFrame, keep: Sequence[str] = ("partition", "offset"),
           value: str = "value") -> DataFrame:
    """One row per token with its 0-based position.

    Tokens come from splitting on the single space character and dropping
    trailing empty pieces: ``'a  b'`` gives ``a, '', b``; a value of only
    spaces gives none; ``''`` gives one empty token; NULL gives none.
    Matching is case-sensitive and without Unicode normalization.
    """
    return messages.select(*keep, F.posexplode(split_fields(value, " "))
                           .alias("position", "word"))


def word_count(token_rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Occurrences per (keys, word); partial counts combine before the shuffle."""
    return token_rows.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))
