"""Projections whose expensive expressions are evaluated once per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_once(df: DataFrame, keep: Sequence[str], **exprs: Column) -> DataFrame:
    """Select ``keep`` plus ``exprs``, each computed once per row.

    The optimizer pushes filters below projections by copying the projected
    expressions into them, so a split used by a validity filter and by the
    output would run two or three times per line.  Emitting the values from
    an ``inline`` over a one-element array evaluates them once; later filters
    and projections read the results.
    """
    packed = F.struct(*[e.alias(name) for name, e in exprs.items()])
    return df.select(*keep, F.inline(F.array(packed)))
