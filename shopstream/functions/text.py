"""Splitting and keying of delimited text, as native Spark expressions.

Log lines and topic messages are split the way the upstream producers'
readers split them: on a single separator character, keeping leading and
inner empty pieces but dropping trailing empty ones.  So ``'t,g,'`` has two
pieces, ``''`` has one piece (``''``) and a value made only of separators
has none.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(value: Column | str, sep: str) -> Column:
    """Split on one separator character, dropping trailing empty pieces.

    NULL stays NULL.
    """
    if len(sep) != 1:
        raise ValueError("separator must be a single character")
    v = _col(value)
    stripped = F.rtrim(v, F.lit(sep))
    return (F.when(v == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, re.escape(sep))))


def day_key(time_text: Column | str) -> Column:
    """The day part of a ``YYYY-MM-DD ...`` time string: its first 10 characters."""
    return F.substring(_col(time_text), 1, 10)


def day_area_key(date: Column | str, area: Column | str) -> Column:
    """Output label ``<date>_<area>``; group on the separate columns."""
    return F.concat(_col(date), F.lit("_"), _col(area))


def is_int32_text(text: Column | str) -> Column:
    """True when the text is an optional sign and ASCII digits within int32."""
    t = _col(text)
    return t.rlike("^[+-]?[0-9]+\\z") & t.try_cast("int").isNotNull()


def utc_timestamp_from_text(text: Column | str) -> Column:
    """Parse an exact ``YYYY-MM-DD HH:MM:SS`` string as a UTC instant.

    Anything else (clock-only times, extra characters, impossible dates)
    gives NULL.  The explicit offset makes the result independent of the
    session time zone.
    """
    t = _col(text)
    shaped = t.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z")
    parsed = F.try_to_timestamp(F.concat(t, F.lit("+0000")),
                                F.lit("yyyy-MM-dd HH:mm:ssZ"))
    return F.when(shaped, parsed)
