"""Human-readable labels for instants, rendered in UTC.

The labels are built from the instant's UTC epoch seconds and its UTC
calendar date, so no session time zone (and no daylight-saving gap in it)
can shift them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day label format: weekday name, month name and day of month without padding.
DAY_LABEL_FORMAT = "EEEE, MMMM d"
SECONDS_PER_DAY = 86400


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def time_labels(ts: Column | str) -> list[Column]:
    """``full_time`` (``YYYY-MM-DD HH:MM:SS``), ``clock_time`` (12-hour clock
    with hours 0-11, e.g. ``0:19 PM``) and ``day_label`` (e.g.
    ``Sunday, March 1``) of an instant, in UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    secs = F.unix_seconds(c)
    days = F.floor(secs / SECONDS_PER_DAY)
    of_day = secs - days * SECONDS_PER_DAY
    hour = F.floor(of_day / 3600)
    minute = F.floor(of_day / 60) % 60
    second = of_day % 60
    date = F.date_from_unix_date(days.cast("int"))
    return [
        F.concat(date.cast("string"), F.lit(" "), _two(hour), F.lit(":"), _two(minute),
                 F.lit(":"), _two(second)).alias("full_time"),
        F.concat((hour % 12).cast("string"), F.lit(":"), _two(minute), F.lit(" "),
                 F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM"))).alias("clock_time"),
        F.date_format(date, DAY_LABEL_FORMAT).alias("day_label"),
    ]
