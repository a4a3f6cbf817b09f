"""The warehouse copy of the tracking log.

``track_log`` has 22 string columns plus the load-time partition columns
``ds`` (``YYYY-MM-DD``) and ``hour`` (``00``-``23``).  Filters on ``ds`` and
``hour`` prune partitions of a partitioned table and reach the Parquet
reader as pushed filters on a flat copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRACK_LOG_COLUMNS = [
    "id", "url", "referer", "keyword", "type", "guid", "pageid", "moduleid", "linkid",
    "attachedinfo", "sessionid", "trackeru", "cookie", "ordercode", "tracktime",
    "enduserid", "firstlink", "sessionviewno", "productid", "curmerchantid",
    "provinceid", "cityid",
]
PARTITION_COLUMNS = ["ds", "hour"]
TRACK_LOG_DDL = ", ".join(f"{c} STRING" for c in TRACK_LOG_COLUMNS + PARTITION_COLUMNS)


def read_track_log(spark: SparkSession, path: str, ds: str | None = None,
                   hour: str | None = None) -> DataFrame:
    """Read the warehouse log, optionally one load day and hour of it.

    The schema is declared so partition values stay strings (``'08'``, not 8).
    """
    df = spark.read.schema(TRACK_LOG_DDL).parquet(path)
    if ds is not None:
        df = df.where(F.col("ds") == ds)
    if hour is not None:
        df = df.where(F.col("hour") == hour)
    return df


def warehouse_page_views(track_log: DataFrame) -> DataFrame:
    """Rows with a non-NULL, non-empty URL (``url != ''`` drops NULL too)."""
    return track_log.where(F.col("url") != "")
