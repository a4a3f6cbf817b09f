"""Report tables partitioned by date, published one or more dates at a time.

Spark's own overwrite deletes a partition before it writes the new one, so a
load that fails midway loses the old day.  Here the new rows are written to a
folder of their own, and only then is the partition pointed at it.  Readers see
a date as it was or as it is now, and a failed load changes nothing.  Files of
replaced dates stay where they are.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.session import leave_mark, names_in, new_version


def folders_by_date(spark: SparkSession, folder: str) -> dict[str, str]:
    """The dates for which ``folder`` has a partition, with the name of each."""
    return {unquote(name.removeprefix("date=")): name for name in names_in(spark, folder) if name.startswith("date=")}


def point_at(spark: SparkSession, table: str, date: str, folder: str | None) -> None:
    """Let the partition ``date`` of ``table`` read ``folder``; without one the table has no such date any more."""
    text = date.replace("\\", "\\\\").replace("'", "\\'")
    if folder is None:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (date = '{text}')")
    else:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (date = '{text}') LOCATION '{folder}'")
        spark.sql(f"ALTER TABLE {table} PARTITION (date = '{text}') SET LOCATION '{folder}'")


def publish(rows: DataFrame, table: str, path: str, dates: list[str] | None = None) -> str:
    """Replace ``dates`` of ``table``, whose files lie at ``path``, by the rows that have them; by default all dates of ``rows``.

    Other dates are left alone.  A date without rows has none afterwards.
    Returns the new folder that was written.
    """
    spark = rows.sparkSession
    chosen = rows if dates is None else rows.where(F.col("date").isin(dates))
    version = new_version(f"{path}-loads")
    chosen.hint("rebalance", "date").write.partitionBy("date").parquet(version)
    written = folders_by_date(spark, version)
    for date in written if dates is None else dates:
        folder = f"{version}/{written[date]}" if date in written else None
        point_at(spark, table, date, folder)
        leave_mark(spark, f"{path}-done/{written.get(date, f'date={date}')}/{version.rsplit('/', 1)[-1]}")
    spark.catalog.refreshTable(table)
    return version


def restore_published(spark: SparkSession, table: str, path: str) -> None:
    """Point a table that a new catalog does not know yet at the newest load of each date."""
    for date, name in folders_by_date(spark, f"{path}-done").items():
        version = f"{path}-loads/{names_in(spark, f'{path}-done/{name}')[-1]}"
        point_at(spark, table, date, f"{version}/{name}" if name in names_in(spark, version) else None)
    spark.catalog.refreshTable(table)
