"""Clicks of a log stored once in buckets by user id, for any number of joins and reports.

The store of a data folder has one catalog name.  What it was made from is
recorded beside it, so a log that has changed is stored anew, while another
session with an empty catalog finds the stored files again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators.joins import store_clicks_bucketed
from shopstream.plans.landing import VERSION_SCHEMA, read_versions, source_state
from shopstream.plans.reports import track_clicks
from shopstream.session import job_dir, source_tag, work_dir
from shopstream.sources.track_lines import track_log_path

CLICK_BUCKETS = 10
#: Log that one bucket takes where the number of buckets is free.
BUCKET_BYTES = 256 << 20


def buckets_for(spark: SparkSession, data_dir: str) -> int:
    """Buckets that fit the size of a log: as many tasks can later read its clicks."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(track_log_path(spark, data_dir))
    return max(CLICK_BUCKETS, -(-(files.agg(F.sum("length")).first()[0] or 0) // BUCKET_BYTES))


def store_name(spark: SparkSession, data_dir: str, buckets: int = CLICK_BUCKETS) -> str:
    """Catalog name of the stored clicks of a data folder."""
    return f"clicks_in_{buckets}_{source_tag(work_dir(spark), data_dir)}"


def _is_current(spark: SparkSession, table: str, path: str) -> bool:
    """Whether the catalog has ``table`` and its files are those at ``path``."""
    if not spark.catalog.tableExists(table):
        return False
    detail = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()
    return detail is not None and detail.data_type.rstrip("/").endswith(path.rsplit("/", 1)[-1])


def stored_clicks(spark: SparkSession, data_dir: str, buckets: int = CLICK_BUCKETS) -> DataFrame:
    """The stored clicks (uid, date, guid, url, has_uid, is_frequent) of the log in ``data_dir``; stores them if there are none yet."""
    table, base = store_name(spark, data_dir, buckets), f"{job_dir(spark, 'clicks_by_uid', data_dir)}/in-{buckets}"
    state = source_state(spark, track_log_path(spark, data_dir))
    newest = read_versions(spark, base)
    if newest is None or newest.source != state:
        path = store_clicks_bucketed(track_clicks(spark, data_dir), table, base, buckets)
        spark.createDataFrame([(path, state)], VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{base}/versions")
    elif not _is_current(spark, table, newest.clicks):
        # Only the catalog entry is replaced: the table is external.
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE TABLE {table} (uid STRING, date STRING, guid STRING, url STRING, has_uid BOOLEAN, is_frequent BOOLEAN) "
                  f"USING parquet PARTITIONED BY (has_uid, is_frequent) CLUSTERED BY (uid) SORTED BY (uid) INTO {buckets} BUCKETS "
                  f"LOCATION '{newest.clicks}'")
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return spark.table(table)
