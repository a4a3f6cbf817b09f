"""Forgetting users who were deleted: their ids, cookies and sessions leave the stored click log.

The log is a table partitioned by day.  Cleaning writes the days that hold
something to erase anew and then switches the table to them one by one, so
readers see a day either before or after its cleaning.  Page views per day and
page stay as they were, because lines lose only what names a person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.plans.published import folders_by_date, publish
from shopstream.plans.reports import TRACK_CLICKS_SQL
from shopstream.session import in_store, run_dir, run_name, table_path
from shopstream.sources.track_lines import parse_track_lines, read_numbered_log, track_log_path

LOG_COLUMNS = ["log_file", "line_no", "tracktime", "url", "guid", "sessionid", "uid"]
LOG_DDL = ("log_file STRING, line_no BIGINT, tracktime STRING, url STRING, guid STRING, sessionid STRING, "
           "uid STRING, date STRING")


def traces_to_erase(clicks: DataFrame, users: DataFrame) -> DataFrame:
    """Each (date, guid, uid) of ``clicks`` that must change, with ``uid_gone`` and ``guid_gone``.

    An id is gone if ``users`` has no row with exactly that ``uid``.  A cookie
    is gone if it was seen with such ids and with none that is registered.
    """
    # A busy visitor has very many clicks but one row a day here.
    seen = clicks.groupBy("date", "guid", "uid").agg(F.lit(True).alias("seen")).drop("seen")
    registered = users.where("uid != ''").select("uid", F.lit(False).alias("gone")).distinct()
    pairs = (seen.where("uid != ''").select("guid", "uid").distinct().join(registered, "uid", "left")
             .select("guid", "uid", F.coalesce("gone", F.lit(True)).alias("uid_gone")))
    cookies = (pairs.where("guid != ''").groupBy("guid").agg(F.min("uid_gone").alias("guid_gone")).where("guid_gone"))
    return (seen.join(pairs.where("uid_gone"), ["guid", "uid"], "left").join(cookies, "guid", "left")
            .where("uid_gone OR guid_gone").select("date", "guid", "uid", "uid_gone", "guid_gone"))


def erase_deleted_users(table: str, path: str, users: DataFrame) -> list[str]:
    """Clean the click log ``table``, whose files lie at ``path``, of users who are not in ``users``; returns the days that changed.

    Other days are not written.  The earlier files of changed days belong to
    the table no longer, but still hold what was erased: remove them once
    nobody reads them.
    """
    clicks = users.sparkSession.table(table)
    # Kept by the executors only: a stored list of deleted users would outlive their erasure.
    traces = traces_to_erase(clicks, users).persist()
    try:
        days = sorted(r.date for r in traces.select("date").distinct().collect())
        if days:
            def cleaned(column, gone):
                return F.when(F.col(gone), F.lit("")).otherwise(F.col(column)).alias(column)
            rows = clicks.where(F.col("date").isin(days)).join(traces, ["date", "guid", "uid"], "left")
            publish(rows.select("log_file", "line_no", "tracktime", "url", cleaned("guid", "guid_gone"),
                                cleaned("sessionid", "guid_gone"), cleaned("uid", "uid_gone"), "date"), table, path, days)
    finally:
        traces.unpersist()
    return days


def deleted_user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the click log by day, clean it of deleted users and return the table."""
    base = run_dir(spark, "deleted_user_erasure", data_dir)
    table, path = f"clicks_without_deleted_{run_name(base)}", f"{base}/table"
    spark.sql(f"CREATE TABLE {table} ({LOG_DDL}) USING parquet PARTITIONED BY (date) LOCATION '{path}'")
    log = read_numbered_log(spark, track_log_path(spark, data_dir))
    first = publish(parse_track_lines(log, keep=("log_file", "line_no")).select(*LOG_COLUMNS, "date"), table, path)
    changed = erase_deleted_users(table, path, spark.read.parquet(table_path(data_dir, "site_users")))
    # This run wrote the uncleaned days itself, and nobody else has read them.
    names = folders_by_date(spark, first)
    for date in changed:
        folder, store = in_store(spark, f"{first}/{names[date]}")
        store.delete(folder, True)
    return spark.table(table).select(*LOG_COLUMNS)


# The cleaned log in DuckDB SQL.
ERASED_LOG_SQL = f"""
WITH c AS (SELECT * FROM ({TRACK_CLICKS_SQL}) t),
u AS (SELECT DISTINCT uid, uid NOT IN (SELECT uid FROM site_users WHERE uid IS NOT NULL) AS gone FROM c WHERE uid <> ''),
g AS (SELECT guid FROM c JOIN u USING (uid) WHERE guid <> '' GROUP BY guid HAVING bool_and(gone))
SELECT log_file, line_no, tracktime, url,
       CASE WHEN guid IN (FROM g) THEN '' ELSE guid END AS guid,
       CASE WHEN guid IN (FROM g) THEN '' ELSE sessionid END AS sessionid,
       CASE WHEN uid IN (SELECT uid FROM u WHERE gone) THEN '' ELSE uid END AS uid
FROM c
"""
