"""Landing the raw tracking log as a partitioned click table plus a quarantine.

The click table is Parquet partitioned by event ``date`` and ``hour``; lines
that cannot be parsed go to a quarantine table with the reason.  Each landing
writes a new version folder and readers use the newest one, so a rerun
replaces the output (reprocessing never duplicates rows) without deleting
anything.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shopstream.operators.traffic import daily_visit_stats
from shopstream.session import new_version, job_dir, table_path
from shopstream.sources.track_lines import (
    classify_track_lines, read_numbered_log, read_track_lines, track_line_rejects, track_log_path)

LANDED_CLICK_SCHEMA = (
    "log_file STRING, line_no BIGINT, tracktime STRING, url STRING, guid STRING, "
    "sessionid STRING, uid STRING, date STRING, hour STRING")
VERSION_SCHEMA = "clicks STRING, source STRING"
REJECT_SCHEMA = "log_file STRING, line_no BIGINT, value STRING, reason STRING"
OUTPUT_COLUMNS = ["log_file", "line_no", "date", "hour", "tracktime", "url", "guid",
                  "sessionid", "uid"]

# Written in place of an empty partition value, which Spark would store as
# NULL; read back as ''.
EMPTY_PARTITION_VALUE = "__empty__"


def land_track_lines(lines: DataFrame, base: str) -> tuple[str, str]:
    """Land ``lines`` as a new version under ``base``: valid lines partitioned
    by date and hour, and the quarantine.  Returns (clicks path, rejects path).

    Each line is read and split once: one write job puts valid lines under
    ``kind=clicks/date=/hour=`` and rejected ones under ``kind=rejects``.
    Rows are rebalanced on the partition columns first, so each (date, hour)
    is written by few tasks (no small-file explosion) while adaptive
    execution splits an oversized hour across several files.
    """
    version = new_version(base)
    rows = classify_track_lines(lines)
    rejected = F.col("reason").isNotNull()
    out = rows.select(
        F.when(rejected, F.lit("rejects")).otherwise(F.lit("clicks")).alias("kind"),
        "log_file", "line_no",
        F.when(rejected, F.col("value")).alias("value"), "reason",
        "tracktime", "url", "guid", "sessionid", "uid",
        *[F.when(F.col(c) == "", F.lit(EMPTY_PARTITION_VALUE)).otherwise(F.col(c)).alias(c)
          for c in ("date", "hour")])
    (out.hint("rebalance", "kind", "date", "hour")
     .write.mode("errorifexists").partitionBy("kind", "date", "hour").parquet(version))
    return f"{version}/kind=clicks", f"{version}/kind=rejects"


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet files, or no rows if there are none: a landing without rejects writes no folder for them."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_landed_rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    """Read the quarantine written by ``land_track_lines``."""
    return read_if_present(spark, rejects_path, REJECT_SCHEMA).select(
        "log_file", "line_no", "value", "reason")


def read_landed_clicks(spark: SparkSession, clicks_path: str) -> DataFrame:
    """Read the landed click table with partition values kept as strings."""
    df = read_if_present(spark, clicks_path, LANDED_CLICK_SCHEMA)
    return df.select(*[
        F.when(F.col(c) == EMPTY_PARTITION_VALUE, F.lit("")).otherwise(F.col(c)).alias(c)
        if c in ("date", "hour") else F.col(c) for c in OUTPUT_COLUMNS])


def source_state(spark: SparkSession, path: str) -> str:
    """What tells whether files at ``path`` have changed: their number, names, sizes and times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    state = files.agg(F.count(F.lit(1)).alias("n"), F.sum(
        F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("sum")).first()
    return f"{state.n}:{state.sum}"


def land_log(spark: SparkSession, data_dir: str) -> str:
    """Land the log of a data folder and make that the current version; returns its clicks path."""
    base, source = job_dir(spark, "track_log", data_dir), track_log_path(spark, data_dir)
    state = source_state(spark, source)
    clicks_path, _ = land_track_lines(read_numbered_log(spark, source), base)
    # Recorded only now, so readers never see a landing that did not finish.
    spark.createDataFrame([(clicks_path, state)], VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{base}/versions")
    return clicks_path


def read_versions(spark: SparkSession, base: str) -> Row | None:
    """The newest recorded version (clicks, source) below ``base``, if any."""
    versions = read_if_present(spark, f"{base}/versions", VERSION_SCHEMA)
    return versions.agg(F.max_by(F.struct("clicks", "source"), "clicks").alias("v")).first().v


def current_landing(spark: SparkSession, data_dir: str) -> str | None:
    """Clicks path of the newest landing of a data folder, or None if its log has changed since."""
    newest = read_versions(spark, job_dir(spark, "track_log", data_dir))
    if newest is None or newest.source != source_state(spark, track_log_path(spark, data_dir)):
        return None
    return newest.clicks


def track_log_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land ``track_lines`` and return the landed click table; later readers find it as the current one."""
    return read_landed_clicks(spark, land_log(spark, data_dir))


def track_line_rejects_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines of ``track_lines`` with their reason."""
    return track_line_rejects(read_track_lines(spark, table_path(data_dir, "track_lines")))


TRACK_LINE_REJECTS_SQL = """
SELECT log_file, line_no, value,
       CASE WHEN len(string_split(regexp_replace(value, '\\t+$', ''), chr(9))) < 18
            THEN 'too_few_fields' ELSE 'bad_time' END AS reason
FROM track_lines
WHERE length(value) > 0
  AND NOT coalesce(length(string_split(value, chr(9))[18]) >= 10, false)
"""

# DuckDB SQL for the landed click table.
TRACK_LOG_LANDING_SQL = """
SELECT log_file, line_no, substr(p[18], 1, 10) AS date,
       CASE WHEN length(p[18]) >= 13 THEN substr(p[18], 12, 2) ELSE '' END AS hour,
       p[18] AS tracktime, p[2] AS url, p[6] AS guid, p[11] AS sessionid,
       coalesce(p[19], '') AS uid
FROM (SELECT log_file, line_no, string_split(value, chr(9)) AS p
      FROM track_lines WHERE length(value) > 0) s
WHERE length(p[18]) >= 10
"""


def visit_report_from_landed(spark: SparkSession, clicks_path: str,
                             dates: list[str] | None = None) -> DataFrame:
    """The daily visit report from a landed click table, optionally for some
    days only; a day filter prunes the scan to those days' partitions."""
    clicks = read_landed_clicks(spark, clicks_path)
    if dates is not None:
        clicks = clicks.where(F.col("date").isin(dates))
    return daily_visit_stats(clicks.where(F.col("url") != "")).select(
        "date", "uv", "pv", "second_num", "visits")


def daily_visit_report_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily visit report computed from the current landed click table.

    Only the columns of the report and the date partitions are read.  The log
    is landed first if it never was, or has changed since.
    """
    clicks_path = current_landing(spark, data_dir) or land_log(spark, data_dir)
    return visit_report_from_landed(spark, clicks_path)
