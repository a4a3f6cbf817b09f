"""The daily visit report as it grows: each day's load restates the days that its late lines belong to.

A load reads only log files not loaded before and keeps their sessions, one
row for each session, event day and file.  Restated reports are
sums of changes over the loads, so earlier loads are never read again as
lines and no session is repeated for later loads.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.operators.traffic import session_rollup
from shopstream.plans.landing import read_if_present, source_state
from shopstream.plans.reports import TRACK_CLICKS_SQL
from shopstream.session import job_dir, new_version
from shopstream.sources.track_lines import page_views, parse_track_lines, read_log, track_log_path

SESSION_SCHEMA = "file STRING, load_day STRING, sessionid STRING, guid STRING, pv BIGINT, version STRING, date STRING"
LOAD_SCHEMA = "path STRING, size BIGINT, time TIMESTAMP, load_day STRING, version STRING"
REPORT_SCHEMA = "load_day STRING, date STRING, uv BIGINT, pv BIGINT, second_num BIGINT, visits BIGINT, version STRING"
REPORT_COLUMNS = ["load_day", "date", "uv", "pv", "second_num", "visits"]


def load_day(log_file: str | Column) -> Column:
    """The day in the name of an hourly log file: the first 8 characters after the last slash."""
    return F.substring(F.substring_index(log_file, "/", -1), 1, 8)


def restate(sessions: DataFrame) -> DataFrame:
    """Per load and event day that it brought page views of: the visit report over all loads so far.

    ``sessions`` has load_day, date, sessionid, guid and pv.  A session belongs
    to its greatest guid so far, which a later load can change.
    """
    loads = Window.partitionBy("date", "sessionid").orderBy("load_day")
    sessions = sessions.groupBy("date", "sessionid", "load_day").agg(F.max("guid").alias("guid"), F.sum("pv").alias("pv"))
    so_far = sessions.select("date", "sessionid", "load_day", "pv", F.max("guid").over(loads).alias("owner"),
                             F.sum("pv").over(loads).alias("total"))
    changes = so_far.withColumn("before", F.lag("owner").over(loads))
    reached = (F.col("total") >= 2) & (F.col("total") - F.col("pv") < 2)
    counts = changes.groupBy("date", "load_day").agg(
        F.sum("pv").alias("pv"), F.count_if(reached).alias("second_num"),
        F.count_if(F.col("before").isNull()).alias("visits"))

    # Sessions that a guid gains and loses; it is a visitor of the day while it has any.
    moved = changes.where("before IS NULL OR before != owner").select("date", "load_day", F.explode(F.array(
        F.struct(F.col("owner").alias("guid"), F.lit(1).alias("n")),
        F.struct(F.col("before").alias("guid"), F.lit(-1).alias("n")))).alias("m"))
    held = F.sum("n").over(Window.partitionBy("date", "guid").orderBy("load_day"))
    visitors = (moved.where("m.guid IS NOT NULL").groupBy("date", "m.guid", "load_day").agg(F.sum("m.n").alias("n"))
                .withColumn("held", held).groupBy("date", "load_day")
                .agg(F.sum((F.col("held") > 0).cast("int") - (F.col("held") - F.col("n") > 0).cast("int")).alias("uv")))
    days = Window.partitionBy("date").orderBy("load_day")
    return counts.join(visitors, ["date", "load_day"], "left").select("load_day", "date", *[
        F.coalesce(F.sum(c).over(days), F.lit(0)).cast("bigint").alias(c) for c in REPORT_COLUMNS[2:]])


def log_files(spark: SparkSession, log: str) -> DataFrame:
    """The files of ``log`` (see ``read_log``): path, size, time and load_day.  Those of a table have no size or time."""
    if log.endswith(".parquet"):
        files = read_log(spark, log).select(
            F.col("log_file").alias("path"), F.lit(0).cast("bigint").alias("size"), F.timestamp_seconds(F.lit(0)).alias("time")).distinct()
    else:
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(log)
                 .select("path", F.col("length").alias("size"), F.col("modificationTime").alias("time")))
    return files.withColumn("load_day", load_day("path"))


def load_new_files(spark: SparkSession, log: str, base: str) -> None:
    """Load the files of ``log`` (see ``read_log``) that the store ``base`` does not have and restate the report.

    New files of a known day add to that day's load, and a file that has
    changed replaces what it gave before.  Without new files nothing happens.
    The load is recorded last, so readers see none of a run that failed.
    """
    text = not log.endswith(".parquet")
    version = new_version("").strip("/")
    loaded = read_if_present(spark, f"{base}/loads", LOAD_SCHEMA)
    found = log_files(spark, log).join(loaded, ["path", "size", "time"], "left_anti")
    # Written first, so that the whole run means the same files.
    found.withColumn("version", F.lit(version)).select(*loaded.columns).write.parquet(f"{base}/found/{version}")
    new = spark.read.schema(LOAD_SCHEMA).parquet(f"{base}/found/{version}")
    # One entry for each day of log, so the list stays short.
    days = sorted(r[0] for r in new.select("load_day").distinct().collect())
    if not days:
        return
    if text:  # the names of the files select them; other files are not opened
        known = {r[0] for r in loaded.join(new.select("load_day").distinct(), "load_day", "left_semi")
                 .select("load_day").distinct().collect()}
        late = new.where(F.col("load_day").isin(sorted(known))).select(F.substring_index("path", "/", -1)).distinct().collect()
        names = [f"{day}*" for day in days if day not in known] + sorted(r[0] for r in late)
        lines = read_log(spark, log, names="{" + ",".join(re.sub(r"[^\w.*-]", "?", name) for name in names) + "}")
    else:
        lines = read_log(spark, log)
    # Both readers of a text file may write its path in their own way; from its folder on, it is the same.
    lines = lines.withColumn("path", same_path("log_file") if text else F.col("log_file"))
    chosen = new.select((same_path("path") if text else F.col("path")).alias("path"), F.col("path").alias("file"))
    lines = lines.join(F.broadcast(chosen), "path").drop("path")
    views = page_views(parse_track_lines(lines, keep=("file",))).withColumn("load_day", load_day("file"))
    (session_rollup(views, ("file", "load_day", "date")).hint("rebalance", "date")
     .write.partitionBy("date").parquet(f"{base}/sessions/version={version}"))

    stored = read_if_present(spark, f"{base}/sessions", SESSION_SCHEMA)
    newest = loaded.union(new).groupBy(F.col("path").alias("file")).agg(F.max("version").alias("version"))
    current = stored.join(newest, ["file", "version"], "left_semi")
    # Also the dates of what changed files gave before.
    touched = stored.join(new.select(F.col("path").alias("file")), "file", "left_semi").select("date").distinct()
    restated = touched.join(restate(current.join(touched, "date", "left_semi")), "date", "left")
    restated.hint("rebalance").write.parquet(f"{base}/report/version={version}")
    new.coalesce(1).write.mode("append").parquet(f"{base}/loads")


def same_path(path: str) -> Column:
    """A file's path without its scheme and with plain characters for encoded ones."""
    plain = F.regexp_replace(path, "^[a-zA-Z][a-zA-Z0-9+.-]*:/+", "/")
    return F.coalesce(F.try_url_decode(F.replace(plain, F.lit("+"), F.lit("%2B"))), plain)


def restated_report(spark: SparkSession, base: str) -> DataFrame:
    """The report after every load, from the store ``base``; a date's last row is its current one."""
    done = read_if_present(spark, f"{base}/loads", LOAD_SCHEMA).select("version").distinct()
    rows = read_if_present(spark, f"{base}/report", REPORT_SCHEMA).join(done, "version", "left_semi")
    # Each version has all rows of its dates, or one without a load for a date that has no page views any more.
    newest = rows.groupBy("date").agg(F.max("version").alias("version"))
    return rows.join(newest, ["date", "version"], "left_semi").where("load_day IS NOT NULL").select(*REPORT_COLUMNS)


def daily_visit_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visit report of each day after every daily load that changed it.

    A folder of text files keeps one store, to which each run adds the new
    files.  A table that has changed may have changed anywhere, so each state
    of it has a store of its own.
    """
    log = track_log_path(spark, data_dir)
    kind = source_state(spark, log).replace(":", "-") if log.endswith(".parquet") else "text"
    base = f"{job_dir(spark, 'visit_restatements', data_dir)}/files-{kind}"
    load_new_files(spark, log, base)
    return restated_report(spark, base)


# The same report in DuckDB SQL, each load joined to all before it.
VISIT_RESTATEMENTS_SQL = f"""
WITH v AS (SELECT substr(string_split(log_file, '/')[-1], 1, 8) AS load_day, date, sessionid, guid
           FROM ({TRACK_CLICKS_SQL}) c WHERE url <> ''),
l AS (SELECT DISTINCT load_day, date FROM v),
s AS (SELECT l.load_day, l.date, sessionid, max(guid) AS guid, count(*) AS pv
      FROM l JOIN v ON v.date = l.date AND v.load_day <= l.load_day GROUP BY ALL)
SELECT load_day, date, count(DISTINCT guid) AS uv, CAST(sum(pv) AS BIGINT) AS pv,
       count(*) FILTER (pv >= 2) AS second_num, count(*) AS visits
FROM s GROUP BY ALL
"""
