"""Stores that grow with the tracking log: each run adds the log files that came since.

A store is a folder of tables, each with one part for every run that added
something.  The files of a run are recorded last, so readers see none of a run
that failed, and the next run reads the same files again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.plans.landing import read_if_present, source_state
from shopstream.plans.restatements import log_files
from shopstream.session import job_dir, new_version
from shopstream.sources.track_lines import page_views, parse_track_lines, read_log, read_track_text, track_log_path

FILE_SCHEMA = "path STRING, size BIGINT, time TIMESTAMP, version STRING"


def log_store(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """The log of a data folder and the folder of its store ``name``, the same for every run.

    A folder of text files grows, and so does its store; a table that has
    changed gets a new one.
    """
    log = track_log_path(spark, data_dir)
    base = job_dir(spark, name, data_dir)
    return log, f"{base}/{source_state(spark, log).replace(':', '-')}" if log.endswith(".parquet") else base


def add_new_files(spark: SparkSession, log: str, base: str, add: Callable[[DataFrame, str], None]) -> int:
    """Call ``add(page_views, version)`` for the page views of log files that the store ``base`` lacks.

    ``version`` names the part that the run adds.  A text file that has grown
    is read again as a whole, so ``add`` must not mind repeated page views.
    Returns the number of new files.
    """
    loaded = read_if_present(spark, f"{base}/files", FILE_SCHEMA)
    version = new_version("").strip("/")
    found = log_files(spark, log).select("path", "size", "time").join(loaded, ["path", "size", "time"], "left_anti")
    # Written first, so that the whole run means the same files.
    found.withColumn("version", F.lit(version)).write.parquet(f"{base}/found/{version}")
    new = spark.read.schema(FILE_SCHEMA).parquet(f"{base}/found/{version}")
    number = new.count()
    if number:
        if log.endswith(".parquet"):
            lines = read_log(spark, log).join(new.select(F.col("path").alias("log_file")), "log_file", "left_semi")
        else:
            # The reader needs the names of the files that it opens; other files are left alone.
            lines = read_track_text(spark, [r.path for r in new.select("path").collect()])
        add(page_views(parse_track_lines(lines)), version)
        new.coalesce(1).write.mode("append").parquet(f"{base}/files")
    return number


def stored(spark: SparkSession, base: str, table: str, schema: str) -> DataFrame:
    """All parts of a table of the store that finished runs have added."""
    done = read_if_present(spark, f"{base}/files", FILE_SCHEMA).select("version").distinct()
    parts = read_if_present(spark, f"{base}/{table}", f"{schema}, version STRING")
    return parts.join(done, "version", "left_semi").drop("version")
