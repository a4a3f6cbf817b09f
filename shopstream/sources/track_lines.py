"""Raw tracking-log lines: declared layout, parsing and quarantine.

A log line is tab-separated.  Only a few positions are read (0-based):
1 url, 5 guid, 10 sessionid, 17 tracktime, 18 uid.  A line is valid when,
after dropping trailing empty pieces, it has at least 18 pieces and its
tracktime has at least 10 characters.  Zero-length lines are skipped
silently; every other invalid line is quarantined with a reason instead of
failing the job.  Values are kept exactly as written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shopstream.operators.projection import project_once
from shopstream.session import path_kind, table_path

# Schema of a log as delivered: the hourly file, the line's position, the line.
TRACK_LINE_SCHEMA = StructType([
    StructField("log_file", StringType()),
    StructField("line_no", LongType()),
    StructField("value", StringType()),
])


@dataclass(frozen=True)
class TrackLayout:
    """0-based field positions of the tab-separated log line."""
    url: int = 1
    guid: int = 5
    sessionid: int = 10
    tracktime: int = 17
    uid: int = 18
    min_time_chars: int = 10

    @property
    def min_fields(self) -> int:
        return self.tracktime + 1


DEFAULT_LAYOUT = TrackLayout()

# Parsed click columns, in output order.
CLICK_COLUMNS = ["date", "hour", "tracktime", "url", "guid", "sessionid", "uid"]

# Reasons a non-empty line is quarantined.
REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_BAD_TIME = "bad_time"


def read_track_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a log stored as a (log_file, line_no, value) Parquet table."""
    return spark.read.schema(TRACK_LINE_SCHEMA).parquet(path)


def read_track_text(spark: SparkSession, path: str | list[str], names: str = "*") -> DataFrame:
    """Read plain-text log files, or those in folders and below them, one row per line, keeping the file name."""
    return (spark.read.text(path, pathGlobFilter=names, recursiveFileLookup=True)
            .select(F.input_file_name().alias("log_file"),
                    F.lit(None).cast("bigint").alias("line_no"), "value"))


def number_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain-text log files with each line's place in its file, from 0.

    Files are read in splits.  A first pass counts the lines of every split;
    their running sums give the number of a split's first line, and rows keep
    their order within a split.  Both passes must cut the same splits, so the
    files must not change in between.
    """
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        F.input_file_name().alias("log_file"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"), "value")
    before = Window.partitionBy("log_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("log_file", "_split").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")).select(
        "log_file", "_split", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return lines.join(splits, ["log_file", "_split"]).select(
        "log_file", (F.col("_before") + F.col("_row") - F.col("_first")).alias("line_no"), "value")


def track_log_path(spark: SparkSession, data_dir: str) -> str:
    """The log of a data folder: the table ``track_lines.parquet`` or, without one, the folder
    ``track_lines`` of plain-text log files."""
    table = table_path(data_dir, "track_lines")
    text = table.removesuffix(".parquet")
    plain = path_kind(spark, table) is None and path_kind(spark, text) is not None
    return text if plain else table


def read_numbered_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the log that ``track_log_path`` names with a ``line_no`` for every line, whichever form it has."""
    return read_track_lines(spark, path) if path.endswith(".parquet") else number_lines(spark, path)


def read_log(spark: SparkSession, path: str, names: str = "*") -> DataFrame:
    """Read the log that ``track_log_path`` names, whichever form it has; of text files, those whose names fit.

    Lines of text files have no number, which costs a pass (see ``read_numbered_log``).
    """
    return read_track_lines(spark, path) if path.endswith(".parquet") else read_track_text(spark, path, names)


def _pieces(value: Column) -> Column:
    # All pieces, trailing empties included; positions before the last
    # non-empty piece are the same as with trailing empties dropped.
    return F.split(value, "\t", -1)


def _field(pieces: Column, i: int) -> Column:
    return F.coalesce(F.get(pieces, i), F.lit(""))


def _is_valid(pieces: Column, layout: TrackLayout) -> Column:
    # A time of >= 1 character is a non-empty piece at the time position, so
    # the line then also has enough pieces once trailing empties are dropped.
    return F.length(F.get(pieces, layout.tracktime)) >= layout.min_time_chars


def parse_track_lines(lines: DataFrame, layout: TrackLayout = DEFAULT_LAYOUT,
                      keep: tuple[str, ...] = (), strict: bool = False) -> DataFrame:
    """Valid lines as click rows: ``keep`` columns, then date, hour, tracktime,
    url, guid, sessionid, uid.

    ``hour`` is characters 12-13 of tracktime, or ``''`` when it is shorter
    than 13 characters; ``uid`` is ``''`` when the line ends before it.
    Malformed lines are left out (see ``track_line_rejects``); with
    ``strict=True`` the first one fails the job instead.
    """
    value = F.col("value")
    p = F.col("_p")
    time = F.get(p, layout.tracktime)
    pieces = project_once(lines.where(value != ""), keep, _p=_pieces(value))
    if strict:
        # A CASE keeps the check from being merged away with the validity filter.
        bad = ~F.coalesce(_is_valid(p, layout), F.lit(False))
        pieces = pieces.where(F.when(bad, F.raise_error(F.lit("malformed track-log line")))
                              .otherwise(F.lit(True)))
    return (pieces
            .where(_is_valid(p, layout))
            .select(*keep,
                    F.substring(time, 1, 10).alias("date"),
                    F.when(F.length(time) >= 13, F.substring(time, 12, 2))
                     .otherwise(F.lit("")).alias("hour"),
                    time.alias("tracktime"),
                    F.get(p, layout.url).alias("url"),
                    F.get(p, layout.guid).alias("guid"),
                    F.get(p, layout.sessionid).alias("sessionid"),
                    _field(p, layout.uid).alias("uid")))


def track_line_rejects(lines: DataFrame, layout: TrackLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Non-empty lines that cannot be parsed, with the reason.

    ``too_few_fields`` when fewer than 18 pieces remain after dropping
    trailing empty ones, otherwise ``bad_time`` for a short tracktime.
    """
    value = F.col("value")
    trimmed = F.split(F.rtrim(value, F.lit("\t")), "\t", -1)
    pieces = project_once(lines.where(value != ""), ("log_file", "line_no", "value"),
                          _p=_pieces(value))
    return (pieces
            .where(~F.coalesce(_is_valid(F.col("_p"), layout), F.lit(False)))
            .select("log_file", "line_no", "value",
                    F.when(F.size(trimmed) < layout.min_fields, F.lit(REASON_TOO_FEW_FIELDS))
                     .otherwise(F.lit(REASON_BAD_TIME)).alias("reason")))


def classify_track_lines(lines: DataFrame, layout: TrackLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Every non-empty line, split once, with ``reason`` (NULL when valid) and
    the click fields (NULL for rejected lines).

    Columns: log_file, line_no, value, reason, date, hour, tracktime, url,
    guid, sessionid, uid.  One pass serves both the click table and the
    quarantine.
    """
    value = F.col("value")
    p = F.col("_p")
    time = F.get(p, layout.tracktime)
    valid = F.coalesce(_is_valid(p, layout), F.lit(False))
    trimmed = F.split(F.rtrim(value, F.lit("\t")), "\t", -1)
    pieces = project_once(lines.where(value != ""), ("log_file", "line_no", "value"),
                          _p=_pieces(value))

    def field(c):
        return F.when(valid, c)

    return pieces.select(
        "log_file", "line_no", "value",
        F.when(valid, F.lit(None).cast("string"))
         .when(F.size(trimmed) < layout.min_fields, F.lit(REASON_TOO_FEW_FIELDS))
         .otherwise(F.lit(REASON_BAD_TIME)).alias("reason"),
        field(F.substring(time, 1, 10)).alias("date"),
        field(F.when(F.length(time) >= 13, F.substring(time, 12, 2))
              .otherwise(F.lit(""))).alias("hour"),
        field(time).alias("tracktime"),
        field(F.get(p, layout.url)).alias("url"),
        field(F.get(p, layout.guid)).alias("guid"),
        field(F.get(p, layout.sessionid)).alias("sessionid"),
        field(_field(p, layout.uid)).alias("uid"))


def page_views(clicks: DataFrame) -> DataFrame:
    """Clicks that are page views: a non-empty URL.

    Written as ``url != ''`` so that the predicate reaches Parquet scans.
    """
    return clicks.where(F.col("url") != "")
