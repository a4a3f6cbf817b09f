"""Which sites send visits, by a naming of sources that users can replace."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.plans.reports import track_clicks
from shopstream.sources.track_lines import page_views

#: 0-based position of the referring page in a log line.
REFERER = 2
#: The host of a referring page, ``direct`` without one.  Only ASCII letters change their case.
SOURCE_SQL_BODY = (f"coalesce(nullif(translate(regexp_extract(referer, '://([^/?#:]*)', 1), '{string.ascii_uppercase}', "
                   f"'{string.ascii_lowercase}'), ''), 'direct')")


def register_source_function(spark: SparkSession, name: str = "traffic_source") -> str:
    """Register ``name(referer)`` as a session SQL function and return its name."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(referer STRING) RETURNS STRING RETURN {SOURCE_SQL_BODY}")
    return name


def visit_sources(views: DataFrame) -> DataFrame:
    """Per date and source: visits, their page views, and visits of one page.

    ``views`` has date, sessionid, tracktime and source.  A visit has the
    source of its earliest page view, of equally early ones the least.
    """
    visits = views.groupBy("date", "sessionid").agg(
        F.min(F.struct("tracktime", "source")).alias("first"), F.count(F.lit(1)).alias("pv"))
    return visits.groupBy("date", F.col("first.source").alias("source")).agg(
        F.count(F.lit(1)).alias("visits"), F.sum("pv").alias("pv"), F.count_if(F.col("pv") == 1).alias("single_visits"))


def traffic_source_report(spark: SparkSession, data_dir: str, naming: str | None = None) -> DataFrame:
    """Visits per day and source.  ``naming`` is a registered function of the referring page, by default its host."""
    name = naming or register_source_function(spark)
    views = page_views(track_clicks(spark, data_dir, keep=("value",)))
    referer = F.split_part("value", F.lit("\t"), F.lit(REFERER + 1))
    return visit_sources(views.select("date", "sessionid", "tracktime", referer.alias("referer"))
                         .withColumn("source", F.expr(f"{name}(referer)")))


# The report in DuckDB SQL.
TRAFFIC_SOURCE_SQL = f"""
WITH v AS (SELECT substr(p[18], 1, 10) AS date, p[11] AS sessionid, p[18] AS tracktime, coalesce(nullif(translate(
             regexp_extract(p[{REFERER + 1}], '://([^/?#:]*)', 1), '{string.ascii_uppercase}', '{string.ascii_lowercase}'), ''), 'direct') AS source
           FROM (SELECT string_split(value, chr(9)) AS p FROM track_lines) l WHERE length(p[18]) >= 10 AND p[2] <> ''),
s AS (SELECT date, sessionid, arg_min(source, (tracktime, source)) AS source, count(*) AS pv FROM v GROUP BY ALL)
SELECT date, source, count(*) AS visits, CAST(sum(pv) AS BIGINT) AS pv, count(*) FILTER (pv = 1) AS single_visits FROM s GROUP BY ALL
"""
