"""Who visits: exact visitors of any range of days, and visitors that campaigns share, from small stores.

Visitors are numbered in the order of their first page view, and a day's
visitors are stored as bitmaps over these numbers.  Bitmaps of several days
combine by a plain OR, so exact visitors of any span need neither the log nor
the visitors' ids.  Campaigns keep a theta sketch per day, a sample of limited
size that can also be intersected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.functions.campaign import campaign_name
from shopstream.plans.log_stores import add_new_files, log_store, stored
from shopstream.plans.reports import CAMPAIGN_SQL_EXPR, TRACK_CLICKS_SQL

NUMBER_SCHEMA = "guid STRING, number BIGINT"
DAY_SCHEMA = "date STRING, bucket BIGINT, visitors BINARY"
SUMMARY_SCHEMA = "date STRING, campaign STRING, summary BINARY"
#: Log2 of the visitors that a campaign's summary samples: errors of about 0.8%, at most 128 KiB.
SUMMARY_LG_K = 14
#: Pairs of campaigns are compared in the square of so many groups.
PAIR_GROUPS = 8


def number_visitors(guids: DataFrame, after: int, folder: str) -> DataFrame:
    """Number distinct ``guids`` from ``after`` + 1 on without gaps; written to ``folder``, a new folder."""
    spark = guids.sparkSession
    guids.withColumn("slot", F.monotonically_increasing_id()).write.parquet(folder)
    slots = spark.read.schema("guid STRING, slot BIGINT").parquet(folder)
    # A slot is a task's number and a place in its rows.  One row a task is added up.
    task = F.shiftright("slot", 33).alias("task")
    counts = slots.groupBy(task).agg(F.count(F.lit(1)).alias("n"))
    starts = counts.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("start"))
    place = F.col("slot").bitwiseAND(F.lit((1 << 33) - 1))
    return slots.select("guid", task, place.alias("place")).join(starts, "task").select(
        "guid", (F.lit(after + 1) + F.col("start") + F.col("place")).alias("number"))


def add_visitors(views: DataFrame, base: str, version: str) -> None:
    """Add the visitors of each calendar day of ``views`` to the store ``base``."""
    spark = views.sparkSession
    calendar = F.col("date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.col("date").try_cast("date").isNotNull()
    views.where(calendar).select("date", "guid").distinct().write.parquet(f"{base}/seen/{version}")
    seen = spark.read.schema("date STRING, guid STRING").parquet(f"{base}/seen/{version}")
    known = stored(spark, base, "numbers", NUMBER_SCHEMA)
    last = known.agg(F.max("number")).first()[0]
    new = seen.select("guid").distinct().join(known, "guid", "left_anti")
    number_visitors(new, -1 if last is None else last, f"{base}/slots/{version}").write.parquet(
        f"{base}/numbers/version={version}")
    numbers = known.union(spark.read.schema(NUMBER_SCHEMA).parquet(f"{base}/numbers/version={version}"))
    (seen.join(numbers, "guid").groupBy("date", F.bitmap_bucket_number("number").alias("bucket"))
     .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("visitors"))
     .write.parquet(f"{base}/days/version={version}"))


def visitors_between(spark: SparkSession, base: str, first: str, last: str) -> int:
    """Exact distinct visitors from ``first`` to ``last`` (YYYY-MM-DD, inclusive), from the store alone."""
    days = stored(spark, base, "days", DAY_SCHEMA).where(F.col("date").between(first, last))
    merged = days.groupBy("bucket").agg(F.bitmap_or_agg("visitors").alias("visitors"))
    return merged.agg(F.sum(F.bitmap_count("visitors"))).first()[0] or 0


def active_visitors(days: DataFrame, spans: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Per date: distinct visitors, and those of the last ``spans`` days up to it.

    ``days`` has date, bucket and visitors, maybe in several parts.
    """
    def counted(rows: DataFrame, name: str) -> DataFrame:
        merged = rows.groupBy("date", "bucket").agg(F.bitmap_or_agg("visitors").alias("visitors"))
        return merged.groupBy("date").agg(F.sum(F.bitmap_count("visitors")).alias(name))

    result = counted(days, "uv")
    dates = result.select("date")
    for span in spans:
        # A day counts for its own date and the following ones, where these have page views at all.
        later = F.explode(F.sequence(F.lit(0), F.lit(span - 1)))
        reached = days.select(F.col("date").alias("day"), "bucket", "visitors", later.alias("ahead")).select(
            F.date_add(F.col("day").cast("date"), F.col("ahead")).cast("string").alias("date"), "bucket", "visitors")
        result = result.join(counted(reached.join(dates, "date", "left_semi"), f"uv_{span}"), "date")
    return result


def active_visitor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's exact visitors beside those of the last 7 and 30 days, from a store that only reads new log files."""
    log, base = log_store(spark, data_dir, "visitor_days")
    add_new_files(spark, log, base, lambda views, version: add_visitors(views, base, version))
    return active_visitors(stored(spark, base, "days", DAY_SCHEMA))


def add_summaries(views: DataFrame, base: str, version: str) -> None:
    """Add a summary of the visitors of each day and campaign of ``views`` to the store ``base``."""
    # The sketch skips empty texts, while an empty cookie is a visitor here.
    sketch = F.theta_sketch_agg(F.concat(F.lit("v"), "guid"), SUMMARY_LG_K)
    (views.withColumn("campaign", campaign_name("url")).where("campaign IS NOT NULL").groupBy("date", "campaign")
     .agg(sketch.alias("summary")).write.parquet(f"{base}/summaries/version={version}"))


def shared_audiences(summaries: DataFrame) -> DataFrame:
    """For any two campaigns, the estimated visitors of at least one and of both.

    Select the days of ``summaries`` (date, campaign, summary) beforehand.
    """
    campaigns = summaries.groupBy("campaign").agg(F.theta_union_agg("summary", SUMMARY_LG_K).alias("summary"))
    own = F.pmod(F.xxhash64("campaign"), F.lit(PAIR_GROUPS)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(PAIR_GROUPS - 1)))
    a = campaigns.select(F.col("campaign").alias("campaign_a"), F.col("summary").alias("a"), own.alias("i"), every.alias("j"))
    b = campaigns.select(F.col("campaign").alias("campaign_b"), F.col("summary").alias("b"), own.alias("j"), every.alias("i"))
    pairs = a.join(b, ["i", "j"]).where("campaign_a < campaign_b")
    estimate = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return pairs.select("campaign_a", "campaign_b", estimate(F.theta_union("a", "b", SUMMARY_LG_K)).alias("total_estimate"),
                        estimate(F.theta_intersection("a", "b")).alias("shared_estimate"))


def campaign_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated visitors that any two campaigns share, over all days, from stored summaries."""
    log, base = log_store(spark, data_dir, "campaign_summaries")
    add_new_files(spark, log, base, lambda views, version: add_summaries(views, base, version))
    return shared_audiences(stored(spark, base, "summaries", SUMMARY_SCHEMA))


# Exact results in DuckDB SQL; those of campaigns are what the estimates are near to.
ACTIVE_VISITORS_SQL = f"""
WITH v AS (SELECT DISTINCT date, guid, try_cast(date AS DATE) AS day FROM ({TRACK_CLICKS_SQL}) c
           WHERE url <> '' AND regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_cast(date AS DATE) IS NOT NULL),
d AS (SELECT DISTINCT date, day FROM v)
SELECT d.date, count(DISTINCT CASE WHEN v.day = d.day THEN guid END) AS uv,
       count(DISTINCT CASE WHEN v.day > d.day - 7 THEN guid END) AS uv_7, count(DISTINCT guid) AS uv_30
FROM d JOIN v ON v.day BETWEEN d.day - 29 AND d.day GROUP BY d.date
"""

SHARED_VISITORS_SQL = f"""
WITH v AS (SELECT DISTINCT {CAMPAIGN_SQL_EXPR} AS campaign, guid FROM ({TRACK_CLICKS_SQL}) c WHERE url <> ''),
n AS (SELECT campaign, count(*) AS n FROM v WHERE campaign IS NOT NULL GROUP BY campaign),
s AS (SELECT a.campaign AS campaign_a, b.campaign AS campaign_b, count(*) AS shared
      FROM v a JOIN v b ON a.guid = b.guid AND a.campaign < b.campaign GROUP BY ALL)
SELECT a.campaign AS campaign_a, b.campaign AS campaign_b, a.n + b.n - coalesce(shared, 0) AS total, coalesce(shared, 0) AS shared
FROM n a JOIN n b ON a.campaign < b.campaign LEFT JOIN s ON campaign_a = a.campaign AND campaign_b = b.campaign
"""
