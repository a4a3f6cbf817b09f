"""Reports that follow visitors: who they are, how far they get, whether they return, what made them order.

All start from the page views of the raw log or from the warehouse log.  Hot
visitors, such as a crawler with a tenth of all lines, are reduced to a row
for each day before anything is joined or sorted by visitor.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.functions.campaign import campaign_name
from shopstream.functions.text import day_key
from shopstream.plans.reports import CAMPAIGN_SQL_EXPR, TRACK_CLICKS_SQL, track_page_views
from shopstream.session import run_dir, table_path
from shopstream.sources.warehouse import read_track_log

#: What the identification of a program that is not a browser contains.
CRAWLER_WORDS = ("bot", "crawler", "spider")


def visitor_classes(agents: DataFrame) -> DataFrame:
    """One row for each identified visitor: guid and ``visitor_class``, 'crawler' or 'person'."""
    name = F.translate("user_agent", ascii_uppercase, ascii_lowercase)
    crawler = F.coalesce(*(F.when(name.contains(word), True) for word in CRAWLER_WORDS), F.lit(False))
    return (agents.where((F.col("guid") != "") & (F.col("user_agent") != ""))
            .groupBy("guid").agg(F.max(crawler).alias("crawler"))
            .select("guid", F.when(F.col("crawler"), "crawler").otherwise("person").alias("visitor_class")))


def crawler_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: visitors and page views of people, crawlers and visitors without identification."""
    daily = track_page_views(spark, data_dir).groupBy("date", "guid").agg(F.count(F.lit(1)).alias("views"))
    classes = visitor_classes(spark.read.parquet(table_path(data_dir, "visitor_agents")))
    return (daily.join(classes, "guid", "left")
            .groupBy("date", F.coalesce("visitor_class", F.lit("unknown")).alias("visitor_class"))
            .agg(F.count(F.lit(1)).alias("uv"), F.sum("views").alias("pv")))


def session_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: sessions, and those that reach an item page, then the cart, then the checkout."""
    views = track_page_views(spark, data_dir)
    url, time, session = F.col("url"), F.col("tracktime"), ["date", "sessionid"]
    reached = views.groupBy(*session).agg(
        F.min(F.when(url.contains("/item/"), time)).alias("item"),
        F.max(F.when(url.contains("/cart"), time)).alias("cart"),
        F.max(F.when(url.contains("/checkout"), time)).alias("checkout"))
    # A cart page between the first item page and the last checkout page completes the order of all three.
    between = (views.where(url.contains("/cart")).select(*session, time)
               .join(reached.where("item < checkout"), session)
               .where("tracktime > item AND tracktime < checkout")
               .groupBy(*session).agg(F.lit(True).alias("done")))
    return (reached.join(between, session, "left").groupBy("date").agg(
        F.count(F.lit(1)).alias("visits"), F.count("item").alias("item_visits"),
        F.count_if(F.col("cart") > F.col("item")).alias("cart_visits"), F.count("done").alias("checkout_visits")))


def visitor_retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first day of visitors and later day: how many of them come back."""
    days = track_page_views(spark, data_dir).select("date", "guid").distinct()
    first = days.withColumn("first_date", F.min("date").over(Window.partitionBy("guid")))
    counts = first.groupBy("first_date", "date").agg(F.count(F.lit(1)).alias("visitors"))
    cohort = F.max(F.when(F.col("date") == F.col("first_date"), F.col("visitors")))
    return counts.withColumn("cohort_size", cohort.over(Window.partitionBy("first_date")))


def credit_orders(log: DataFrame) -> DataFrame:
    """Each distinct order (ordercode, guid, tracktime) with the campaign its visitor saw last.

    A visitor's rows are sorted within a day only.  What was seen last before
    that day comes from a table with one row for each visitor and day.
    """
    orders = log.where(F.col("ordercode") != "").select("ordercode", "guid", "tracktime").distinct()
    known = (F.col("guid") != "") & F.col("tracktime").isNotNull()
    seen = (log.select("guid", "tracktime", campaign_name("url").alias("campaign"))
            .where(known & F.col("campaign").isNotNull())
            .groupBy("guid", "tracktime").agg(F.min("campaign").alias("campaign"))
            .select(F.lit(None).cast("string").alias("ordercode"), "guid", "tracktime", "campaign"))
    rows = (seen.union(orders.where(known).withColumn("campaign", F.lit(None).cast("string")))
            .withColumn("day", day_key("tracktime")))
    daily = rows.groupBy("guid", "day").agg(
        F.max_by("campaign", F.when(F.col("campaign").isNotNull(), F.col("tracktime"))).alias("last"))
    before = Window.partitionBy("guid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    daily = daily.select("guid", "day", F.last("last", ignorenulls=True).over(before).alias("carried"))
    # At equal times pages come before orders.
    within = (Window.partitionBy("guid", "day").orderBy("tracktime", F.col("ordercode").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    credited = (rows.withColumn("campaign", F.last("campaign", ignorenulls=True).over(within))
                .where(F.col("ordercode").isNotNull()).join(daily, ["guid", "day"])
                .select("ordercode", "guid", "tracktime", F.coalesce("campaign", "carried").alias("campaign")))
    others = orders.where(~F.coalesce(known, F.lit(False))).withColumn("campaign", F.lit(None).cast("string"))
    return credited.union(others)


def order_campaign_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order of the warehouse log with its campaign; ``campaigns`` beside it counts orders per campaign."""
    folder = run_dir(spark, "order_campaign_credit", data_dir)
    credited = credit_orders(read_track_log(spark, table_path(data_dir, "track_log")))
    credited.write.parquet(f"{folder}/orders")
    credited = spark.read.schema(credited.schema).parquet(f"{folder}/orders")
    credited.groupBy("campaign").agg(F.count(F.lit(1)).alias("orders")).write.parquet(f"{folder}/campaigns")
    return credited


# The same reports in DuckDB SQL.
CRAWLER_TRAFFIC_SQL = f"""
WITH a AS (SELECT guid, max(CASE WHEN regexp_matches(user_agent, '(?i)bot|crawler|spider') THEN 2
                                 WHEN user_agent <> '' THEN 1 ELSE 0 END) AS kind
           FROM visitor_agents WHERE guid <> '' GROUP BY guid)
SELECT date, CASE kind WHEN 2 THEN 'crawler' WHEN 1 THEN 'person' ELSE 'unknown' END AS visitor_class,
       count(DISTINCT guid) AS uv, count(*) AS pv
FROM ({TRACK_CLICKS_SQL}) c LEFT JOIN a USING (guid) WHERE url <> '' GROUP BY 1, 2
"""

SESSION_FUNNEL_SQL = f"""
WITH v AS (SELECT date, sessionid, tracktime AS t, url FROM ({TRACK_CLICKS_SQL}) c WHERE url <> ''),
i AS (SELECT date, sessionid, min(t) AS t FROM v WHERE contains(url, '/item/') GROUP BY ALL),
k AS (SELECT v.date, v.sessionid, min(v.t) AS t FROM v JOIN i USING (date, sessionid)
      WHERE contains(url, '/cart') AND v.t > i.t GROUP BY ALL),
o AS (SELECT DISTINCT v.date, v.sessionid FROM v JOIN k USING (date, sessionid)
      WHERE contains(url, '/checkout') AND v.t > k.t),
n AS (SELECT date, count(DISTINCT sessionid) AS visits FROM v GROUP BY date)
SELECT date, visits, (SELECT count(*) FROM i WHERE i.date = n.date) AS item_visits,
       (SELECT count(*) FROM k WHERE k.date = n.date) AS cart_visits,
       (SELECT count(*) FROM o WHERE o.date = n.date) AS checkout_visits
FROM n
"""

VISITOR_RETENTION_SQL = f"""
WITH v AS (SELECT DISTINCT date, guid FROM ({TRACK_CLICKS_SQL}) c WHERE url <> ''),
f AS (SELECT guid, min(date) AS first_date FROM v GROUP BY guid),
s AS (SELECT first_date, count(*) AS cohort_size FROM f GROUP BY first_date)
SELECT first_date, date, count(*) AS visitors, cohort_size
FROM v JOIN f USING (guid) JOIN s USING (first_date) GROUP BY ALL
"""

ORDER_CAMPAIGN_CREDIT_SQL = f"""
WITH o AS (SELECT DISTINCT ordercode, guid, tracktime FROM track_log WHERE ordercode <> ''),
c AS (SELECT guid, tracktime AS t, {CAMPAIGN_SQL_EXPR} AS campaign FROM track_log WHERE guid <> '')
SELECT ordercode, guid, tracktime,
       (SELECT campaign FROM c WHERE c.guid = o.guid AND c.t <= o.tracktime AND campaign IS NOT NULL
        ORDER BY t DESC, campaign LIMIT 1) AS campaign
FROM o
"""
