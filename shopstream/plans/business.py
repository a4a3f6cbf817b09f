"""The daily business report: traffic, orders and sales in one published table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.plans.messages import VALID_ORDERS_SQL
from shopstream.plans.published import publish, restore_published
from shopstream.plans.reports import TRACK_CLICKS_SQL, track_page_views
from shopstream.session import run_dir, run_name, table_path
from shopstream.sources.messages import parse_order_messages
from shopstream.sources.topics import read_topic

BUSINESS_DDL = "uv BIGINT, pv BIGINT, visits BIGINT, orders BIGINT, sales BIGINT, sales_per_visit DOUBLE, date STRING"
BUSINESS_COLUMNS = ["date", "uv", "pv", "visits", "orders", "sales", "sales_per_visit"]


def business_days(page_views: DataFrame, orders: DataFrame) -> DataFrame:
    """Per date with a page view or an order: visitors, page views, visits, orders, sales and sales per visit."""
    # Most page views repeat a visit's visitor, so these are counted out first.
    visits = page_views.groupBy("date", "guid", "sessionid").agg(F.count(F.lit(1)).alias("pv"))
    traffic = visits.groupBy("date").agg(F.count_distinct("guid").alias("uv"), F.sum("pv").alias("pv"),
                                         F.count_distinct("sessionid").alias("visits"))
    sales = orders.groupBy("date").agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("sales"))
    counts = ["uv", "pv", "visits", "orders", "sales"]
    days = traffic.join(sales, "date", "full").select(
        "date", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts))
    return days.withColumn("sales_per_visit", F.try_divide(F.col("sales").cast("double"), F.col("visits").cast("double")))


def publish_business_report(spark: SparkSession, data_dir: str, table: str, path: str,
                            dates: list[str] | None = None) -> None:
    """Publish ``dates`` (default: all) of the report as ``table`` at ``path``; other dates stay as they are."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({BUSINESS_DDL}) USING parquet PARTITIONED BY (date) LOCATION '{path}'")
    restore_published(spark, table, path)
    views = track_page_views(spark, data_dir)
    orders = parse_order_messages(read_topic(spark, table_path(data_dir, "order_feed")))
    if dates is not None:  # before counting, so that a landed log would be read for these dates only
        views, orders = (x.where(F.col("date").isin(dates)) for x in (views, orders))
    publish(business_days(views, orders), table, path, dates)


def daily_business_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every date of the business report and return the table."""
    base = run_dir(spark, "daily_business_report", data_dir)
    table = f"daily_business_{run_name(base)}"
    publish_business_report(spark, data_dir, table, f"{base}/table")
    return spark.table(table).select(*BUSINESS_COLUMNS)


# The report in DuckDB SQL.
BUSINESS_REPORT_SQL = f"""
WITH t AS (SELECT date, count(DISTINCT guid) AS uv, count(*) AS pv, count(DISTINCT sessionid) AS visits
           FROM ({TRACK_CLICKS_SQL}) c WHERE url <> '' GROUP BY date),
s AS (SELECT date, count(*) AS orders, CAST(sum(amount) AS BIGINT) AS sales FROM ({VALID_ORDERS_SQL}) o GROUP BY date)
SELECT date, coalesce(uv, 0) AS uv, coalesce(pv, 0) AS pv, coalesce(visits, 0) AS visits, coalesce(orders, 0) AS orders,
       coalesce(sales, 0) AS sales, CASE WHEN visits > 0 THEN coalesce(sales, 0) / CAST(visits AS DOUBLE) END AS sales_per_visit
FROM t FULL JOIN s USING (date)
"""
