"""Items that the same visits view, as suggestions for the shop's item pages."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.plans.journeys import CRAWLER_WORDS
from shopstream.plans.reports import TRACK_CLICKS_SQL, track_page_views
from shopstream.session import run_dir, table_path

VISIT_ITEM_SCHEMA = "date STRING, sessionid STRING, item STRING"
SUGGESTIONS = 10
#: Items of a visit that one task compares with as many others.
BLOCK_ITEMS = 1000


def crawler_guids(agents: DataFrame) -> DataFrame:
    """Cookies, the empty one included, that were noted with a crawler's identification."""
    name = F.translate("user_agent", ascii_uppercase, ascii_lowercase)
    named = F.lit(False)
    for word in CRAWLER_WORDS:
        named = named | name.contains(word)
    return agents.where(named & F.col("guid").isNotNull()).select("guid").distinct()


def visit_items(page_views: DataFrame, agents: DataFrame) -> DataFrame:
    """The items of each visit (date, sessionid), each once, without what crawlers view."""
    item = F.regexp_extract("url", "/item/([0-9]+)", 1)
    seen = (page_views.where("sessionid != ''").select("date", "sessionid", "guid", item.alias("item"))
            .where("item != ''").distinct())
    return seen.join(crawler_guids(agents), "guid", "left_anti").select("date", "sessionid", "item").distinct()


def shared_visits(items: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """For any two items with a visit in common (a < b), the number of such visits.

    ``items`` has each item of a visit once.  A visit with very many items is
    dealt to blocks, and any two blocks are compared in a task of their own.
    """
    visit = ["date", "sessionid"]
    sizes = items.groupBy(*visit).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block_items).cast("int")
    dealt = items.join(sizes, visit).select(
        *visit, "item", blocks.alias("blocks"), F.pmod(F.xxhash64("item"), blocks).cast("int").alias("own"))
    left = dealt.select(*visit, F.col("item").alias("x"), F.col("own").alias("i"),
                        F.explode(F.sequence("own", F.col("blocks") - 1)).alias("j"))
    right = dealt.select(*visit, F.col("item").alias("y"), F.col("own").alias("j"),
                         F.explode(F.sequence(F.lit(0), "own")).alias("i"))
    return (left.join(right, [*visit, "i", "j"]).where("i < j OR x < y")
            .groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .agg(F.count(F.lit(1)).alias("visits")))


def also_viewed(items: DataFrame, most: int = SUGGESTIONS) -> DataFrame:
    """For every item, up to ``most`` others that share the most visits with it, ranked from 1."""
    def side(item, other):
        return F.struct(F.col(item).alias("item"), F.col(other).alias("other_item"))
    both = shared_visits(items).select(F.explode(F.array(side("a", "b"), side("b", "a"))).alias("p"), "visits")
    best = Window.partitionBy("item").orderBy(F.desc("visits"), "other_item")
    return (both.select("p.*", "visits").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .select("item", "rank", "other_item", "visits"))


def item_also_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten items most often viewed in the same visits as each item of the log."""
    folder = run_dir(spark, "item_also_viewed", data_dir)
    agents = spark.read.parquet(table_path(data_dir, "visitor_agents"))
    # Stored, so that the log is read once although the items are joined to themselves.
    visit_items(track_page_views(spark, data_dir), agents).write.parquet(f"{folder}/items")
    return also_viewed(spark.read.schema(VISIT_ITEM_SCHEMA).parquet(f"{folder}/items"))


# The suggestions in DuckDB SQL.
ALSO_VIEWED_SQL = f"""
WITH v AS (SELECT DISTINCT date, sessionid, regexp_extract(url, '/item/([0-9]+)', 1) AS item
           FROM ({TRACK_CLICKS_SQL}) c
           WHERE url <> '' AND sessionid <> '' AND guid NOT IN (
               SELECT guid FROM visitor_agents
               WHERE guid IS NOT NULL AND regexp_matches(user_agent, '(?i)bot|crawler|spider'))),
p AS (SELECT a.item, b.item AS other_item, count(*) AS visits
      FROM v a JOIN v b ON a.date = b.date AND a.sessionid = b.sessionid AND a.item <> b.item
      WHERE a.item <> '' AND b.item <> '' GROUP BY ALL)
SELECT item, row_number() OVER (PARTITION BY item ORDER BY visits DESC, other_item) AS rank, other_item, visits
FROM p QUALIFY rank <= 10
"""
