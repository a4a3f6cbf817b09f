"""Visitors divided into groups with similar interests, by the kinds of pages they view."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.plans.reports import TRACK_CLICKS_SQL, track_page_views
from shopstream.session import run_dir

KINDS = ["item_views", "sale_views", "order_views", "other_views"]
SEGMENTS = 5
#: Divisions that are tried from different starts; the closest one counts.
TRIES = 8


def views_by_kind(page_views: DataFrame) -> DataFrame:
    """Each visitor with a cookie (guid) and the number of its page views of each kind."""
    url = F.col("url")
    kind = (F.when(url.contains("/item/"), KINDS[0]).when(url.contains("sale"), KINDS[1])
            .when(url.contains("/cart") | url.contains("/checkout"), KINDS[2]).otherwise(KINDS[3]))
    return (page_views.where("guid != ''").select("guid", kind.alias("kind")).groupBy("guid")
            .agg(*(F.count_if(F.col("kind") == k).alias(k) for k in KINDS)))


def segment_visitors(visitors: DataFrame, folder: str, segments: int = SEGMENTS, tries: int = TRIES) -> DataFrame:
    """``visitors`` (guid and its views of each kind) with a ``segment`` from 1 to ``segments``.

    Visitors are near each other if the logarithms of their views are.  Most
    have the same few views as many others, so the centres are searched among
    the different points, weighted by their visitors; these are stored in
    ``folder``, a new folder on shared storage.  Equal points share a segment,
    and no more points than segments are one each.
    """
    spark = visitors.sparkSession
    visitors.groupBy(*KINDS).agg(F.count(F.lit(1)).alias("visitors")).write.parquet(f"{folder}/points")
    points = spark.read.schema(", ".join(f"{c} BIGINT" for c in [*KINDS, "visitors"])).parquet(f"{folder}/points")
    if points.limit(segments + 1).count() <= segments:
        few = points.select(*KINDS, F.row_number().over(Window.orderBy(*KINDS)).alias("segment"))
        return visitors.join(F.broadcast(few), KINDS).select("guid", *KINDS, "segment")

    logs = [f"log_{k}" for k in KINDS]
    to_vector = VectorAssembler(inputCols=logs, outputCol="point")

    def placed(rows: DataFrame) -> DataFrame:
        return to_vector.transform(rows.withColumns({log: F.log1p(k) for log, k in zip(logs, KINDS)}))

    search = KMeans(k=segments, featuresCol="point", weightCol="visitors", predictionCol="nearest", maxIter=100, tol=1e-4)
    data = placed(points).select("point", "visitors")
    # The jobs of one try are short, so the tries share the cluster.
    with ThreadPoolExecutor(tries) as pool:
        models = list(pool.map(lambda seed: search.copy({search.seed: seed}).fit(data), range(tries)))
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(placed(visitors)).select("guid", *KINDS, (F.col("nearest") + 1).alias("segment"))


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visitor of the log with its page views by kind and one of five segments."""
    folder = run_dir(spark, "visitor_segments", data_dir)
    views_by_kind(track_page_views(spark, data_dir)).write.parquet(f"{folder}/visitors")
    visitors = spark.read.schema(", ".join(["guid STRING", *(f"{k} BIGINT" for k in KINDS)])).parquet(f"{folder}/visitors")
    return segment_visitors(visitors, folder)


# Visitors with their page views by kind, in DuckDB SQL.
VIEWS_BY_KIND_SQL = f"""
SELECT guid, count(*) FILTER (k = 1) AS item_views, count(*) FILTER (k = 2) AS sale_views,
       count(*) FILTER (k = 3) AS order_views, count(*) FILTER (k = 4) AS other_views
FROM (SELECT guid, CASE WHEN contains(url, '/item/') THEN 1 WHEN contains(url, 'sale') THEN 2
                        WHEN contains(url, '/cart') OR contains(url, '/checkout') THEN 3 ELSE 4 END AS k
      FROM ({TRACK_CLICKS_SQL}) c WHERE url <> '' AND guid <> '')
GROUP BY guid
"""
