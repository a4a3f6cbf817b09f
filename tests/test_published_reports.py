"""Published report tables: dates replaced one by one, failed loads, new catalogs."""

import pytest
from pyspark.sql import functions as F

from shopstream.plans import business, warehouse
from shopstream.plans.published import publish
from tests.compare import assert_same_rows, duck
from tests.streams import run_dir


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_business_report_matches_sql(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    assert_same_rows(business.daily_business_report(spark, folder), duck(folder), business.BUSINESS_REPORT_SQL)


def rows_of(spark, table):
    return {r.date: r.pv for r in spark.table(table).collect()}


def test_a_failed_load_leaves_the_old_day(spark):
    path = f"{run_dir()}/report"
    # Made-up report days.
    history = spark.createDataFrame([("2026-03-01", 1, 2, 3, 4), ("2026-03-02", 5, 6, 7, 8)],
                                    "date string, uv bigint, pv bigint, second_num bigint, visits bigint")
    warehouse.create_report_table(spark, "report_failed", path, history)
    new = history.withColumn("pv", F.lit(60).cast("bigint"))
    broken = new.withColumn("pv", F.when(F.col("date") == "2026-03-02", F.raise_error(F.lit("disk full"))).otherwise(F.col("pv")))
    with pytest.raises(Exception, match="disk full"):
        publish(broken, "report_failed", path, ["2026-03-01", "2026-03-02"])
    assert rows_of(spark, "report_failed") == {"2026-03-01": 2, "2026-03-02": 6}
    reader = spark.table("report_failed")
    publish(new, "report_failed", path, ["2026-03-02", "2026-03-03"])
    assert rows_of(spark, "report_failed") == {"2026-03-01": 2, "2026-03-02": 60}
    assert reader.count() == 2
    publish(new.where("false"), "report_failed", path, ["2026-03-01"])
    assert rows_of(spark, "report_failed") == {"2026-03-02": 60}
    # Another catalog finds the same dates again.
    spark.sql("DROP TABLE report_failed")
    warehouse.create_report_table(spark, "report_failed", path, history)
    assert rows_of(spark, "report_failed") == {"2026-03-02": 60}


def test_dates_may_be_any_text(spark):
    path = f"{run_dir()}/report"
    rows = spark.createDataFrame([("12:05:33 PM", 1), ("it's/%41 ü", 2)], "date string, pv bigint")
    spark.sql(f"CREATE TABLE odd_dates (pv BIGINT, date STRING) USING parquet PARTITIONED BY (date) LOCATION '{path}'")
    publish(rows, "odd_dates", path)
    assert rows_of(spark, "odd_dates") == {"12:05:33 PM": 1, "it's/%41 ü": 2}
