"""JSON and Parquet sources queried through SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def sql_over_view(df: DataFrame, view: str, sql: str) -> DataFrame:
    """Register ``df`` as a temporary view and run ``sql`` against it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)


def read_json_lines(spark: SparkSession, path: str,
                    schema: StructType | str | None = None) -> DataFrame:
    """Read JSON-lines files.

    Without a schema it is inferred from all lines: one column per top-level
    key, whole numbers as BIGINT, missing keys as NULL.  Blank lines give no
    row; a malformed line gives a row whose ``_corrupt_record`` holds it.
    """
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


CORRUPT_RECORD = "_corrupt_record"


def query_json_people(spark: SparkSession, path: str, view: str = "people") -> DataFrame:
    """People records from JSON lines, registered as ``view`` and selected with SQL.

    Columns are the inferred keys in name order plus ``_corrupt_record``,
    which is present (all NULL) even when every line is well-formed.
    """
    people = read_json_lines(spark, path)
    if CORRUPT_RECORD not in people.columns:
        people = people.withColumn(CORRUPT_RECORD, F.lit(None).cast("string"))
    cols = ", ".join(f"`{c}`" for c in sorted(people.columns))
    return sql_over_view(people, view, f"SELECT {cols} FROM {view}")


def query_parquet(spark: SparkSession, path: str, view: str) -> DataFrame:
    """Parquet rows with their embedded schema, registered as ``view`` and selected with SQL."""
    return sql_over_view(spark.read.parquet(path), view, f"SELECT * FROM {view}")
