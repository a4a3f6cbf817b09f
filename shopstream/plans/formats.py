"""Jobs querying Parquet and JSON sources through SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.session import table_path
from shopstream.sources.formats import query_parquet


def users_parquet_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``site_users`` read with its embedded schema, as view ``users``, via SQL."""
    return query_parquet(spark, table_path(data_dir, "site_users"), "users")


USERS_PARQUET_QUERY_SQL = "SELECT uid, label, created_at FROM site_users"
