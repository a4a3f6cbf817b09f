"""Users' own Python functions in SQL, run on Arrow batches and not row by row."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def register_python_function(spark: SparkSession, name: str, function: Callable[..., pa.Array], returns: str) -> str:
    """Register ``function`` for SQL under ``name``; it takes Arrow arrays and gives one of the same length.

    Columns that Spark can compute itself are faster: prefer ``CREATE
    TEMPORARY FUNCTION`` with a SQL body where that can say the same.
    """
    def whole_batch(*columns: pa.Array) -> pa.Array:
        return function(*columns)
    # Spark reads the kind of function from its types: arrays in, one array out.
    whole_batch.__annotations__ = {"columns": pa.Array, "return": pa.Array}
    spark.udf.register(name, F.arrow_udf(whole_batch, returns))
    return name


def register_table_function(spark: SparkSession, name: str, function: Callable[[pa.RecordBatch], Iterator[pa.Table]],
                            returns: str) -> str:
    """Register ``function`` as a table function for ``SELECT * FROM name(TABLE(...))``.

    It takes the rows of the table argument batch by batch and yields tables of the type ``returns``.
    """
    class Rows:
        def eval(self, batch: pa.RecordBatch) -> Iterator[pa.Table]:
            yield from function(batch)
    spark.udtf.register(name, F.arrow_udtf(Rows, returnType=returns))
    return name
