"""Declared schemas, built without a running session."""

from __future__ import annotations

from pyspark.sql.types import (DataType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

_TYPES: dict[str, DataType] = {
    "string": StringType(), "int": IntegerType(), "bigint": LongType(),
    "double": DoubleType(), "timestamp": TimestampType(),
}


def struct(*columns: tuple[str, str]) -> StructType:
    """StructType from (name, type name) pairs, e.g. ``("offset", "bigint")``."""
    return StructType([StructField(name, _TYPES[kind]) for name, kind in columns])
