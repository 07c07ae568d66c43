"""Measured sizes of small tables, to choose between a broadcast and a shuffle."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UNITS = {"": 1, "b": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}
_ROW_BYTES = 16


def parse_bytes(value: str) -> int:
    """Bytes of a size as Spark's settings have it, such as ``128MB`` or ``64k``."""
    number, unit = re.fullmatch(r"(-?\d+)([bkmgt]?)b?", value.lower()).groups()
    return int(number) * _UNITS[unit]


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative when broadcasts are off."""
    return parse_bytes(str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold")))


def _bytes(field: T.StructField) -> Column:
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        size = F.octet_length(column) + 8
    elif isinstance(field.dataType, T.ArrayType):
        size = F.size(column) * 8 + 16
    else:
        size = F.lit(8)
    return F.coalesce(size, F.lit(8)).cast("long")


def row_bytes(schema: T.StructType) -> Column:
    """Bytes of a row in memory, about, by its actual values."""
    return sum((_bytes(f) for f in schema.fields), F.lit(_ROW_BYTES))


def measured_bytes(df: DataFrame) -> int:
    """Bytes of all rows in memory, by their actual values. Runs a job: give a table that is cheap to read."""
    return df.agg(F.sum(row_bytes(df.schema))).first()[0] or 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a written or checkpointed table for broadcast if its measured bytes fit the session's limit.

    A larger table comes back unmarked, and its joins shuffle.
    """
    return F.broadcast(df) if measured_bytes(df) <= broadcast_limit(df.sparkSession) else df
