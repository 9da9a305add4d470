"""Database tables read in parallel key ranges.

Connection settings (URL, user, password, driver) always come from the caller; nothing is
built in. The key range is split into ``partitions`` strides so that many tasks read at once,
each with its own ``WHERE`` on the partition column, and ``fetchsize`` bounds each round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_ranges(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                partitions: int, properties: dict | None = None, fetchsize: int = 10000) -> DataFrame:
    """Read ``table`` with ``partitions`` parallel range queries on ``column``.

    ``lower`` and ``upper`` only set the strides; rows outside them are still read by the first
    and last ranges.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetchsize))
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=props)


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None) -> tuple:
    """``(min, max)`` of the partition column, fetched with one small aggregate query."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties or {})).first()
    return row["lo"], row["hi"]


def snapshot(df: DataFrame, out: str) -> DataFrame:
    """Copy a table to Parquet at ``out``, replacing earlier output, and return the copy."""
    df.write.mode("overwrite").parquet(out)
    return df.sparkSession.read.parquet(out)
