"""Plain table access.

Every table is a Parquet dataset named ``<name>.parquet`` inside a data folder. Reading through
``spark.read.parquet`` keeps column pruning and filter pushdown in the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
