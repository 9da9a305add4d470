"""Running streams to completion and idempotent per-batch sinks."""

from __future__ import annotations

from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Process everything available now (in as many micro-batches as the source allows), then stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception():
        raise query.exception()


def start_every(writer: DataStreamWriter, seconds: int):
    """Start a stream that runs a micro-batch every ``seconds`` of processing time; returns the query."""
    return writer.trigger(processingTime=f"{int(seconds)} seconds").start()


def batch_partition_writer(out: str, fn: Callable[[DataFrame, int], DataFrame | None],
                           partition_by: tuple[str, ...] = (), fmt: str = "parquet",
                           skip_empty: bool = False) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``fn(batch, batch_id)`` under ``out/batch_id=<id>``.

    Writing a batch id again (a replay after a failure) overwrites only that batch's folder, so
    the sink holds each batch exactly once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if skip_empty and batch.isEmpty():
            return
        result = fn(batch, batch_id)
        if result is None:
            return
        w = result.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.format(fmt).save(f"{out}/batch_id={batch_id}")
    return write


def snapshot_writer(out: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function replacing ``out`` with each batch (for complete-mode results)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)
    return write


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType, fmt: str = "parquet") -> DataFrame:
    """Read a folder of results, or an empty frame of ``schema`` when nothing has been written there."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
