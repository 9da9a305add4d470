"""Joins: lookups against small tables, broadcast only after a size check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# a lookup side is broadcast only when it has at most this many rows and bytes
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 128 << 20


def _row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row holds: texts and binaries by length, nested values as JSON, others 8."""
    size = F.lit(8 * len(df.columns))
    for field in df.schema:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size = size + F.coalesce(F.octet_length(F.to_json(F.struct(value))), F.lit(0))
        elif isinstance(field.dataType, (StringType, BinaryType)):
            size = size + F.coalesce(F.octet_length(value), F.lit(0))
    return size


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its rows and their size.

    Beyond either bound the frame is returned unmarked and the planner falls back to a shuffle
    join (or adaptive execution picks a broadcast from measured sizes).
    """
    size = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(_row_bytes(df)).alias("bytes")).first()
    return F.broadcast(df) if size["rows"] <= max_rows and (size["bytes"] or 0) <= max_bytes else df


def lookup(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
           max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left join of ``facts`` to a small ``dim`` on one key, broadcasting ``dim`` when small.

    ``dim`` must hold each key once, so the join never multiplies fact rows.
    """
    small = broadcast_if_small(dim, max_rows)
    return facts.join(small, facts[fact_key] == small[dim_key], "left")
