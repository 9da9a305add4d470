"""The wide-column cell store as DataFrames.

A store is a log of cell writes ``rowkey, family, qualifier, value, version``. The current value
of a cell is its write with the greatest version, ties going to the greater value in unsigned
byte order; every read below reduces the log with one partial-then-final ``max`` aggregation,
so duplicates and replays never change a result and a hot row key never lands whole in one task.

On disk a store is a Parquet folder of loads (``<store>/load=<id>/part-*``). Writing a load
replaces only that load, which makes re-running a write idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.cells import current_write, decode_int, decode_int32, decode_utf8
from kestrel.functions.cleaning import is_blank

CELL_COLUMNS = ["rowkey", "family", "qualifier", "value", "version"]

# declared value type of each known qualifier
DEFAULT_TYPES = {"count": "int", "installs": "int32", "country": "text", "last_pkg": "text"}


def current_cells(cells: DataFrame) -> DataFrame:
    """One row per ``(rowkey, family, qualifier)`` with its current ``value`` and ``version``."""
    return (cells.groupBy("rowkey", "family", "qualifier")
            .agg(current_write("version", "value").alias("w"))
            .select("rowkey", "family", "qualifier", "w.value", "w.version"))


def key_range(cells: DataFrame, start: str | None, stop: str | None, family: str | None = None) -> DataFrame:
    """Writes with ``start <= rowkey < stop`` (UTF-8 byte order) in ``family``.

    Plain comparisons on the columns, so Parquet row groups outside the range are skipped.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("rowkey") >= start)
    if stop is not None:
        cond = cond & (F.col("rowkey") < stop)
    if family is not None:
        cond = cond & (F.col("family") == family)
    return cells.where(cond)


def row_values(cells: DataFrame, wanted: dict[str, tuple[str, str]], rowkey_prefix: str | None = None) -> DataFrame:
    """One row per row key with the current raw value of each wanted cell.

    ``wanted`` maps an output column to ``(family, qualifier)``. All cells are reduced in a single
    grouping on ``rowkey``: each output is the max of (version, value) over that cell's writes,
    null when the row lacks the cell.
    """
    if rowkey_prefix is not None:
        cells = cells.where(F.col("rowkey").startswith(rowkey_prefix))
    aggs = []
    for name, (family, qualifier) in wanted.items():
        hit = (F.col("family") == family) & (F.col("qualifier") == qualifier)
        pair = F.when(hit, F.struct(F.col("version").alias("version"), F.col("value").alias("value")))
        aggs.append(F.max(pair).getField("value").alias(name))
    return cells.groupBy("rowkey").agg(*aggs)


def decode_typed(cells: DataFrame, types: dict[str, str] | None = None) -> DataFrame:
    """Each write decoded by its qualifier's declared type.

    ``int``: 4 or 8 bytes; ``int32``: exactly 4 bytes; ``text``: valid UTF-8. Wrong widths and
    invalid text give null; unknown qualifiers give null for both.
    """
    types = types or DEFAULT_TYPES
    texts = [q for q, t in types.items() if t == "text"]
    q = F.col("qualifier")
    int_value = F.lit(None).cast("bigint")
    for name, kind in types.items():
        if kind == "int":
            int_value = F.when(q == name, decode_int("value")).otherwise(int_value)
        elif kind == "int32":
            int_value = F.when(q == name, decode_int32("value").cast("bigint")).otherwise(int_value)
    text_value = F.when(q.isin(texts), decode_utf8("value")) if texts else F.lit(None).cast("string")
    return cells.select("rowkey", "family", "qualifier", "version",
                        F.length("value").cast("int").alias("width"),
                        int_value.alias("int_value"), text_value.alias("text_value"))


def rows_to_cells(rows: DataFrame, rowkey: F.Column, family: str, qualifiers: dict[str, F.Column],
                  version: F.Column) -> DataFrame:
    """Unpivot rows into cells: one cell per non-null qualifier value of each row.

    The family travels inside the exploded entries, so it stays a column rather than a folded
    constant and later range partitioning on the cell key lines up with grouping on it.
    """
    entries = F.array(*[F.struct(F.lit(family).alias("family"), F.lit(name).alias("qualifier"), value.alias("value"))
                        for name, value in qualifiers.items()])
    return (rows.select(rowkey.alias("rowkey"), version.alias("version"), F.explode(entries).alias("e"))
            .where(F.col("e.value").isNotNull())
            .select("rowkey", "e.family", "e.qualifier", "e.value", "version"))


def device_rows(rows: DataFrame, aid: str = "aid", uptime: str = "uptime") -> DataFrame:
    """Install rows that can become device cells: a non-blank device id and a report time."""
    return rows.where(F.col(aid).isNotNull() & ~is_blank(F.col(aid)) & F.col(uptime).isNotNull())


def sorted_unique_cells(cells: DataFrame, partitions: int | None = None) -> DataFrame:
    """Cells deduplicated per ``(rowkey, family, qualifier, version)`` (greatest value kept) and
    laid out in store file order, with one range shuffle and one sort.

    Range partitioning on the four key columns already brings equal cells together, so the
    de-duplication runs after that single exchange; a hot row key is spread over partitions by
    its versions. Grouping on the bitwise complement of the version makes the grouping order
    (ascending keys) the file order (newest version first), so the sort that feeds the grouping
    also orders the files.
    """
    # ~v reverses the order of every 64-bit value without the overflow that -v has at the minimum
    keyed = cells.select("rowkey", "family", "qualifier", "value", F.bitwise_not("version").alias("_neg_version"))
    order = [F.col("rowkey").asc(), F.col("family").asc(), F.col("qualifier").asc(), F.col("_neg_version").asc()]
    ranged = keyed.repartitionByRange(partitions, *order) if partitions else keyed.repartitionByRange(*order)
    unique = (ranged.groupBy("rowkey", "family", "qualifier", "_neg_version")
              .agg(F.max("value").alias("value"))
              .sortWithinPartitions(*order))
    return unique.select("rowkey", "family", "qualifier", "value", F.bitwise_not("_neg_version").alias("version"))


def write_load(cells: DataFrame, store: str, load_id: str, sort: bool = False,
               writers: int | None = None) -> str:
    """Write cells as one load of the store, replacing an earlier load with the same id.

    ``sort=True`` de-duplicates and writes key-sorted files (range-partitioned, sorted within each
    file, so file names follow key order; without ``writers`` adaptive execution sizes the files).
    ``writers`` bounds the number of files written in parallel.
    """
    path = f"{store.rstrip('/')}/load={load_id}"
    out = cells.select(*CELL_COLUMNS)
    if sort:
        out = sorted_unique_cells(out, writers)
    elif writers:
        out = out.repartition(writers)
    out.write.mode("overwrite").parquet(path)
    return path


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """All writes of a store folder (every load)."""
    return spark.read.option("basePath", store).parquet(f"{store.rstrip('/')}/load=*").select(*CELL_COLUMNS)
