"""Orderings: global positions, top-k, and top-n per group.

``with_positions`` numbers rows 1..n in a total order without moving every row into one task:
rows are range-partitioned and sorted inside each partition, each row gets its index within
its partition, and a table of per-partition sizes (one row per partition, so its size is bounded
by the partition count) turns those indexes into global positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import shared_folder

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def range_sorted(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Range-partition on ``order`` and sort inside partitions: partition i precedes i + 1.

    Without ``partitions`` adaptive execution sizes the ranges from the data (merging only
    neighbouring ranges, so the order across partitions holds).
    """
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    return ranged.sortWithinPartitions(*order)


def with_positions(df: DataFrame, order: list[Column], pos_col: str = "pos",
                   partitions: int | None = None, sorted_out: list | None = None) -> DataFrame:
    """Add ``pos``, the 1-based place of each row in ``order`` (which must be total).

    The sorted rows are checkpointed once to the shared folder so the partition sizes and the
    final numbering read the same rows. When ``sorted_out`` is a list, the checkpointed sorted
    frame is appended to it so a caller can also write it out in order.
    """
    shared_folder(df.sparkSession)
    cols = df.columns
    tagged = (range_sorted(df, order, partitions)
              .withColumn("_row_id", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    if sorted_out is not None:
        sorted_out.append(tagged.drop("_row_id"))
    part = F.shiftright(F.col("_row_id"), _LOCAL_BITS)
    local = F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (tagged.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .select(*cols, (F.col("_offset") + local + 1).alias(pos_col)))


def top_k(df: DataFrame, order: list[Column], k: int, pos_col: str = "pos") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based ``pos``.

    ``orderBy().limit()`` plans as a per-task top-k merged once; numbering the k survivors
    is then a window over at most k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(pos_col), *df.columns)


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """At most ``n`` rows per group, numbered 1..n in ``order``.

    A ``row_number() <= n`` filter lets Spark keep only n rows per group inside each task
    before the shuffle (window group limit), so a huge group never travels whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= n))


def top_n_lists(df: DataFrame, group: list[str], order: list[Column], n: int, values: list[str],
                list_col: str = "top") -> DataFrame:
    """One row per group with its first ``n`` rows in ``order`` as a list of ``values`` structs.

    Only the n survivors of each group are collected, so a group's list is bounded by ``n`` no
    matter how many rows the group holds.
    """
    ranked = top_n_per_group(df, group, order, n, "_rank")
    items = F.sort_array(F.collect_list(F.struct(F.col("_rank"), *[F.col(v) for v in values])))
    return ranked.groupBy(*group).agg(items.alias("_items")).select(
        *group, F.transform("_items", lambda s: s.dropFields("_rank")).alias(list_col))


def with_previous(df: DataFrame, key: str, order: list[Column], cols: list[str], prefix: str = "prev_") -> DataFrame:
    """Add, for each row, ``cols`` of the row just before it within the same ``key`` in ``order``.

    A window partitioned by ``key`` would put a key holding a large share of all rows into one
    task. Instead rows are numbered globally in ``(key, order)`` (range-partitioned, see
    ``with_positions``) and each row is joined to the row one position earlier; the join key is
    unique, so no key is ever gathered in one place. The first row of each key gets nulls.
    """
    ranked = with_positions(df, [F.col(key).asc(), *order], "_pos")
    before = ranked.select((F.col("_pos") + 1).alias("_pos"), F.col(key).alias("_prev_key"),
                           *[F.col(c).alias(prefix + c) for c in cols])
    joined = ranked.join(before, "_pos", "left")
    same = F.col("_prev_key") == F.col(key)
    return joined.select(*df.columns, *[F.when(same, F.col(prefix + c)).alias(prefix + c) for c in cols])
