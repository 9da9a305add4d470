"""Writers: ordered text part files, single small files, several formats from one result.

All writes go through ``DataFrame.write`` so Spark's commit protocol publishes a folder only
when every task has finished; a rerun in ``overwrite`` mode replaces the earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tab_lines(df: DataFrame, fields: list[str], sep: str = "\t") -> DataFrame:
    """One ``value`` text column joining ``fields`` with ``sep``; nulls render as ``null``."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in fields]
    return df.select(F.concat_ws(sep, *parts).alias("value"))


def write_ordered_text(sorted_df: DataFrame, path: str, fields: list[str], sep: str = "\t") -> None:
    """Write a range-sorted frame as text part files that are in order when read by file name.

    Part files are numbered by partition, and a range-partitioned, locally sorted frame holds
    its smallest keys in partition 0, so file-name order is row order.
    """
    tab_lines(sorted_df, fields, sep).write.mode("overwrite").text(path)


def bracket_lines(df: DataFrame, fields: list[str]) -> DataFrame:
    """Rows rendered as ``[a,b]`` text, nulls as ``null``."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in fields]
    return df.select(F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]")).alias("value"))


def write_single_text_file(df: DataFrame, path: str, fields: list[str]) -> None:
    """Write a small result as exactly one text file of ``[a,b]`` lines.

    ``repartition(1)`` keeps the upstream work parallel and funnels only the final rows into
    the one writer task.
    """
    bracket_lines(df, fields).repartition(1).write.mode("overwrite").text(path)


def write_formats(df: DataFrame, base: str, formats: tuple[str, ...] = ("orc", "json", "parquet")) -> dict:
    """Write one result in several formats, each replacing earlier output.

    The result is persisted for the duration of the writes, so it is computed once, and
    released afterwards even when a write fails.
    """
    paths = {}
    kept = df.persist()
    try:
        for fmt in formats:
            path = f"{base}/{fmt}"
            kept.write.mode("overwrite").format(fmt).save(path)
            paths[fmt] = path
    finally:
        kept.unpersist()
    return paths


def write_by_text(df: DataFrame, path: str, key: str, fmt: str = "orc") -> None:
    """Replace ``path`` by the rows of ``df``, in one folder per value of the text column ``key``.

    Any text will do, also an empty, very long or numeric one: folders are named ``part=d<text>``, or by a
    digest where the text is too long for a folder's name, and the column itself stays in the files. Folders
    of values that are gone go too. Rebalancing splits large values over several files and joins small ones.
    """
    text = F.col(f"`{key}`")
    folder = (F.when(text.isNull(), F.lit("none")).when(F.octet_length(text) <= 60, F.concat(F.lit("d"), text))
              .otherwise(F.concat(F.lit("long-"), F.sha2(text, 256))))
    (df.withColumn("part", folder).hint("rebalance", "part").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("part").format(fmt).save(path))


def write_n_files(df: DataFrame, path: str, files: int, fmt: str = "parquet") -> None:
    """Rewrite rows into exactly ``files`` output files (given at least that many rows).

    A round-robin ``repartition(n)`` spreads rows evenly; adaptive execution does not merge a
    partition count the user asked for.
    """
    df.repartition(files).write.mode("overwrite").format(fmt).save(path)
