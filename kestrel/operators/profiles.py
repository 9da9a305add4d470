"""Column profiles: emptiness counts, value frequencies, partition sizes, load counters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kestrel.functions.cleaning import is_blank
from kestrel.functions.timefmt import utc_date_of_millis


def _empty(field) -> F.Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, StringType):
        return c.isNull() | is_blank(c)
    if field.dataType.simpleString().startswith(("array", "map")):
        return c.isNull() | (F.size(c) == 0)
    return c.isNull()


def emptiness(df: DataFrame) -> DataFrame:
    """``column_name, empty, total``: per column, rows that are null, blank text or empty collections.

    All columns are counted in one aggregation pass; the single result row is then unpivoted.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_total"),
                    *[F.count_if(_empty(f)).alias(f"_e{i}") for i, f in enumerate(fields)])
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"_e{i}").alias("empty"))
                      for i, f in enumerate(fields)])
    return (counts.select(F.explode(pairs).alias("p"), "_total")
            .select("p.column_name", "p.empty", F.col("_total").alias("total")))


def value_counts(df: DataFrame, column: str, cnt: str = "cnt") -> DataFrame:
    """Frequency of each value of ``column``, null included, as a distributed table."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(cnt))


def partition_sizes(df: DataFrame) -> DataFrame:
    """``partition_id, rows, partitions``: rows in each partition that has any, and the number of all partitions."""
    sizes = df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("rows"))
    return sizes.withColumn("partitions", F.lit(df.rdd.getNumPartitions()).cast("bigint"))


def _is_late(day_col: str, millis_col: str) -> Column:
    """Whether a row is dated before its day; unknown times and days are not late."""
    day = F.try_to_date(F.col(day_col), "yyyyMMdd")
    return F.coalesce(utc_date_of_millis(F.col(millis_col)) < day, F.lit(False))


def daily_load_counters(rows: DataFrame, day_col: str, millis_col: str) -> DataFrame:
    """Per day: rows, repeated rows (rows minus distinct rows) and rows dated before their day.

    Rows are first grouped on all columns (equal rows collapse with their multiplicity, nulls comparing
    equal), then the groups are summed per day.
    """
    groups = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.groupBy(day_col).agg(
        F.sum("_n").alias("rows"),
        F.sum(F.col("_n") - 1).alias("repeated_rows"),
        F.sum(F.when(_is_late(day_col, millis_col), F.col("_n")).otherwise(0)).alias("late_rows"),
    )


def load_with_counters(rows: DataFrame, out: str, day_col: str, millis_col: str, parts: int = 64,
                       tracked: int = 100_000) -> DataFrame:
    """Write ``rows`` to ``out``, a folder per ``day_col``, and return the counters of ``daily_load_counters``.

    The counters are observed on the one write. Equal rows are combined before the first shuffle and travel as
    one row with their number; blocks of at most 65,536 copies are spread over tasks before they become
    rows again. ``parts`` is the greatest number of tasks that write one day. Should there be too many days
    to observe exactly (three quarters of ``tracked``, with up to four kinds of row a day), the written table is counted.
    """
    columns, spark = rows.columns, rows.sparkSession
    block = 1 << 16
    groups = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    blocks = groups.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / block))).alias("_block"))
    spread = blocks.repartition(F.col(day_col), F.pmod(F.xxhash64(*columns, "_block"), F.lit(parts)))
    first = F.col("_block") * block
    copies = spread.select(*columns, F.explode(F.sequence(first, F.least(first + block, F.col("_n")) - 1)).alias("_copy"))
    kind = F.concat(F.when(F.col("_copy") > 0, "r").otherwise("-"), F.when(_is_late(day_col, millis_col), "l").otherwise("-"),
                    F.coalesce(F.concat(F.lit("="), F.col(day_col)), F.lit("")))
    seen = Observation()
    counted = copies.withColumn("_kind", kind).observe(
        seen, F.count(F.lit(1)).alias("rows"), F.expr(f"approx_top_k(_kind, {tracked}, {tracked})").alias("kinds"))
    # a static overwrite also removes days that the input no longer has
    (counted.drop("_copy", "_kind").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(day_col).parquet(out))
    kinds = seen.get["kinds"] or []
    if len(kinds) * 4 > tracked * 3 or sum(k["count"] for k in kinds) != seen.get["rows"]:
        return daily_load_counters(spark.read.schema(rows.schema).parquet(out), day_col, millis_col)
    days: dict = {}
    for kind, n in kinds:
        day = days.setdefault(kind[3:] if len(kind) > 2 else None, [0, 0, 0])
        for i, counts in enumerate((True, kind[0] == "r", kind[1] == "l")):
            day[i] += n * counts
    return spark.createDataFrame([(day, *numbers) for day, numbers in days.items()],
                                 f"`{day_col}` string, rows bigint, repeated_rows bigint, late_rows bigint")
