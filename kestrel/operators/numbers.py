"""Integer tokens of text lines, and totals over them."""

from __future__ import annotations

import math
from decimal import MAX_EMAX, Decimal, localcontext
from functools import reduce
from operator import mul

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import int32_value


def number_tokens(lines: DataFrame, line_col: str = "line", on_error: str = "drop",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """``token, value`` for every non-empty U+0020 token; ``value`` is null when malformed.

    ``on_error='fail'`` stops the job at the first malformed token, as a strict parser would;
    ``'drop'`` keeps the row with a null value so callers can count and set it aside.
    """
    toks = (lines.select(*keep, F.explode(F.split(F.col(line_col), " ")).alias("token"))
            .where(F.col("token") != ""))
    value = int32_value(F.col("token"))
    if on_error == "fail":
        value = F.when(value.isNull(),
                       F.raise_error(F.concat(F.lit("malformed integer token: "), F.col("token")))
                       ).otherwise(value)
    elif on_error != "drop":
        raise ValueError("on_error must be 'fail' or 'drop'")
    return toks.withColumn("value", value)


def token_totals(tokens: DataFrame) -> DataFrame:
    """``total, valid_tokens, malformed_tokens`` over parsed tokens, summed exactly as BIGINT."""
    return tokens.agg(
        F.sum("value").cast("bigint").alias("total"),
        F.count("value").alias("valid_tokens"),
        F.count_if(F.col("value").isNull()).alias("malformed_tokens"),
    ).select(F.coalesce("total", F.lit(0).cast("bigint")).alias("total"), "valid_tokens", "malformed_tokens")


def seeded_fold(tokens: DataFrame, seed: int, buckets: int) -> DataFrame:
    """A fold whose seed is added once per bucket and once at the merge: ``S + z * (B + 1)``.

    Only the sum depends on the data, so the result is the same however values are spread over
    buckets, and empty buckets still add their seed.
    """
    total = F.coalesce(F.sum("value").cast("bigint"), F.lit(0).cast("bigint"))
    return tokens.agg((total + F.lit(seed * (buckets + 1)).cast("bigint")).alias("folded"))


def two_level_aggregate(tokens: DataFrame, seed: int, buckets: int, bucket_keys: list[str] | None = None,
                        bucket_col: str | None = None) -> DataFrame:
    """Add within buckets, then multiply ``seed + bucket sum`` across buckets, times ``seed``.

    Buckets come from ``bucket_col`` (values 0..buckets-1) or from a hash of ``bucket_keys`` —
    never from the physical layout — so the result is reproducible. Per-bucket sums are combined
    before the shuffle; the product runs over at most ``buckets`` rows, empty buckets included.
    ``product`` is exact at any size, as text; ``product_log10`` and ``product_sign`` describe it too.
    """
    spark = tokens.sparkSession
    if bucket_col is not None:
        bucket = F.col(bucket_col).cast("int")
    else:
        bucket = F.pmod(F.xxhash64(*bucket_keys), F.lit(buckets)).cast("int")
    sums = (tokens.where(F.col("value").isNotNull())
            .groupBy(bucket.alias("bucket")).agg(F.sum("value").cast("bigint").alias("bucket_sum")))
    every = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    per_bucket = every.join(sums, "bucket", "left").select(F.coalesce("bucket_sum", F.lit(0)).alias("sum")).collect()
    factors = [seed, *[seed + row["sum"] for row in per_bucket]]   # one number per bucket
    with localcontext(prec=20 * len(factors) + 20, Emax=MAX_EMAX):
        product = reduce(mul, map(Decimal, factors))
    log10 = None if product == 0 else sum(math.log10(abs(f)) for f in factors)
    sign = (product > 0) - (product < 0)
    return spark.createDataFrame([(buckets, seed, f"{product:f}", log10, sign)],
                                 "buckets int, seed bigint, product string, product_log10 double, product_sign int")
