"""Known results for small inputs, and properties that must hold for any input."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.functions.cells import decode_int, encode_int32, encode_int64
from kestrel.operators.numbers import seeded_fold, two_level_aggregate
from kestrel.operators.ranking import top_k, with_positions
from kestrel.operators.wordcount import word_counts

# eight integers in four slices, with results worked out by hand
SLICES = [[1, 2], [3, 4], [4, 5], [6, 7]]


def demo_values(spark):
    rows = [(v, b) for b, part in enumerate(SLICES) for v in part]
    return spark.createDataFrame(rows, "value bigint, bucket int")


def test_demo_counts_and_orders(spark):
    df = demo_values(spark)
    assert df.count() == 8 and df.agg(F.sum("value")).first()[0] == 32
    freq = {r.value: r["count"] for r in df.groupBy("value").count().collect()}
    assert freq[4] == 2 and all(c == 1 for v, c in freq.items() if v != 4)
    assert [r.value for r in top_k(df.select("value"), [F.col("value").desc()], 2).collect()] == [7, 6]
    assert [r.value for r in top_k(df.select("value"), [F.col("value").asc()], 2).collect()] == [1, 2]


def test_demo_seeded_fold_and_product(spark):
    df = demo_values(spark)
    assert seeded_fold(df, 100, 4).first().folded == 32 + 100 * 5
    got = two_level_aggregate(df, 100, 4, bucket_col="bucket").first()
    assert int(got.product) == 100 * 103 * 107 * 109 * 113 == 13_574_565_700


def test_rowkeys_one_to_ten_sort_as_bytes(spark):
    keys = spark.createDataFrame([(str(i),) for i in range(1, 11)], "rowkey string")
    ranked = sorted(with_positions(keys, [F.col("rowkey").asc()]).collect(), key=lambda r: r.pos)
    assert [r.rowkey for r in ranked] == ["1", "10", "2", "3", "4", "5", "6", "7", "8", "9"]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=-2**63, max_value=2**63 - 1), min_size=1, max_size=20))
def test_eight_byte_cells_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    assert [r.d for r in df.select(decode_int(encode_int64("v")).alias("d")).collect()] == values


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=-2**31, max_value=2**31 - 1), min_size=1, max_size=20))
def test_four_byte_cells_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    assert [r.d for r in df.select(decode_int(encode_int32("v")).alias("d")).collect()] == values


def test_word_counts_do_not_depend_on_partitioning(spark):
    rnd = random.Random(11)
    # made-up lines over a small vocabulary with doubled spaces
    lines = [(" ".join(rnd.choice(["a", "b", "", "c d", "é"]) for _ in range(rnd.randrange(6))),) for _ in range(300)]
    df = spark.createDataFrame(lines, "line string")
    one = sorted(word_counts(df.repartition(1), keep_empty=True).collect())
    many = sorted(word_counts(df.repartition(7), keep_empty=True).collect())
    assert one == many
