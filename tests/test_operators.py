"""Operators on small rows built here: positions, top-k, per-group top-n, cells,
positional reads, batched delivery and caller functions."""

from __future__ import annotations

import dataclasses
import os
import random
import typing

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kestrel.operators import custom
from kestrel.operators.batched_writer import ParquetFolderWriter, deliver_in_batches
from kestrel.operators.cells import current_cells, key_range, read_store, write_load
from kestrel.operators.joins import broadcast_if_small
from kestrel.operators.profiles import daily_load_counters, emptiness
from kestrel.operators.ranking import top_k, top_n_per_group, with_positions
from kestrel.operators.wordcount import word_counts
from kestrel.sources.install_status import by_position
from kestrel.sources.tables import read_table


def test_positions_are_a_total_order(spark):
    rnd = random.Random(7)
    rows = [(f"w{rnd.randrange(300)}", rnd.randrange(6)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "word string, cnt int").distinct()
    for parts in (1, 3, 8):
        got = with_positions(df, [F.col("cnt").desc(), F.col("word").asc()], partitions=parts).collect()
        ordered = sorted(((r.word, r.cnt) for r in df.collect()), key=lambda t: (-t[1], t[0].encode()))
        want = {k: i + 1 for i, k in enumerate(ordered)}
        assert {(r.word, r.cnt): r.pos for r in got} == want


def test_top_k_keeps_duplicates(spark):
    df = spark.createDataFrame([(v,) for v in [5, 9, 9, 1, 9, 3]], "v bigint")
    assert [(r.pos, r.v) for r in top_k(df, [F.col("v").desc()], 4).collect()] == [(1, 9), (2, 9), (3, 9), (4, 5)]
    assert [r.v for r in top_k(df, [F.col("v").asc()], 10).collect()] == [1, 3, 5, 9, 9, 9]


def test_top_n_ties_take_smallest_items(spark):
    df = spark.createDataFrame([("g", i, 2) for i in ["d", "b", "a", "c"]] + [("h", "z", 1)], "group string, item string, cnt int")
    got = top_n_per_group(df, ["group"], [F.col("cnt").desc(), F.col("item").asc()], 3).collect()
    assert sorted((r.group, r.rank, r.item) for r in got) == [("g", 1, "a"), ("g", 2, "b"), ("g", 3, "c"), ("h", 1, "z")]


def test_word_counts_drop_or_keep_empty(spark):
    # made-up lines with doubled, leading and trailing spaces
    lines = spark.createDataFrame([(" a  b ",), ("",), ("   ",), ("a",)], "line string")
    assert dict(word_counts(lines).collect()) == {"a": 2, "b": 1}
    assert dict(word_counts(lines, keep_empty=True).collect()) == {"": 3, "a": 2, "b": 1}


def test_latest_cell_wins_and_range_is_half_open(spark, tmp_path):
    cells = spark.createDataFrame([
        ("1", "cf1", "count", bytearray(b"\x01"), 5), ("1", "cf1", "count", bytearray(b"\x02"), 5),
        ("1", "cf1", "count", bytearray(b"\x09"), 4), ("10", "cf1", "count", bytearray(b"\x00"), 1),
        ("2", "cf1", "count", bytearray(b"\x00"), 1), ("2", "cf2", "x", bytearray(b"\x00"), 1),
        ("3", "cf1", "count", bytearray(b"\x80"), 1), ("3", "cf1", "count", bytearray(b"\x7f"), 1),
    ], "rowkey string, family string, qualifier string, value binary, version bigint")
    cur = {(r.rowkey, r.family): (bytes(r.value), r.version) for r in current_cells(cells).collect()}
    assert cur[("1", "cf1")] == (b"\x02", 5)
    assert cur[("3", "cf1")] == (b"\x80", 1)
    keys = [r.rowkey for r in key_range(cells, "1", "3", "cf1").select("rowkey").distinct().orderBy("rowkey").collect()]
    assert keys == ["1", "10", "2"]
    store = str(tmp_path / "store")
    write_load(cells, store, "a")
    write_load(cells, store, "a")
    assert read_store(spark, store).count() == cells.count()


def _install_frame(spark, names):
    types = ["string", "string", "bigint", "int", "string", "string", "string"][: len(names)]
    ddl = ", ".join(f"`{n}` {t}" for n, t in zip(names, types))
    row = ("A1", "pkg", 1, 0, "CN", "tools", "20260301")[: len(names)]
    return spark.createDataFrame([row], ddl)


def test_positional_read_accepts_any_names(spark):
    expected = ("A1", "pkg", 1, 0, "CN", "tools")
    for names in (["_col0", "_col1", "_col2", "_col3", "_col4", "_col5"],
                  ["_col0", "_col1", "_col2", "_col3", "_col4", "_col5", "_col6"],
                  ["a", "b", "c", "d", "e", "f", "g"]):
        got = by_position(_install_frame(spark, names)).first()
        assert tuple(got) == expected
        assert got.__fields__ == ["aid", "pkgname", "uptime", "type", "country", "gpcategory"]
    with pytest.raises(ValueError):
        by_position(_install_frame(spark, ["a", "b", "c", "d", "e"]))
    bad = spark.createDataFrame([("x", "y", "not a number", 1, "c", "g")], "a string, b string, c string, d int, e string, f string")
    with pytest.raises(TypeError):
        by_position(bad)


def test_emptiness_counts_blank_not_null_text(spark):
    df = spark.createDataFrame([("", None), ("\t", 1), ("null", 2), ("x", None)], "s string, n int")
    got = {r.column_name: (r.empty, r.total) for r in emptiness(df).collect()}
    assert got == {"s": (2, 4), "n": (2, 4)}


def test_daily_counters(spark):
    day = 1772323200000  # 2026-03-01 00:00 UTC
    rows = [("a", day + 5, "20260301"), ("a", day + 5, "20260301"), ("b", day - 1, "20260301"),
            ("c", None, "20260301"), (None, day, "20260302")]
    df = spark.createDataFrame(rows, "aid string, uptime bigint, dt string")
    got = {r.dt: (r.rows, r.repeated_rows, r.late_rows) for r in daily_load_counters(df, "dt", "uptime").collect()}
    assert got == {"20260301": (4, 1, 1), "20260302": (1, 0, 1)}


def test_batched_delivery_respects_batch_size(spark, tmp_path):
    df = spark.range(0, 1003, 1, 3).select(F.col("id").cast("string").alias("rowkey"))
    folder = str(tmp_path / "cells")
    receipts = deliver_in_batches(df, ParquetFolderWriter(folder), batch_size=100).collect()
    assert sum(r.rows for r in receipts) == 1003
    for r in receipts:
        assert r.calls == -(-r.rows // 100)
    files = [f for f in os.listdir(folder) if f.endswith(".parquet")]
    assert len(files) == 3
    for f in files:
        meta = pq.ParquetFile(os.path.join(folder, f)).metadata
        assert all(meta.row_group(i).num_rows <= 100 for i in range(meta.num_row_groups))
    assert sorted(int(r.rowkey) for r in spark.read.parquet(folder).collect()) == list(range(1003))


def test_broadcast_only_when_small(spark, capsys):
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big.join(broadcast_if_small(small, 100), "k").explain()
        hinted = capsys.readouterr().out
        big.join(broadcast_if_small(small, 5), "k").explain()
        unhinted = capsys.readouterr().out
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in hinted
    assert "BroadcastHashJoin" not in unhinted


def test_caller_aggregate_equals_native(spark):
    rnd = random.Random(3)
    # one hot key holds a third of the rows
    rows = [("hot" if i % 3 == 0 else f"k{rnd.randrange(50)}", rnd.randrange(-5, 9)) for i in range(3000)] + [(None, 4)]
    df = spark.createDataFrame(rows, "k string, v bigint")
    got = {r.k: r.result for r in custom.aggregate_with(df, "k", "v", lambda s: int(s.sum()), lambda s: int(s.sum())).collect()}
    want = {r.k: r.s for r in df.groupBy("k").agg(F.sum("v").alias("s")).collect()}
    assert got == want


def test_row_hooks_equal_native(spark):
    df = spark.createDataFrame([(i, f"p{i}") for i in range(20)], "t int, p string")
    keep = {1, 2, 3}
    got = custom.map_column(custom.filter_rows(df, lambda t: t.isin(keep), ["t"]), lambda s: s.str.len() * 10, ["p"], "x", "bigint")
    assert sorted((r.t, r.x) for r in got.collect()) == [(1, 20), (2, 20), (3, 20)]


def read_parts_in_name_order(folder: str, fmt: str):
    files = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    if fmt == "text":
        return [line for f in files for line in open(os.path.join(folder, f), encoding="utf-8", newline="\n").read().split("\n")[:-1]]
    return [row for f in files for row in pq.read_table(os.path.join(folder, f)).to_pylist()]


def test_sorted_word_files_are_ordered_across_parts(spark, small_dir, tmp_path):
    from kestrel.plans import text_jobs
    out = str(tmp_path / "words")
    ranked = text_jobs.sorted_word_count_files(spark, small_dir, out=out)
    want = [f"{r.word}\t{r.cnt}" for r in sorted(ranked.collect(), key=lambda r: r.pos)]
    assert read_parts_in_name_order(out, "text") == want
    text_jobs.sorted_word_count_files(spark, small_dir, out=out)
    assert read_parts_in_name_order(out, "text") == want


def test_bulk_export_files_are_key_sorted(spark, odd_dir, tmp_path):
    from kestrel.plans import cell_jobs
    store = str(tmp_path / "store")
    cells = cell_jobs.install_bulk_export(spark, odd_dir, store=store)
    rows = read_parts_in_name_order(f"{store}/load=bulk", "parquet")
    keys = [(r["rowkey"].encode(), r["family"], r["qualifier"], -r["version"]) for r in rows]
    assert keys == sorted(keys)
    assert len(keys) == len(set(keys)) == cells.count()


def test_top_n_lists_are_bounded_and_ordered(spark):
    from kestrel.operators.ranking import top_n_lists
    rows = [("n1", f"p{i}", c) for i, c in enumerate([5, 9, 9, 1, 7])] + [("n2", "q", 3)]
    df = spark.createDataFrame(rows, "node string, item string, cnt bigint")
    got = {r.node: [(x.item, x.cnt) for x in r.top]
           for r in top_n_lists(df, ["node"], [F.col("cnt").desc(), F.col("item").asc()], 3, ["item", "cnt"]).collect()}
    assert got == {"n1": [("p1", 9), ("p2", 9), ("p4", 7)], "n2": [("q", 3)]}


@dataclasses.dataclass
class Supplier:
    key: int
    name: typing.Optional[str]
    size: typing.Annotated[int, "int32"]


def test_record_schema_from_dataclass(spark):
    from kestrel.sources.records import as_records, schema_of

    assert schema_of(Supplier).simpleString() == "struct<key:bigint,name:string,size:int>"
    df = spark.createDataFrame([(3, "s", "x", 7)], "size int, name string, extra string, key int")
    assert tuple(as_records(df, Supplier).first()) == (7, "s", 3)


def test_read_lines_keeps_carriage_returns(spark, tmp_path):
    from kestrel.sources.text import read_lines
    (tmp_path / "a.txt").write_bytes(b"x y\r\nz\n")
    (tmp_path / "b.csv").write_bytes(b"skip\n")
    got = read_lines(spark, str(tmp_path), "*.txt").collect()
    assert sorted(r.line for r in got) == ["x y\r", "z"]


def test_typed_payloads_round_trip(spark):
    from kestrel.sources.topics import typed_messages, typed_payloads
    df = spark.createDataFrame([(1, "one"), (2, None)], "value int, name string")
    msgs = typed_payloads(df).select("*", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"))
    decoded, bad = typed_messages(msgs)
    assert sorted((r.value, r.name) for r in decoded.collect()) == [(1, "one"), (2, None)]
    assert bad.count() == 0


def test_previous_row_with_a_hot_key(spark):
    from kestrel.operators.ranking import with_previous
    rnd = random.Random(5)
    # one key holds a third of the rows, so it spans several range partitions
    rows = [("hot" if i % 3 == 0 else f"k{rnd.randrange(40)}", i, rnd.choice("abc")) for i in range(1200)]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r.k, r.t): r.prev_v for r in with_previous(df, "k", [F.col("t").asc()], ["v"]).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want = {}
    for k in {r[0] for r in rows}:
        seq = sorted((t, v) for kk, t, v in rows if kk == k)
        for i, (t, v) in enumerate(seq):
            want[(k, t)] = seq[i - 1][1] if i else None
    assert got == want


def test_partition_lag_counts_from_committed_offsets(spark, small_dir):
    from kestrel.plans import topic_jobs
    base = {(r.topic, r.partition): r for r in topic_jobs.topic_partition_lag(spark, small_dir).collect()}
    topic, part = sorted(base)[0]
    mid = (base[(topic, part)].first_offset + base[(topic, part)].last_offset) // 2
    got = {(r.topic, r.partition): r for r in
           topic_jobs.topic_partition_lag(spark, small_dir, {topic: {part: mid}}).collect()}
    assert got[(topic, part)].committed == mid
    assert 0 < got[(topic, part)].unread < base[(topic, part)].unread
    assert all(got[k].unread == base[k].unread for k in base if k != (topic, part))


def test_orderings_on_empty_input(spark):
    from kestrel.operators.ranking import with_previous
    empty = spark.createDataFrame([], "k string, t int, v string")
    assert with_positions(empty, [F.col("t").asc()]).count() == 0
    assert with_previous(empty, "k", [F.col("t").asc()], ["v"]).count() == 0
    assert top_k(empty, [F.col("t").asc()], 3).count() == 0


def test_sorted_cells_handle_extreme_versions(spark):
    from kestrel.operators.cells import sorted_unique_cells
    versions = [-2**63, -1, 0, 5, 2**63 - 1]
    rows = [("r", "cf1", "q", bytearray(b"\x01"), v) for v in versions] + [("r", "cf1", "q", bytearray(b"\x02"), 5)]
    df = spark.createDataFrame(rows, "rowkey string, family string, qualifier string, value binary, version bigint")
    got = [(r.version, bytes(r.value)) for r in sorted_unique_cells(df, 1).collect()]
    assert got == [(2**63 - 1, b"\x01"), (5, b"\x02"), (0, b"\x01"), (-1, b"\x01"), (-2**63, b"\x01")]


def test_name_pattern_has_no_escape_character(spark, small_dir):
    from kestrel.plans import app_jobs
    names = [r.pkname for r in app_jobs.app_name_like(spark, small_dir, pattern="%").collect()]
    assert names
    assert app_jobs.app_name_like(spark, small_dir, pattern="%\\%").count() == \
        sum(1 for n in names if n.endswith("\\"))
    assert app_jobs.app_name_like(spark, small_dir, pattern="%.%").count() == sum(1 for n in names if "." in n)


def test_generator_with_nested_output_types(spark):
    df = spark.createDataFrame([("a b",), ("",)], "line string")
    got = custom.generate_rows(df, lambda s: [(t, {t: len(t)}) for t in s.split(" ")] if s else [], ["line"], ["line"],
                               "token string, sizes map<string,int>")
    assert sorted((r.token, r.sizes) for r in got.collect()) == [("a", {"a": 1}), ("b", {"b": 1})]


def test_load_keeps_every_row_and_reports_counters(spark, odd_dir, tmp_path):
    from kestrel.plans import install_jobs
    counters = {r.dt: r for r in install_jobs.install_daily_load_stats(spark, odd_dir, out=str(tmp_path)).collect()}
    loaded = spark.read.parquet(str(tmp_path / "table"))
    source = read_table(spark, odd_dir, "install_status")
    assert loaded.count() == source.count() == sum(r.rows for r in counters.values())
    assert loaded.exceptAll(source.select(*loaded.columns)).count() == 0
    assert source.select(*loaded.columns).exceptAll(loaded).count() == 0
