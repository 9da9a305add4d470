"""Recommendations, the daily load, caller aggregates, counters and written files; rows are made up here."""

from __future__ import annotations

from collections import Counter
from itertools import product

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from kestrel.operators import custom, numbers
from kestrel.operators.joins import broadcast_if_small
from kestrel.operators.profiles import load_with_counters
from kestrel.operators.sinks import write_formats
from kestrel.plans import app_jobs, audience_jobs, cell_jobs, install_jobs, text_jobs, topic_jobs
from kestrel.streaming.sources import INSTALL_SCHEMA


def test_recommendations_follow_similar_devices(spark):
    """Two circles of devices with packages of their own: each gets what its circle has and it lacks."""
    rows = [(f"{side}{i}", f"{side}-{j}") for side in "xy" for i in range(40) for j in range(12) if (i + j) % 4]
    rows += [("all", p) for p in {p for _, p in rows}] + [("new", "x-1"), (" ", "z")]
    owned = spark.createDataFrame(rows, "aid string, pkgname string")
    got = audience_jobs.recommend_packages(owned, count=3, groups=4, prior=1.0).collect()
    has, lists = set(rows), {}
    for r in sorted(got, key=lambda r: (r.aid, r.rank)):
        assert (r.aid, r.pkgname) not in has
        lists.setdefault(r.aid, []).append(r)
    for aid in {a for a, _ in rows} - {"all"}:
        assert [r.rank for r in lists[aid]] == [1, 2, 3]
        assert [r.score for r in lists[aid]] == sorted((r.score for r in lists[aid]), reverse=True)
        assert len({r.pkgname for r in lists[aid]}) == 3
    assert [r.pkgname for r in lists["all"]] == ["z"]                       # the only one it lacks
    circles = [r.pkgname[0] == aid[0] for aid, rs in lists.items() if aid[0] in "xy" for r in rs]
    assert sum(circles) > 0.95 * len(circles)


def test_recommendations_without_installs(spark):
    none = spark.createDataFrame([], "aid string, pkgname string")
    assert audience_jobs.recommend_packages(none).columns == ["aid", "rank", "pkgname", "score"]
    assert audience_jobs.recommend_packages(none).count() == 0
    one = spark.createDataFrame([("a", "p")], "aid string, pkgname string")
    assert audience_jobs.recommend_packages(one).count() == 0


def test_rollup_counts_each_device_once_in_a_group(spark, tmp_path):
    """Busy, blank and missing devices, missing groups and repeated rows, against sets of devices."""
    ids = ["busy", "BUSY", "a", "b", " ", None]
    rows = [(ids[i % 6] if i % 3 else "busy", "p", i // 2, 0, ["CN", "cn", None, "US"][i % 4], ["GAME", None, "null"][i % 3 - i % 2],
             ["20260301", "20260302", None][i % 7 % 3]) for i in range(300)]
    spark.createDataFrame(rows + rows[:50], INSTALL_SCHEMA).write.parquet(f"{tmp_path}/install_status.parquet")
    installs, devices = Counter(), {}
    for aid, _, _, _, country, category, dt in set(rows):
        values = (dt, country and country.upper(), None if category == "null" else category)
        for used in product((True, False), repeat=3):
            group = used + tuple(v if u else None for u, v in zip(used, values))
            installs[group] += 1
            devices.setdefault(group, set()).update({aid.lower()} if aid and aid.strip() else ())
    got = audience_jobs.install_rollup_report(spark, str(tmp_path)).collect()
    assert {tuple(r)[:6]: (r.installs, r.devices) for r in got} == {g: (n, len(devices[g])) for g, n in installs.items()}
    assert len(got) == len(installs)


@pytest.mark.parametrize("tracked", [100_000, 4])
def test_load_keeps_every_row_and_counts_it(spark, tmp_path, tracked):
    """Repeats beyond one block of copies come back in full; too many days to observe are counted exactly."""
    late, plain = ("a", "p", 1772323200000, 0, None, None, "20260303"), ("b", None, None, None, "", "null", "20260302")
    odd = [("c", "p", 1, 1, None, None, ""), ("c", "p", 1, 1, None, None, None)]
    many = spark.createDataFrame([plain], INSTALL_SCHEMA).crossJoin(spark.range(70_000)).drop("id")
    rows = many.unionByName(spark.createDataFrame([late, late, *odd], INSTALL_SCHEMA))
    out = str(tmp_path / "table")
    got = {r.dt: (r.rows, r.repeated_rows, r.late_rows) for r in load_with_counters(rows, out, "dt", "uptime", tracked=tracked).collect()}
    assert got["20260302"] == (70_000, 69_999, 0) and got["20260303"] == (2, 1, 2)
    assert sum(n for n, *_ in got.values()) == 70_004
    stored = spark.read.schema(INSTALL_SCHEMA).parquet(out).groupBy("aid", "dt").count().collect()
    assert Counter({r.aid: r["count"] for r in stored if r.aid != "c"}) == {"a": 2, "b": 70_000}
    load_with_counters(rows.where("dt = '20260303'"), out, "dt", "uptime").collect()
    assert spark.read.schema(INSTALL_SCHEMA).parquet(out).count() == 2         # the other days are gone


def test_aggregate_merges_across_batches(spark):
    """Keys that go on in the next batch, null keys among them, are merged into one row."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        rows = [(k, v) for v in range(50) for k in ("a", "b", None, "c")]
        df = spark.createDataFrame(rows, "k string, v long").repartition(7)
        for grouped, add in ((True, lambda g: g.sum()), (False, lambda s: int(s.sum()))):
            got = custom.aggregate_with(df, "k", "v", add, add, grouped=grouped).collect()
            assert sorted((r.k or "", r.result) for r in got) == [("", 1225), ("a", 1225), ("b", 1225), ("c", 1225)]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_parsed_numbers_serve_later_actions(spark, small_dir, tmp_path):
    out = str(tmp_path / "numbers")
    total = text_jobs.numeric_token_total(spark, small_dir, out=out).first()
    parsed = spark.read.parquet(out)
    assert parsed.where("value is not null").count() == total.valid_tokens
    assert numbers.seeded_fold(parsed, 100, 60).first().folded == total.total + 6100


def test_wide_rows_are_not_broadcast(spark):
    wide = spark.range(10).select("id", F.repeat(F.lit("x"), 10_000).alias("text"))
    plans = [broadcast_if_small(wide, max_bytes=size)._jdf.queryExecution().analyzed().toString() for size in (1000, 200_000)]
    assert ["ResolvedHint" in p for p in plans] == [False, True]


def test_jobs_report_their_counters(spark, odd_dir, tmp_path):
    """What a job sets aside or writes can be read from the caller's observation after the run."""
    lines = spark.read.parquet(f"{odd_dir}/log_lines.parquet")
    short = lines.where(F.size(F.split(F.rtrim("line"), " ")) < 5).count()
    seen = Observation("top")
    text_jobs.log_top3_items_per_node(spark, odd_dir, observation=seen).collect()
    assert (seen.get["rejected_lines"], seen.get["lines"]) == (short, lines.count())
    seen = Observation("cells")
    cells = cell_jobs.package_count_cells(spark, odd_dir, store=str(tmp_path / "cells"), writers=3, observation=seen)
    assert seen.get["cells_written"] == cells.count() > 0 and len(cells.inputFiles()) == 3
    seen = Observation("dictionary")
    topic_jobs.country_dictionary_load(spark, odd_dir, observation=seen).collect()
    assert seen.get["skipped_lines"] > 0
    seen = Observation("traffic")
    text_jobs.node_hourly_traffic(spark, odd_dir, observation=seen).collect()
    assert seen.get["rejected_lines"] >= short


def test_small_result_is_one_file(spark, small_dir, tmp_path):
    out = str(tmp_path / "categories")
    counts = app_jobs.app_category_counts_single_file(spark, small_dir, out=out)
    written = spark.read.text(out)
    assert len(written.inputFiles()) == 1
    assert {r.value for r in written.collect()} == {f"[{'null' if r.gpcategory is None else r.gpcategory},{r.cnt}]" for r in counts.collect()}


def test_written_formats_read_back_equal(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1), (None, 2), (" ", None)], "k string, n long")
    paths = write_formats(rows, str(tmp_path))
    for fmt, path in paths.items():
        assert sorted(spark.read.schema(rows.schema).format(fmt).load(path).collect(), key=repr) == sorted(rows.collect(), key=repr)


def test_cleaning_twice_changes_nothing(spark, odd_dir, tmp_path):
    clean = install_jobs.install_reports_clean(spark, odd_dir, str(tmp_path / "bad"))
    clean.write.parquet(str(tmp_path / "again" / "install_status.parquet"))
    again = install_jobs.install_reports_clean(spark, str(tmp_path / "again"), str(tmp_path / "none"))
    assert sorted(again.collect(), key=repr) == sorted(clean.collect(), key=repr)
    bad = spark.read.parquet(str(tmp_path / "bad"))
    assert bad.count() > 0 and spark.read.parquet(str(tmp_path / "none")).count() == 0
    assert bad.exceptAll(spark.read.parquet(f"{odd_dir}/install_status.parquet").select(*bad.columns)).count() == 0
