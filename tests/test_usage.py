"""Usage reports, the day archive and the schema summary on small rows made up here."""

from __future__ import annotations

import importlib
import json
import os
import random
import tomllib

import pytest
from pyspark.sql import functions as F

from kestrel.operators.sinks import write_by_text
from kestrel.plans import app_jobs, install_jobs, usage_jobs
from kestrel.sources.app_json import JSON_TYPES, field_types
from kestrel.streaming.sources import INSTALL_SCHEMA, table_stream


def plain_installed(rows: list[tuple]) -> dict[str, tuple[int, int]]:
    latest: dict = {}
    for aid, pkg, uptime, kind, *_ in rows:
        if aid and pkg and uptime is not None and kind in (0, 1, 2):
            latest[aid, pkg] = max(latest.get((aid, pkg), (uptime, kind)), (uptime, kind))
    return {p: (sum(k < 2 for (_, q), (_, k) in latest.items() if q == p), sum(k == 2 for (_, q), (_, k) in latest.items() if q == p))
            for p in {q for _, q in latest}}


@pytest.mark.parametrize("seed", [1, 2])
def test_installed_devices_after_every_batch(spark, tmp_path, seed):
    """Numbers are right after each batch, in any order, with late and repeated reports and restarts."""
    draw = random.Random(seed)
    rows = [(draw.choice(["a", "b", "c", None, ""]), draw.choice(["p", "q"]), draw.randrange(9) or None, draw.choice([0, 1, 2, 9]),
             None, None, "20260301") for _ in range(60)]
    rows += rows[:20]
    for i in range(0, 80, 20):
        spark.createDataFrame(rows[i:i + 20], INSTALL_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/in/f{i}")
        for _ in range(2):       # the second run finds nothing new
            stream = table_stream(spark, f"{tmp_path}/in/*", INSTALL_SCHEMA)
            got = usage_jobs.installed_devices(stream, f"{tmp_path}/out", f"{tmp_path}/ckpt").collect()
            assert {r.pkgname: (r.installed, r.removed) for r in got} == plain_installed(rows[:i + 20])


def test_installed_devices_are_updated_a_part_at_a_time(spark, tmp_path):
    """However many devices there are, the state has one row per part, so calls into Python stay few."""
    rows = [(f"d{i % 500}", f"p{i % 7}", i % 11, i % 3, None, None, "20260301") for i in range(3000)]
    for i in range(2):
        spark.createDataFrame(rows[i::2], INSTALL_SCHEMA).write.parquet(f"{tmp_path}/in/f{i}")
        stream = table_stream(spark, f"{tmp_path}/in/*", INSTALL_SCHEMA)
        got = usage_jobs.installed_devices(stream, f"{tmp_path}/out", f"{tmp_path}/ckpt", parts=8).collect()
        assert {r.pkgname: (r.installed, r.removed) for r in got} == plain_installed([r for j in range(i + 1) for r in rows[j::2]])
    assert spark.read.format("statestore").load(f"{tmp_path}/ckpt").count() == 8


def test_rows_that_follow_within_a_span(spark):
    draw = random.Random(4)
    first = [(draw.choice("ab"), draw.randrange(-500, 500)) for _ in range(200)]
    later = [(draw.choice("abc"), draw.randrange(-500, 500)) for _ in range(12)] + [("a", None)]
    later += [("d", 100), ("e", 99)]
    first += [("d", 100), ("d", 0), ("d", -1), ("d", 101), ("e", 100), (None, 3)]     # both ends of the span count
    events, rest = (spark.createDataFrame(rows, "k string, time long") for rows in (first, later))
    got = sorted(((r.k, r.time, r.followed) for r in usage_jobs.followed_within(events, rest, ["k"], 100).collect()), key=repr)
    assert got == sorted(((k, t, any(k == j and u is not None and t <= u <= t + 100 for j, u in later)) for k, t in first), key=repr)


def test_reports_have_rows_and_shares_add_up(spark, small_dir):
    assert usage_jobs.package_affinity(spark, small_dir).count() > 0
    assert usage_jobs.download_install_conversion(spark, small_dir).agg(F.sum("converted")).first()[0] > 0
    days = usage_jobs.package_version_adoption(spark, small_dir).groupBy("day", "pkgname").agg(
        F.sum("share").alias("share"), F.sum("devices").alias("n"), F.max("active_devices").alias("active")).collect()
    assert days and all(abs(r.share - 1) < 1e-9 and r.n == r.active for r in days)


def test_devices_with_very_many_packages_count_in_full(spark, tmp_path):
    rows = [("big", f"p{i:03}", 1, 0, None, None, "d") for i in range(300)] + [("small", "p007", 1, 0, None, None, "d"),
                                                                            ("small", "p290", 1, 0, None, None, "d")]
    spark.createDataFrame(rows, INSTALL_SCHEMA).write.parquet(f"{tmp_path}/install_status.parquet")
    got = usage_jobs.package_affinity(spark, str(tmp_path))
    assert got.count() == 300 * 299 // 2
    both = got.where("devices_both = 2").collect()
    assert [(r.package_a, r.package_b, r.support, r.lift) for r in both] == [("p007", "p290", 1.0, 1.0)]


DAYS = ["20260301", "007", "7", "", " ", "a/b", "%2F", "x=1", "é\n", "none", "." * 3, "long " * 100, None]


def test_archive_keeps_any_day_and_drops_old_ones(spark, tmp_path):
    def archive(days):
        folder = tmp_path / f"data{len(days)}"
        rows = [(f"a{i}", None if i % 2 else "", i, i % 3, " ", "null", day) for i, day in enumerate(days)] * 2
        spark.createDataFrame(rows, INSTALL_SCHEMA).write.parquet(f"{folder}/install_status.parquet")
        got = install_jobs.install_orc_archive(spark, str(folder), out=str(tmp_path / "archive"))
        assert got.schema.simpleString() == spark.createDataFrame([], INSTALL_SCHEMA).schema.simpleString()
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(rows, key=repr)
        return [name for name in os.listdir(tmp_path / "archive") if name.startswith("part=")]

    assert len(archive(DAYS)) == len(DAYS)
    assert len(archive(DAYS[:2])) == 2
    stored = spark.read.orc(str(tmp_path / "archive"))
    assert stored.columns == [f"_col{i}" for i in range(7)] + ["part"]


def test_field_types_notice_new_missing_and_retyped_fields(spark):
    lines = ['{"a": 1, "b": null}', ' {"a": 2.5, "a": 12345678901234567890123} ', '{"a": "x", "é": []}', '{"\\u00e9": {"k": 1}}',
             '{"c": true, "d": 1e3, "b": null}', '{"d": 1}', "{}", "", "[1]", '{"a": 1} x', '{"a": NaN}', '{"a": 1', None]
    rows = {r.field: r for r in field_types(spark.createDataFrame([(x,) for x in lines * 2], "line string").repartition(3)).collect()}
    assert {f: (r.type, r.present, r.missing) for f, r in rows.items()} == {
        "a": ("string", 6, 8), "b": ("string", 4, 10), "é": ("string", 4, 10), "c": ("boolean", 2, 12), "d": ("fraction", 4, 10)}
    assert rows["a"].integers == 4 and rows["a"].strings == 2 and rows["b"].nulls == 4 and rows["é"].objects == 2
    assert field_types(spark.createDataFrame([], "line string")).collect() == []


def test_schema_of_odd_records(spark, odd_dir):
    records = []
    for (line,) in spark.read.parquet(f"{odd_dir}/app_json.parquet").select("line").collect():
        try:
            records.append(json.loads(line))
        except (ValueError, TypeError):
            continue
    records = [r for r in records if isinstance(r, dict)]
    got = app_jobs.app_json_schema(spark, odd_dir).collect()
    assert {r.field: (r.present, r.missing) for r in got} == {
        f: (sum(f in r for r in records), sum(f not in r for r in records)) for f in {f for r in records for f in r}}
    assert all(r.present == sum(r[k] for k in JSON_TYPES) for r in got)


def test_bulk_command_loads_the_store(spark, small_dir, tmp_path, capsys):
    with open(os.path.join(os.path.dirname(os.path.dirname(__file__)), "pyproject.toml"), "rb") as file:
        module, name = tomllib.load(file)["project"]["scripts"]["bulk"].split(":")
    assert getattr(importlib.import_module(module), name)([small_dir, str(tmp_path / "store")]) == 0
    cells = spark.read.parquet(str(tmp_path / "store")).count()
    assert cells > 0 and f"loaded {cells} cells" in capsys.readouterr().out


def test_folders_by_text_work_in_other_formats(spark, tmp_path):
    write_by_text(spark.createDataFrame([("1", 1), ("01", 2)], "k string, v int"), str(tmp_path / "p"), "k", "parquet")
    assert sorted(tuple(r)[:2] for r in spark.read.parquet(str(tmp_path / "p")).collect()) == [("01", 2), ("1", 1)]
