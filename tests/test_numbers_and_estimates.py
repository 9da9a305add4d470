"""Jobs without a SQL statement of their result, checked by brute force or exact counts."""

from __future__ import annotations

import collections
import math
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors.exceptions.captured import SparkRuntimeException

from kestrel.plans import install_jobs, stream_jobs, text_jobs
from tests.conftest import duck_for
from tests.test_functions import python_int32


def brute_totals(folder: str):
    lines = pq.read_table(os.path.join(folder, "number_lines.parquet"), columns=["line"]).column("line").to_pylist()
    total = valid = bad = 0
    for line in lines:
        for tok in line.split(" "):
            if tok == "":
                continue
            v = python_int32(tok)
            if v is None:
                bad += 1
            else:
                valid += 1
                total += v
    return total, valid, bad


@pytest.fixture(scope="module", params=["sf0.001", "odd", "sf0.1"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_numeric_total_matches_brute_force(spark, folder):
    got = text_jobs.numeric_token_total(spark, folder).first()
    assert tuple(got) == brute_totals(folder)


def test_seeded_fold(spark, folder):
    total, _, _ = brute_totals(folder)
    assert text_jobs.seeded_fold_total(spark, folder).first().folded == total + 100 * 61
    assert text_jobs.seeded_fold_total(spark, folder, seed=0, buckets=4).first().folded == total


def test_two_level_aggregate_single_bucket_is_exact(spark, folder):
    total, _, _ = brute_totals(folder)
    got = text_jobs.two_level_aggregate_job(spark, folder, seed=100, buckets=1).first()
    assert int(got.product) == 100 * (100 + total)
    assert math.isclose(got.product_log10, math.log10(100 * abs(100 + total)))


def test_two_level_aggregate_counts_empty_buckets(spark, folder):
    many = text_jobs.two_level_aggregate_job(spark, folder, seed=7, buckets=10000).first()
    assert many.buckets == 10000 and abs(len(many.product) - many.product_log10) < 2 and many.product_log10 > 10000 * math.log10(7) - 1


def test_strict_parsing_fails_on_malformed(spark, folder):
    with pytest.raises(SparkRuntimeException):
        text_jobs.numeric_token_total(spark, folder, on_error="fail").collect()


def within_bound(est: int, exact: int) -> bool:
    return abs(est - exact) <= max(0.05 * exact, 2)


def test_devices_per_package_estimate(spark, folder):
    exact = dict(duck_for(folder).execute(install_jobs.DEVICES_PER_PACKAGE_SQL).fetchall())
    got = {r.pkgname: r.devices_est for r in install_jobs.approx_distinct_devices_per_package(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(within_bound(got[k], exact[k]) for k in exact)


def test_distinct_words_per_hour_estimate(spark, folder, tmp_path):
    exact = dict(duck_for(folder).execute(stream_jobs.DISTINCT_WORDS_PER_HOUR_SQL).fetchall())
    got = {r.hour: r.distinct_est for r in stream_jobs.approx_distinct_words_per_hour(spark, folder, out=str(tmp_path)).collect()}
    assert got.keys() == exact.keys()
    assert all(within_bound(got[k], exact[k]) for k in exact)


def test_partition_profile_covers_all_rows(spark, folder):
    prof = install_jobs.partition_profile(spark, folder).collect()
    rows = pq.read_metadata(os.path.join(folder, "install_status.parquet")).num_rows
    assert sum(r.rows for r in prof) == rows
    assert all(r.partitions == len(prof) for r in prof)


# time, node, method, status, package, bytes and latency, one space between them
LOG_LINE = re.compile(r"(\d{4})-(\d\d)-(\d\d)T(\d\d):[^ ]* ([^ ]+) [A-Z]+ [1-5]\d\d [^ ]* \d{1,18} (\d{1,18})(?: .*)?",
                      re.ASCII | re.DOTALL)


def test_latency_quantiles_within_rank_error(spark, folder):
    lines = pq.read_table(os.path.join(folder, "log_lines.parquet"), columns=["line"]).column("line").to_pylist()
    groups = collections.defaultdict(list)
    for line in lines:
        if m := LOG_LINE.fullmatch(line or ""):
            groups[m[5], "".join(m.groups()[:4])].append(int(m[6]))
    got = {(r.node, r.hour): r for r in text_jobs.node_latency_quantiles(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.samples == n
        for q, est in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
            first = values.index(est)
            last = n - 1 - values[::-1].index(est)
            assert first - n / 10000 - 1 <= q * n <= last + n / 10000 + 1


def test_install_update_lag_against_brute_force(spark, folder):
    rows = pq.read_table(os.path.join(folder, "install_status.parquet"),
                         columns=["aid", "pkgname", "uptime", "type"]).to_pylist()
    events = {(r["aid"], r["pkgname"], r["uptime"], r["type"]) for r in rows
              if r["aid"] is not None and r["pkgname"] is not None and r["uptime"] is not None
              and r["type"] in (0, 1, 2)}
    by_key = collections.defaultdict(list)
    for aid, pkg, up, t in events:
        by_key[(aid, pkg)].append((up, t))
    installs = collections.Counter()
    lags = collections.defaultdict(list)
    for (aid, pkg), seq in by_key.items():
        seq.sort()
        for i, (up, t) in enumerate(seq):
            if t == 0:
                installs[pkg] += 1
                if i + 1 < len(seq) and seq[i + 1][1] == 1:
                    lags[pkg].append(seq[i + 1][0] - up)
    got = {r.pkgname: r for r in install_jobs.install_update_lag(spark, folder).collect()}
    assert set(got) == set(installs)
    for pkg, n in installs.items():
        row = got[pkg]
        assert (row.installs, row.updated) == (n, len(lags[pkg]))
        values = sorted(lags[pkg])
        if not values:
            assert row.p50_ms is None and row.p90_ms is None
            continue
        for q, est in ((0.5, row.p50_ms), (0.9, row.p90_ms)):
            first = values.index(est)
            last = len(values) - 1 - values[::-1].index(est)
            assert first - len(values) / 10000 - 1 <= q * len(values) <= last + len(values) / 10000 + 1
