"""Physical plans: filters reach the scan, columns are pruned, lookups broadcast, per-group limits
run before the shuffle, and Python runs only in the caller-function jobs."""

from __future__ import annotations

import contextlib
import io

import pytest

from kestrel.operators.cells import current_cells, key_range
from kestrel.operators.matching import match_flags
from kestrel.plans import app_jobs, audience_jobs, cell_jobs, install_jobs, site_jobs, text_jobs, topic_jobs
from kestrel.sources import topics
from kestrel.sources.tables import read_table

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_key_range_reaches_the_scan(spark, small_dir):
    plan = plan_of(current_cells(key_range(read_table(spark, small_dir, "cell_log"), "pkg_a", "pkg_n", "cf1")))
    assert "GreaterThanOrEqual(rowkey,pkg_a)" in plan and "LessThan(rowkey,pkg_n)" in plan
    assert "EqualTo(family,cf1)" in plan


def test_row_key_prefix_reaches_the_scan(spark, small_dir):
    assert "StringStartsWith(rowkey,u_)" in plan_of(cell_jobs.device_profile_from_cells(spark, small_dir))


def test_word_count_reads_one_column(spark, small_dir):
    plan = plan_of(text_jobs.word_count(spark, small_dir))
    assert "ReadSchema: struct<line:string>" in plan


def test_top_three_limits_before_shuffle(spark, small_dir):
    plan = plan_of(text_jobs.log_top3_items_per_node(spark, small_dir))
    assert plan.count("WindowGroupLimit") >= 2


def test_dictionary_lookup_is_broadcast(spark, small_dir):
    assert "BroadcastHashJoin" in plan_of(install_jobs.install_country_report(spark, small_dir))
    # the matching of topic records runs inside a stream's batches, so the plan of one batch is looked at
    tokens = topics.code_tokens(topics.install_code_records(read_table(spark, small_dir, "topic_messages")), 5)
    codes = topic_jobs.country_dictionary_load(spark, small_dir)
    assert "BroadcastHashJoin" in plan_of(match_flags(tokens, codes))


def test_top_k_is_taken_per_task(spark, small_dir):
    assert "TakeOrderedAndProject" in plan_of(site_jobs.top_k_site_visits(spark, small_dir))


@pytest.mark.parametrize("job", [
    text_jobs.word_count, text_jobs.log_top3_items_per_node, install_jobs.install_country_report,
    install_jobs.install_daily_load_stats, cell_jobs.cell_latest_values, cell_jobs.device_profile_from_cells,
    site_jobs.site_md5_join, app_jobs.app_num_plus_one, topic_jobs.stream_dictionary_cogroup,
    topic_jobs.typed_message_decode, install_jobs.approx_distinct_devices_per_package,
], ids=lambda f: f.__name__)
def test_no_python_in_native_jobs(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_bulk_export_shuffles_and_sorts_once(spark, small_dir):
    from kestrel.operators.cells import sorted_unique_cells
    cells = sorted_unique_cells(cell_jobs.install_cells(read_table(spark, small_dir, "install_status")))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        cells.explain()
    physical = buf.getvalue()
    assert physical.count("Exchange rangepartitioning") == 1 and "hashpartitioning" not in physical
    assert physical.count("Sort [") == 1


def test_rollup_shuffles_no_device_once_per_grouping(spark, small_dir):
    plan = plan_of(audience_jobs.install_rollup_report(spark, small_dir))
    after = plan[plan.rindex(") Expand\n"):]
    shuffled = [line for line in after.splitlines() if line.startswith("Arguments: hashpartitioning")]
    assert shuffled and not any("aid#" in line for line in shuffled)
