"""Every job with a SQL statement of its result returns exactly the rows of that statement, on
the smallest sample and on the sample with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from kestrel.plans import (app_jobs, audience_jobs, cell_jobs, custom_jobs, install_jobs, site_jobs, stream_jobs, text_jobs, topic_jobs,
                           usage_jobs)
from tests.conftest import assert_matches_sql, duck_for

CASES = [
    (text_jobs.word_count, text_jobs.WORD_COUNT_SQL),
    (text_jobs.word_count_keep_empty, text_jobs.WORD_COUNT_KEEP_EMPTY_SQL),
    (text_jobs.word_frequency_ranking, text_jobs.WORD_FREQUENCY_RANKING_SQL),
    (text_jobs.filtered_line_word_count, text_jobs.FILTERED_LINE_WORD_COUNT_SQL),
    (text_jobs.log_top3_items_per_node, text_jobs.LOG_TOP3_SQL),
    (text_jobs.first_text_lines, text_jobs.FIRST_TEXT_LINES_SQL),
    (text_jobs.node_hourly_traffic, text_jobs.NODE_HOURLY_TRAFFIC_SQL),
    (install_jobs.install_status_positional_read, install_jobs.POSITIONAL_READ_SQL),
    (install_jobs.install_sum_by_device, install_jobs.INSTALL_SUM_BY_DEVICE_SQL),
    (install_jobs.distinct_package_names, install_jobs.DISTINCT_PACKAGE_NAMES_SQL),
    (install_jobs.install_status_normalize, install_jobs.INSTALL_STATUS_NORMALIZE_SQL),
    (install_jobs.emptiness_profile, install_jobs.EMPTINESS_PROFILE_SQL),
    (install_jobs.type_value_counts, install_jobs.TYPE_VALUE_COUNTS_SQL),
    (install_jobs.hourly_install_counts, install_jobs.HOURLY_INSTALL_COUNTS_SQL),
    (install_jobs.install_country_report, install_jobs.INSTALL_COUNTRY_REPORT_SQL),
    (install_jobs.package_daily_type_counts, install_jobs.PACKAGE_DAILY_TYPE_COUNTS_SQL),
    (install_jobs.device_country_changes, install_jobs.DEVICE_COUNTRY_CHANGES_SQL),
    (install_jobs.package_churn_by_day, install_jobs.PACKAGE_CHURN_SQL),
    (usage_jobs.installed_devices_live, usage_jobs.INSTALLED_DEVICES_SQL),
    (usage_jobs.download_install_conversion, usage_jobs.DOWNLOAD_INSTALL_CONVERSION_SQL),
    (usage_jobs.package_version_adoption, usage_jobs.PACKAGE_VERSION_ADOPTION_SQL),
    (usage_jobs.package_affinity, usage_jobs.PACKAGE_AFFINITY_SQL),
    (install_jobs.install_reports_clean, install_jobs.INSTALL_REPORTS_CLEAN_SQL),
    (audience_jobs.device_retention_cohorts, audience_jobs.DEVICE_RETENTION_SQL),
    (audience_jobs.active_device_trends, audience_jobs.ACTIVE_DEVICES_SQL),
    (audience_jobs.install_spikes, audience_jobs.INSTALL_SPIKES_SQL),
    (audience_jobs.install_rollup_report, audience_jobs.INSTALL_ROLLUP_SQL),
    (site_jobs.host_daily_traffic, site_jobs.HOST_DAILY_TRAFFIC_SQL),
    (cell_jobs.cell_store_changes, cell_jobs.CELL_STORE_CHANGES_SQL),
    (site_jobs.site_host_counts, site_jobs.SITE_HOST_COUNTS_SQL),
    (cell_jobs.cell_latest_values, cell_jobs.CELL_LATEST_VALUES_SQL),
    (cell_jobs.cell_full_scan, cell_jobs.CELL_FULL_SCAN_SQL),
    (cell_jobs.cell_range_scan, cell_jobs.CELL_RANGE_SCAN_SQL),
    (cell_jobs.cell_decode_typed, cell_jobs.CELL_DECODE_TYPED_SQL),
    (cell_jobs.device_profile_from_cells, cell_jobs.DEVICE_PROFILE_SQL),
    (site_jobs.url_md5_fingerprint, site_jobs.URL_MD5_SQL),
    (site_jobs.top_k_site_visits, site_jobs.TOP_K_VISITS_SQL),
    (site_jobs.bottom_k_site_visits, site_jobs.BOTTOM_K_VISITS_SQL),
    (site_jobs.total_site_visits, site_jobs.TOTAL_SITE_VISITS_SQL),
    (site_jobs.site_visits_by_md5, site_jobs.SITE_VISITS_BY_MD5_SQL),
    (site_jobs.site_md5_join, site_jobs.SITE_MD5_JOIN_SQL),
    (app_jobs.app_json_as_raw_lines, app_jobs.APP_JSON_AS_RAW_LINES_SQL),
    (app_jobs.app_num_below, app_jobs.APP_NUM_BELOW_SQL),
    (app_jobs.app_num_plus_one, app_jobs.APP_NUM_PLUS_ONE_SQL),
    (app_jobs.app_name_like, app_jobs.APP_NAME_LIKE_SQL),
    (topic_jobs.country_dictionary_load, topic_jobs.COUNTRY_DICTIONARY_SQL),
    (topic_jobs.code_list_lookup, topic_jobs.CODE_LIST_LOOKUP_SQL),
    (topic_jobs.topic_union_read, topic_jobs.TOPIC_UNION_READ_SQL),
    (topic_jobs.topic_dictionary_match_per_batch, topic_jobs.MATCH_PER_BATCH_SQL),
    (topic_jobs.topic_dictionary_match_running, topic_jobs.MATCH_RUNNING_SQL),
    (topic_jobs.stream_dictionary_cogroup, topic_jobs.STREAM_COGROUP_SQL),
    (topic_jobs.stream_dictionary_join, topic_jobs.STREAM_JOIN_SQL),
    (topic_jobs.typed_message_decode, topic_jobs.TYPED_MESSAGE_DECODE_SQL),
    (topic_jobs.topic_publish, topic_jobs.TOPIC_PUBLISH_SQL),
    (topic_jobs.topic_partition_lag, topic_jobs.TOPIC_PARTITION_LAG_SQL),
    (custom_jobs.row_function, custom_jobs.ROW_FUNCTION_SQL),
    (custom_jobs.generator_function, custom_jobs.GENERATOR_FUNCTION_SQL),
    (custom_jobs.partition_function, custom_jobs.PARTITION_FUNCTION_SQL),
    (custom_jobs.aggregate_function, custom_jobs.AGGREGATE_FUNCTION_SQL),
]

WRITING_CASES = [
    (install_jobs.install_orc_archive, install_jobs.INSTALL_ORC_ARCHIVE_SQL),
    (text_jobs.text_search_index, text_jobs.TEXT_SEARCH_INDEX_SQL),
    (install_jobs.install_daily_load_stats, install_jobs.INSTALL_DAILY_LOAD_STATS_SQL),
    (text_jobs.sorted_word_count_files, text_jobs.SORTED_WORD_COUNT_SQL),
    (text_jobs.secondary_sorted_word_files, text_jobs.SECONDARY_SORTED_WORD_SQL),
    (text_jobs.log_lines_compact, text_jobs.LOG_LINES_COMPACT_SQL),
    (install_jobs.rare_country_groups_export, install_jobs.RARE_COUNTRY_GROUPS_SQL),
    (cell_jobs.package_count_cells, cell_jobs.PACKAGE_COUNT_CELLS_SQL),
    (cell_jobs.install_bulk_export, cell_jobs.INSTALL_BULK_EXPORT_SQL),
    (cell_jobs.cell_upsert_last_package, cell_jobs.CELL_UPSERT_LAST_PACKAGE_SQL),
    (cell_jobs.cell_batched_write, cell_jobs.CELL_BATCHED_WRITE_SQL),
    (site_jobs.site_registry_snapshot, site_jobs.SITE_REGISTRY_SNAPSHOT_SQL),
    (app_jobs.app_json_load, app_jobs.APP_JSON_LOAD_SQL),
    (app_jobs.app_category_counts_single_file, app_jobs.APP_CATEGORY_COUNTS_SQL),
    (app_jobs.app_preview, app_jobs.APP_PREVIEW_SQL),
]

STREAM_CASES = [
    (stream_jobs.stream_batch_word_count, stream_jobs.STREAM_BATCH_WORD_COUNT_SQL),
    (stream_jobs.file_stream_word_count, stream_jobs.FILE_STREAM_WORD_COUNT_SQL),
    (stream_jobs.running_word_count, stream_jobs.RUNNING_WORD_COUNT_SQL),
    (stream_jobs.sliding_word_count, stream_jobs.SLIDING_WORD_COUNT_SQL),
    (stream_jobs.sliding_batch_counts, stream_jobs.SLIDING_BATCH_COUNTS_SQL),
    (stream_jobs.windowed_running_count, stream_jobs.WINDOWED_RUNNING_COUNT_SQL),
    (stream_jobs.hourly_word_count_files, stream_jobs.HOURLY_WORD_COUNT_FILES_SQL),
    (custom_jobs.state_function, custom_jobs.STATE_FUNCTION_SQL),
]


def _ids(cases):
    return [f.__name__ for f, _ in cases]


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.mark.parametrize("job,sql", CASES, ids=_ids(CASES))
def test_job_matches_sql(spark, folder, job, sql):
    assert_matches_sql(job(spark, folder), duck_for(folder), sql)


@pytest.mark.parametrize("job,sql", WRITING_CASES, ids=_ids(WRITING_CASES))
def test_writing_job_matches_sql(spark, folder, job, sql, tmp_path):
    kwargs = {}
    if job in (cell_jobs.package_count_cells, cell_jobs.install_bulk_export, cell_jobs.cell_upsert_last_package):
        kwargs["store"] = str(tmp_path / "store")
    elif job in (app_jobs.app_json_load,):
        kwargs["quarantine_out"] = str(tmp_path / "quarantine")
    elif job is not app_jobs.app_preview:
        kwargs["out"] = str(tmp_path / "out")
    assert_matches_sql(job(spark, folder, **kwargs), duck_for(folder), sql)


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=_ids(STREAM_CASES))
def test_stream_job_matches_sql(spark, small_dir, job, sql, tmp_path):
    assert_matches_sql(job(spark, small_dir, out=str(tmp_path / "run")), duck_for(small_dir), sql)


TIME_CASES = [
    (install_jobs.hourly_install_counts, install_jobs.HOURLY_INSTALL_COUNTS_SQL),
    (install_jobs.install_daily_load_stats, install_jobs.INSTALL_DAILY_LOAD_STATS_SQL),
    (topic_jobs.country_dictionary_load, topic_jobs.COUNTRY_DICTIONARY_SQL),
    (topic_jobs.topic_dictionary_match_per_batch, topic_jobs.MATCH_PER_BATCH_SQL),
    (topic_jobs.stream_dictionary_cogroup, topic_jobs.STREAM_COGROUP_SQL),
]


@pytest.mark.parametrize("job,sql", TIME_CASES, ids=_ids(TIME_CASES))
def test_results_do_not_depend_on_session_time_zone(spark, small_dir, job, sql):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_matches_sql(job(spark, small_dir), duck_for(small_dir), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
