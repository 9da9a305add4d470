"""Streams driven by files written here, one file per micro-batch."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kestrel.operators.matching import match_counts, timed_match_flags
from kestrel.sources import topics
from kestrel.sources.dictionary import dictionary_at
from kestrel.streaming.sources import RECORD_SCHEMA, TEXT_LINE_SCHEMA, table_stream, text_folder_stream
from kestrel.streaming.topic_streams import (RecordTimeDictionary, RefreshingDictionary, match_batches, match_ticks,
                                             running_totals, same_batch_cogroup, same_batch_join)
from kestrel.streaming.word_streams import hourly_files, running_counts, windowed_running_totals

T0 = dt.datetime(2026, 3, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
DICT_SCHEMA = "file_name string, line_no int, modified_at timestamp, removed_at timestamp, line string"


def drop_lines(spark, folder, name, lines, seconds=0):
    rows = [(name, i + 1, T0 + dt.timedelta(seconds=seconds), line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, TEXT_LINE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def state(df):
    return {r.word: r.cnt for r in df.collect()}


def test_running_count_survives_restarts(spark, tmp_path):
    incoming, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream = lambda: table_stream(spark, f"{incoming}/*", TEXT_LINE_SCHEMA)
    drop_lines(spark, incoming, "b0", ["a a b"])
    assert state(running_counts(stream(), out, ckpt)) == {"a": 2, "b": 1}
    drop_lines(spark, incoming, "b1", ["a c"])
    assert state(running_counts(stream(), out, ckpt)) == {"a": 3, "b": 1, "c": 1}
    assert state(running_counts(stream(), out, ckpt)) == {"a": 3, "b": 1, "c": 1}
    drop_lines(spark, incoming, "b2", ["b"])
    assert state(running_counts(stream(), out, ckpt)) == {"a": 3, "b": 2, "c": 1}


def test_update_mode_matches_complete_mode(spark, tmp_path):
    incoming = str(tmp_path / "in")
    stream = lambda: table_stream(spark, f"{incoming}/*", TEXT_LINE_SCHEMA, max_files_per_trigger=1)
    drop_lines(spark, incoming, "b0", ["a a b", ""])
    drop_lines(spark, incoming, "b1", ["a c"])
    complete = state(running_counts(stream(), str(tmp_path / "o1"), str(tmp_path / "c1")))
    drop_lines(spark, incoming, "b2", ["b"])
    update = state(running_counts(stream(), str(tmp_path / "o2"), str(tmp_path / "c2"), mode="update"))
    assert complete == {"a": 3, "b": 1, "c": 1, "": 1}
    assert update == {"a": 3, "b": 2, "c": 1, "": 1}


def plain_totals(files: list[tuple[int, list[str]]], span: int) -> dict[str, int]:
    """Totals of words from (tick, lines); every tick up to the last one that holds a line repeats its counts."""
    last = max(tick for tick, _ in files)
    totals: dict[str, int] = {}
    for tick, lines in files:
        for line in lines:
            words = line.rstrip(" ").split(" ") if line.strip(" ") else [""] if line == "" else []
            for word in words:
                totals[word] = totals.get(word, 0) + min(span, last - tick + 1)
    return totals


@pytest.mark.parametrize("span", [1, 4])
def test_windowed_totals_keep_their_history_over_restarts(spark, tmp_path, span):
    incoming, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    files = [(9, ["a a b", ""]), (3, ["a late"]), (11, ["b a"]), (10, ["a"]), (0, ["old a"]), (14, ["   "])]
    for i, (tick, lines) in enumerate(files):
        drop_lines(spark, incoming, f"f{i}", lines, seconds=5 * tick + i % 5)
        if i in (1, 2, 5):      # the stream stops and starts again in between; the last file holds only blanks
            for _ in range(2):
                stream = table_stream(spark, f"{incoming}/*", TEXT_LINE_SCHEMA, max_files_per_trigger=1)
                got = {r.word: r.total for r in windowed_running_totals(stream, out, ckpt, span=span).collect()}
                assert got == plain_totals(files[:i + 1], span)


def dict_lines(spark, rows):
    return spark.createDataFrame(rows, DICT_SCHEMA)


def test_dictionary_reload_follows_the_clock(spark):
    # made-up dictionary files: one gains a duplicate code, one is removed later
    lines = dict_lines(spark, [
        ("d/1.dat", 1, T0, None, "CN\tname-1\tChina"),
        ("d/1.dat", 2, T0, None, "CN\tname-2"),
        ("d/2.dat", 1, T0, T0 + dt.timedelta(seconds=15), "US\tus"),
        ("d/3.dat", 1, T0 + dt.timedelta(seconds=12), None, "FR\tfr"),
    ])
    now = [T0.timestamp()]
    cache = RefreshingDictionary(lambda t: dictionary_at(lines, t), 10, clock=lambda: now[0])
    first = {r.code: r.name for r in cache.get().collect()}
    assert first == {"CN": "name-2", "US": "us"}
    now[0] += 5
    assert cache.get() is not None and cache.loads == 1
    now[0] += 15
    assert {r.code: r.name for r in cache.get().collect()} == {"CN": "name-2", "FR": "fr"}
    assert cache.loads == 2


def drop_records(spark, folder, name, values, seconds=0):
    rows = [(None, v.encode(), "install-codes-a", 0, i, T0 + dt.timedelta(seconds=seconds)) for i, v in enumerate(values)]
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def test_match_counts_per_batch_and_running(spark, tmp_path):
    folder = str(tmp_path / "records")
    drop_records(spark, folder, "r0", ["CN US"])
    drop_records(spark, folder, "r1", ["CN CN"])
    codes = spark.createDataFrame([("CN", "China")], "code string, name string")
    cache = RefreshingDictionary(lambda t: codes, 10)
    stream = table_stream(spark, f"{folder}/*", RECORD_SCHEMA, max_files_per_trigger=1)
    per_batch = match_batches(stream, cache, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    assert [(r.matched, r.unmatched) for r in per_batch.orderBy("batch_id").collect()] == [(1, 1), (2, 0)]
    assert [(r.matched, r.unmatched) for r in running_totals(per_batch).orderBy("batch_id").collect()] == [(1, 1), (3, 1)]


def test_matching_follows_the_dictionary_of_each_record(spark, tmp_path):
    """Totals over any cut into batches, with late and repeated records, equal those of all records at once."""
    # made-up dictionary: US leaves after 15 seconds, FR comes after 12
    lines = dict_lines(spark, [("d/1.dat", 1, T0, None, "CN\tname"), ("d/2.dat", 1, T0, T0 + dt.timedelta(seconds=15), "US\tus"),
                               ("d/3.dat", 1, T0 + dt.timedelta(seconds=12), None, "FR\tfr")])
    folder, out, ckpt = str(tmp_path / "records"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    values = ["CN US FR", "FR", "US FR ZZ", "", "   ", "CN CN", "US"]
    rows = [(None, v.encode(), "install-codes-a", 0, i, T0 + dt.timedelta(seconds=s))
            for i, (v, s) in enumerate(zip(values, [1, 13, 21, 22, 35, 3, 14]))]
    dictionary = RecordTimeDictionary(lambda: lines, 10)
    reports = None
    for i, part in enumerate([rows[:2], rows[1:4], rows[4:6], rows[5:] + rows[:1]]):     # some are delivered twice
        spark.createDataFrame(part, RECORD_SCHEMA).coalesce(1).write.parquet(f"{folder}/r{i}")
        records = topics.install_code_records(table_stream(spark, f"{folder}/*", RECORD_SCHEMA))
        reports = match_batches(records, dictionary, out, ckpt)
    everything = match_counts(timed_match_flags(topics.code_tokens(spark.createDataFrame(rows, RECORD_SCHEMA)), lines, 10), []).first()
    got = [tuple(r) for r in running_totals(reports).orderBy("batch_id").collect()]
    assert [r[1:] for r in got] == [(2, 2), (3, 5), (5, 5), (6, 5)] and got[-1][1:] == tuple(everything)
    assert dictionary.loads == 3      # read again only when records are a period newer


def test_ticks_without_tokens_have_zeros(spark, tmp_path):
    folder = str(tmp_path / "records")
    drop_records(spark, folder, "r0", ["CN US"])
    drop_records(spark, folder, "r1", ["   "], seconds=7)
    drop_records(spark, folder, "r2", ["CN"], seconds=2)
    codes = spark.createDataFrame([("CN",)], "code string")
    stream = table_stream(spark, f"{folder}/*", RECORD_SCHEMA, max_files_per_trigger=1)
    got = match_ticks(stream, codes, str(tmp_path / "out"), str(tmp_path / "ckpt")).orderBy("tick_start").collect()
    assert [(r.matched, r.unmatched) for r in got] == [(2, 1), (0, 0)]


def test_same_batch_cogroup_forgets_between_batches(spark, tmp_path):
    recs, dicts = str(tmp_path / "records"), str(tmp_path / "dict")
    spark.createDataFrame([], RECORD_SCHEMA).write.parquet(f"{recs}/empty")
    spark.createDataFrame([("CN", "中国")], "code string, name string").write.parquet(f"{dicts}/d0")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run():
        counts = topics.code_tokens(table_stream(spark, f"{recs}/*", RECORD_SCHEMA))
        names = table_stream(spark, f"{dicts}/*", "code string, name string")
        return same_batch_cogroup(counts, names, out, ckpt)

    run()
    drop_records(spark, recs, "r1", ["CN"])
    got = sorted((r.batch_id, r.code, list(r.counts), list(r.names)) for r in run().collect())
    assert got == [(0, "CN", [], ["中国"]), (1, "CN", [1], [])]


def test_same_batch_join_pairs_only_within_a_batch(spark, tmp_path):
    recs, dicts = str(tmp_path / "records"), str(tmp_path / "dict")
    drop_records(spark, recs, "r0", ["CN CN US"])
    spark.createDataFrame([("CN", "中国"), ("CN", "China")], "code string, name string").write.parquet(f"{dicts}/d0")
    counts = topics.code_tokens(table_stream(spark, f"{recs}/*", RECORD_SCHEMA))
    names = table_stream(spark, f"{dicts}/*", "code string, name string")
    got = sorted(tuple(r) for r in same_batch_join(counts, names, str(tmp_path / "out"), str(tmp_path / "ckpt")).collect())
    assert got == [("CN", 2, "China", 0), ("CN", 2, "中国", 0)]


def test_hourly_files_hold_one_part_per_tick(spark, tmp_path):
    incoming, out = str(tmp_path / "in"), tmp_path / "out"
    drop_lines(spark, incoming, "f0", ["x y x", ""], seconds=3)
    drop_lines(spark, incoming, "f1", ["z"], seconds=5)
    drop_lines(spark, incoming, "f2", ["   "], seconds=12)      # no tokens, so no part
    drop_lines(spark, incoming, "f3", ["x"], seconds=3605)
    stream = lambda: table_stream(spark, f"{incoming}/*", TEXT_LINE_SCHEMA, max_files_per_trigger=2)

    def parts():
        return {str(f.parent.relative_to(out)): sorted(f.read_text().splitlines()) for f in out.glob("hour=*/tick=*/part-*")}

    first = rows = sorted(tuple(r) for r in hourly_files(stream(), str(out), str(tmp_path / "c1")).collect())
    assert [(r[0], r[2], r[3]) for r in rows] == [("2026030100", "", 1), ("2026030100", "x", 2), ("2026030100", "y", 1),
                                                  ("2026030100", "z", 1), ("2026030101", "x", 1)]
    want = {"hour=2026030100/tick=0000": ["\t1", "x\t2", "y\t1"], "hour=2026030100/tick=0005": ["z\t1"],
            "hour=2026030101/tick=0005": ["x\t1"]}
    assert parts() == want
    # the same batches once more, as after a failure: every part is replaced
    assert sorted(tuple(r) for r in hourly_files(stream(), str(out), str(tmp_path / "c2")).collect()) == first
    assert parts() == want
    # a late file joins the part of its tick and leaves the others alone
    drop_lines(spark, incoming, "f4", ["y new"], seconds=4)
    hourly_files(stream(), str(out), str(tmp_path / "c2"))
    assert parts() == want | {"hour=2026030100/tick=0000": ["\t1", "new\t1", "x\t2", "y\t2"]}


def test_hourly_files_keep_few_row_files_however_many_tasks_count(spark, tmp_path):
    incoming, out = str(tmp_path / "in"), tmp_path / "out"
    drop_lines(spark, incoming, "f0", [" ".join(f"w{i}" for i in range(200))], seconds=3)
    drop_lines(spark, incoming, "f1", ["x"], seconds=3605)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")     # so small counts stay in many tasks, as large ones do
    try:
        rows = hourly_files(table_stream(spark, f"{incoming}/*", TEXT_LINE_SCHEMA), str(out), str(tmp_path / "c")).collect()
    finally:
        spark.conf.set(setting, before)
    assert len(rows) == 201
    files = [f.parent.name for f in out.glob("_rows/batch_id=*/hour=*/part-*")]
    assert sorted(files) == ["hour=2026030100", "hour=2026030101"]


def test_hourly_files_count_lines_without_a_time_but_give_them_no_part(spark, tmp_path):
    incoming, out = str(tmp_path / "in"), tmp_path / "out"
    drop_lines(spark, incoming, "f0", ["x"], seconds=3)
    spark.createDataFrame([("f1", 1, None, "x x")], TEXT_LINE_SCHEMA).write.parquet(f"{incoming}/f1")
    for _ in range(2):      # the second run finds no new files
        rows = hourly_files(table_stream(spark, f"{incoming}/*", TEXT_LINE_SCHEMA), str(out), str(tmp_path / "c")).collect()
        assert sorted((r.hour or "", r.word, r.cnt) for r in rows) == [("", "x", 2), ("2026030100", "x", 1)]
    assert [f.parent.parent.name for f in out.glob("hour=*/tick=*/part-*")] == ["hour=2026030100"]


def test_text_folder_stream_reads_only_suffix(spark, tmp_path):
    folder = tmp_path / "drop"
    folder.mkdir()
    (folder / "a.txt").write_text("p q\n")
    (folder / "b.TXT").write_text("r\n")
    (folder / "c.txt.tmp").write_text("s\n")
    lines = text_folder_stream(spark, str(folder), "txt")
    out = str(tmp_path / "out")
    q = lines.writeStream.format("parquet").option("path", out) \
        .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start()
    q.awaitTermination()
    got = spark.read.parquet(out)
    assert [r.line for r in got.collect()] == ["p q"]
    assert got.where(F.col("file_name") == "a.txt").count() == 1


def test_running_match_totals_continue_after_restart(spark, tmp_path):
    folder, out, ckpt = str(tmp_path / "records"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    codes = spark.createDataFrame([("CN", "China")], "code string, name string")
    cache = RefreshingDictionary(lambda t: codes, 10)
    stream = lambda: table_stream(spark, f"{folder}/*", RECORD_SCHEMA, max_files_per_trigger=1)
    drop_records(spark, folder, "r0", ["CN US"])
    match_batches(stream(), cache, out, ckpt)
    drop_records(spark, folder, "r1", ["CN CN"])
    got = match_batches(stream(), cache, out, ckpt)
    assert [tuple(r) for r in running_totals(got).orderBy("batch_id").collect()] == [(0, 1, 1), (1, 3, 1)]


def test_streams_without_data_give_empty_results(spark, tmp_path):
    from kestrel.streaming.word_streams import stream_distinct_per_hour, stream_tick_counts
    incoming = str(tmp_path / "in")
    spark.createDataFrame([], TEXT_LINE_SCHEMA).write.parquet(f"{incoming}/empty")
    stream = lambda: table_stream(spark, f"{incoming}/*", TEXT_LINE_SCHEMA)
    assert stream_tick_counts(stream(), str(tmp_path / "o1"), str(tmp_path / "c1")).count() == 0
    assert running_counts(stream(), str(tmp_path / "o2"), str(tmp_path / "c2")).count() == 0
    assert hourly_files(stream(), str(tmp_path / "o3"), str(tmp_path / "c3")).count() == 0
    assert stream_distinct_per_hour(stream(), str(tmp_path / "o4"), str(tmp_path / "c4")).count() == 0
