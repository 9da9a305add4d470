"""Inputs in the forms that large or careless sources give them: folders of files, odd JSON, empty tables."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest

from kestrel.operators.batched_writer import deliver_in_batches
from kestrel.plans import cell_jobs, stream_jobs, text_jobs
from kestrel.sources import app_json
from kestrel.sources.topics import typed_messages

STREAM_REPORTS = [stream_jobs.stream_batch_word_count, stream_jobs.running_word_count, stream_jobs.sliding_word_count]


@pytest.mark.parametrize("report", STREAM_REPORTS, ids=lambda f: f.__name__)
def test_streams_read_a_table_of_several_old_files(spark, small_dir, tmp_path, report):
    lines = spark.read.parquet(f"{small_dir}/text_lines.parquet")
    lines.repartition(3).write.parquet(f"{tmp_path}/text_lines.parquet")
    first = next(f for f in sorted(os.listdir(tmp_path / "text_lines.parquet")) if f.startswith("part"))
    os.utime(tmp_path / "text_lines.parquet" / first, (1_000_000_000, 1_000_000_000))
    whole, parts = (sorted(map(tuple, report(spark, d).collect()), key=repr) for d in (small_dir, str(tmp_path)))
    assert whole and whole == parts


def test_only_lines_with_exactly_one_json_object_are_records(spark):
    # lines made up for the test
    lines = ['{"num":1}', ' {"num":2} ', '{"num":1} garbage', '{"num":1}{"num":2}', '{"num":1},{"num":2}', '{"num":1}],["x"',
             "[1]", "", '{"num":"3","tags":["a"]}']
    found = app_json.classify_lines(spark.createDataFrame([(x,) for x in lines], "line string"))
    kinds = {r.line: r.kind for r in found.collect()}
    assert [x for x in lines if kinds[x] == "record"] == [lines[0], lines[1], lines[-1]] and kinds[""] == "blank"
    assert "tags" in app_json.inferred_schema(found)


def test_values_that_are_no_integer_decode_to_null(spark):
    # messages made up for the test
    values = ['{"value":7,"name":"a"}', '{"value":"seven"}', '{"value":[1]}', '{"value":{"a":1}}', '{"value":1} x']
    rows = [(None, v.encode(), "typed-records", 0, i, None) for i, v in enumerate(values)]
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    decoded, bad = typed_messages(spark.createDataFrame(rows, schema))
    assert {r.offset: r.value for r in decoded.collect()} == {0: 7, 1: None, 2: None, 3: None}
    assert [r.offset for r in bad.collect()] == [4]


class FileWriter:
    """Writes one line per call to a file of its own, so calls in other processes can be counted."""

    def __init__(self, folder: str, fail: bool = False):
        self.folder, self.fail = folder, fail

    def open(self, partition: int, schema: pa.Schema) -> FileWriter:
        self.path = f"{self.folder}/{partition}"
        return self

    def _note(self, text: str) -> None:
        with open(self.path, "a") as file:
            file.write(text + "\n")

    def put(self, rows: pa.Table) -> None:
        if self.fail:
            raise RuntimeError("the store is away")
        self._note(str(rows.num_rows))

    def close(self) -> None:
        self._note("closed")


def notes(folder) -> list[str]:
    return [line for name in os.listdir(folder) for line in (folder / name).read_text().split()]


def test_cells_are_delivered_once_and_connections_closed(spark, small_dir, tmp_path):
    receipts = cell_jobs.cell_batched_write(spark, small_dir, batch_size=50, writer=FileWriter(str(tmp_path)))
    rows = sum(r.rows for r in receipts.collect())
    sent = [int(n) for n in notes(tmp_path) if n != "closed"]
    assert sum(sent) == rows == receipts.groupBy().sum("rows").first()[0] and max(sent) <= 50


def test_connection_is_closed_after_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="the store is away"):
        deliver_in_batches(spark.range(10).coalesce(1), FileWriter(str(tmp_path), fail=True)).collect()
    assert notes(tmp_path) == ["closed"]


def test_writing_no_cells_gives_an_empty_result(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/site_registry.parquet").limit(0).write.parquet(f"{tmp_path}/site_registry.parquet")
    assert cell_jobs.cell_batched_write(spark, str(tmp_path)).count() == 0


def test_log_lines_with_shifted_fields_are_set_aside(spark, tmp_path):
    # log lines made up for the test
    good = "2026-03-01T05:00:00.000Z edge1 GET 200 pkg 1000 20 aid=1"
    lines = [good, good.replace("pkg ", "pkg  "), good.replace(" edge1", "  edge1"), good.replace("1000", "x")]
    spark.createDataFrame([("f", x) for x in lines], "file_name string, line string").write.parquet(
        f"{tmp_path}/log_lines.parquet")
    assert [tuple(r) for r in text_jobs.node_hourly_traffic(spark, str(tmp_path)).collect()] == [
        ("edge1", "2026030105", 1, 0, 1000, 20)]
