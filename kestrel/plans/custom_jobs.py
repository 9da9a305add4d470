"""Jobs that run a caller's Python functions through the extension points of ``operators.custom``.

Each one reproduces something a built-in job also computes, so the hooks can be checked against
their native counterparts.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import custom
from kestrel.operators.wordcount import tokens
from kestrel.session import job_folder
from kestrel.sources.tables import read_table
from kestrel.streaming.runner import read_or_empty, run_until_caught_up
from kestrel.streaming.sources import text_lines_stream

# DuckDB: install rows of the kept types with the package name length plus the captured offset.
ROW_FUNCTION_SQL = """
SELECT aid, pkgname, type, length(pkgname) + 1000 AS pkgname_score FROM install_status WHERE type IN (0, 1)
"""

# DuckDB: one row per Java-split token of each line with its index.
GENERATOR_FUNCTION_SQL = """
SELECT file_name, line_no, CAST(i - 1 AS INTEGER) AS token_index, t[i] AS token
FROM (SELECT file_name, line_no,
             CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(line, ' '), ' ') END AS t FROM text_lines),
     LATERAL (SELECT unnest(range(1, len(t) + 1)) AS i)
"""

# DuckDB: node (field 1), status (field 3) and package (field 4) of log lines with 5+ fields.
PARTITION_FUNCTION_SQL = """
WITH f AS (SELECT file_name, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                                  ELSE string_split(rtrim(line, ' '), ' ') END AS p FROM log_lines)
SELECT file_name, p[2] AS node, p[4] AS status, p[5] AS package FROM f WHERE len(p) >= 5
"""

# DuckDB: sum of type per device id over rows with a type.
AGGREGATE_FUNCTION_SQL = """
SELECT aid, CAST(sum(type) AS BIGINT) AS total FROM install_status WHERE type IS NOT NULL GROUP BY aid
"""

# DuckDB: totals per token (Java split, empty tokens kept).
STATE_FUNCTION_SQL = """
SELECT word, count(*) AS total FROM (SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = ''
       THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM text_lines) GROUP BY 1
"""


def row_function(spark: SparkSession, data_dir: str, kept_types: tuple[int, ...] = (0, 1),
                 offset: int = 1000) -> DataFrame:
    """Filter install rows by type and score package names, with functions capturing
    ``kept_types`` and ``offset``."""
    rows = read_table(spark, data_dir, "install_status").select("aid", "pkgname", "type")
    kept = set(kept_types)
    rows = custom.filter_rows(rows, lambda t: t.isin(kept), ["type"])
    return custom.map_column(rows, lambda s: s.str.len() + offset, ["pkgname"], "pkgname_score", "bigint")


def line_tokens(line: str) -> list:
    """``(index, token)`` pairs of a line split on U+0020 with Java rules."""
    if line is None:
        return []
    if line == "":
        return [(0, "")]
    trimmed = line.rstrip(" ")
    return list(enumerate(trimmed.split(" "))) if trimmed else []


def generator_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text line turned into one row per token by a caller's Python function."""
    lines = read_table(spark, data_dir, "text_lines").select("file_name", "line_no", "line")
    return custom.generate_rows(lines, line_tokens, ["line"], ["file_name", "line_no"],
                                "token_index int, token string")


def _log_splitter():
    return re.compile(" ")


def _log_fields(splitter, batch: pd.DataFrame) -> pd.DataFrame:
    def fields(line: str) -> list:
        parts = splitter.split(line)
        while parts and parts[-1] == "":
            parts.pop()
        return parts if line != "" else [""]
    parts = batch["line"].map(fields)
    ok = parts.map(len) >= 5
    parts = parts[ok]
    return pd.DataFrame({"file_name": batch["file_name"][ok].values,
                         "node": parts.map(lambda p: p[1]).values,
                         "status": parts.map(lambda p: p[3]).values,
                         "package": parts.map(lambda p: p[4]).values})


def partition_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines parsed partition by partition, the splitter built once per partition."""
    logs = read_table(spark, data_dir, "log_lines")
    return custom.map_partitions(logs, _log_splitter, _log_fields,
                                 "file_name string, node string, status string, package string")


def aggregate_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of install type per device with caller-given partial and merge functions."""
    rows = read_table(spark, data_dir, "install_status").where(F.col("type").isNotNull())
    return custom.aggregate_with(rows, "aid", "type", lambda g: g.sum(), lambda g: g.sum(),
                                 "bigint", output="total", grouped=True)


def state_function(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Running token totals kept by a caller's state function over the line stream.

    Tokens are counted within each Arrow batch first, so a hot word reaches its state in a few rows.
    """
    base = out or job_folder(spark, "state_function", fresh=True)
    stream = text_lines_stream(spark, data_dir)
    ones = tokens(stream, keep_empty=True).withColumn("one", F.lit(1))
    counts = custom.reduce_batches(ones, "word", "one", lambda g: g.sum(), output="n", grouped=True)
    updates = custom.with_state(counts, "word", custom.running_total_update("n"),
                                "key string, total long", "total long")

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{base}/updates/batch_id={batch_id}")

    run_until_caught_up(updates.writeStream.outputMode("update").foreachBatch(keep)
                        .option("checkpointLocation", f"{base}/checkpoint"))
    emitted = read_or_empty(spark, f"{base}/updates", "key STRING, total BIGINT, batch_id BIGINT")
    latest = emitted.groupBy("key").agg(F.max_by("total", "batch_id").alias("total"))
    return latest.select(F.col("key").alias("word"), "total")
