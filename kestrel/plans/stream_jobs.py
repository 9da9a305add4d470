"""Stream reports over the text files of a watched folder (``text_lines``).

Each job streams the table (files are picked up once, tracked in the checkpoint), runs until it
has caught up, and returns its report. Output and checkpoint live in a fresh folder under the
shared folder for each run unless ``out`` is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import job_folder
from kestrel.streaming import word_streams as ws
from kestrel.streaming.sources import recent_files, text_lines_stream

STREAM_START = "2026-03-01 00:00:00"

_TICKS = "make_timestamp((epoch_us(arrival_ts) // 5000000) * 5000000)"
_JAVA_TOKENS = """unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                        ELSE string_split(rtrim(line, ' '), ' ') END)"""

# DuckDB: per 5-second tick of arrival, occurrences of each token (Java split, empty tokens kept).
STREAM_BATCH_WORD_COUNT_SQL = f"""
SELECT tick_start, word, count(*) AS cnt
FROM (SELECT {_TICKS} AS tick_start, {_JAVA_TOKENS} AS word FROM text_lines) GROUP BY 1, 2
"""

# DuckDB: the same over files ending in 'txt' arriving at most 30 days before the stream start.
FILE_STREAM_WORD_COUNT_SQL = f"""
SELECT tick_start, word, count(*) AS cnt
FROM (SELECT {_TICKS} AS tick_start, {_JAVA_TOKENS} AS word FROM text_lines
      WHERE suffix(file_name, 'txt') AND arrival_ts >= TIMESTAMPTZ '2026-03-01 00:00:00+00' - INTERVAL 30 DAYS)
GROUP BY 1, 2
"""

# DuckDB: totals per token over the whole table (Java split, empty tokens kept).
RUNNING_WORD_COUNT_SQL = f"SELECT word, count(*) AS cnt FROM (SELECT {_JAVA_TOKENS} AS word FROM text_lines) GROUP BY 1"

# DuckDB: 20-second windows every 10 seconds.
SLIDING_WORD_COUNT_SQL = f"""
SELECT make_timestamp(((epoch_us(arrival_ts) // 10000000) - i) * 10000000) AS window_start, word, count(*) AS cnt
FROM (SELECT arrival_ts, {_JAVA_TOKENS} AS word FROM text_lines), range(2) r(i) GROUP BY 1, 2
"""

_TICK_COUNTS = f"""c AS (SELECT {_TICKS} AS tick_start, word, count(*) AS cnt
      FROM (SELECT arrival_ts, {_JAVA_TOKENS} AS word FROM text_lines) GROUP BY 1, 2)"""

# DuckDB: each per-tick count re-emitted at its tick and the next three.
SLIDING_BATCH_COUNTS_SQL = f"""
WITH {_TICK_COUNTS}
SELECT tick_start + k * INTERVAL 5 SECONDS AS emit_start, tick_start, word, cnt FROM c, range(4) r(k)
"""

# DuckDB: totals with each tick's count weighted by min(4, T - b + 1).
WINDOWED_RUNNING_COUNT_SQL = f"""
WITH {_TICK_COUNTS}, t AS (SELECT max({_TICKS}) AS last FROM text_lines)
SELECT word, CAST(sum(cnt * least(4, (epoch(last) - epoch(tick_start)) // 5 + 1)) AS BIGINT) AS total
FROM c, t GROUP BY word
"""

# DuckDB: per-tick counts with the UTC hour label.
HOURLY_WORD_COUNT_FILES_SQL = f"""
WITH {_TICK_COUNTS}
SELECT strftime(tick_start, '%Y%m%d%H') AS hour, tick_start, word, cnt FROM c
"""

# DuckDB: exact distinct non-empty tokens per UTC hour of arrival (the estimate must be within 5%).
DISTINCT_WORDS_PER_HOUR_SQL = """
SELECT strftime(arrival_ts, '%Y%m%d%H') AS hour, count(DISTINCT word) AS distinct_est
FROM (SELECT arrival_ts, unnest(string_split(line, ' ')) AS word FROM text_lines) WHERE word <> '' GROUP BY 1
"""


def _folders(spark: SparkSession, job: str, out: str | None) -> tuple[str, str]:
    base = out or job_folder(spark, job, fresh=True)
    return f"{base}/output", f"{base}/checkpoint"


def stream_batch_word_count(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Word counts within each 5-second tick of the line stream, nothing carried between ticks."""
    o, c = _folders(spark, "stream_batch_word_count", out)
    return ws.stream_tick_counts(text_lines_stream(spark, data_dir), o, c)


def file_stream_word_count(spark: SparkSession, data_dir: str, start: str = STREAM_START,
                           max_age_days: int = 30, suffix: str = "txt", out: str | None = None) -> DataFrame:
    """Per-tick word counts over files ending in ``suffix`` that are at most 30 days older than the start."""
    o, c = _folders(spark, "file_stream_word_count", out)
    lines = recent_files(text_lines_stream(spark, data_dir), start, max_age_days, suffix)
    return ws.stream_tick_counts(lines, o, c)


def running_word_count(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Running total per word over the line stream, as emitted after the last batch."""
    o, c = _folders(spark, "running_word_count", out)
    return ws.running_counts(text_lines_stream(spark, data_dir), o, c)


def sliding_word_count(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Word counts over 20-second windows every 10 seconds of arrival time."""
    o, c = _folders(spark, "sliding_word_count", out)
    return ws.stream_window_counts(text_lines_stream(spark, data_dir), o, c, 20, 10)


def sliding_batch_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per-tick counts re-emitted, unmerged, at each of the four ticks of a 20-second window."""
    o, c = _folders(spark, "sliding_batch_counts", out)
    return ws.replayed_batches(ws.stream_tick_counts(text_lines_stream(spark, data_dir), o, c))


def windowed_running_count(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Running totals fed by the 20-second sliding batch counts, as of the last tick with lines."""
    o, c = _folders(spark, "windowed_running_count", out)
    return ws.windowed_running_totals(text_lines_stream(spark, data_dir), o, c)


def hourly_word_count_files(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """``word<TAB>count`` text, one part per tick, under a folder per hour; returns the same counts as rows."""
    o, c = _folders(spark, "hourly_word_count_files", out)
    return ws.hourly_files(text_lines_stream(spark, data_dir), o, c)


def approx_distinct_words_per_hour(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Estimated distinct tokens per UTC hour of arrival, from mergeable per-batch sketches."""
    o, c = _folders(spark, "approx_distinct_words_per_hour", out)
    return ws.stream_distinct_per_hour(text_lines_stream(spark, data_dir), o, c)
