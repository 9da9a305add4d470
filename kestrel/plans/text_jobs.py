"""Word counts, sorted word reports, filtered counts, number totals and log top-3.

Inputs are the text files of a watched folder (``text_lines``: file_name, line_no, arrival_ts,
line), number files of the same shape (``number_lines``) and download logs (``log_lines``).
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import java_split
from kestrel.operators.numbers import number_tokens, seeded_fold, token_totals, two_level_aggregate
from kestrel.operators.ranking import range_sorted, top_k, top_n_per_group, with_positions
from kestrel.operators.sinks import write_n_files, write_ordered_text
from kestrel.operators.wordcount import lines_containing, tokens, word_counts
from kestrel.session import job_folder
from kestrel.sources.tables import read_table

# DuckDB: occurrences of each non-empty U+0020 token over all lines.
WORD_COUNT_SQL = """
SELECT word, count(*) AS cnt
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines)
WHERE word <> ''
GROUP BY word
"""

# DuckDB: the same with Java split rules (trailing empty tokens dropped, '' is one empty token).
WORD_COUNT_KEEP_EMPTY_SQL = """
WITH t AS (SELECT line, rtrim(line, ' ') AS r FROM text_lines)
SELECT word, count(*) AS cnt
FROM (SELECT unnest(CASE WHEN line = '' THEN [''] WHEN r = '' THEN []::VARCHAR[]
                         ELSE string_split(r, ' ') END) AS word FROM t)
GROUP BY word
"""

# DuckDB: word counts numbered by count descending, then word.
WORD_FREQUENCY_RANKING_SQL = f"""
SELECT word, cnt, row_number() OVER (ORDER BY cnt DESC, word) AS pos FROM ({WORD_COUNT_SQL})
"""

# DuckDB: word counts numbered by count ascending, then word.
SORTED_WORD_COUNT_SQL = f"""
SELECT word, cnt, row_number() OVER (ORDER BY cnt, word) AS pos FROM ({WORD_COUNT_SQL})
"""

# DuckDB: word counts numbered by word, then count.
SECONDARY_SORTED_WORD_SQL = f"""
SELECT word, cnt, row_number() OVER (ORDER BY word, cnt) AS pos FROM ({WORD_COUNT_SQL})
"""

# DuckDB: word counts over the lines containing 'lum'.
FILTERED_LINE_WORD_COUNT_SQL = """
SELECT word, count(*) AS cnt
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines WHERE contains(line, 'lum'))
WHERE word <> ''
GROUP BY word
"""

# DuckDB: top three packages (field 4) per edge node (field 1) of log lines with 5+ fields.
LOG_TOP3_SQL = """
WITH f AS (
  SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS p
  FROM log_lines),
c AS (SELECT p[2] AS "group", p[5] AS item, count(*) AS cnt FROM f WHERE len(p) >= 5 GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY "group" ORDER BY cnt DESC, item) AS INTEGER) AS rank FROM c)
SELECT "group", rank, item, cnt FROM r WHERE rank <= 3
"""

# DuckDB: the first 20 lines in file-name and line order.
FIRST_TEXT_LINES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY file_name, line_no) AS INTEGER) AS pos, file_name, line_no, line
FROM (SELECT * FROM text_lines ORDER BY file_name, line_no LIMIT 20)
"""

# DuckDB: requests, error requests, bytes and max latency per edge node and UTC hour of well-formed log lines.
NODE_HOURLY_TRAFFIC_SQL = r"""
WITH f AS (SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END AS p FROM log_lines),
ok AS (SELECT * FROM f WHERE len(p) >= 7 AND regexp_matches(p[1], '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:')
       AND p[2] <> '' AND regexp_matches(p[3], '^[A-Z]+$') AND regexp_matches(p[4], '^[1-5][0-9][0-9]$')
       AND regexp_matches(p[6], '^[0-9]{1,18}$') AND regexp_matches(p[7], '^[0-9]{1,18}$'))
SELECT p[2] AS node, substr(p[1], 1, 4) || substr(p[1], 6, 2) || substr(p[1], 9, 2) || substr(p[1], 12, 2) AS hour,
       count(*) AS requests,
       count(*) FILTER (WHERE regexp_matches(p[4], '^[45][0-9][0-9]$')) AS error_requests,
       CAST(sum(CASE WHEN regexp_matches(p[6], '^[0-9]{1,18}$') THEN CAST(p[6] AS BIGINT) END) AS BIGINT) AS bytes,
       max(CASE WHEN regexp_matches(p[7], '^[0-9]{1,18}$') THEN CAST(p[7] AS BIGINT) END) AS max_latency_ms
FROM ok GROUP BY 1, 2
"""

# DuckDB: the download logs unchanged.
LOG_LINES_COMPACT_SQL = "SELECT file_name, line FROM log_lines"


# DuckDB: where each word stands, and how telling it is for each file.
TEXT_SEARCH_INDEX_SQL = """
WITH t AS (SELECT file_name, line_no, unnest(string_split(translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ')) AS word
           FROM text_lines),
f AS (SELECT word, file_name, count(*) AS occurrences, list_sort(list_distinct(list(line_no))) AS lines FROM t WHERE word <> '' GROUP BY 1, 2)
SELECT *, occurrences * ln((SELECT count(DISTINCT file_name) FROM f) / count(*) OVER (PARTITION BY word)) AS weight FROM f
"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each non-empty space-separated token across all text lines."""
    return word_counts(read_table(spark, data_dir, "text_lines"))


def word_count_keep_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts with Java split rules, the empty token included."""
    return word_counts(read_table(spark, data_dir, "text_lines"), keep_empty=True)


def word_frequency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words with their counts and place, most frequent first, ties by word bytes."""
    counts = word_counts(read_table(spark, data_dir, "text_lines"))
    return with_positions(counts, [F.col("cnt").desc(), F.col("word").asc()])


def _sorted_word_files(spark: SparkSession, data_dir: str, order, job: str, out: str | None) -> DataFrame:
    counts = word_counts(read_table(spark, data_dir, "text_lines"))
    kept: list = []
    ranked = with_positions(counts, order, sorted_out=kept)
    write_ordered_text(kept[0], out or job_folder(spark, job), ["word", "cnt"])
    return ranked


def sorted_word_count_files(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Word counts written as ``word<TAB>count`` part files in ascending count order.

    The files replace earlier output at ``out``; the returned rows carry each word's place.
    """
    return _sorted_word_files(spark, data_dir, [F.col("cnt").asc(), F.col("word").asc()],
                              "sorted_word_count_files", out)


def secondary_sorted_word_files(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Word counts written in word order, then count, as ordered ``word<TAB>count`` files."""
    return _sorted_word_files(spark, data_dir, [F.col("word").asc(), F.col("cnt").asc()],
                              "secondary_sorted_word_files", out)


def filtered_line_word_count(spark: SparkSession, data_dir: str, needle: str = "lum") -> DataFrame:
    """Word counts over the lines that contain ``needle`` (case-sensitive)."""
    return word_counts(lines_containing(read_table(spark, data_dir, "text_lines"), needle))


def numeric_token_total(spark: SparkSession, data_dir: str, on_error: str = "drop", out: str | None = None) -> DataFrame:
    """Exact total of the valid 32-bit integer tokens, with valid and malformed token counts.

    The parsed tokens (``token, value``) stay at ``out`` as Parquet, so that later actions such as
    ``seeded_fold`` read numbers and need not parse the lines again. A new run replaces them.
    """
    path = out or job_folder(spark, "parsed_numbers")
    number_tokens(read_table(spark, data_dir, "number_lines"), on_error=on_error).write.mode("overwrite").parquet(path)
    return token_totals(spark.read.parquet(path))


def seeded_fold_total(spark: SparkSession, data_dir: str, seed: int = 100, buckets: int = 60) -> DataFrame:
    """Sum of valid integers plus the seed once per bucket and once at the merge."""
    toks = number_tokens(read_table(spark, data_dir, "number_lines")).where(F.col("value").isNotNull())
    return seeded_fold(toks, seed, buckets)


def two_level_aggregate_job(spark: SparkSession, data_dir: str, seed: int = 100, buckets: int = 4) -> DataFrame:
    """Bucket sums of the valid integers, multiplied across buckets with a seed."""
    lines = read_table(spark, data_dir, "number_lines")
    toks = number_tokens(lines, keep=("file_name", "line_no"))
    return two_level_aggregate(toks, seed, buckets, ["file_name", "line_no", "token"])


def log_top3_items_per_node(spark: SparkSession, data_dir: str, n: int = 3,
                            observation: Observation | None = None) -> DataFrame:
    """For each edge node (field 1), its ``n`` most requested packages (field 4) with counts.

    Lines with fewer than 5 fields are set aside; their number is reported through
    ``observation`` as ``rejected_lines`` once the result is computed.
    """
    logs = read_table(spark, data_dir, "log_lines").select(java_split(F.col("line")).alias("f"))
    obs = observation or Observation("log_top3_rejected")
    logs = logs.observe(obs, F.count_if(F.size("f") < 5).alias("rejected_lines"),
                        F.count(F.lit(1)).alias("lines"))
    pairs = (logs.where(F.size("f") >= 5)
             .select(F.get("f", 1).alias("group"), F.get("f", 4).alias("item"))
             .groupBy("group", "item").agg(F.count(F.lit(1)).alias("cnt")))
    top = top_n_per_group(pairs, ["group"], [F.col("cnt").desc(), F.col("item").asc()], n)
    return top.select("group", "rank", "item", "cnt")


def first_text_lines(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` lines of the text files in file-name and line order, numbered."""
    lines = read_table(spark, data_dir, "text_lines").select("file_name", "line_no", "line")
    return top_k(lines, [F.col("file_name").asc(), F.col("line_no").asc()], n)


def log_lines_compact(spark: SparkSession, data_dir: str, files: int = 8, out: str | None = None) -> DataFrame:
    """The download logs rewritten into exactly ``files`` Parquet files, rows unchanged."""
    logs = read_table(spark, data_dir, "log_lines").select("file_name", "line")
    path = out or job_folder(spark, "log_lines_compact")
    write_n_files(logs, path, files)
    return spark.read.parquet(path)


def _digits(field):
    """A field of 1 to 18 ASCII digits as a number, else null."""
    return F.when(field.rlike(r"^[0-9]{1,18}\z"), field.cast("bigint"))


def _well_formed_logs(spark: SparkSession, data_dir: str, observation: Observation | None, name: str) -> DataFrame:
    """Download-log lines as ``node, hour, status, bytes, latency``.

    A doubled space shifts the fields after it, so time, node, method, status, bytes and latency must all
    look right; other lines are counted as ``rejected_lines`` through the observation.
    """
    logs = read_table(spark, data_dir, "log_lines").select(java_split(F.col("line")).alias("f"))
    when = F.col("f")[0]
    field = partial(F.get, "f")
    well_formed = F.coalesce(
        (F.size("f") >= 7) & field(0).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:") & (field(1) != "")
        & field(2).rlike(r"^[A-Z]+\z") & field(3).rlike(r"^[1-5][0-9][0-9]\z")
        & _digits(field(5)).isNotNull() & _digits(field(6)).isNotNull(), F.lit(False))
    obs = observation or Observation(name)
    logs = logs.observe(obs, F.count_if(~well_formed).alias("rejected_lines"))
    hour = F.concat(F.substring(when, 1, 4), F.substring(when, 6, 2), F.substring(when, 9, 2), F.substring(when, 12, 2))
    return logs.where(well_formed).select(F.col("f")[1].alias("node"), hour.alias("hour"),
                                          F.col("f")[3].alias("status"), _digits(F.col("f")[5]).alias("bytes"),
                                          _digits(F.col("f")[6]).alias("latency"))


def node_hourly_traffic(spark: SparkSession, data_dir: str, observation: Observation | None = None) -> DataFrame:
    """Per edge node (field 1) and UTC hour of the request time (field 0): requests, error
    requests (status 4xx/5xx), total bytes (field 5) and the largest latency in ms (field 6).

    Lines whose fields are missing, shifted or malformed are set aside and counted as
    ``rejected_lines`` through ``observation``.
    """
    rows = _well_formed_logs(spark, data_dir, observation, "node_hourly_traffic_rejected")
    return rows.groupBy("node", "hour").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status").rlike(r"^[45][0-9][0-9]\z")).alias("error_requests"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.max("latency").alias("max_latency_ms"))


def node_latency_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000,
                           observation: Observation | None = None) -> DataFrame:
    """Approximate p50, p95 and p99 download latency (ms) per edge node and UTC hour.

    Lines are taken as in ``node_hourly_traffic``; only numeric latencies count. Each estimate is
    an observed latency whose rank is within ``n / accuracy`` of the exact quantile's rank. The
    quantile sketches merge across tasks, so a busy node is summarised in parallel.
    """
    rows = _well_formed_logs(spark, data_dir, observation, "node_latency_rejected").where(F.col("latency").isNotNull())
    q = F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy)
    return (rows.groupBy("node", "hour").agg(F.count(F.lit(1)).alias("samples"), q.alias("q"))
            .select("node", "hour", "samples", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"),
                    F.col("q")[2].alias("p99_ms")))


def text_search_index(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """A search index over the text files: the files and lines that hold each word, in lower case.

    ``weight`` is higher the more often a word stands in the file and the fewer files hold it. The index at
    ``out`` is sorted by word across its files, so a search for one word skips all other row groups.
    """
    path = out or job_folder(spark, "text_search_index")
    lower = F.translate("line", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = tokens(read_table(spark, data_dir, "text_lines").withColumn("line", lower), keep=("file_name", "line_no"))
    # a word's lines in one file are combined within each task first
    places = words.groupBy("word", "file_name").agg(
        F.count(F.lit(1)).alias("occurrences"), F.sort_array(F.collect_set("line_no")).alias("lines")).checkpoint()
    files = places.select("file_name").distinct().count()
    held = places.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    weighed = places.join(held, "word").withColumn("weight", F.col("occurrences") * F.log(F.lit(float(files)) / F.col("files")))
    range_sorted(weighed.drop("files"), [F.col("word"), F.col("file_name")]).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
