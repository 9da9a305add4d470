"""Topic records matched against the country dictionary, typed messages, publishing.

Dictionary matching runs as a stream over the record table; the other reports are computed from the
table at once, and ``kestrel.streaming`` runs the same logic per micro-batch on a live stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.joins import broadcast_if_small
from kestrel.operators.matching import dictionary_arrivals, token_tick_counts
from kestrel.session import job_folder
from kestrel.sources import topics
from kestrel.sources.dictionary import dictionary_at
from kestrel.sources.tables import read_table
from kestrel.streaming.sources import RECORD_SCHEMA, data_stream
from kestrel.streaming.topic_streams import RecordTimeDictionary, match_batches, match_ticks, running_totals

STREAM_START = "2026-03-01 00:00:00"
DEFAULT_AS_OF = "2026-03-15 00:00:00"
DEFAULT_CODES = ("NA", "ZZ", "na", "NA")

_DICT_PARSE = """
parsed AS (
  SELECT file_name, line_no, modified_at, removed_at,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM country_dict),
ent AS (SELECT f[1] AS code, f[2] AS name, file_name, line_no, modified_at, removed_at FROM parsed WHERE len(f) >= 2)
"""

# DuckDB: the dictionary at the cut-off, last line per code winning.
COUNTRY_DICTIONARY_SQL = "WITH " + _DICT_PARSE + """
SELECT code, name, file_name, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY file_name DESC, line_no DESC) AS r FROM ent
  WHERE modified_at <= TIMESTAMPTZ '2026-03-15 00:00:00+00'
    AND (removed_at IS NULL OR removed_at > TIMESTAMPTZ '2026-03-15 00:00:00+00'))
WHERE r = 1
"""

# DuckDB: the literal code list looked up in the dictionary.
CODE_LIST_LOOKUP_SQL = "WITH " + _DICT_PARSE + """,
d AS (SELECT code, name FROM (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY file_name DESC, line_no DESC) AS r FROM ent
  WHERE modified_at <= TIMESTAMPTZ '2026-03-15 00:00:00+00'
    AND (removed_at IS NULL OR removed_at > TIMESTAMPTZ '2026-03-15 00:00:00+00')) WHERE r = 1),
c AS (SELECT * FROM (VALUES (1, 'NA'), (2, 'ZZ'), (3, 'na'), (4, 'NA')) v(pos, code))
SELECT CAST(c.pos AS INTEGER) AS pos, c.code, d.name FROM c LEFT JOIN d ON c.code = d.code
"""

_RECORDS = """
recs AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_messages
         WHERE topic IN ('install-codes-a', 'install-codes-b', 'install-codes-c') AND partition BETWEEN 0 AND 7),
vals AS (SELECT timestamp, decode(value) AS v FROM recs WHERE value IS NOT NULL),
toks AS (SELECT timestamp, unnest(CASE WHEN v = '' THEN [''] WHEN rtrim(v, ' ') = '' THEN []::VARCHAR[]
                                       ELSE string_split(rtrim(v, ' '), ' ') END) AS token FROM vals)
"""

# DuckDB: every install-code record once, key and value as text.
TOPIC_UNION_READ_SQL = """
SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", decode(key) AS key,
       decode(value) AS value, timestamp
FROM topic_messages
WHERE topic IN ('install-codes-a', 'install-codes-b', 'install-codes-c') AND partition BETWEEN 0 AND 7
"""

# DuckDB: matched and unmatched tokens per 5-second tick, dictionary taken at the stream start.
MATCH_PER_BATCH_SQL = "WITH " + _DICT_PARSE + "," + _RECORDS + """,
codes AS (SELECT DISTINCT code FROM ent WHERE modified_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00'
          AND (removed_at IS NULL OR removed_at > TIMESTAMPTZ '2026-03-01 00:00:00+00'))
SELECT make_timestamp((epoch_us(timestamp) // 5000000) * 5000000) AS tick_start,
       count(*) FILTER (WHERE c.code IS NOT NULL) AS matched,
       count(*) FILTER (WHERE t.token IS NOT NULL AND c.code IS NULL) AS unmatched
FROM (SELECT timestamp, token FROM toks UNION ALL SELECT timestamp, NULL FROM vals) t
LEFT JOIN codes c ON t.token = c.code GROUP BY 1
"""

# DuckDB: matched and unmatched totals, each record checked against the dictionary of its 10-second period.
MATCH_RUNNING_SQL = "WITH " + _DICT_PARSE + "," + _RECORDS + """,
p AS (SELECT token, make_timestamp((epoch_us(timestamp) // 10000000) * 10000000)::TIMESTAMPTZ AS t FROM toks),
m AS (SELECT p.token, p.t, EXISTS (SELECT 1 FROM ent e WHERE e.code = p.token AND e.modified_at <= p.t
                                   AND (e.removed_at IS NULL OR e.removed_at > p.t)) AS hit FROM p)
SELECT count(*) FILTER (WHERE hit) AS matched, count(*) FILTER (WHERE NOT hit) AS unmatched FROM m
"""

# DuckDB: typed messages decoded (only checks the decoded rows that DuckDB can parse alike).
TYPED_MESSAGE_DECODE_SQL = r"""
WITH r AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", value FROM topic_messages
           WHERE topic = 'typed-records' AND value IS NOT NULL),
t AS (SELECT partition, "offset", trim(try(decode(value)), ' ' || chr(9) || chr(10) || chr(13)) AS body FROM r),
j AS (SELECT partition, "offset", TRY_CAST(body AS JSON) AS doc FROM t WHERE starts_with(body, '{'))
SELECT partition, "offset",
       CASE WHEN json_type(doc, '$.value') IN ('BIGINT', 'UBIGINT')
             AND TRY_CAST(doc ->> '$.value' AS BIGINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(doc ->> '$.value' AS INTEGER) END AS value,
       CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN doc ->> '$.name' END AS name
FROM j WHERE doc IS NOT NULL AND json_type(doc) = 'OBJECT'
"""

_ARRIVALS = """
arr AS (SELECT make_timestamp((epoch_us(greatest(modified_at, TIMESTAMPTZ '2026-03-01 00:00:00+00')) // 10000000)
                              * 10000000) AS tick_start, code, name, file_name, line_no FROM ent),
cnt AS (SELECT make_timestamp((epoch_us(timestamp) // 10000000) * 10000000) AS tick_start, token AS code,
               count(*) AS cnt FROM toks GROUP BY 1, 2)
"""

# DuckDB: per 10-second tick and code, the token count and the names of dictionary lines arriving then.
STREAM_COGROUP_SQL = "WITH " + _DICT_PARSE + "," + _RECORDS + "," + _ARRIVALS + """,
names AS (SELECT tick_start, code, list(name ORDER BY file_name, line_no) AS names FROM arr GROUP BY 1, 2)
SELECT coalesce(c.tick_start, n.tick_start) AS tick_start, coalesce(c.code, n.code) AS code,
       CASE WHEN c.cnt IS NULL THEN []::BIGINT[] ELSE [c.cnt] END AS counts,
       coalesce(n.names, []::VARCHAR[]) AS names
FROM cnt c FULL JOIN names n ON c.tick_start = n.tick_start AND c.code = n.code
"""

# DuckDB: token counts paired with dictionary lines of the same code and tick.
STREAM_JOIN_SQL = "WITH " + _DICT_PARSE + "," + _RECORDS + "," + _ARRIVALS + """
SELECT c.tick_start, c.code, c.cnt, a.name FROM cnt c JOIN arr a ON c.tick_start = a.tick_start AND c.code = a.code
"""

# DuckDB: per assigned install-code partition, records, offsets and unread records (nothing committed).
TOPIC_PARTITION_LAG_SQL = """
SELECT topic, partition, count(DISTINCT "offset") AS records, min("offset") AS first_offset,
       max("offset") AS last_offset, CAST(NULL AS BIGINT) AS committed, count(DISTINCT "offset") AS unread
FROM topic_messages
WHERE topic IN ('install-codes-a', 'install-codes-b', 'install-codes-c') AND partition BETWEEN 0 AND 7
GROUP BY topic, partition
"""

# DuckDB: one keyless message per log line.
TOPIC_PUBLISH_SQL = "SELECT 'download-logs' AS topic, CAST(NULL AS BLOB) AS key, encode(line) AS value FROM log_lines"


def _dict_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_dict")


def _code_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.install_code_records(read_table(spark, data_dir, "topic_messages"))


def _code_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The install-code records as a stream; one delivered again, also in a later batch, counts once."""
    return topics.install_code_records(data_stream(spark, data_dir, "topic_messages", RECORD_SCHEMA, max_files_per_trigger))


def country_dictionary_load(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                            observation: Observation | None = None) -> DataFrame:
    """The dictionary at ``as_of``: one row per code with the name and place of its last line.

    Lines with fewer than two fields are skipped and counted as ``skipped_lines`` in ``observation``.
    """
    obs = observation or Observation("dictionary_skipped")
    return dictionary_at(_dict_lines(spark, data_dir), as_of, obs)


def code_list_lookup(spark: SparkSession, data_dir: str, codes=DEFAULT_CODES, slices: int = 4,
                     as_of: str = DEFAULT_AS_OF, view: str = "codes") -> DataFrame:
    """Look up a literal list of codes in the broadcast dictionary, keeping list order as ``pos``.

    The list is spread over ``slices`` partitions as a literal array indexed by a range, named as
    a temporary SQL view, and joined to the dictionary.
    """
    literal = F.array(*[F.lit(c) for c in codes])
    listed = spark.range(0, len(codes), 1, slices).select(
        (F.col("id") + 1).cast("int").alias("pos"), F.element_at(literal, (F.col("id") + 1).cast("int")).alias("code"))
    listed.createOrReplaceTempView(view)
    names = broadcast_if_small(dictionary_at(_dict_lines(spark, data_dir), as_of).select(
        F.col("code").alias("d_code"), "name"))
    looked = spark.sql(f"SELECT pos, code FROM {view}")
    return looked.join(names, looked["code"] == names["d_code"], "left").select("pos", "code", "name")


def topic_union_read(spark: SparkSession, data_dir: str, starting_offsets: dict | None = None) -> DataFrame:
    """The 24 assigned install-code partitions as one table of text records, each record once."""
    recs = topics.install_code_records(read_table(spark, data_dir, "topic_messages"), starting_offsets)
    return topics.as_text(recs)


def topic_dictionary_match_per_batch(spark: SparkSession, data_dir: str, at: str = STREAM_START,
                                     tick_seconds: int = 5) -> DataFrame:
    """Matched and unmatched token counts per 5-second tick of the record stream, dictionary taken once at ``at``."""
    base = job_folder(spark, "topic_dictionary_match_per_batch", fresh=True)
    codes = dictionary_at(_dict_lines(spark, data_dir), at).select("code")
    return match_ticks(_code_stream(spark, data_dir), codes, f"{base}/output", f"{base}/checkpoint", tick_seconds)


def topic_dictionary_match_running(spark: SparkSession, data_dir: str, reload_seconds: int = 10,
                                   out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Matched and unmatched totals of the record stream, as reported after its last batch.

    Each record is checked against the dictionary of its ``reload_seconds`` period. With ``out``, a further
    run goes on from the totals and the records of the last one; ``out/output`` holds the report of every batch.
    """
    base = out or job_folder(spark, "topic_dictionary_match_running", fresh=True)
    dictionary = RecordTimeDictionary(lambda: _dict_lines(spark, data_dir), reload_seconds)
    reports = running_totals(match_batches(_code_stream(spark, data_dir, max_files_per_trigger), dictionary,
                                           f"{base}/output", f"{base}/checkpoint"))
    return reports.agg(*[F.coalesce(F.max_by(c, "batch_id"), F.lit(0)).cast("bigint").alias(c) for c in ("matched", "unmatched")])


def stream_dictionary_cogroup(spark: SparkSession, data_dir: str, tick_seconds: int = 10) -> DataFrame:
    """Per tick and code: that tick's token count (a one-element list, or empty) and the names of
    dictionary lines arriving in the same tick (in file and line order, or empty)."""
    counts = token_tick_counts(_code_records(spark, data_dir), tick_seconds)
    names = (dictionary_arrivals(_dict_lines(spark, data_dir), tick_seconds)
             .groupBy("tick_start", "code")
             .agg(F.sort_array(F.collect_list(F.struct("file_name", "line_no", "name"))).alias("_n")))
    joined = counts.join(names, ["tick_start", "code"], "full")
    return joined.select("tick_start", "code",
                         F.when(F.col("cnt").isNull(), F.array().cast("array<bigint>"))
                         .otherwise(F.array(F.col("cnt"))).alias("counts"),
                         F.coalesce(F.transform("_n", lambda s: s["name"]), F.array().cast("array<string>"))
                         .alias("names"))


def stream_dictionary_join(spark: SparkSession, data_dir: str, tick_seconds: int = 10) -> DataFrame:
    """Per tick, each token count paired with each dictionary line of the same code arriving then."""
    counts = token_tick_counts(_code_records(spark, data_dir), tick_seconds)
    lines = dictionary_arrivals(_dict_lines(spark, data_dir), tick_seconds)
    return counts.join(lines, ["tick_start", "code"], "inner").select("tick_start", "code", "cnt", "name")


def typed_message_decode(spark: SparkSession, data_dir: str, quarantine_out: str | None = None) -> DataFrame:
    """Typed ``{value, name}`` messages decoded; undecodable records go to a quarantine folder."""
    decoded, bad = topics.typed_messages(read_table(spark, data_dir, "topic_messages"))
    bad.write.mode("overwrite").parquet(quarantine_out or job_folder(spark, "typed_message_quarantine"))
    return decoded


def topic_publish(spark: SparkSession, data_dir: str, topic: str = "download-logs",
                  servers: str | None = None) -> DataFrame:
    """Every download-log line as a keyless text message; sent to the broker when ``servers`` is given."""
    msgs = topics.messages(read_table(spark, data_dir, "log_lines"), topic, "line")
    if servers:
        topics.publish(msgs, servers)
    return msgs


def topic_partition_lag(spark: SparkSession, data_dir: str, committed: dict | None = None) -> DataFrame:
    """Per assigned install-code partition: distinct records, first and last offset, the committed
    offset given in ``committed`` (``{topic: {partition: offset}}``, the next offset to read) and
    how many records at or after it are still unread (all of them when nothing is committed)."""
    recs = topics.install_code_records(read_table(spark, data_dir, "topic_messages")).select(
        "topic", "partition", "offset")
    marks = [(t, int(p), int(o)) for t, parts in (committed or {}).items() for p, o in parts.items()]
    if marks:
        given = spark.createDataFrame(marks, "topic string, partition int, committed bigint")
        # one row per assigned partition at most, so the broadcast side is bounded by the assignment
        recs = recs.join(F.broadcast(given), ["topic", "partition"], "left")
    else:
        recs = recs.withColumn("committed", F.lit(None).cast("bigint"))
    unread = F.col("committed").isNull() | (F.col("offset") >= F.col("committed"))
    return recs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"), F.max("committed").alias("committed"),
        F.count_if(unread).alias("unread"))
