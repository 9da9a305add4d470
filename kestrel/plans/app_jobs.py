"""Queries over app records kept as JSON lines (``app_json``: file_name, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.ranking import top_k
from kestrel.operators.sinks import write_single_text_file
from kestrel.session import job_folder, shared_folder
from kestrel.sources import app_json
from kestrel.sources.tables import read_table

# DuckDB: parsed app records (JSON objects only; strings and integers by JSON type).
_RECORDS = r"""
WITH l AS (SELECT file_name, line, trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS body FROM app_json),
j AS (SELECT file_name, TRY_CAST(body AS JSON) AS doc FROM l
      WHERE NOT regexp_matches(line, '^[\x00-\x20]*$') AND starts_with(body, '{')),
recs AS (
  SELECT file_name,
    CASE WHEN json_type(doc, '$.country') = 'VARCHAR' THEN doc ->> '$.country' END AS country,
    CASE WHEN json_type(doc, '$.gpcategory') = 'VARCHAR' THEN doc ->> '$.gpcategory' END AS gpcategory,
    CASE WHEN json_type(doc, '$.pkname') = 'VARCHAR' THEN doc ->> '$.pkname' END AS pkname,
    CASE WHEN json_type(doc, '$.num') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(doc ->> '$.num' AS BIGINT) END AS num
  FROM j WHERE doc IS NOT NULL AND json_type(doc) = 'OBJECT')
"""

# DuckDB: parsed app records.
APP_JSON_LOAD_SQL = _RECORDS + "SELECT file_name, country, gpcategory, pkname, num FROM recs"

# DuckDB: raw lines.
APP_JSON_AS_RAW_LINES_SQL = "SELECT line FROM app_json"

# DuckDB: records with num below 25.
APP_NUM_BELOW_SQL = _RECORDS + "SELECT pkname, country, num FROM recs WHERE num < 25"

# DuckDB: name and num plus one.
APP_NUM_PLUS_ONE_SQL = _RECORDS + "SELECT pkname, num + 1 AS num_plus_one FROM recs"

# DuckDB: records whose name matches %lum%.
APP_NAME_LIKE_SQL = _RECORDS + "SELECT pkname, country, gpcategory, num FROM recs WHERE pkname LIKE '%lum%'"

# DuckDB: records per category.
APP_CATEGORY_COUNTS_SQL = _RECORDS + "SELECT gpcategory, count(*) AS cnt FROM recs GROUP BY gpcategory"

# DuckDB: first 20 records in field order, nulls first.
APP_PREVIEW_SQL = _RECORDS + """
SELECT CAST(row_number() OVER (ORDER BY pkname NULLS FIRST, country NULLS FIRST, gpcategory NULLS FIRST,
                                  num NULLS FIRST) AS INTEGER) AS pos, pkname, country, gpcategory, num
FROM recs ORDER BY pos LIMIT 20
"""


def _records(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return app_json.records(app_json.classify_lines(read_table(spark, data_dir, "app_json")), keep)


def app_json_load(spark: SparkSession, data_dir: str, quarantine_out: str | None = None,
                  print_schema: bool = True) -> DataFrame:
    """Typed app records with their file name; malformed lines are written to a quarantine folder.

    The schema printed is the one inferred from the records, with fields that the result leaves out.
    All lines are parsed once; records, quarantine and schema come from the parsed ones.
    """
    shared_folder(spark)
    parsed = app_json.classify_lines(read_table(spark, data_dir, "app_json")).checkpoint()
    recs, bad = app_json.records(parsed, ("file_name",)), app_json.quarantine(parsed)
    bad.write.mode("overwrite").parquet(quarantine_out or job_folder(spark, "app_json_quarantine"))
    if print_schema:
        print(app_json.inferred_schema(parsed))
    return recs


def app_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the app records with its type, how often it is missing and how often it has another type."""
    return app_json.field_types(read_table(spark, data_dir, "app_json"))


def app_json_as_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON files as raw text lines under a declared one-column schema."""
    return app_json.raw_lines(read_table(spark, data_dir, "app_json"))


def app_num_below(spark: SparkSession, data_dir: str, bound: int = 25) -> DataFrame:
    """Records whose ``num`` is below ``bound``."""
    return _records(spark, data_dir).where(F.col("num") < bound).select("pkname", "country", "num")


def app_num_plus_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's name and ``num + 1``."""
    return _records(spark, data_dir).select("pkname", (F.col("num") + 1).alias("num_plus_one"))


def app_name_like(spark: SparkSession, data_dir: str, pattern: str = "%lum%", view: str = "apps") -> DataFrame:
    """Records whose name matches a SQL LIKE pattern (``%`` any run, ``_`` one character, no
    escape character: a backslash matches itself), queried through a named temporary view."""
    _records(spark, data_dir).createOrReplaceTempView(view)
    # Spark escapes with a backslash unless told otherwise; name a control character the pattern lacks
    escape = next(c for c in map(chr, range(1, 32)) if c not in pattern)
    return spark.sql(f"SELECT pkname, country, gpcategory, num FROM {view} WHERE pkname LIKE :pattern ESCAPE '{escape}'",
                     args={"pattern": pattern})


def app_category_counts_single_file(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Records per category, also written as one ``[gpcategory,cnt]`` text file."""
    shared_folder(spark)
    counts = _records(spark, data_dir).groupBy("gpcategory").agg(F.count(F.lit(1)).alias("cnt")).checkpoint()
    write_single_text_file(counts, out or job_folder(spark, "app_category_counts"), ["gpcategory", "cnt"])
    return counts


def app_preview(spark: SparkSession, data_dir: str, n: int = 20, show: bool = True) -> DataFrame:
    """The first ``n`` records in field order (nulls first), printed with their schema."""
    recs = _records(spark, data_dir).select("pkname", "country", "gpcategory", "num")
    order = [F.col(c).asc_nulls_first() for c in ("pkname", "country", "gpcategory", "num")]
    shared_folder(spark)
    head = top_k(recs, order, n).checkpoint()      # printed and returned from one run
    if show:
        head.printSchema()
        head.show(n, truncate=False)
    return head
