"""Reports over install-status records (install, update and uninstall reports per device).

``install_status`` may be stored with positional column names, so jobs that the warehouse runs by
position read it through ``sources.install_status``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.cleaning import clean_null_like
from kestrel.functions.timefmt import hour_label_from_millis, utc_date_of_millis
from kestrel.operators.joins import lookup
from kestrel.operators.profiles import emptiness, load_with_counters, partition_sizes, value_counts
from kestrel.operators.ranking import with_previous
from kestrel.operators.sinks import write_by_text, write_formats
from kestrel.session import job_folder
from kestrel.sources.dictionary import dictionary_at
from kestrel.sources.install_status import POSITIONAL_NAMES, by_position, read_by_position, rename_by_position
from kestrel.sources.tables import read_table

DEFAULT_AS_OF = "2026-03-15 00:00:00"

_INSTALL_COLUMNS = ["aid", "pkgname", "uptime", "type", "country", "gpcategory", "dt"]


def _is_null_like_sql(expr: str) -> str:
    return f"({expr} IS NULL OR regexp_matches({expr}, '^[\\x00-\\x20]*$') OR lower({expr}) = 'null')"


def _null_like_sql(expr: str) -> str:
    return f"CASE WHEN {_is_null_like_sql(expr)} THEN NULL ELSE {expr} END"


# DuckDB: the six declared columns by position.
POSITIONAL_READ_SQL = "SELECT aid, pkgname, uptime, type, country, gpcategory FROM install_status"

# DuckDB: the whole table, as the archive gives it back.
INSTALL_ORC_ARCHIVE_SQL = "SELECT aid, pkgname, uptime, type, country, gpcategory, dt FROM install_status"

# DuckDB: install rows per device id with the sum of the type column.
INSTALL_SUM_BY_DEVICE_SQL = """
SELECT id, CAST(sum(number) AS BIGINT) AS total
FROM (SELECT aid AS id, type AS number FROM install_status) a GROUP BY id
"""

# DuckDB: up to five country groups with fewer than ten rows.
RARE_COUNTRY_GROUPS_SQL = """
SELECT country, count(*) AS num FROM install_status GROUP BY country HAVING count(*) < 10
ORDER BY num, country NULLS FIRST LIMIT 5
"""

# DuckDB: distinct package names after null-like cleaning, each with 1.
DISTINCT_PACKAGE_NAMES_SQL = """
SELECT DISTINCT {pkg} AS pkgname, 1 AS one FROM install_status
""".format(pkg=_null_like_sql("pkgname"))

# DuckDB: every value as text, null-like values as null.
INSTALL_STATUS_NORMALIZE_SQL = ("SELECT " + ", ".join(
    f"{_null_like_sql(f'CAST({n} AS VARCHAR)')} AS {n}" for n in _INSTALL_COLUMNS) + " FROM install_status")

# DuckDB: empty values per column (null, or blank text).
EMPTINESS_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, count(*) FILTER (WHERE {n} IS NULL"
    + (f" OR regexp_matches({n}, '^[\\x00-\\x20]*$')" if n not in ("uptime", "type") else "")
    + ") AS empty, count(*) AS total FROM install_status"
    for n in _INSTALL_COLUMNS)

# DuckDB: rows per install type value.
TYPE_VALUE_COUNTS_SQL = "SELECT type, count(*) AS cnt FROM install_status GROUP BY type"

# DuckDB: rows per UTC hour label of uptime (milliseconds) and type.
HOURLY_INSTALL_COUNTS_SQL = """
SELECT strftime(make_timestamp(uptime * 1000), '%Y%m%d%H') AS hour, type, count(*) AS cnt
FROM install_status WHERE uptime IS NOT NULL GROUP BY 1, 2
"""

# DuckDB: dictionary lines present at the cut-off, parsed with Java TAB-split rules.
_DICT_AT = """
WITH present AS (
  SELECT * FROM country_dict
  WHERE modified_at <= TIMESTAMPTZ '{as_of}+00' AND (removed_at IS NULL OR removed_at > TIMESTAMPTZ '{as_of}+00')),
parsed AS (
  SELECT file_name, line_no,
         CASE WHEN line = '' THEN [''] WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS f
  FROM present),
ent AS (SELECT f[1] AS code, f[2] AS name, file_name, line_no FROM parsed WHERE len(f) >= 2),
dict AS (SELECT code, name, file_name, line_no FROM (
           SELECT *, row_number() OVER (PARTITION BY code ORDER BY file_name DESC, line_no DESC) AS r FROM ent)
         WHERE r = 1)
"""

# DuckDB: install rows per country with the dictionary name of an equal code.
INSTALL_COUNTRY_REPORT_SQL = _DICT_AT.format(as_of=DEFAULT_AS_OF) + """
SELECT c.country, d.name, c.rows
FROM (SELECT country, count(*) AS rows FROM install_status GROUP BY country) c
LEFT JOIN dict d ON c.country = d.code
"""

# DuckDB: per report day, rows, repeated rows and rows whose uptime falls on an earlier UTC day.
INSTALL_DAILY_LOAD_STATS_SQL = """
WITH g AS (SELECT aid, pkgname, uptime, type, country, gpcategory, dt, count(*) AS n
           FROM install_status GROUP BY ALL)
SELECT dt, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - 1) AS BIGINT) AS repeated_rows,
       CAST(sum(CASE WHEN uptime IS NOT NULL
                      AND CAST(make_timestamp(uptime * 1000) AS DATE) < strptime(dt, '%Y%m%d')::DATE
                     THEN n ELSE 0 END) AS BIGINT) AS late_rows
FROM g GROUP BY dt
"""

# DuckDB: distinct non-null devices per package (exact, within the estimate's allowance).
DEVICES_PER_PACKAGE_SQL = """
SELECT pkgname, count(DISTINCT aid) AS devices_est FROM install_status
WHERE pkgname IS NOT NULL GROUP BY pkgname
"""


# DuckDB: installs, updates, uninstalls and other reports per report day and package.
PACKAGE_DAILY_TYPE_COUNTS_SQL = """
SELECT dt, pkgname, count(*) FILTER (WHERE type = 0) AS installs, count(*) FILTER (WHERE type = 1) AS updates,
       count(*) FILTER (WHERE type = 2) AS uninstalls,
       count(*) FILTER (WHERE type IS NULL OR type NOT IN (0, 1, 2)) AS other_reports
FROM install_status GROUP BY dt, pkgname
"""


# DuckDB: consecutive reports of a device (by uptime, then country) whose country differs.
DEVICE_COUNTRY_CHANGES_SQL = """
WITH r AS (SELECT aid, uptime, country FROM install_status
           WHERE uptime IS NOT NULL AND NOT {aid_null} AND NOT {country_null}),
l AS (SELECT *, lag(country) OVER (PARTITION BY aid ORDER BY uptime, country) AS prev FROM r)
SELECT aid, uptime, prev AS from_country, country AS to_country FROM l WHERE prev IS NOT NULL AND prev <> country
""".format(aid_null=_is_null_like_sql("aid"), country_null=_is_null_like_sql("country"))


# DuckDB: installs per package and UTC install day, and those whose next event of the same device
# and package is an uninstall within 7 days.
PACKAGE_CHURN_SQL = """
WITH e AS (SELECT DISTINCT aid, pkgname, uptime, type FROM install_status
           WHERE aid IS NOT NULL AND pkgname IS NOT NULL AND uptime IS NOT NULL AND type IN (0, 2)),
n AS (SELECT *, lead(type) OVER w AS next_type, lead(uptime) OVER w AS next_uptime FROM e
      WINDOW w AS (PARTITION BY aid, pkgname ORDER BY uptime, type))
SELECT pkgname, strftime(make_timestamp(uptime * 1000), '%Y-%m-%d') AS install_day, count(*) AS installs,
       count(*) FILTER (WHERE next_type = 2 AND next_uptime - uptime <= 7 * 86400000) AS churned
FROM n WHERE type = 0 GROUP BY 1, 2
"""


_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PADDING = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def _repaired_sql(column: str, source: str = "", target: str = "") -> str:
    bare = f"regexp_replace({column}, '{_PADDING}', '', 'g')"
    return f"CASE WHEN {bare} <> '' AND lower({bare}) <> 'null' THEN translate({bare}, '{source}', '{target}') END AS {column}"


# DuckDB: repaired reports, each once, without the unusable ones.
INSTALL_REPORTS_CLEAN_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT {_repaired_sql("aid", _UPPER, _LOWER)}, {_repaired_sql("pkgname")},
         CASE WHEN uptime BETWEEN 100000000 AND 99999999999 THEN uptime * 1000 ELSE uptime END AS uptime, type,
         {_repaired_sql("country", _LOWER, _UPPER)}, {_repaired_sql("gpcategory", _LOWER, _UPPER)}, dt FROM install_status)
WHERE aid IS NOT NULL AND pkgname IS NOT NULL AND uptime IS NOT NULL AND type IN (0, 1, 2)
"""


def _install(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "install_status")


def install_status_positional_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Install rows under the declared six-field schema, matched by column position."""
    return by_position(_install(spark, data_dir))


def install_orc_archive(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Archive all install reports as ORC, a folder per report day, and read the archive back by position.

    The files name their columns ``_col0`` to ``_col6``, as the warehouse does. Archiving again replaces all days.
    """
    path = out or job_folder(spark, "install_orc_archive")
    rows = read_table(spark, data_dir, "install_status").select(*_INSTALL_COLUMNS)
    stored = [f"_col{i}" for i in range(len(_INSTALL_COLUMNS))]
    write_by_text(rows.toDF(*stored), path, stored[-1])
    return read_by_position(spark, path, "orc", rows.schema)


def install_sum_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the ``type`` column (position 3) per device id (position 0), via a derived table."""
    named = rename_by_position(_install(spark, data_dir), POSITIONAL_NAMES)
    return spark.sql(
        "SELECT id, CAST(sum(number) AS BIGINT) AS total "
        "FROM (SELECT id, page, timetemp, number, country, detaill, date FROM {t}) a GROUP BY id",
        t=named)


def rare_country_groups(rows: DataFrame, below: int = 10, limit: int = 5) -> DataFrame:
    """Up to ``limit`` country groups with fewer than ``below`` rows, smallest first."""
    counts = rows.groupBy("country").agg(F.count(F.lit(1)).alias("num"))
    return (counts.where(F.col("num") < below)
            .orderBy(F.col("num").asc(), F.col("country").asc_nulls_first())
            .limit(limit))


def rare_country_groups_export(spark: SparkSession, data_dir: str, below: int = 10, limit: int = 5,
                               out: str | None = None) -> DataFrame:
    """Rare country groups, computed once and saved as ORC, JSON and Parquet under ``out``."""
    rows = rename_by_position(_install(spark, data_dir), POSITIONAL_NAMES)
    rare = rare_country_groups(rows, below, limit)
    paths = write_formats(rare, out or job_folder(spark, "rare_country_groups_export"))
    return spark.read.parquet(paths["parquet"])


def distinct_package_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned package names (column 1), each paired with the constant 1."""
    pkg = _install(spark, data_dir)
    first = pkg.columns[1]
    return (pkg.select(clean_null_like(pkg[first]).alias("pkgname")).distinct()
            .select("pkgname", F.lit(1).alias("one")))


def install_status_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value as text, null-like values replaced by null, others untouched."""
    rows = _install(spark, data_dir)
    return rows.select(*[clean_null_like(rows[c].cast("string")).alias(c) for c in rows.columns])


def emptiness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or blank values per install-status column, with the row count."""
    return emptiness(_install(spark, data_dir))


def type_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per install type value, unexpected values and null included."""
    return value_counts(_install(spark, data_dir), "type")


def hourly_install_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per UTC hour label ``yyyyMMddHH`` of uptime (read as milliseconds) and type."""
    rows = _install(spark, data_dir).where(F.col("uptime").isNotNull())
    return (rows.groupBy(hour_label_from_millis(F.col("uptime")).alias("hour"), "type")
            .agg(F.count(F.lit(1)).alias("cnt")))


def install_country_report(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rows per install country code with the dictionary name of that exact code.

    Counting happens first, so the lookup joins one row per country to a broadcast dictionary.
    """
    counts = _install(spark, data_dir).groupBy("country").agg(F.count(F.lit(1)).alias("rows"))
    names = dictionary_at(read_table(spark, data_dir, "country_dict"), as_of).select("code", "name")
    return lookup(counts, names, "country", "code").select("country", "name", "rows")


def install_daily_load_stats(spark: SparkSession, data_dir: str, out: str | None = None,
                             observation: Observation | None = None) -> DataFrame:
    """Load install_status into a table partitioned by report day and return, as a side result of
    the same pass, per day: rows, repeated rows and late rows (uptime on an earlier UTC date).

    With an ``observation``, the load's overall row count is also reported as ``rows``.
    """
    rows = _install(spark, data_dir)
    if observation is not None:
        rows = rows.observe(observation, F.count(F.lit(1)).alias("rows"))
    base = out or job_folder(spark, "install_daily_load")
    return load_with_counters(rows, f"{base}/table", "dt", "uptime")


def approx_distinct_devices_per_package(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct devices per package from a HyperLogLog sketch per package.

    The sketch stays a short exact list while a package has few devices and grows to at most
    2^lg_k registers (about 0.8% relative error at the default), so millions of small packages
    cost little memory and a hot package costs a fixed amount. Sketches merge across tasks.
    """
    rows = _install(spark, data_dir).where(F.col("pkgname").isNotNull())
    sketches = rows.groupBy("pkgname").agg(F.hll_sketch_agg("aid", lg_k).alias("s"))
    return sketches.select("pkgname", F.hll_sketch_estimate("s").cast("bigint").alias("devices_est"))


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in each input partition of install_status and the partition count."""
    return partition_sizes(_install(spark, data_dir))


def package_daily_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report day and package (as written, null a group): installs, updates, uninstalls and
    reports of any other or missing type, in one partial-then-final aggregation."""
    rows = _install(spark, data_dir)
    t = F.col("type")
    return rows.groupBy("dt", "pkgname").agg(
        F.count_if(t == 0).alias("installs"), F.count_if(t == 1).alias("updates"),
        F.count_if(t == 2).alias("uninstalls"),
        F.count_if(t.isNull() | ~t.isin(0, 1, 2)).alias("other_reports"))


def device_country_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whose country differs from the same device's previous report (by uptime, then
    country), with both codes as written. Rows with a null-like device or country, or no uptime,
    are left out. The busiest device is handled like any other (see ``with_previous``)."""
    rows = _install(spark, data_dir).where(F.col("uptime").isNotNull()).select(
        clean_null_like("aid").alias("aid"), "uptime", clean_null_like("country").alias("country"))
    rows = rows.where(F.col("aid").isNotNull() & F.col("country").isNotNull())
    paired = with_previous(rows, "aid", [F.col("uptime").asc(), F.col("country").asc()], ["country"])
    changed = paired.where(F.col("prev_country").isNotNull() & (F.col("prev_country") != F.col("country")))
    return changed.select("aid", "uptime", F.col("prev_country").alias("from_country"),
                          F.col("country").alias("to_country"))


def package_churn_by_day(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Installs per package and UTC install day, and how many were churned: the next install or
    uninstall event of the same device and package (by uptime, installs first on ties) is an
    uninstall at most ``days`` later.

    Exact repeats are collapsed first. The "next event" comes from ``with_previous`` over the
    reversed order, so a busy device or package is never gathered in one task.
    """
    rows = (_install(spark, data_dir)
            .where(F.col("aid").isNotNull() & F.col("pkgname").isNotNull() & F.col("uptime").isNotNull()
                   & F.col("type").isin(0, 2))
            .select("aid", "pkgname", "uptime", "type").distinct()
            .withColumn("_device_package", F.struct("aid", "pkgname")))
    paired = with_previous(rows, "_device_package", [F.col("uptime").desc(), F.col("type").desc()],
                           ["type", "uptime"], prefix="next_")
    installs = paired.where(F.col("type") == 0)
    churned = (F.col("next_type") == 2) & (F.col("next_uptime") - F.col("uptime") <= F.lit(days * 86400000))
    day = F.date_format(utc_date_of_millis(F.col("uptime")), "yyyy-MM-dd")
    return installs.groupBy("pkgname", day.alias("install_day")).agg(
        F.count(F.lit(1)).alias("installs"), F.count_if(churned).alias("churned"))


def install_update_lag(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per package: installs, how many were next followed by an update of the same device and
    package (by uptime, then type), and the approximate median and 90th percentile of that delay
    in milliseconds (each an observed delay within ``n / accuracy`` of the exact rank).

    Exact repeats are collapsed first; events of any type 0, 1 or 2 break the pairing, so an
    uninstall or reinstall before the update means that install was not updated.
    """
    rows = (_install(spark, data_dir)
            .where(F.col("aid").isNotNull() & F.col("pkgname").isNotNull() & F.col("uptime").isNotNull()
                   & F.col("type").isin(0, 1, 2))
            .select("aid", "pkgname", "uptime", "type").distinct()
            .withColumn("_device_package", F.struct("aid", "pkgname")))
    paired = with_previous(rows, "_device_package", [F.col("uptime").desc(), F.col("type").desc()],
                           ["type", "uptime"], prefix="next_")
    installs = paired.where(F.col("type") == 0)
    lag = F.when(F.col("next_type") == 1, F.col("next_uptime") - F.col("uptime"))
    q = F.percentile_approx(lag, [0.5, 0.9], accuracy)
    return (installs.groupBy("pkgname")
            .agg(F.count(F.lit(1)).alias("installs"), F.count(lag).alias("updated"), q.alias("q"))
            .select("pkgname", "installs", "updated", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms")))


def install_reports_clean(spark: SparkSession, data_dir: str, quarantine_out: str | None = None) -> DataFrame:
    """The clean install table: repaired reports, each once; unusable ones go to a quarantine folder as they came.

    Texts lose blanks and control characters at both ends, and null-like ones become null; device ids are in lower
    case, countries and categories in upper case; times in seconds become milliseconds. A report without device,
    package, time or known type is unusable. Cleaning the result again changes nothing.
    """
    def repaired(column: str, source: str = "", target: str = "") -> F.Column:
        return F.translate(clean_null_like(F.regexp_replace(column, _PADDING, "")), source, target)

    time = F.when(F.col("uptime").between(100_000_000, 99_999_999_999), F.col("uptime") * 1000).otherwise(F.col("uptime"))
    rows = _install(spark, data_dir).select(*_INSTALL_COLUMNS)
    fixed = rows.select(F.struct(*rows.columns).alias("original"), F.struct(
        repaired("aid", _UPPER, _LOWER).alias("aid"), repaired("pkgname").alias("pkgname"), time.alias("uptime"), "type",
        repaired("country", _LOWER, _UPPER).alias("country"), repaired("gpcategory", _LOWER, _UPPER).alias("gpcategory"), "dt").alias("r"))
    usable = (F.col("r.aid").isNotNull() & F.col("r.pkgname").isNotNull() & F.col("r.uptime").isNotNull()
              & F.coalesce(F.col("r.type").isin(0, 1, 2), F.lit(False)))
    fixed.where(~usable).select("original.*").write.mode("overwrite").parquet(
        quarantine_out or job_folder(spark, "install_reports_quarantine"))
    return fixed.where(usable).select("r.*").distinct()
