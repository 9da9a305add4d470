"""Jobs over the wide-column cell store: counts as cells, bulk export, upserts, scans, decoding.

``cell_log`` is the store's write log. Jobs that write put their loads in a store folder under
the shared folder unless a ``store`` is given.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.cells import decode_int, decode_int32, decode_utf8, encode_int64, encode_utf8
from kestrel.operators.batched_writer import ParquetFolderWriter, deliver_in_batches
from kestrel.operators.cells import (current_cells, decode_typed, device_rows, key_range,
                                     read_store, row_values, rows_to_cells, write_load)
from kestrel.operators.ranking import with_positions
from kestrel.session import job_folder, shared_folder
from kestrel.sources.tables import read_table
from kestrel.streaming.runner import read_or_empty

# DuckDB: current value of every cell (greatest version, then greatest value).
CELL_LATEST_VALUES_SQL = """
SELECT rowkey, family, qualifier, max(struct_pack(version := version, value := value)).value AS value, max(version) AS version
FROM cell_log GROUP BY rowkey, family, qualifier
"""

_INT_SQL = """CASE octet_length({v})
  WHEN 8 THEN CAST(CASE WHEN ('0x' || hex({v}))::UBIGINT >= 9223372036854775808
                        THEN ('0x' || hex({v}))::UBIGINT::HUGEINT - 18446744073709551616
                        ELSE ('0x' || hex({v}))::UBIGINT::HUGEINT END AS BIGINT)
  WHEN 4 THEN CAST(CASE WHEN ('0x' || hex({v}))::UBIGINT >= 2147483648
                        THEN ('0x' || hex({v}))::UBIGINT::HUGEINT - 4294967296
                        ELSE ('0x' || hex({v}))::UBIGINT::HUGEINT END AS BIGINT) END"""

# DuckDB: current cf1:count per row key, decoded as a 4- or 8-byte integer.
CELL_FULL_SCAN_SQL = """
WITH cur AS (SELECT rowkey, family, qualifier, max(struct_pack(version := version, value := value)).value AS value
             FROM cell_log GROUP BY ALL)
SELECT rowkey, max(CASE WHEN family = 'cf1' AND qualifier = 'count' THEN {dec} END) AS count
FROM cur GROUP BY rowkey
""".format(dec=_INT_SQL.format(v="value"))

# DuckDB: current cf1 cells with 'pkg_a' <= rowkey < 'pkg_n', numbered by rowkey, qualifier.
CELL_RANGE_SCAN_SQL = """
WITH cur AS (SELECT rowkey, qualifier, max(struct_pack(version := version, value := value)).value AS value, max(version) AS version
             FROM cell_log WHERE family = 'cf1' AND rowkey >= 'pkg_a' AND rowkey < 'pkg_n' GROUP BY ALL)
SELECT rowkey, qualifier, value, version, row_number() OVER (ORDER BY rowkey, qualifier) AS pos FROM cur
"""

# DuckDB: one typed row per device row key.
DEVICE_PROFILE_SQL = """
WITH cur AS (SELECT rowkey, family, qualifier, max(struct_pack(version := version, value := value)).value AS value
             FROM cell_log WHERE starts_with(rowkey, 'u_') GROUP BY ALL)
SELECT substr(rowkey, 3) AS device,
       max(CASE WHEN family = 'cf1' AND qualifier = 'country' THEN decode(value) END) AS country,
       max(CASE WHEN family = 'cf2' AND qualifier = 'last_pkg' THEN decode(value) END) AS last_pkg,
       CAST(max(CASE WHEN family = 'cf1' AND qualifier = 'installs' AND octet_length(value) = 4
                THEN {dec} END) AS INTEGER) AS installs
FROM cur GROUP BY rowkey
""".format(dec=_INT_SQL.format(v="value"))

# DuckDB: every write decoded by its qualifier's declared type.
CELL_DECODE_TYPED_SQL = """
SELECT rowkey, family, qualifier, version, CAST(octet_length(value) AS INTEGER) AS width,
       CASE WHEN qualifier = 'count' THEN {dec}
            WHEN qualifier = 'installs' AND octet_length(value) = 4 THEN {dec} END AS int_value,
       CASE WHEN qualifier IN ('country', 'last_pkg') THEN try(decode(value)) END AS text_value
FROM cell_log
""".format(dec=_INT_SQL.format(v="value"))

# DuckDB: package row counts as 8-byte cells under 'pkg_' row keys.
PACKAGE_COUNT_CELLS_SQL = """
SELECT 'pkg_' || pkgname AS rowkey, 'cf1' AS family, 'count' AS qualifier,
       unhex(lpad(hex(count(*)), 16, '0')) AS value
FROM install_status WHERE pkgname IS NOT NULL GROUP BY pkgname
"""

# DuckDB: device cells of install rows, one per (rowkey, family, qualifier, version).
INSTALL_BULK_EXPORT_SQL = """
WITH d AS (SELECT * FROM install_status
           WHERE aid IS NOT NULL AND NOT regexp_matches(aid, '^[\\x00-\\x20]*$') AND uptime IS NOT NULL),
c AS (SELECT 'u_' || aid AS rowkey, 'pkgname' AS qualifier, uptime AS version, encode(pkgname) AS value FROM d WHERE pkgname IS NOT NULL
      UNION ALL
      SELECT 'u_' || aid, 'country', uptime, encode(country) FROM d WHERE country IS NOT NULL)
SELECT rowkey, 'cf1' AS family, qualifier, version, max(value) AS value FROM c GROUP BY ALL
"""

# DuckDB: cell_log plus last-package cells of install rows, current value per cell.
CELL_UPSERT_LAST_PACKAGE_SQL = """
WITH n AS (SELECT 'u_' || aid AS rowkey, 'cf2' AS family, 'last_pkg' AS qualifier, encode(pkgname) AS value,
                  uptime AS version
           FROM install_status
           WHERE aid IS NOT NULL AND NOT regexp_matches(aid, '^[\\x00-\\x20]*$')
             AND pkgname IS NOT NULL AND uptime IS NOT NULL),
a AS (SELECT rowkey, family, qualifier, value, version FROM cell_log UNION ALL SELECT * FROM n)
SELECT rowkey, family, qualifier, max(struct_pack(version := version, value := value)).value AS value, max(version) AS version
FROM a GROUP BY rowkey, family, qualifier
"""

# DuckDB: site cells delivered to the writer.
CELL_BATCHED_WRITE_SQL = """
WITH s AS (SELECT 'site_' || CAST(site_id AS VARCHAR) AS rowkey, epoch_us(created_at) // 1000 AS version, md5, host, url
           FROM site_registry)
SELECT rowkey, 'cf1' AS family, 'md5' AS qualifier, encode(md5) AS value, version FROM s WHERE md5 IS NOT NULL
UNION ALL SELECT rowkey, 'cf1', 'host', encode(host), version FROM s WHERE host IS NOT NULL
UNION ALL SELECT rowkey, 'cf1', 'url', encode(url), version FROM s WHERE url IS NOT NULL
"""


# DuckDB: cells whose value at the end of a period is not the one at its start.
CELL_STORE_CHANGES_SQL = """
WITH l AS (SELECT * FROM cell_log WHERE version <= 1773446400000),
n AS (SELECT DISTINCT ON (rowkey, family, qualifier) * FROM l ORDER BY rowkey, family, qualifier, version DESC, value DESC),
o AS (SELECT DISTINCT ON (rowkey, family, qualifier) * FROM l WHERE version <= 1772841600000
      ORDER BY rowkey, family, qualifier, version DESC, value DESC)
SELECT n.rowkey, n.family, n.qualifier, o.value AS old_value, n.value AS new_value, n.version
FROM n LEFT JOIN o USING (rowkey, family, qualifier) WHERE o.value IS DISTINCT FROM n.value
"""


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_log")


def package_count_cells(spark: SparkSession, data_dir: str, prefix: str = "pkg_", writers: int = 5,
                        store: str | None = None, observation: Observation | None = None) -> DataFrame:
    """Rows per package stored as 8-byte ``cf1:count`` cells under ``prefix + pkgname``.

    The counts are written to the store by ``writers`` parallel writers; the number of cells
    written is reported through ``observation`` as ``cells_written``.
    """
    rows = read_table(spark, data_dir, "install_status").where(F.col("pkgname").isNotNull())
    counts = rows.groupBy("pkgname").agg(F.count(F.lit(1)).alias("n"))
    cells = counts.select(F.concat(F.lit(prefix), "pkgname").alias("rowkey"), F.lit("cf1").alias("family"),
                          F.lit("count").alias("qualifier"), encode_int64("n").alias("value"),
                          F.lit(int(time.time() * 1000)).cast("bigint").alias("version"))
    obs = observation or Observation("package_count_cells")
    cells = cells.observe(obs, F.count(F.lit(1)).alias("cells_written"))
    store = store or job_folder(spark, "package_count_cells")
    path = write_load(cells, store, "package_counts", writers=writers)
    return spark.read.parquet(path).select("rowkey", "family", "qualifier", "value")


def install_cells(rows: DataFrame) -> DataFrame:
    """Device cells of install rows: ``u_<aid>`` with ``cf1:pkgname`` and ``cf1:country`` at ``uptime``.

    Repeated writes of a cell version are kept here; loading with ``sort=True`` removes them.
    """
    dev = device_rows(rows)
    return rows_to_cells(dev, F.concat(F.lit("u_"), F.col("aid")), "cf1",
                         {"pkgname": encode_utf8("pkgname"), "country": encode_utf8("country")},
                         F.col("uptime"))


def install_bulk_export(spark: SparkSession, data_dir: str, store: str | None = None,
                        load_id: str = "bulk") -> DataFrame:
    """Install rows as device cells, written as key-sorted files into a load of the store."""
    cells = install_cells(read_table(spark, data_dir, "install_status"))
    store = store or job_folder(spark, "install_bulk_export")
    path = write_load(cells, store, load_id, sort=True)
    return spark.read.parquet(path).select("rowkey", "family", "qualifier", "version", "value")


def cell_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current value and version of every cell in the store."""
    return current_cells(_cells(spark, data_dir))


def cell_upsert_last_package(spark: SparkSession, data_dir: str, store: str | None = None,
                             load_id: str = "last_pkg") -> DataFrame:
    """Append each install row's package as ``cf2:last_pkg`` and return the merged current cells.

    The new cells form one load of the store, so running the upsert again replaces that load
    and yields the same rows.
    """
    rows = read_table(spark, data_dir, "install_status").where(F.col("pkgname").isNotNull())
    new = rows_to_cells(device_rows(rows), F.concat(F.lit("u_"), F.col("aid")), "cf2",
                        {"last_pkg": encode_utf8("pkgname")}, F.col("uptime"))
    store = store or job_folder(spark, "cell_upsert_last_package")
    write_load(new, store, load_id)
    merged = _cells(spark, data_dir).select("rowkey", "family", "qualifier", "value", "version") \
        .unionByName(read_store(spark, store))
    return current_cells(merged)


def cell_full_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row key with its current ``cf1:count`` decoded as an integer."""
    rows = row_values(_cells(spark, data_dir), {"raw": ("cf1", "count")})
    return rows.select("rowkey", decode_int("raw").alias("count"))


def cell_range_scan(spark: SparkSession, data_dir: str, start: str = "pkg_a", stop: str = "pkg_n",
                    family: str = "cf1") -> DataFrame:
    """Current cells of one family with ``start <= rowkey < stop``, numbered in key order."""
    cur = current_cells(key_range(_cells(spark, data_dir), start, stop, family))
    cur = cur.select("rowkey", "qualifier", "value", "version")
    return with_positions(cur, [F.col("rowkey").asc(), F.col("qualifier").asc()])


def cell_decode_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored write decoded by its qualifier's declared type, with its byte width."""
    return decode_typed(_cells(spark, data_dir))


def site_cells(sites: DataFrame) -> DataFrame:
    """Site rows as ``site_<id>`` cells: ``cf1:md5``, ``cf1:host``, ``cf1:url`` at ``created_at``."""
    return rows_to_cells(sites, F.concat(F.lit("site_"), F.col("site_id").cast("string")), "cf1",
                         {"md5": encode_utf8("md5"), "host": encode_utf8("host"), "url": encode_utf8("url")},
                         F.unix_millis("created_at"))


def cell_batched_write(spark: SparkSession, data_dir: str, batch_size: int = 1000,
                       writer=None, out: str | None = None) -> DataFrame:
    """Deliver site cells to a writer, one connection per partition, ``batch_size`` cells per call.

    Without a ``writer`` the cells go to Parquet files in ``out`` (one file per partition), and the
    delivered cells are read back from there. With one, the result is its receipts; they are saved
    first, so reading them delivers nothing again.
    """
    cells = site_cells(read_table(spark, data_dir, "site_registry"))
    folder = out or job_folder(spark, "cell_batched_write", fresh=True)
    shared_folder(spark)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)     # the folder as Spark itself would find it
    whole = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    receipts = deliver_in_batches(cells, writer or ParquetFolderWriter(whole), batch_size).checkpoint()
    return receipts if writer is not None else read_or_empty(spark, folder, cells.schema)


def device_profile_from_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per ``u_`` device row: country, last package and install count."""
    raw = row_values(_cells(spark, data_dir),
                     {"country": ("cf1", "country"), "last_pkg": ("cf2", "last_pkg"),
                      "installs": ("cf1", "installs")}, rowkey_prefix="u_")
    return raw.select(F.expr("substring(rowkey, 3)").alias("device"), decode_utf8("country").alias("country"),
                      decode_utf8("last_pkg").alias("last_pkg"), decode_int32("installs").alias("installs"))


def cell_store_changes(spark: SparkSession, data_dir: str, since: str = "2026-03-07T00:00:00Z",
                       until: str = "2026-03-14T00:00:00Z") -> DataFrame:
    """Cells whose value at ``until`` differs from that at ``since``, for an incremental export.

    Both values come from one grouping. A cell rewritten with the same bytes, or changed back, has not changed.
    """
    start, end = (F.unix_millis(F.lit(time).cast("timestamp")) for time in (since, until))
    write = F.struct("version", "value")
    last = _cells(spark, data_dir).where(F.col("version") <= end).groupBy("rowkey", "family", "qualifier").agg(
        F.max(F.when(F.col("version") <= start, write)).alias("old"), F.max(write).alias("new"))
    return last.where(~F.col("old.value").eqNullSafe(F.col("new.value"))).select(
        "rowkey", "family", "qualifier", F.col("old.value").alias("old_value"), F.col("new.value").alias("new_value"), "new.version")
