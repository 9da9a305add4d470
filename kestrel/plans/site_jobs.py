"""Site registry and daily traffic: fingerprints, joins, totals and extremes.

In production both tables live in a database and are read with ``sources.jdbc.read_ranges``;
the functions here take them from the data folder, where they are stored as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.fingerprint import md5_hex, unpadded_hex
from kestrel.operators.ranking import top_k
from kestrel.session import job_folder
from kestrel.sources.jdbc import read_ranges, snapshot
from kestrel.sources.tables import read_table

# DuckDB: MD5 of each url, unpadded form, and whether the stored md5 equals it.
URL_MD5_SQL = """
SELECT site_id, md5(url) AS md5_hex,
       CASE WHEN ltrim(md5(url), '0') = '' THEN '0' ELSE ltrim(md5(url), '0') END AS md5_unpadded,
       md5 = CASE WHEN ltrim(md5(url), '0') = '' THEN '0' ELSE ltrim(md5(url), '0') END AS stored_ok
FROM site_registry
"""

# DuckDB: the ten largest visit values with their position.
TOP_K_VISITS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY visits DESC) AS INTEGER) AS pos, visits
FROM (SELECT visits FROM site_traffic ORDER BY visits DESC LIMIT 10)
"""

# DuckDB: the ten smallest visit values with their position.
BOTTOM_K_VISITS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY visits) AS INTEGER) AS pos, visits
FROM (SELECT visits FROM site_traffic ORDER BY visits LIMIT 10)
"""

# DuckDB: traffic row count and exact visit total.
TOTAL_SITE_VISITS_SQL = "SELECT count(*) AS rows, CAST(sum(visits) AS BIGINT) AS visits FROM site_traffic"

# DuckDB: visits and bytes per md5.
SITE_VISITS_BY_MD5_SQL = """
SELECT md5, CAST(sum(visits) AS BIGINT) AS visits, CAST(sum(bytes_out) AS BIGINT) AS bytes_out
FROM site_traffic GROUP BY md5
"""

# DuckDB: every site row with every traffic row of the same md5.
SITE_MD5_JOIN_SQL = """
SELECT s.site_id, s.md5, s.host, s.url, s.created_at, t.day, t.visits, t.bytes_out
FROM site_registry s JOIN site_traffic t ON s.md5 = t.md5
"""

# DuckDB: the site table as it is.
SITE_REGISTRY_SNAPSHOT_SQL = "SELECT site_id, md5, host, url, created_at FROM site_registry"


# DuckDB: sites per lower-cased host, with how many are registered more than once by url.
SITE_HOST_COUNTS_SQL = """
SELECT lower(host) AS host, count(*) AS sites, count(DISTINCT url) AS distinct_urls
FROM site_registry GROUP BY lower(host)
"""


# DuckDB: traffic per host and day, corrected days and repeated sites counted once.
HOST_DAILY_TRAFFIC_SQL = """
WITH t AS (SELECT DISTINCT ON (md5, day) * FROM site_traffic ORDER BY md5, day, visits DESC, bytes_out DESC NULLS LAST),
h AS (SELECT md5, min(translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS host FROM site_registry GROUP BY md5)
SELECT host, day, count(*) AS sites, CAST(sum(visits) AS BIGINT) AS visits, CAST(sum(bytes_out) AS BIGINT) AS bytes_out
FROM t LEFT JOIN h USING (md5) GROUP BY host, day
"""


def url_md5_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """MD5 of each site url, its unpadded form, and whether the stored md5 matches it."""
    sites = read_table(spark, data_dir, "site_registry")
    full = md5_hex("url")
    short = unpadded_hex(full)
    return sites.select("site_id", full.alias("md5_hex"), short.alias("md5_unpadded"),
                        (F.col("md5") == short).alias("stored_ok"))


def top_k_site_visits(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest daily visit values, duplicates kept, with their position."""
    visits = read_table(spark, data_dir, "site_traffic").select("visits")
    return top_k(visits, [F.col("visits").desc()], k)


def bottom_k_site_visits(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` smallest daily visit values, duplicates kept, with their position."""
    visits = read_table(spark, data_dir, "site_traffic").select("visits")
    return top_k(visits, [F.col("visits").asc()], k)


def total_site_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of traffic rows and the exact sum of visits."""
    traffic = read_table(spark, data_dir, "site_traffic")
    return traffic.agg(F.count(F.lit(1)).alias("rows"), F.sum("visits").cast("bigint").alias("visits"))


def site_visits_by_md5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and bytes summed per md5 fingerprint."""
    traffic = read_table(spark, data_dir, "site_traffic")
    return traffic.groupBy("md5").agg(F.sum("visits").cast("bigint").alias("visits"),
                                      F.sum("bytes_out").cast("bigint").alias("bytes_out"))


def site_md5_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites joined with their daily traffic on the stored md5, all columns of both.

    No hint: the planner broadcasts the site side only when its estimated size is under the
    broadcast threshold, adaptive execution re-plans from measured sizes, and a skewed md5 is
    split by the skew-join handling.
    """
    sites = read_table(spark, data_dir, "site_registry")
    traffic = read_table(spark, data_dir, "site_traffic")
    joined = sites.join(traffic, sites["md5"] == traffic["md5"], "inner")
    return joined.select(sites["site_id"], sites["md5"], sites["host"], sites["url"], sites["created_at"],
                         traffic["day"], traffic["visits"], traffic["bytes_out"])


def site_registry_snapshot(spark: SparkSession, data_dir: str, out: str | None = None,
                           jdbc: dict | None = None) -> DataFrame:
    """Copy the site table to Parquet, replacing earlier output.

    With ``jdbc`` (``url``, ``table``, ``lower``, ``upper``, ``partitions``, ``properties``) the
    table is read from the database in parallel ``site_id`` ranges; otherwise from the data folder.
    """
    if jdbc:
        source = read_ranges(spark, jdbc["url"], jdbc["table"], "site_id", jdbc["lower"], jdbc["upper"],
                             jdbc.get("partitions", 8), jdbc.get("properties"))
    else:
        source = read_table(spark, data_dir, "site_registry")
    copy = snapshot(source.select("site_id", "md5", "host", "url", "created_at"),
                    out or job_folder(spark, "site_registry_snapshot"))
    return copy


def site_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites per host (lower-cased, null a group) and their distinct urls as stored.

    The distinct count runs as two aggregations (by host and url, then by host), so the host
    holding a large share of sites is combined inside each task rather than gathered whole.
    """
    sites = read_table(spark, data_dir, "site_registry").select(F.lower("host").alias("host"), "url")
    per_url = sites.groupBy("host", "url").agg(F.count(F.lit(1)).alias("n"))
    return per_url.groupBy("host").agg(F.sum("n").alias("sites"), F.count("url").alias("distinct_urls"))


def host_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites with traffic, visits and bytes per lower-cased host and day.

    Of a corrected day only the highest row counts, and a url registered twice has one host, so the join
    never multiplies traffic. Traffic of unknown sites stays under a null host.
    """
    valid = read_table(spark, data_dir, "site_traffic").groupBy("md5", "day").agg(F.max(F.struct("visits", "bytes_out")).alias("t"))
    lower = F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    hosts = read_table(spark, data_dir, "site_registry").groupBy("md5").agg(F.min(lower).alias("host"))
    return valid.join(hosts, "md5", "left").groupBy("host", "day").agg(
        F.count(F.lit(1)).alias("sites"), F.sum("t.visits").alias("visits"), F.sum("t.bytes_out").alias("bytes_out"))
