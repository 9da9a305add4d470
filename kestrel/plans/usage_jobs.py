"""How packages spread and are used: live install counts, conversion, version adoption and affinity."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.cleaning import is_blank
from kestrel.functions.text import java_split
from kestrel.operators.custom import with_state
from kestrel.operators.joins import broadcast_if_small
from kestrel.session import job_folder
from kestrel.sources.tables import read_table
from kestrel.streaming.runner import batch_partition_writer, run_until_caught_up
from kestrel.streaming.sources import INSTALL_SCHEMA, data_stream
from kestrel.streaming.word_streams import read_partials

DAY_MILLIS = 86_400_000

_NAMED = r"aid IS NOT NULL AND pkgname IS NOT NULL AND NOT regexp_full_match(aid, '[\x00-\x20]*') AND NOT regexp_full_match(pkgname, '[\x00-\x20]*')"

# DuckDB: devices by their latest report of each package (greatest uptime, then type).
INSTALLED_DEVICES_SQL = f"""
SELECT pkgname, count(*) FILTER (WHERE type < 2) AS installed, count(*) FILTER (WHERE type = 2) AS removed
FROM (SELECT aid, pkgname, type, row_number() OVER (PARTITION BY aid, pkgname ORDER BY uptime DESC, type DESC) AS r
      FROM install_status WHERE {_NAMED} AND uptime IS NOT NULL AND type IN (0, 1, 2))
WHERE r = 1 GROUP BY pkgname
"""

# DuckDB: distinct downloads per package, and those followed by an install on the same device within a day.
DOWNLOAD_INSTALL_CONVERSION_SQL = r"""
WITH f AS (SELECT string_split(line, ' ') AS f FROM log_lines),
d AS (SELECT DISTINCT epoch_ms(TRY_CAST(f[1] AS TIMESTAMPTZ)) AS t, f[5] AS pkgname, substr(f[8], 5) AS aid FROM f
      WHERE regexp_full_match(f[1], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z') AND TRY_CAST(f[1] AS TIMESTAMPTZ) IS NOT NULL
        AND f[3] = 'GET' AND f[4] = '200' AND f[5] <> '' AND starts_with(f[8], 'aid=') AND f[8] <> 'aid='),
i AS (SELECT DISTINCT aid, pkgname, uptime FROM install_status WHERE type = 0),
c AS (SELECT d.*, EXISTS (SELECT 1 FROM i WHERE i.aid = d.aid AND i.pkgname = d.pkgname
                          AND i.uptime BETWEEN d.t AND d.t + 86400000) AS hit FROM d)
SELECT pkgname, count(*) AS downloads, count(*) FILTER (WHERE hit) AS converted,
       count(*) FILTER (WHERE hit) / count(*) AS rate FROM c GROUP BY pkgname
"""

# DuckDB: the latest report of every device and package at the end of each day, counted by version.
PACKAGE_VERSION_ADOPTION_SQL = """
WITH r AS (SELECT DISTINCT ON (report_id) * FROM version_reports WHERE aid IS NOT NULL AND pkgname IS NOT NULL AND reported_at IS NOT NULL),
e AS (SELECT *, CAST(make_timestamp(epoch_us(reported_at)) AS DATE) AS d FROM r),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY aid, pkgname, d ORDER BY reported_at DESC, report_id DESC) AS k FROM e)
      WHERE k = 1),
s AS (SELECT *, lead(d) OVER (PARTITION BY aid, pkgname ORDER BY d) AS until FROM l),
n AS (SELECT days.d AS day, pkgname, version, count(*) AS devices
      FROM (SELECT DISTINCT d FROM e) days JOIN s ON s.d <= days.d AND (s.until IS NULL OR days.d < s.until)
      WHERE s.type IS DISTINCT FROM 2 GROUP BY ALL)
SELECT *, CAST(sum(devices) OVER (PARTITION BY day, pkgname) AS BIGINT) AS active_devices,
       devices / sum(devices) OVER (PARTITION BY day, pkgname) AS share FROM n
"""

# DuckDB: pairs of packages that at least one device in a hundred has together.
PACKAGE_AFFINITY_SQL = f"""
WITH b AS (SELECT DISTINCT aid, pkgname FROM install_status WHERE type = 0 AND {_NAMED}),
n AS (SELECT count(DISTINCT aid) AS n FROM b), c AS (SELECT pkgname, count(*) AS devices FROM b GROUP BY 1),
p AS (SELECT x.pkgname AS package_a, y.pkgname AS package_b, count(*) AS devices_both
      FROM b x JOIN b y ON x.aid = y.aid AND encode(x.pkgname) < encode(y.pkgname) GROUP BY 1, 2)
SELECT package_a, package_b, a.devices AS devices_a, z.devices AS devices_b, devices_both, devices_both / n AS support,
       devices_both / a.devices AS confidence_ab, devices_both / z.devices AS confidence_ba,
       devices_both * n / (a.devices * z.devices) AS lift
FROM p JOIN c a ON a.pkgname = package_a JOIN c z ON z.pkgname = package_b, n WHERE 100 * devices_both >= n
"""


def _named(rows: DataFrame) -> DataFrame:
    """Rows whose device and package are neither null nor blank."""
    return rows.where("aid is not null and pkgname is not null").where(~is_blank("aid") & ~is_blank("pkgname"))


def _latest_reports(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The latest report per device and package of each batch, so a busy pair sends few rows on."""
    for batch in batches:
        yield batch.sort_values(["uptime", "type"]).drop_duplicates(["aid", "pkgname"], keep="last")


def _count_changes(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """What the new reports of one part of the devices and packages change in the packages' numbers."""
    aids, names, uptimes, types = state.get if state.exists else ([], [], [], [])
    latest = dict(zip(zip(aids, names), zip(uptimes, types)))
    installed, removed = defaultdict(int), defaultdict(int)
    for batch in batches:
        for aid, name, *now in zip(*(batch[c].tolist() for c in ("aid", "pkgname", "uptime", "type"))):
            now, before = tuple(now), latest.get((aid, name))
            if before is None or now > before:
                latest[aid, name] = now
                (removed if now[1] == 2 else installed)[name] += 1
                if before is not None:
                    (removed if before[1] == 2 else installed)[name] -= 1
    if not installed and not removed:
        return
    state.update(([aid for aid, _ in latest], [name for _, name in latest], [u for u, _ in latest.values()], [t for _, t in latest.values()]))
    changed = list(installed.keys() | removed.keys())
    yield pd.DataFrame({"pkgname": changed, "installed": [installed[name] for name in changed], "removed": [removed[name] for name in changed]})


def installed_devices(reports: DataFrame, out: str, checkpoint: str, parts: int = 16_384) -> DataFrame:
    """``pkgname, installed, removed``: devices that have each package now, over a stream of reports.

    The state in ``checkpoint`` keeps the latest report per device and package (greatest uptime, then
    type). Each batch writes by how much it changed each package's numbers, so a late report takes back what
    an earlier batch counted; repeated and reordered rows change nothing. A restart with the same folders
    and ``parts`` goes on from there. Devices and packages are dealt over so many parts by their hash, and each part
    is updated at once: a call per device and package would take most of the time.
    """
    schema = "pkgname STRING, installed BIGINT, removed BIGINT"
    known = _named(reports.select("aid", "pkgname", "uptime", "type")).where("uptime is not null and type in (0, 1, 2)")
    latest = known.mapInPandas(_latest_reports, known.schema)
    dealt = latest.withColumn("part", F.pmod(F.xxhash64("aid", "pkgname"), F.lit(parts)))
    changes = with_state(dealt, "part", _count_changes, schema,
                         "aids ARRAY<STRING>, pkgnames ARRAY<STRING>, uptimes ARRAY<BIGINT>, types ARRAY<INT>")

    def add_up(rows: DataFrame) -> DataFrame:
        return rows.groupBy("pkgname").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("installed", "removed")])

    run_until_caught_up(changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                        .foreachBatch(batch_partition_writer(out, lambda batch, i: add_up(batch))))
    return add_up(read_partials(reports.sparkSession, out, schema))


def installed_devices_live(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Devices on which each package is installed now, kept over the stream of install reports."""
    base = out or job_folder(spark, "installed_devices_live", fresh=True)
    return installed_devices(data_stream(spark, data_dir, "install_status", INSTALL_SCHEMA), f"{base}/output", f"{base}/checkpoint")


def downloads(log_lines: DataFrame) -> DataFrame:
    """``time`` (epoch milliseconds), ``pkgname, aid`` of every successful download, equal ones once."""
    fields = log_lines.select(java_split("line").alias("f")).select(*[F.get("f", i).alias(f"f{i}") for i in (0, 2, 3, 4, 7)])
    time = F.when(F.col("f0").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z"), F.unix_millis(F.col("f0").try_cast("timestamp")))
    return (fields.where((F.col("f2") == "GET") & (F.col("f3") == "200") & (F.col("f4") != "") & F.col("f7").startswith("aid=")
                         & (F.length("f7") > 4))
            .select(time.alias("time"), F.col("f4").alias("pkgname"), F.substring("f7", 5, 2 ** 31 - 1).alias("aid"))
            .where("time is not null").distinct())


def followed_within(events: DataFrame, later: DataFrame, keys: list[str], span: int) -> DataFrame:
    """``events`` with ``followed``: whether a row of ``later`` with the same keys comes 0 to ``span`` after it.

    Both have a column ``time``. Time is cut into pieces of length ``span``: what follows an event lies in its own
    piece, where the last row decides, or in the next one, where the first row does. So each piece keeps
    two times per key and the join never multiplies rows, however many a key has.
    """
    piece = F.expr(f"(time - pmod(time, {int(span)})) div {int(span)}")
    own = F.struct(piece.alias("piece"), F.col("time").alias("last"), F.lit(None).cast("bigint").alias("next"))
    earlier = F.struct((piece - 1).alias("piece"), F.lit(None).cast("bigint").alias("last"), F.col("time").alias("next"))
    known = (later.select(*keys, F.explode(F.array(own, earlier)).alias("p")).groupBy(*keys, "p.piece")
             .agg(F.max("p.last").alias("last"), F.min("p.next").alias("next")))
    found = (F.col("last") >= F.col("time")) | (F.col("next") <= F.col("time") + span)
    return (events.withColumn("piece", piece).join(known, [*keys, "piece"], "left")
            .select(*events.columns, F.coalesce(found, F.lit(False)).alias("followed")))


def download_install_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per package, downloads and how many of them led to an install on the same device within a day."""
    installs = read_table(spark, data_dir, "install_status").where("type = 0 and uptime is not null").select(
        "aid", "pkgname", F.col("uptime").alias("time"))
    found = followed_within(downloads(read_table(spark, data_dir, "log_lines")), installs, ["aid", "pkgname"], DAY_MILLIS)
    counted = found.groupBy("pkgname").agg(F.count(F.lit(1)).alias("downloads"), F.count_if("followed").alias("converted"))
    return counted.withColumn("rate", F.col("converted") / F.col("downloads"))


def package_version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, package and version, the devices on it and their share of the package's active devices.

    A device stays on its last reported version until it reports another or an uninstall. Only changes are
    added up: +1 where a device comes to a version, -1 where it leaves, so a device costs nothing on days
    without reports.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("reported_at") / (DAY_MILLIS * 1000)).cast("int"))
    reports = (read_table(spark, data_dir, "version_reports").where("aid is not null and pkgname is not null and reported_at is not null")
               .withColumn("day", day))
    # the last report of a day decides; a report delivered twice is the same maximum
    last = reports.groupBy("aid", "pkgname", "day").agg(F.max(F.struct("reported_at", "report_id", "type", "version")).alias("r"))
    state = last.select("aid", "pkgname", "day", F.struct(F.col("r.version").alias("version"), (~F.col("r.type").eqNullSafe(F.lit(2))).alias("active")).alias("now"))
    device = Window.partitionBy("aid", "pkgname").orderBy("day")
    moves = state.withColumn("before", F.lag("now").over(device)).select("pkgname", "day", F.explode(F.array(
        F.struct(F.col("now.version").alias("version"), F.col("now.active").cast("int").alias("n")),
        F.struct(F.col("before.version").alias("version"), (-F.coalesce(F.col("before.active").cast("int"), F.lit(0))).alias("n")))).alias("m"))
    changes = moves.where("m.n <> 0").groupBy("pkgname", "m.version", "day").agg(F.sum("m.n").alias("n"))
    version = Window.partitionBy("pkgname", "version").orderBy("day")
    days = reports.select("day").distinct().checkpoint()
    until = F.coalesce(F.date_sub(F.lead("day").over(version), 1), days.agg(F.max("day")).scalar())
    held = changes.select("pkgname", "version", F.col("day").alias("first"), until.alias("until"),
                          F.sum("n").over(version).cast("bigint").alias("devices")).where("devices > 0")
    shown = held.select(F.explode(F.sequence("first", "until")).alias("day"), "pkgname", "version", "devices").join(
        broadcast_if_small(days), "day", "left_semi")
    active = F.sum("devices").over(Window.partitionBy("day", "pkgname"))
    return shown.withColumn("active_devices", active).withColumn("share", F.col("devices") / F.col("active_devices"))


def package_affinity(spark: SparkSession, data_dir: str, percent: int = 1) -> DataFrame:
    """Pairs of packages that at least ``percent`` % of the devices have, with support, confidence and lift.

    A pair is at most as frequent as its packages, so packages below the bound leave before pairs are formed.
    Few can reach it: no more than 100 / ``percent`` times the packages of an average device. A device with very
    many packages therefore still has few pairs, and equal pairs are added up before they are shuffled.
    """
    has = _named(read_table(spark, data_dir, "install_status").where("type = 0")).select("aid", "pkgname").distinct().checkpoint()
    devices = has.select("aid").distinct().count()
    often = has.groupBy("pkgname").agg(F.count(F.lit(1)).alias("devices")).where(F.col("devices") * 100 >= percent * devices).checkpoint()
    baskets = has.join(broadcast_if_small(often.select("pkgname")), "pkgname").groupBy("aid").agg(F.sort_array(F.collect_set("pkgname")).alias("b"))
    firsts = baskets.select("b", F.posexplode("b").alias("i", "package_a"))
    pairs = (firsts.select("package_a", F.explode(F.slice("b", F.col("i") + 2, F.size("b"))).alias("package_b"))
             .groupBy("package_a", "package_b").agg(F.count(F.lit(1)).alias("devices_both"))
             .where(F.col("devices_both") * 100 >= percent * devices))
    for side in ("a", "b"):
        pairs = pairs.join(often.select(F.col("pkgname").alias(f"package_{side}"), F.col("devices").alias(f"devices_{side}")), f"package_{side}")
    both, a, b = (F.col(c) for c in ("devices_both", "devices_a", "devices_b"))
    return pairs.select("package_a", "package_b", "devices_a", "devices_b", "devices_both", (both / devices).alias("support"),
                        (both / a).alias("confidence_ab"), (both / b).alias("confidence_ba"), (both * devices / (a * b)).alias("lift"))
