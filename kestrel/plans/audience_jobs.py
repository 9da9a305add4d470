"""Who the devices are and what they do next: recommendations, retention, activity and unusual days."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.cleaning import is_blank
from kestrel.operators.joins import broadcast_if_small
from kestrel.operators.ranking import with_positions
from kestrel.session import shared_folder
from kestrel.sources.tables import read_table

DAY_MILLIS = 86_400_000
FIRST, LAST = "2026-03-01", "2026-03-14"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_BLANK = r"'[\x00-\x20]*'"
_DAYS = f"""
a AS (SELECT DISTINCT translate(aid, '{_UPPER}', '{_LOWER}') AS aid, translate(country, '{_LOWER}', '{_UPPER}') AS country,
             DATE '1970-01-01' + CAST(floor(uptime / 86400000.0) AS INTEGER) AS day FROM install_status
      WHERE aid IS NOT NULL AND NOT regexp_full_match(aid, {_BLANK}) AND uptime BETWEEN 0 AND 4102444800000)"""

# DuckDB: devices by the day they were first seen, and those that reported on each later day.
DEVICE_RETENTION_SQL = f"""
WITH {_DAYS}, r AS (SELECT DISTINCT aid, day FROM a WHERE day BETWEEN DATE '{FIRST}' AND DATE '{LAST}'),
c AS (SELECT aid, min(day) AS cohort FROM r GROUP BY aid), n AS (SELECT cohort, count(*) AS devices FROM c GROUP BY cohort)
SELECT n.cohort, CAST(g.day - n.cohort AS INTEGER) AS days_since, n.devices, count(r.aid) AS retained, count(r.aid) / n.devices AS share
FROM n JOIN (SELECT CAST(unnest(generate_series(DATE '{FIRST}', DATE '{LAST}', INTERVAL 1 DAY)) AS DATE) AS day) g ON g.day >= n.cohort
JOIN c ON c.cohort = n.cohort LEFT JOIN r ON r.aid = c.aid AND r.day = g.day GROUP BY n.cohort, g.day, n.devices
"""

# DuckDB: different devices in the 1, 7 and 30 days up to each day, per country and over all.
ACTIVE_DEVICES_SQL = f"""
WITH {_DAYS}, e AS (SELECT false AS overall, country, aid, day FROM a UNION SELECT true, NULL, aid, day FROM a)
SELECT g.day, overall, country, count(DISTINCT aid) FILTER (WHERE e.day = g.day) AS daily,
       count(DISTINCT aid) FILTER (WHERE e.day > g.day - 7) AS weekly, count(DISTINCT aid) AS monthly
FROM (SELECT CAST(unnest(generate_series(DATE '{FIRST}', DATE '{LAST}', INTERVAL 1 DAY)) AS DATE) AS day) g
JOIN e ON e.day <= g.day AND e.day > g.day - 30 GROUP BY g.day, overall, country
"""

# DuckDB: days on which a package has far more installing devices than in the week before.
INSTALL_SPIKES_SQL = f"""
WITH i AS (SELECT pkgname, CAST(floor(uptime / 86400000.0) AS BIGINT) AS d, count(DISTINCT translate(aid, '{_UPPER}', '{_LOWER}')) AS n
           FROM install_status WHERE type = 0 AND uptime IS NOT NULL AND aid IS NOT NULL AND pkgname IS NOT NULL
             AND NOT regexp_full_match(aid, {_BLANK}) AND NOT regexp_full_match(pkgname, {_BLANK}) GROUP BY 1, 2),
w AS (SELECT x.d, x.pkgname, x.n, coalesce(sum(y.n), 0) / 7 AS mean, coalesce(sum(y.n * y.n), 0) / 7 AS square
      FROM i x LEFT JOIN i y ON y.pkgname = x.pkgname AND y.d BETWEEN x.d - 7 AND x.d - 1 WHERE x.n >= 10 GROUP BY 1, 2, 3)
SELECT DATE '1970-01-01' + CAST(d AS INTEGER) AS day, pkgname, n AS installs, mean, sqrt(greatest(square - mean * mean, 0)) AS deviation
FROM w WHERE day BETWEEN DATE '{FIRST}' + 7 AND DATE '{LAST}' AND n > mean + 3 * sqrt(greatest(square - mean * mean, 0)) + 1e-9
"""

_CLEAN = "CASE WHEN regexp_full_match({c}, " + _BLANK + ") OR upper({c}) = 'NULL' THEN NULL ELSE translate({c}, '" + _LOWER + "', '" + _UPPER + "') END"

# DuckDB: installs and devices for every combination of day, country and category.
INSTALL_ROLLUP_SQL = f"""
WITH r AS (SELECT dt, {_CLEAN.format(c="country")} AS country, {_CLEAN.format(c="gpcategory")} AS gpcategory,
                  CASE WHEN NOT regexp_full_match(aid, {_BLANK}) THEN translate(aid, '{_UPPER}', '{_LOWER}') END AS aid
           FROM (SELECT DISTINCT * FROM install_status WHERE type = 0))
SELECT grouping(dt) = 0 AS by_day, grouping(country) = 0 AS by_country, grouping(gpcategory) = 0 AS by_category,
       dt, country, gpcategory, count(*) AS installs, count(DISTINCT aid) AS devices
FROM r GROUP BY CUBE (dt, country, gpcategory) HAVING count(*) > 0
"""


def _device(aid: str = "aid") -> Column:
    """The device id with A-Z in lower case; null for blank ones."""
    return F.when(~is_blank(aid), F.translate(aid, _UPPER, _LOWER))


def _day_number(millis: str = "uptime") -> Column:
    """Days since 1970 of a time in epoch milliseconds, in UTC."""
    return F.expr(f"({millis} - pmod({millis}, {DAY_MILLIS})) div {DAY_MILLIS}")


def _number_of(day: str) -> Column:
    return F.unix_date(F.lit(day).cast("date")).cast("long")


def _date(number: Column) -> Column:
    return F.date_from_unix_date(number.cast("int"))


def _interests(owned: DataFrame, packages: DataFrame, devices: int, dimensions: int) -> DataFrame:
    """``aid, owns, interest``: each device's packages added up as random directions, at length 1.

    A package's direction comes from its name's hash, so devices with common packages point the same way.
    Packages that many devices have say little and weigh less.
    """
    weight = F.log(F.lit(float(devices + 1)) / F.col("devices"))
    known = owned.join(broadcast_if_small(packages), "pkgname").select("aid", weight.alias("w"), F.xxhash64("pkgname").alias("h"))
    sums = [F.sum(F.col("w") * (1 - 2 * F.getbit("h", F.lit(i)))).alias(f"d{i}") for i in range(dimensions)]
    added = known.groupBy("aid").agg(F.count(F.lit(1)).alias("owns"), *sums)
    parts = [F.col(f"d{i}") for i in range(dimensions)]
    length = F.greatest(F.sqrt(sum((p * p for p in parts), F.lit(0.0))), F.lit(1e-9))
    return added.select("aid", "owns", array_to_vector(F.array(*[p / length for p in parts])).alias("interest"))


def recommend_packages(owned: DataFrame, count: int = 10, groups: int = 16, dimensions: int = 32, prior: float = 50.0) -> DataFrame:
    """``aid, rank, pkgname, score``: the ``count`` packages each device lacks and most probably wants.

    ``owned`` has one row per device and package (``aid, pkgname``). Devices are put into ``groups`` of similar
    interests, learned from the packages of all. A package's score in a group is the share of its devices
    that have it, drawn towards the share among all devices as if ``prior`` more devices of average taste
    were in the group. Each group has one list of all packages by score. A device that owns n packages finds what
    it lacks among the first n + ``count`` of its group's list, so nobody is compared with every package. Equal
    scores rank by name. An empty input gives an empty result.
    """
    shared_folder(owned.sparkSession)
    owned = owned.select("aid", "pkgname").checkpoint()
    packages = owned.groupBy("pkgname").agg(F.count(F.lit(1)).alias("devices")).checkpoint()
    devices = owned.select("aid").distinct().count()
    if not devices:
        return owned.select("aid", F.lit(1).alias("rank"), "pkgname", F.lit(0.0).alias("score"))
    interests = _interests(owned, packages, devices, dimensions).checkpoint()
    # working by row also copes with fewer different devices than groups
    tastes = KMeans(k=groups, featuresCol="interest", predictionCol="taste", maxIter=10, seed=1, solver="row").fit(interests)
    members = tastes.transform(interests).select("aid", "owns", "taste").checkpoint()
    sizes = members.groupBy("taste").agg(F.count(F.lit(1)).alias("members"), F.max("owns").alias("most"))

    shares = owned.join(members, "aid").groupBy("taste", "pkgname").agg(F.count(F.lit(1)).alias("inside"))
    every = packages.select("pkgname", "devices", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("taste"))
    score = (F.coalesce("inside", F.lit(0)) + prior * F.col("devices") / devices) / (F.col("members") + prior)
    scored = every.join(F.broadcast(sizes), "taste").join(shares, ["taste", "pkgname"], "left").select(
        "taste", "pkgname", "most", score.alias("score"))
    placed = with_positions(scored, [F.col("taste"), F.desc("score"), F.col("pkgname")])
    starts = placed.groupBy("taste").agg(F.min("pos").alias("start"))      # one row per group
    lists = placed.join(F.broadcast(starts), "taste").withColumn("place", F.col("pos") - F.col("start") + 1).where(
        F.col("place") <= F.col("most") + count).select("taste", "place", "pkgname", "score")

    sought = members.select("aid", "taste", F.explode(F.sequence(F.lit(1).cast("long"), F.col("owns") + count)).alias("place"))
    lacking = sought.join(broadcast_if_small(lists), ["taste", "place"]).join(owned, ["aid", "pkgname"], "left_anti")
    order = Window.partitionBy("aid").orderBy("place")
    return (lacking.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("aid", "rank", "pkgname", "score"))


def package_recommendations(spark: SparkSession, data_dir: str, until: str = "2026-03-12T00:00:00Z") -> DataFrame:
    """Ten packages for each device, learned from all installs before ``until``."""
    before = F.unix_millis(F.lit(until).cast("timestamp"))
    installs = read_table(spark, data_dir, "install_status").where((F.col("type") == 0) & (F.col("uptime") < before))
    return recommend_packages(installs.where(~is_blank("aid") & ~is_blank("pkgname")).select("aid", "pkgname").distinct())


def device_retention_cohorts(spark: SparkSession, data_dir: str, first: str = FIRST, last: str = LAST) -> DataFrame:
    """Of the devices first seen on each day, how many report on each later day.

    A device is reduced to the set of its days within the period before anything else, so a busy one
    weighs no more than others.
    """
    seen = read_table(spark, data_dir, "install_status").select(_device().alias("aid"), _day_number().alias("day")).where(
        F.col("aid").isNotNull() & F.col("day").between(_number_of(first), _number_of(last)))
    days = seen.groupBy("aid").agg(F.collect_set("day").alias("days"))
    back = (days.select(F.array_min("days").alias("cohort"), F.explode("days").alias("day"))
            .groupBy("cohort", "day").agg(F.count(F.lit(1)).alias("n")))
    cohorts = back.groupBy("cohort").agg(F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("n"))   # a row per day
    every = cohorts.select("cohort", "n", F.explode(F.sequence("cohort", _number_of(last))).alias("day"))
    devices, retained = F.col("n")[F.col("cohort")], F.coalesce(F.col("n")[F.col("day")], F.lit(0).cast("long"))
    return every.select(_date(F.col("cohort")).alias("cohort"), (F.col("day") - F.col("cohort")).cast("int").alias("days_since"),
                        devices.alias("devices"), retained.alias("retained"), (retained / devices).alias("share"))


def active_device_trends(spark: SparkSession, data_dir: str, first: str = FIRST, last: str = LAST) -> DataFrame:
    """Devices active on each day, in the week and in the 30 days up to it, per country and overall.

    From the sorted days of a device follows when it starts and stops to count in each number. Only these
    changes are added up, so no device is counted anew for each day and nothing distinct is shuffled twice.
    """
    spans = {"daily": 1, "weekly": 7, "monthly": 30}
    start, end = _number_of(first), _number_of(last)
    seen = read_table(spark, data_dir, "install_status").select(
        _device().alias("aid"), F.translate("country", _LOWER, _UPPER).alias("country"), _day_number().alias("day")).where(
        F.col("aid").isNotNull() & (F.col("day") > start - 30) & (F.col("day") <= end))
    sides = F.array(F.struct(F.lit(False).alias("overall"), "country"),
                    F.struct(F.lit(True).alias("overall"), F.lit(None).cast("string").alias("country")))
    days = (seen.select("aid", "day", F.explode(sides).alias("g")).groupBy("g.overall", "g.country", "aid")
            .agg(F.sort_array(F.collect_set("day")).alias("days")))
    each = days.select("overall", "country", "days", F.posexplode("days").alias("i", "day"))
    next_day = F.get("days", F.col("i") + 1)
    zero = F.lit(0)
    changes = [F.struct(F.col("day").alias("day"), *[F.lit(1).alias(c) for c in spans])]
    changes += [F.struct(F.least(F.col("day") + span, next_day).alias("day"), *[(F.lit(-1) if c == name else zero).alias(c) for c in spans])
                for name, span in spans.items()]
    moves = each.select("overall", "country", F.explode(F.array(*changes)).alias("m"))
    added = moves.groupBy("overall", "country", F.greatest("m.day", start).alias("day")).agg(*[F.sum(f"m.{c}").alias(c) for c in spans])
    grid = added.select("overall", "country").distinct().select(
        "overall", "country", F.explode(F.sequence(start, end)).alias("day"), *[zero.cast("long").alias(c) for c in spans])
    one = (added.where(F.col("day") <= end).unionByName(grid).groupBy("overall", "country", "day")
           .agg(*[F.sum(c).alias(c) for c in spans]))
    so_far = Window.partitionBy("overall", "country").orderBy("day")        # a row per day of the period
    return one.select(_date(F.col("day")).alias("day"), "overall", "country", *[F.sum(c).over(so_far).alias(c) for c in spans]).where("monthly > 0")


def install_spikes(spark: SparkSession, data_dir: str, first: str = FIRST, last: str = LAST, minimum: int = 10,
                   factor: int = 3) -> DataFrame:
    """Days on which far more devices installed a package than in the seven days before.

    A spike exceeds their mean by more than ``factor`` standard deviations; the comparison is made in
    whole numbers, so a value exactly at the bound is none.
    """
    rows = read_table(spark, data_dir, "install_status").where((F.col("type") == 0) & ~is_blank("pkgname")).select(
        "pkgname", _device().alias("aid"), _day_number().alias("day")).where(
        F.col("aid").isNotNull() & F.col("day").between(_number_of(first), _number_of(last)))
    daily = rows.distinct().groupBy("pkgname", "day").agg(F.count(F.lit(1)).alias("installs"))
    week = Window.partitionBy("pkgname").orderBy("day").rangeBetween(-7, -1)        # a row per day of the period
    n = F.col("installs")
    measured = daily.select("pkgname", "day", "installs", F.coalesce(F.sum(n).over(week), F.lit(0)).alias("total"),
                            F.coalesce(F.sum(n * n).over(week), F.lit(0)).alias("squares"))
    above, spread = 7 * n - F.col("total"), 7 * F.col("squares") - F.col("total") * F.col("total")
    spikes = measured.where((F.col("day") >= _number_of(first) + 7) & (n >= minimum) & (above > 0) & (above * above > factor * factor * spread))
    return spikes.select(_date(F.col("day")).alias("day"), "pkgname", "installs", (F.col("total") / 7).alias("mean"),
                         (F.sqrt(spread.cast("double")) / 7).alias("deviation"))


def install_rollup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installs and different devices by day, country and category, with all subtotals.

    Flags tell which of the three a row is grouped by. Rows are first added up per device. A device then counts
    at the first of its rows in each group, so the subtotals are plain sums that keep no devices.
    """
    def clean(c: str) -> Column:
        return F.when(~is_blank(c) & (F.upper(c) != "NULL"), F.translate(c, _LOWER, _UPPER)).alias(c)

    installs = read_table(spark, data_dir, "install_status").where("type = 0").distinct()
    kept = ["dt", "country", "gpcategory"]
    base = (installs.select("dt", clean("country"), clean("gpcategory"), _device().alias("aid"))
            .groupBy(*kept, "aid").agg(F.count(F.lit(1)).alias("n")))
    flags = [(F.grouping(c) == 0).alias(name) for c, name in zip(kept, ("by_day", "by_country", "by_category"))]
    # all rows of a device meet in one task; rows without a device count for none and are spread
    device = ["aid", "spread"]
    rows = base.withColumn("spread", F.when(F.col("aid").isNull(), F.xxhash64(*kept))).repartition(*device)
    for one, two in (("dt", "country"), ("country", "gpcategory"), ("gpcategory", "dt")):
        # in this order the rows of a group, by the first column or by both, follow each other
        order = Window.partitionBy(*device).orderBy(one, two)
        first = F.row_number().over(order) == 1
        first_one = first | ~F.lag(one).over(order).eqNullSafe(F.col(one))
        rows = rows.withColumns({"first": first, f"first_{one}": first_one,
                                 f"first_{one}_{two}": first_one | ~F.lag(two).over(order).eqNullSafe(F.col(two))})
    # by grouping_id, whose bits are set for the columns of ``kept`` that a grouping leaves out
    firsts = [F.lit(True), "first_dt_country", "first_gpcategory_dt", "first_dt", "first_country_gpcategory",
              "first_country", "first_gpcategory", "first"]
    known = F.col("aid").isNotNull()
    devices = F.array(*[F.count_if(known & (F.col(c) if isinstance(c, str) else c)) for c in firsts])[F.grouping_id()]
    totals = rows.cube(*kept).agg(*flags, F.sum("n").alias("installs"), devices.alias("devices"))
    return totals.where("installs > 0").select("by_day", "by_country", "by_category", *kept, "installs", "devices")
