"""Fingerprints of weighted documents by consistent weighted sampling.

A document is a bag of words, each weighing as often as it occurs. For every sample and word, gamma
and uniform variates that depend on the word alone turn its weight into a level and a score; the word
with the least score is the sample. Two documents draw the same word at the same level with a
probability equal to their generalised Jaccard similarity, the summed minima of their weights over the
summed maxima, so the share of equal samples estimates it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.session import job_folder
from kestrel.sources.tables import read_table

SAMPLES = 32
_ABSENT = -1e6           # stands for the logarithm of weight 0: such a word never has the least score
_GROUP = 1024            # ids per group when neighbours are looked up
_UNIT = 1.0 / (1 << 21)


def _uniform(bits: Column, at: int) -> Column:
    """A number between 0 and 1, both excluded, from 21 bits of a hash."""
    return (F.shiftright(bits, at).bitwiseAND(F.lit((1 << 21) - 1)) + 0.5) * _UNIT


def _samples(word: Column, log_weights: list[Column], number: int) -> list[Column]:
    """One draw at each weight: score (upper half, so that the least value wins) and identity (lower).

    With r and c from Gamma(2, 1) and b uniform: level t = floor(log(weight) / r + b) and
    log(score) = log(c) - r * (t - b + 1).
    """
    one, two = F.xxhash64(word, F.lit(2 * number)), F.xxhash64(word, F.lit(2 * number + 1))
    r = -F.log(_uniform(one, 0) * _uniform(one, 21))
    log_c = F.log(-F.log(_uniform(two, 0) * _uniform(two, 21)))
    b = _uniform(one, 42)
    out = []
    for log_weight in log_weights:
        level = F.floor(log_weight / r + b)
        score = F.greatest(F.lit(-1000.0), F.least(F.lit(1000.0), log_c - r * (level - b + 1))) * float(1 << 20)
        identity = word.bitwiseXOR(F.shiftleft(level, 8)).bitwiseAND(F.lit((1 << 32) - 1))
        out.append(F.shiftleft(score.cast("long"), 32).bitwiseOR(identity))
    return out


def _weights(texts: DataFrame, keys: list[str], text_cols: list[str]) -> DataFrame:
    """(keys, term, n0, n1, ...): how often each word, given by its hash, occurs in each text column.

    Words are counted within their row, so a task holds one row's words at a time, not those of all its rows.
    A row without words gives one null term.
    """
    versions = range(len(text_cols))
    together = Window.partitionBy(*keys)         # rows with the same keys count as one text
    whole = texts.select(*keys, *[F.array_join(F.collect_list(c).over(together), " ").alias(f"text{i}")
                                  for i, c in enumerate(text_cols)])
    words = [F.array_remove(F.split(F.lower(f"text{i}"), r"[ \t-\r]+"), "") for i in versions]
    hashed = whole.select(*keys, *[F.transform(w, lambda x: F.xxhash64(x)).alias(f"words{i}") for i, w in enumerate(words)])
    terms = hashed.withColumn("terms", F.array_distinct(F.concat(*[f"words{i}" for i in versions])))
    # sorted with every term added once, each version has one run per term, and the runs have the same order
    runs = terms.select(*keys, *[F.sort_array(F.concat(f"words{i}", "terms")).alias(f"runs{i}") for i in versions])

    def ends(run: str) -> Column:
        return F.filter(F.sequence(F.lit(1), F.size(run)), lambda at: ~F.get(run, at - 1).eqNullSafe(F.get(run, at)))

    each = runs.select(*keys, "runs0", *[ends(f"runs{i}").alias(f"ends{i}") for i in versions]).select(
        "*", F.posexplode_outer("ends0").alias("place", "end"))
    lengths = [F.get(f"ends{i}", F.col("place")) - F.coalesce(F.get(f"ends{i}", F.col("place") - 1), F.lit(0)) for i in versions]
    return each.select(*keys, F.get("runs0", F.col("end") - 1).alias("term"), *[(n - 1).alias(f"n{i}") for i, n in enumerate(lengths)])


def fingerprints(texts: DataFrame, keys: list[str], text_cols: list[str], samples: int = SAMPLES) -> DataFrame:
    """(keys, one column per text column): the samples of each text, null for a text without words.

    Words are runs of characters other than ASCII white space, in lower case. ``keys`` must identify a
    row. Versions of one text side by side share the work on their common words. If ``texts`` is
    partitioned by some of the keys already, nothing is shuffled; if it is in the order of ``keys``, nothing is sorted.
    """
    weights = _weights(texts, keys, text_cols)
    logs = [F.when(F.col(f"n{i}") > 0, F.log(F.greatest(F.col(f"n{i}"), F.lit(1)).cast("double")))
            .otherwise(F.lit(_ABSENT)).alias(f"log{i}") for i in range(len(text_cols))]
    draws = [F.min(x).alias(f"s{number}_{i}") for number in range(samples)
             for i, x in enumerate(_samples(F.col("term"), [F.col(f"log{i}") for i in range(len(text_cols))], number))]
    most = [F.max(f"log{i}").alias(f"most{i}") for i in range(len(text_cols))]
    least = weights.select(*keys, "term", *logs).groupBy(*keys).agg(*draws, *most)

    def drawn(i: int) -> Column:
        values = F.array(*[F.col(f"s{number}_{i}").bitwiseAND(F.lit((1 << 32) - 1)) for number in range(samples)])
        return F.when(F.col(f"most{i}") > _ABSENT, values)

    return least.select(*keys, *[drawn(i).alias(name) for i, name in enumerate(text_cols)])


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples; two texts without words are alike, one without words is like no other."""
    equal = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return (F.when(a.isNull() & b.isNull(), F.lit(1.0)).when(a.isNull() | b.isNull(), F.lit(0.0))
            .otherwise(equal / F.size(a)))


def with_next_text(docs: DataFrame) -> DataFrame:
    """(group, doc_id, guest, text, next_text) for ``docs`` (doc_id, text): each text and the one after it.

    Order is by doc_id; after the last comes the first. Ids are grouped in ranges, so the neighbours
    of a row are found in its own group; the first row of the next group joins each group as a guest,
    whose own ``next_text`` is null. Only the groups' first ids are sorted in one place. Null texts
    count as empty; rows without an id are left out.
    """
    spark = docs.sparkSession
    rows = docs.where("doc_id is not null").select(
        F.floor(F.col("doc_id") / _GROUP).alias("group"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    firsts = rows.groupBy("group").agg(F.min("doc_id").alias("doc_id"))
    in_order = Window.partitionBy(F.lit(0)).orderBy("group")
    hosts = firsts.select("doc_id", F.coalesce(F.lag("group").over(in_order), F.max("group").over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("host"))
    folder = job_folder(spark, "first-ids", fresh=True)
    hosts.write.parquet(folder)
    guests = rows.join(spark.read.parquet(folder), "doc_id").select(F.col("host").alias("group"), "doc_id",
                                                                    F.lit(True).alias("guest"), "text")
    together = rows.select("group", "doc_id", F.lit(False).alias("guest"), "text").unionByName(guests)
    return together.withColumn("next_text", F.lead("text").over(_neighbours()))


def _neighbours():
    return Window.partitionBy("group").orderBy("guest", "doc_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy that ends with the start of the next one."""
    pairs = with_next_text(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    size = F.length("text")
    cut = F.floor(size / 4).cast("int")
    edited = F.when(~F.col("guest"), F.concat(F.expr("left(text, length(text) - cut)"), F.expr("left(next_text, cut)")))
    texts = pairs.withColumn("cut", cut).withColumn("edited_text", edited)
    prints = fingerprints(texts, ["group", "guest", "doc_id"], ["text", "edited_text"])
    own, other = F.col("text"), F.col("edited_text")
    beside = prints.withColumn("next_fingerprint", F.lead("text").over(_neighbours())).where("not guest")

    def shown(x: Column) -> Column:
        return F.coalesce(F.array_join(F.transform(x, lambda v: F.lower(F.hex(v))), "-"), F.lit(""))

    measured = texts.where("not guest").select("doc_id", F.length("text").cast("long").alias("n_chars"),
                                               F.sha2("edited_text", 256).alias("edited_sha256"))
    return measured.join(beside, "doc_id").select(
        "doc_id", "n_chars", "edited_sha256", shown(own).alias("fingerprint"), shown(other).alias("edited_fingerprint"),
        likeness(own, other).alias("near_edited"), likeness(own, F.col("next_fingerprint")).alias("near_next"))
