"""Mixes sources to target weights by weighted fair queueing.

Every source gets a share of the total budget. Its documents are shuffled, queued again for further
passes, and stamped with a virtual finish time: the source's words up to and including the document,
divided by the source's target. In the order of these times all sources advance at their own rates, so
the mix is well blended at every point; it ends at the total budget.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.session import job_folder
from kestrel.sources.tables import read_table

_SLICE = 4096  # documents whose sizes are added up one by one in a window, on average at most


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], budget: float, repeats: int) -> DataFrame:
    """(source, source_size, target) with targets by weight, none above ``repeats`` times its source.

    ``sizes`` has one row per source. Sources in order of their names, null last, take the ``weights``
    in turn. ``budget`` is the size of the mix as a multiple of all sizes. Sources are filled in the
    order in which a rising common rate would fill them; those that are not full at the end share the
    rest by weight.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = (F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    limit, weight = F.col("limit"), F.col("weight")
    weighed = (sizes.withColumn("limit", (repeats * F.col("source_size")).cast("double"))
               .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)))
    by_room = everything.orderBy(limit / weight, F.col("source").asc_nulls_last())
    filled = F.sum("limit").over(by_room.rowsBetween(Window.unboundedPreceding, -1))
    waiting = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    whole = budget * F.sum("source_size").over(everything)
    rated = (weighed.withColumn("rate", (whole - F.coalesce(filled, F.lit(0.0))) / waiting)
             .withColumn("place", F.row_number().over(by_room)))
    last_rate = F.min(F.when(F.col("rate") * weight < limit, F.struct("place", "rate"))).over(everything)["rate"]
    return rated.withColumn("last_rate", last_rate).select(
        "source", "source_size", F.least(limit, F.coalesce(F.col("last_rate") * weight, limit)).alias("target"))


def _same(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def _running_total(df: DataFrame, keys: list[str], order: list[str], value: str, total: str) -> DataFrame:
    """Adds the sum of ``value`` up to and including each row of its ``keys``, in ``slice`` and ``order``.

    A window adds up only the rows of one slice; the sums of whole slices are added up separately.
    """
    in_slice = Window.partitionBy(*keys, "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys or [F.lit(0)]).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (df.groupBy(*keys, "slice").agg(F.sum(value).alias("sum"))
              .select(*keys, "slice", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before")))
    added = df.withColumn("within", F.sum(value).over(in_slice))
    return added.join(before, _same(added, before, [*keys, "slice"])).select(
        *[added[c] for c in df.columns], (F.col("before") + F.col("within")).alias(total))


def queue_copies(docs: DataFrame, weights: list[float], budget: float, repeats: int = 2, id_col: str = "doc_id",
                 text_col: str = "text", source_col: str = "source", seed: int = 0) -> DataFrame:
    """Every copy that could enter the mix, ``repeats`` per document, and whether it does.

    Columns: ``id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``pass`` (0 for the first
    copy), ``finish`` (virtual time) and ``taken``. A source ends within about one document of its
    target. Null and empty texts have size 0; a null source is a source of its own. The same input and
    seed give the same mix. An empty input gives an empty result.
    """
    spark = docs.sparkSession
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size"))
    folder = job_folder(spark, "mix", fresh=True)
    sized.write.parquet(f"{folder}/sizes")
    sized = spark.read.parquet(f"{folder}/sizes")
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_targets(sums, weights, budget, repeats).write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets")
    whole = targets.agg(F.sum("target")).first()[0] or 0.0
    slices = sized.count() // _SLICE + 1

    shuffled = F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 32)   # 0 to 2**32 - 1
    queued = (sized.withColumn("place", shuffled)
              .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
              .withColumn("slice", F.col("pass") * slices + F.shiftright(F.col("place") * slices, 32)))
    counted = _running_total(queued, ["source"], ["place", "id", "size"], "size", "words")
    timed = counted.join(targets, _same(counted, targets, ["source"])).select(
        "id", counted["source"], "size", "source_size", "target", "pass",
        F.when(F.col("target") > 0, F.col("words") / F.col("target")).otherwise(F.lit(0.0)).alias("finish"))
    # words are served at an even pace, so equal steps of virtual time hold about equally many
    in_order = _running_total(timed.withColumn("slice", F.floor(F.col("finish") * slices)), [],
                              ["finish", "source", "pass", "id", "size"], "size", "served")
    return in_order.withColumn("taken", F.col("served") <= whole).drop("slice", "served")


def fair_mix(docs: DataFrame, weights: list[float], budget: float, repeats: int = 2, id_col: str = "doc_id",
             text_col: str = "text", source_col: str = "source", seed: int = 0) -> DataFrame:
    """``docs`` as the mix holds them: in its order, a document as often as it was taken.

    Ids must be unique and not null; a document whose id is null is left out.
    """
    taken = (queue_copies(docs, weights, budget, repeats, id_col, text_col, source_col, seed).where("taken")
             .select(F.col("id").alias("mixed id"), F.struct("finish", "source", "pass", "id").alias("mix order")))
    mixed = docs.join(taken, F.col(id_col) == F.col("mixed id"))
    return mixed.repartitionByRange("mix order").sortWithinPartitions("mix order").select(*docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document: 150 % of all words, sources at 3 to 1 to 2."""
    copies = queue_copies(read_table(spark, data_dir, "documents"), [3, 1, 2], 1.5)
    return copies.groupBy(F.col("id").alias("doc_id")).agg(
        F.first("size").alias("size"), F.first("source_size").alias("source_size"), F.first("target").alias("target"),
        F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0)).alias("taken"))
