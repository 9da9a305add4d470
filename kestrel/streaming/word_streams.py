"""Word counts over a stream of text lines: per tick, running, sliding and hourly.

Per-tick work is additive, so each micro-batch writes partial counts keyed by its batch id and
the report adds them up; this needs no streaming state and survives replays. The running counts, plain and
fed by sliding windows, are state kept in the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import java_split
from kestrel.functions.timefmt import hour_label, tick_start
from kestrel.operators.custom import with_state
from kestrel.operators.wordcount import tokens, word_counts
from kestrel.streaming.runner import batch_partition_writer, read_or_empty, run_until_caught_up, snapshot_writer

TICK_SECONDS = 5
TICK_SCHEMA = "tick_start TIMESTAMP, word STRING, cnt BIGINT"


def tick_counts(lines: DataFrame, tick_seconds: int = TICK_SECONDS, keep_empty: bool = True) -> DataFrame:
    """``tick_start, word, cnt``: occurrences of each token within each tick of arrival time."""
    ticked = lines.withColumn("tick_start", tick_start("arrival_ts", tick_seconds))
    return word_counts(ticked, keep_empty=keep_empty, by=("tick_start",))


def window_counts(lines: DataFrame, length_seconds: int, slide_seconds: int, keep_empty: bool = True) -> DataFrame:
    """``window_start, word, cnt`` over sliding windows of arrival time."""
    win = F.window("arrival_ts", f"{length_seconds} seconds", f"{slide_seconds} seconds")
    toks = tokens(lines, keep_empty=keep_empty, keep=("arrival_ts",))
    return (toks.groupBy(win.alias("w"), "word").agg(F.count(F.lit(1)).alias("cnt"))
            .select(F.col("w.start").alias("window_start"), "word", "cnt"))


def merged(partials: DataFrame, keys: list[str], value: str = "cnt") -> DataFrame:
    """Add up per-batch partial counts."""
    return partials.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))


def run_partials(stream: DataFrame, fn, out: str, checkpoint: str) -> None:
    """Run ``fn`` on every micro-batch of ``stream`` and keep its output per batch id under ``out``."""
    writer = (stream.writeStream.foreachBatch(batch_partition_writer(out, lambda b, i: fn(b)))
              .option("checkpointLocation", checkpoint))
    run_until_caught_up(writer)


def read_partials(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """All per-batch partial rows written under ``out``, with their ``batch_id``."""
    return read_or_empty(spark, out, schema + ", batch_id BIGINT")


def stream_tick_counts(stream: DataFrame, out: str, checkpoint: str, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Per-tick word counts of a stream, one row per (tick, word) once the stream is caught up."""
    run_partials(stream, lambda b: tick_counts(b, tick_seconds), out, checkpoint)
    return merged(read_partials(stream.sparkSession, out, TICK_SCHEMA), ["tick_start", "word"])


def stream_window_counts(stream: DataFrame, out: str, checkpoint: str, length_seconds: int = 20,
                         slide_seconds: int = 10) -> DataFrame:
    """Sliding-window word counts of a stream."""
    run_partials(stream, lambda b: window_counts(b, length_seconds, slide_seconds), out, checkpoint)
    parts = read_partials(stream.sparkSession, out, "window_start TIMESTAMP, word STRING, cnt BIGINT")
    return merged(parts, ["window_start", "word"])


def running_counts(stream: DataFrame, out: str, checkpoint: str, keep_empty: bool = True,
                   mode: str = "complete") -> DataFrame:
    """Running total per word, kept as streaming state in ``checkpoint``.

    ``mode='complete'``: every micro-batch emits all words seen so far and the sink keeps the
    latest emission. ``mode='update'``: each micro-batch emits only the words it changed, stored by
    batch id, and the current totals are the latest emission per word; for large vocabularies this
    writes far less per batch. Restarting with the same ``checkpoint`` resumes the state and the
    source offsets, so no input is lost or counted twice. Large state calls for the RocksDB store.
    """
    counts = tokens(stream, keep_empty=keep_empty).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    spark = stream.sparkSession
    if mode == "complete":
        sink = snapshot_writer(out)
    elif mode == "update":
        sink = batch_partition_writer(out, lambda b, i: b)
    else:
        raise ValueError("mode must be 'complete' or 'update'")
    writer = counts.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    run_until_caught_up(writer)
    if mode == "complete":
        return read_or_empty(spark, out, "word STRING, cnt BIGINT")
    updates = read_partials(spark, out, "word STRING, cnt BIGINT")
    return updates.groupBy("word").agg(F.max_by("cnt", "batch_id").alias("cnt"))


def replayed_batches(ticks: DataFrame, tick_seconds: int = TICK_SECONDS, span: int = 4) -> DataFrame:
    """Each per-tick count re-emitted at its tick and the next ``span - 1`` ticks, unmerged."""
    step = F.expr(f"INTERVAL {tick_seconds} SECONDS")
    return (ticks.select(F.explode(F.sequence(F.lit(0), F.lit(span - 1))).alias("k"), "tick_start", "word", "cnt")
            .select((F.col("tick_start") + step * F.col("k")).alias("emit_start"), "tick_start", "word", "cnt"))


def _reduced_ticks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up equal words of a tick before the shuffle, so a frequent word sends one row per batch."""
    for batch in batches:
        sums = pa.Table.from_batches([batch]).group_by(["word", "tick"]).aggregate([("n", "sum")])
        yield from sums.rename_columns(["word", "tick", "n"]).to_batches()


def tick_history_update(span: int):
    """An ``update`` function for ``with_state`` that keeps a word's last ticks and one sum of all before them.

    A tick ``span - 1`` ticks before the word's newest one is counted ``span`` times whatever comes later, so
    its count joins the sum. Ticks may come in any order.
    """
    def update(key, batches, state):
        folded, ticks, counts = state.get if state.exists else (0, [], [])
        known = dict(zip(ticks, counts))
        for batch in batches:
            for tick, n in zip(batch["tick"].tolist(), batch["n"].tolist()):
                known[tick] = known.get(tick, 0) + n
        first = max(known) - max(span - 1, 1) + 1
        folded += sum(n for tick, n in known.items() if tick < first)
        ticks = sorted(tick for tick in known if tick >= first)
        counts = [known[tick] for tick in ticks]
        state.update((folded, ticks, counts))
        yield pd.DataFrame({"word": [key[0]], "folded": [folded], "ticks": [ticks], "counts": [counts]})
    return update


def windowed_running_totals(stream: DataFrame, out: str, checkpoint: str, tick_seconds: int = TICK_SECONDS,
                            span: int = 4) -> DataFrame:
    """``word, total``: running totals fed by sliding re-emission, as of the last tick holding lines.

    A count of tick b is added once per emission up to the last tick T, i.e. ``min(span, T - b + 1)``
    times. The state in ``checkpoint`` holds each word's recent ticks and, under a null word, the last tick
    of any line, also of lines without tokens. A restart with the same folders goes on from there.
    """
    tick = F.floor(F.unix_micros("arrival_ts") / F.lit(tick_seconds * 1_000_000)).cast("bigint")
    words = F.explode(F.array_append(java_split(F.col("line")), F.lit(None).cast("string")))
    rows = stream.select(words.alias("word"), tick.alias("tick")).withColumn(
        "n", F.when(F.col("word").isNull(), F.lit(0)).otherwise(1).cast("bigint"))
    schema = "folded BIGINT, ticks ARRAY<BIGINT>, counts ARRAY<BIGINT>"
    updates = with_state(rows.mapInArrow(_reduced_ticks, "word STRING, tick BIGINT, n BIGINT"), "word",
                         tick_history_update(span), f"word STRING, {schema}", schema)
    run_until_caught_up(updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                        .foreachBatch(batch_partition_writer(out, lambda b, i: b)))
    latest = (read_partials(stream.sparkSession, out, f"word STRING, {schema}").groupBy("word")
              .agg(F.max_by(F.struct("folded", "ticks", "counts"), "batch_id").alias("s")).select("word", "s.*"))
    last = latest.where("word is null").agg(F.max(F.array_max("ticks"))).scalar()
    emitted = [F.get("counts", i) * F.least(F.lit(span), last - F.get("ticks", i) + 1) for i in range(max(span - 1, 1))]
    recent = sum((F.coalesce(n, F.lit(0)) for n in emitted), F.lit(0))
    return latest.where("word is not null").select("word", (F.col("folded") * span + recent).cast("bigint").alias("total"))


def hourly_files(stream: DataFrame, out: str, checkpoint: str, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """Write ``word<TAB>count`` lines, one part per tick, as ``out/hour=<yyyyMMddHH>/tick=<second of the hour>``.

    A tick's part holds all of its lines. When later files or a repeated batch touch the tick again, its
    part is replaced as a whole by counts over all batches, so lines are neither lost nor doubled. Ticks
    without tokens have no part. The counts of each batch are kept as Parquet under ``out/_rows``; their
    sums are returned as ``hour, tick_start, word, cnt``.
    """
    spark, schema = stream.sparkSession, "tick_start TIMESTAMP, word STRING, cnt BIGINT, batch_id BIGINT, hour STRING"
    second = F.lpad(F.pmod(F.unix_seconds("tick_start"), F.lit(3600)).cast("string"), 4, "0")

    def write(batch: DataFrame, batch_id: int) -> None:
        # an hour's rows come together, so a batch has few files however many tasks count it; a large hour is split
        counts = tick_counts(batch, tick_seconds).withColumn("hour", hour_label("tick_start")).hint("rebalance", "hour")
        counts.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("hour").parquet(
            f"{out}/_rows/batch_id={batch_id}")
        rows = read_or_empty(spark, f"{out}/_rows", schema)
        lines = rows.where(F.col("batch_id") == batch_id)
        touched = lines.select("hour", "tick_start").distinct()
        # the hour prunes the folders of earlier batches; the tick picks its rows
        earlier = rows.where(F.col("batch_id") < batch_id).join(touched, ["hour", "tick_start"], "left_semi")
        if not earlier.isEmpty():       # otherwise the counts of this batch are the totals already
            lines = merged(lines.unionByName(earlier), ["tick_start", "word"])
        (lines.where("tick_start is not null").select("tick_start", F.concat_ws("\t", "word", "cnt").alias("value"))
         .repartition("tick_start").select("value", hour_label("tick_start").alias("hour"), second.alias("tick"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", "tick").text(out))

    run_until_caught_up(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    totals = merged(read_or_empty(spark, f"{out}/_rows", schema), ["tick_start", "word"])
    return totals.select(hour_label("tick_start").alias("hour"), "tick_start", "word", "cnt")


def hourly_distinct_sketches(lines: DataFrame, lg_k: int = 14) -> DataFrame:
    """``hour, sketch``: a mergeable HyperLogLog sketch of the non-empty tokens of each hour."""
    toks = tokens(lines.withColumn("hour", hour_label("arrival_ts")), keep_empty=False, keep=("hour",))
    return toks.groupBy("hour").agg(F.hll_sketch_agg("word", lg_k).alias("sketch"))


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Merge sketches per hour and estimate distinct tokens."""
    return (sketches.groupBy("hour").agg(F.hll_union_agg("sketch").alias("u"))
            .select("hour", F.hll_sketch_estimate("u").cast("bigint").alias("distinct_est")))


def stream_distinct_per_hour(stream: DataFrame, out: str, checkpoint: str, lg_k: int = 14) -> DataFrame:
    """Distinct-token estimates per hour of a stream, from per-batch sketches merged at read time."""
    run_partials(stream, lambda b: hourly_distinct_sketches(b, lg_k), out, checkpoint)
    return distinct_estimates(read_partials(stream.sparkSession, out, "hour STRING, sketch BINARY"))
