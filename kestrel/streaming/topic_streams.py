"""Topic streams matched against a dictionary folder that changes while the stream runs.

A stream-static join reads the dictionary once, so new files would never be seen. Instead the
dictionary is re-read inside ``foreachBatch`` when its reload interval has passed (or while it is
empty), kept cached until the next reload, and broadcast into each batch's join. What has passed is told
by the wall clock (``RefreshingDictionary``) or by the records' own times (``RecordTimeDictionary``), which
gives the same counts however late or often the records are read.
"""

from __future__ import annotations

import datetime as dt
import time
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.matching import match_counts, match_flags, timed_match_flags
from kestrel.sources import topics
from kestrel.streaming.runner import read_or_empty, run_until_caught_up
from kestrel.streaming.word_streams import read_partials, run_partials


class RefreshingDictionary:
    """The current dictionary, re-read from its source at most every ``interval_seconds``.

    ``load(now)`` returns the dictionary (``code, name``) as of ``now``. ``reload_when_empty``
    also re-reads on every batch while the last read found no entries.
    """

    def __init__(self, load: Callable[[dt.datetime], DataFrame], interval_seconds: float = 10,
                 clock: Callable[[], float] = time.time, reload_when_empty: bool = False):
        self.load = load
        self.interval = interval_seconds
        self.clock = clock
        self.reload_when_empty = reload_when_empty
        self.current: DataFrame | None = None
        self.loaded_at: float | None = None
        self.size = 0
        self.loads = 0

    def get(self) -> DataFrame:
        now = self.clock()
        due = (self.current is None or now - self.loaded_at >= self.interval
               or (self.reload_when_empty and self.size == 0))
        if due:
            fresh = self.load(dt.datetime.fromtimestamp(now, dt.timezone.utc)).persist()
            self.size = fresh.count()
            if self.current is not None:
                self.current.unpersist()
            self.current, self.loaded_at = fresh, now
            self.loads += 1
        return self.current

    def flags(self, tokens: DataFrame, newest: int) -> DataFrame:
        """Tokens with ``matched``, by the dictionary as it stands now."""
        return match_flags(tokens, self.get().select("code"))


class RecordTimeDictionary:
    """The dictionary as it stood at the start of each record's period of ``period_seconds``.

    ``load()`` returns the dictionary's lines with the times of their files. They are read again once the
    stream's records are a whole period newer than those of the last reading; records that come late are
    still checked against the dictionary of their own time.
    """

    def __init__(self, load: Callable[[], DataFrame], period_seconds: int = 10):
        self.load = load
        self.period = period_seconds
        self.lines: DataFrame | None = None
        self.loaded_for = 0
        self.loads = 0

    def flags(self, tokens: DataFrame, newest: int) -> DataFrame:
        """Tokens with ``matched``; ``newest`` is the latest record time of the batch in epoch microseconds."""
        period = newest // (self.period * 1_000_000)
        if self.lines is None or period > self.loaded_for:
            if self.lines is not None:
                self.lines.unpersist()
            self.lines, self.loaded_for = self.load().persist(), period
            self.loads += 1
        return timed_match_flags(tokens, self.lines, self.period)


MATCH_SCHEMA = "matched BIGINT, unmatched BIGINT, matched_total BIGINT, unmatched_total BIGINT, batch_id BIGINT"


def match_batches(records: DataFrame, dictionary: RefreshingDictionary | RecordTimeDictionary, out: str,
                  checkpoint: str) -> DataFrame:
    """Matched and unmatched token counts of each non-empty micro-batch, with totals since the start.

    Each batch writes one row under ``out/batch_id=<id>`` (a replay overwrites it). The totals
    carry forward from the previous batch's row, kept on the driver and recovered from ``out``
    when the stream restarts, so each batch does a fixed amount of work however long the stream
    has run. Returns ``matched, unmatched, matched_total, unmatched_total, batch_id``.
    """
    spark = records.sparkSession
    last = {"batch_id": -1, "matched_total": 0, "unmatched_total": 0}
    previous = read_or_empty(spark, out, MATCH_SCHEMA).orderBy(F.col("batch_id").desc()).limit(1).collect()
    if previous:
        last.update(previous[0].asDict())

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        newest = batch.agg(F.max(F.unix_micros("timestamp"))).first()[0]
        if newest is None:
            return
        if batch_id <= last["batch_id"]:
            base = read_or_empty(spark, out, MATCH_SCHEMA).where(F.col("batch_id") < batch_id) \
                .orderBy(F.col("batch_id").desc()).limit(1).collect()
            before = base[0].asDict() if base else {"matched_total": 0, "unmatched_total": 0}
        else:
            before = last
        counts = match_counts(dictionary.flags(topics.code_tokens(batch), newest), []).first()
        row = {"matched": counts["matched"], "unmatched": counts["unmatched"],
               "matched_total": before["matched_total"] + counts["matched"],
               "unmatched_total": before["unmatched_total"] + counts["unmatched"], "batch_id": batch_id}
        spark.createDataFrame([row], MATCH_SCHEMA).drop("batch_id").write.mode("overwrite") \
            .parquet(f"{out}/batch_id={batch_id}")
        if batch_id >= last["batch_id"]:
            last.update(row)

    def kept(batch: DataFrame, batch_id: int) -> None:
        """A batch is read twice, but what is known of earlier deliveries may only be updated once."""
        batch = batch.persist()
        try:
            per_batch(batch, batch_id)
        finally:
            batch.unpersist()

    needed = records.where(F.col("value").isNotNull()).select("value", "timestamp")
    run_until_caught_up(needed.writeStream.foreachBatch(kept).option("checkpointLocation", checkpoint))
    return read_or_empty(spark, out, MATCH_SCHEMA)


def match_ticks(records: DataFrame, codes: DataFrame, out: str, checkpoint: str, tick_seconds: int = 5) -> DataFrame:
    """``tick_start, matched, unmatched`` for every tick of record time, each tick counted from zero.

    ``codes`` is the dictionary for the whole run. Ticks with records but without tokens have zeros.
    """
    run_partials(records, lambda batch: match_counts(
        match_flags(topics.code_tokens(batch, tick_seconds, keep_blank=True), codes), ["tick_start"]), out, checkpoint)
    partials = read_partials(records.sparkSession, out, "tick_start TIMESTAMP, matched BIGINT, unmatched BIGINT")
    return partials.groupBy("tick_start").agg(F.sum("matched").alias("matched"), F.sum("unmatched").alias("unmatched"))


def running_totals(per_batch: DataFrame) -> DataFrame:
    """Totals since the start as reported after each batch."""
    return per_batch.select("batch_id", F.col("matched_total").alias("matched"),
                            F.col("unmatched_total").alias("unmatched"))


def same_batch_cogroup(counts_stream: DataFrame, dict_stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Per micro-batch, token counts cogrouped with dictionary rows arriving in that batch.

    Both streams are tagged and unioned into one stream so each micro-batch sees exactly the rows
    that arrived with it; nothing is kept between batches.
    """
    tagged = (counts_stream.select(F.lit("count").alias("side"), F.col("token").alias("code"),
                                   F.lit(None).cast("string").alias("name"))
              .unionByName(dict_stream.select(F.lit("dict").alias("side"), "code", "name")))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.where(F.col("side") == "count").groupBy("code").agg(F.count(F.lit(1)).alias("cnt"))
        names = batch.where(F.col("side") == "dict").groupBy("code").agg(F.collect_list("name").alias("names"))
        joined = counts.join(names, "code", "full")
        joined.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "code",
                      F.when(F.col("cnt").isNull(), F.array().cast("array<bigint>"))
                      .otherwise(F.array("cnt")).alias("counts"),
                      F.coalesce("names", F.array().cast("array<string>")).alias("names")) \
            .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    run_until_caught_up(tagged.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint))
    return read_or_empty(counts_stream.sparkSession, out,
                            "code STRING, counts ARRAY<BIGINT>, names ARRAY<STRING>, batch_id BIGINT")


def same_batch_join(counts_stream: DataFrame, dict_stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Per micro-batch, token counts inner-joined with dictionary rows arriving in that batch:
    ``batch_id, code, cnt, name``; a code on one side only gives nothing."""
    tagged = (counts_stream.select(F.lit("count").alias("side"), F.col("token").alias("code"),
                                   F.lit(None).cast("string").alias("name"))
              .unionByName(dict_stream.select(F.lit("dict").alias("side"), "code", "name")))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.where(F.col("side") == "count").groupBy("code").agg(F.count(F.lit(1)).alias("cnt"))
        names = batch.where(F.col("side") == "dict").select("code", "name")
        counts.join(names, "code").select(F.lit(batch_id).cast("bigint").alias("batch_id"), "code", "cnt", "name") \
            .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    run_until_caught_up(tagged.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint))
    return read_or_empty(counts_stream.sparkSession, out, "code STRING, cnt BIGINT, name STRING, batch_id BIGINT")
