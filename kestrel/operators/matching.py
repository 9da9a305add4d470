"""Matching topic tokens against the country dictionary, per record, per tick and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.timefmt import tick_start, utc_instant
from kestrel.operators.joins import broadcast_if_small
from kestrel.sources import topics
from kestrel.sources.dictionary import entries, validity_by_code

STREAM_START = "2026-03-01 00:00:00"


def match_flags(tokens: DataFrame, codes: DataFrame) -> DataFrame:
    """Tokens with ``matched``: whether the token equals a dictionary code (codes held once each)."""
    small = broadcast_if_small(codes.select(F.col("code").alias("_code")).distinct())
    return tokens.join(small, tokens["token"] == small["_code"], "left") \
        .withColumn("matched", F.col("_code").isNotNull()).drop("_code")


def match_counts(flags: DataFrame, by: list[str]) -> DataFrame:
    """``matched`` and ``unmatched`` token counts per ``by`` keys (all tokens when ``by`` is empty).

    Null tokens count as neither, but their keys get a row.
    """
    return flags.groupBy(*by).agg(F.count_if("matched").alias("matched"),
                                  F.count_if(F.col("token").isNotNull() & ~F.col("matched")).alias("unmatched"))


def timed_match_flags(tokens: DataFrame, dict_lines: DataFrame, period_seconds: int) -> DataFrame:
    """Tokens flagged against the dictionary as it stood at the start of their record's period.

    The dictionary is reduced to one row per code with the spans when the code was defined, so
    the broadcast side has one row per code and the check is a lookup plus an array test.
    """
    spans = broadcast_if_small(validity_by_code(dict_lines).withColumnRenamed("code", "_code"))
    at = tick_start("timestamp", period_seconds)
    joined = tokens.withColumn("_at", at).join(spans, F.col("token") == F.col("_code"), "left")
    covered = F.exists(F.coalesce(F.col("spans"), F.array()),
                       lambda s: (s["start"] <= F.col("_at")) & (s["end"].isNull() | (s["end"] > F.col("_at"))))
    return joined.withColumn("matched", covered).drop("_code", "spans", "_at")


def dictionary_arrivals(dict_lines: DataFrame, tick_seconds: int, start: str = STREAM_START) -> DataFrame:
    """Dictionary entries with the tick in which their file arrives (older files in the first tick)."""
    ents = entries(dict_lines)
    first = utc_instant(start)
    arrival = F.greatest(F.col("modified_at"), first)
    return ents.select(tick_start(arrival, tick_seconds).alias("tick_start"), "code", "name", "file_name", "line_no")


def token_tick_counts(records: DataFrame, tick_seconds: int) -> DataFrame:
    """Occurrences of each token per tick."""
    toks = topics.code_tokens(records, tick_seconds)
    return toks.groupBy("tick_start", F.col("token").alias("code")).agg(F.count(F.lit(1)).alias("cnt"))
