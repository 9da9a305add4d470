"""The country dictionary: a folder of tab-separated ``code, local_name, english_name`` files.

The folder is kept as a table of lines with the file's modification and removal times, so the
dictionary "as it stood at time t" is a filter, and "last duplicate wins" is a max over
``(file_name, line_no)`` per code, which Spark combines partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kestrel.functions.text import java_split
from kestrel.functions.timefmt import utc_instant


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every line with its TAB fields (trailing empty fields dropped) as ``fields``."""
    return lines.withColumn("fields", java_split(F.col("line"), "\t"))


def present_at(lines: DataFrame, as_of) -> DataFrame:
    """Lines of files present at ``as_of`` (UTC text, datetime or column): modified at or before
    it, not yet removed."""
    t = utc_instant(as_of)
    return lines.where((F.col("modified_at") <= t) & (F.col("removed_at").isNull() | (F.col("removed_at") > t)))


def entries(lines: DataFrame, observation: Observation | None = None) -> DataFrame:
    """``code, name, file_name, line_no, modified_at, removed_at`` for lines with 2+ fields.

    Lines with fewer fields are skipped; with an ``observation`` their number is reported as
    ``skipped_lines``.
    """
    parsed = parsed_lines(lines)
    if observation is not None:
        parsed = parsed.observe(observation, F.count_if(F.size("fields") < 2).alias("skipped_lines"))
    return (parsed.where(F.size("fields") >= 2)
            .select(F.col("fields")[0].alias("code"), F.col("fields")[1].alias("name"),
                    "file_name", "line_no", "modified_at", "removed_at"))


def latest_by_code(ents: DataFrame) -> DataFrame:
    """One row per code: the entry of its last line by ``(file_name, line_no)``."""
    last = F.max(F.struct("file_name", "line_no", "name")).alias("w")
    return ents.groupBy("code").agg(last).select("code", "w.name", "w.file_name", "w.line_no")


def dictionary_at(lines: DataFrame, as_of, observation: Observation | None = None) -> DataFrame:
    """The dictionary as it stood at ``as_of``: ``code, name, file_name, line_no``."""
    return latest_by_code(entries(present_at(lines, as_of), observation))


def validity_by_code(lines: DataFrame) -> DataFrame:
    """One row per code with the time spans during which some line defines it.

    ``spans`` is an array of ``(start, end)`` (``end`` null while the file is still there);
    its size is bounded by the number of dictionary lines for the code.
    """
    ents = entries(lines)
    return ents.groupBy("code").agg(
        F.collect_list(F.struct(F.col("modified_at").alias("start"), F.col("removed_at").alias("end"))).alias("spans"))
