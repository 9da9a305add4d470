"""Tokenising text lines and counting tokens.

Counting is one ``groupBy(word).count()``: Spark combines counts inside each task before the
shuffle, so a very frequent word costs one partial row per task, not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import java_split, space_tokens


def tokens(lines: DataFrame, line_col: str = "line", keep_empty: bool = False,
           keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token of each line, as ``word``, plus any ``keep`` columns.

    ``keep_empty=False`` splits on U+0020 and drops empty tokens. ``keep_empty=True`` splits the
    way Java's ``String.split`` does: leading and inner empty tokens count, trailing ones do not,
    and an empty line is one empty token.
    """
    if keep_empty:
        return lines.select(*keep, F.explode(java_split(F.col(line_col))).alias("word"))
    return (lines.select(*keep, F.explode(space_tokens(F.col(line_col))).alias("word"))
            .where(F.col("word") != ""))


def word_counts(lines: DataFrame, line_col: str = "line", keep_empty: bool = False,
                by: tuple[str, ...] = ()) -> DataFrame:
    """``word, cnt`` (plus ``by`` keys): occurrences of each token, repeated lines counting each time."""
    toks = tokens(lines, line_col, keep_empty, keep=by)
    return toks.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("cnt"))


def lines_containing(lines: DataFrame, needle: str, line_col: str = "line") -> DataFrame:
    """Lines holding ``needle`` as a case-sensitive substring."""
    return lines.where(F.col(line_col).contains(needle))
