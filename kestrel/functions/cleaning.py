"""Blank and null-like value rules for raw warehouse columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(text) -> Column:
    """True when every character is at most U+0020, the empty string included.

    Spark's ``trim`` only removes spaces, so a character class is used instead.
    """
    return _col(text).rlike(r"^[\x00-\x20]*\z")


def is_null_like(text) -> Column:
    """Null, blank, or ``null`` in any letter case without trimming (``' null '`` is a value)."""
    s = _col(text)
    return s.isNull() | is_blank(s) | (F.lower(s) == "null")


def clean_null_like(text) -> Column:
    """The value, or null when it is null-like; other values are left untouched."""
    s = _col(text)
    return F.when(~is_null_like(s), s)
