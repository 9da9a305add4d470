"""Splitting and token rules for raw text lines."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(text, sep: str = " ") -> Column:
    """Split on a one-character literal the way Java's ``String.split`` does.

    Leading and inner empty fields are kept and trailing ones dropped: ``' a  b '`` gives
    ``['', 'a', '', 'b']``, an empty string gives ``['']`` and a string of separators only gives
    ``[]``. Spark's own ``split`` keeps the trailing empties, so they are trimmed first.
    """
    s = _col(text)
    # a single character, escaped if need be, is split on without a regular expression
    quoted = sep if sep.isalnum() or sep.isspace() else "\\" + sep
    trimmed = F.rtrim(s, F.lit(sep))
    return (F.when(s == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, quoted)))


def space_tokens(text) -> Column:
    """All fields of a U+0020 split, empty ones included (use with a filter to drop them)."""
    return F.split(_col(text), " ")


def _decimal_digit_table() -> tuple[str, str]:
    # every Unicode decimal digit (category Nd) and its ASCII value, generated from the rule
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if cp > 0x7F and unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_table()


def int32_value(token) -> Column:
    """The value of an optionally signed run of decimal digits within the 32-bit range, else null.

    Any Unicode decimal digit counts as its value and leading zeros are allowed; anything else
    (inner tabs, ``1.5``, ``12a``, ``0x1F``, ``NaN``, overflow) gives null.
    """
    t = F.translate(_col(token), _DIGITS_FROM, _DIGITS_TO)
    well_formed = t.rlike(r"^[+-]?[0-9]+\z")
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    digits = F.regexp_replace(F.regexp_replace(t, r"^[+-]", ""), r"^0+(?=[0-9])", "")
    value = F.when(F.length(digits) <= 10,
                   F.concat(F.when(sign == "-", F.lit("-")).otherwise(F.lit("")), digits)
                   .try_cast("bigint"))
    return F.when(well_formed & value.between(-2147483648, 2147483647), value)
