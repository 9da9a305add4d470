"""MD5 fingerprints of text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_hex(text) -> Column:
    """The 32 lower-case hex digits of the MD5 of the text's UTF-8 bytes."""
    return F.md5(F.col(text) if isinstance(text, str) else text)


def unpadded_hex(hex_text) -> Column:
    """Hex digits without leading zeros, ``'0'`` when all digits are zero."""
    h = F.col(hex_text) if isinstance(hex_text, str) else hex_text
    return F.regexp_replace(h, "^0+(?!$)", "")
