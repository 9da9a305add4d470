"""Cell value bytes: big-endian two's complement integers and UTF-8 text.

Integers are handled through their hexadecimal form, which keeps every step a built-in
expression: ``hex`` of a negative ``BIGINT`` is already its 16-digit two's complement.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_int64(value) -> Column:
    """8 bytes, big-endian two's complement."""
    return F.unhex(F.lpad(F.hex(_col(value).cast("bigint")), 16, "0"))


def encode_int32(value) -> Column:
    """4 bytes, big-endian two's complement (the low 32 bits of the value)."""
    return F.unhex(F.substring(F.lpad(F.hex(_col(value).cast("bigint")), 16, "0"), 9, 8))


def decode_int64(value) -> Column:
    """An 8-byte value as a signed 64-bit integer; other widths give null."""
    b = _col(value)
    return F.when(F.length(b) == 8, F.conv(F.hex(b), 16, -10).cast("bigint"))


def decode_int32(value) -> Column:
    """A 4-byte value as a signed 32-bit integer; other widths give null."""
    b = _col(value)
    unsigned = F.conv(F.hex(b), 16, 10).cast("bigint")
    signed = F.when(unsigned >= 2147483648, unsigned - 4294967296).otherwise(unsigned)
    return F.when(F.length(b) == 4, signed.cast("int"))


def decode_int(value) -> Column:
    """4 or 8 bytes as a signed integer (``BIGINT``); other widths, empty included, give null."""
    b = _col(value)
    return F.when(F.length(b) == 8, decode_int64(b)).when(F.length(b) == 4, decode_int32(b).cast("bigint"))


def decode_utf8(value) -> Column:
    """UTF-8 bytes as text; invalid UTF-8 gives null and empty bytes give ''."""
    s = _col(value).cast("string")
    return F.when(F.is_valid_utf8(s), s)


def encode_utf8(text) -> Column:
    return F.encode(_col(text), "UTF-8")


def current_write(version, value) -> Column:
    """Aggregate picking the current write of a cell: greatest version, then greatest value.

    Binary values compare as unsigned bytes, so ``max`` over the pair is exactly the
    "latest wins, ties broken on the value" rule, and it aggregates partially before a shuffle.
    """
    return F.max(F.struct(_col(version).alias("version"), _col(value).alias("value")))
