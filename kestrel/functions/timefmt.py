"""Time labels and epoch-aligned ticks, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_label_from_millis(millis) -> Column:
    """``yyyyMMddHH`` of an epoch-milliseconds value in UTC.

    Built from whole days and hours so the label does not depend on the session time zone.
    """
    hours = F.floor(_col(millis) / F.lit(3600000))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(hours / 24).cast("int"))
    hour_of_day = F.pmod(hours, F.lit(24))
    return F.concat(F.date_format(day, "yyyyMMdd"), F.lpad(hour_of_day.cast("string"), 2, "0"))


def hour_label(ts) -> Column:
    """``yyyyMMddHH`` of a timestamp, in UTC."""
    return hour_label_from_millis(F.unix_millis(_col(ts)))


def tick_start(ts, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` that contains ``ts``."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(step)) * F.lit(step))


def utc_date_of_millis(millis) -> Column:
    """The UTC calendar date of an epoch-milliseconds value."""
    days = F.floor(_col(millis) / F.lit(86400000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def utc_instant(value) -> Column:
    """A timestamp literal for a moment given as text or ``datetime``; text and naive datetimes
    are read as UTC, so the result does not depend on the session time zone. Columns pass through."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)
