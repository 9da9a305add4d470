"""Column expressions on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import hashlib
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.functions.cells import decode_int, decode_int32, decode_int64, decode_utf8, encode_int32, encode_int64
from kestrel.functions.cleaning import clean_null_like, is_blank
from kestrel.functions.fingerprint import md5_hex, unpadded_hex
from kestrel.functions.text import int32_value, java_split
from kestrel.functions.timefmt import hour_label_from_millis, tick_start


def one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def java_like_split(s: str, sep: str = " ") -> list:
    """Java String.split with a literal one-character separator and limit 0."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_java_split_rules(spark):
    cases = [" a  b  ", "", "  ", "x", "a b\r", "\tq r", " "]
    got = one_col(spark, cases).select("s", java_split("s").alias("p")).collect()
    for row in got:
        assert row.p == java_like_split(row.s), row.s
    assert dict((r.s, r.p) for r in got)[" a  b  "] == ["", "a", "", "b"]


def test_java_split_on_tab(spark):
    rows = one_col(spark, ["CN\t中国\tChina\r", "CN\t\t", "a\t\tb", "\t"]).select("s", java_split("s", "\t").alias("p")).collect()
    for row in rows:
        assert row.p == java_like_split(row.s, "\t")


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=" ab\t", max_size=8), min_size=1, max_size=6))
def test_java_split_matches_java_rules(spark, texts):
    rows = one_col(spark, texts).select("s", java_split("s").alias("p")).collect()
    for row in rows:
        assert row.p == java_like_split(row.s)


def python_int32(token: str):
    """Brute-force reading of the integer token rule."""
    body = token[1:] if token[:1] in "+-" else token
    if not body or not all(unicodedata.category(c) == "Nd" for c in body):
        return None
    value = int("".join(str(unicodedata.decimal(c)) for c in body))
    value = -value if token.startswith("-") else value
    return value if -2**31 <= value <= 2**31 - 1 else None


def test_int32_tokens(spark):
    # made-up tokens covering the malformed forms
    tokens = ["+5", "-0012", "1.5", "2147483648", "2147483647", "-2147483648", "-2147483649", "１２",
              "12a", "0x1F", "NaN", "+", "--1", "٣", "0000000000000000000000007", "a\tb", " 1", "1 "]
    got = {r.s: r.v for r in one_col(spark, tokens).select("s", int32_value("s").alias("v")).collect()}
    for t in tokens:
        assert got[t] == python_int32(t), t
    assert got["+5"] == 5 and got["１２"] == 12 and got["1.5"] is None


def test_blank_and_null_like(spark):
    values = ["", "\t", " ", "NuLL", " null ", "null", "x", None, "\x1f", " "]
    rows = one_col(spark, values).select("s", is_blank("s").alias("b"), clean_null_like("s").alias("c")).collect()
    got = {r.s: (r.b, r.c) for r in rows}
    assert got[""] == (True, None)
    assert got["\t"] == (True, None)
    assert got["NuLL"] == (False, None)
    assert got[" null "] == (False, " null ")
    assert got["\x1f"] == (True, None)
    assert got[" "] == (False, " ")
    assert got[None][1] is None


def test_int_cells_round_trip(spark):
    values = [0, 1, -1, 4, 2**31 - 1, -2**31, 2**40, -2**63, 2**63 - 1]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    rows = df.select("v", F.hex(encode_int64("v")).alias("h8"), decode_int64(encode_int64("v")).alias("d8"),
                     F.hex(encode_int32("v")).alias("h4"), decode_int32(encode_int32("v")).alias("d4"),
                     decode_int(encode_int32("v")).alias("any4")).collect()
    for r in rows:
        assert r.d8 == r.v
        assert r.h8 == (r.v & (2**64 - 1)).to_bytes(8, "big").hex().upper()
        low = r.v & 0xFFFFFFFF
        assert r.h4 == low.to_bytes(4, "big").hex().upper()
        assert r.d4 == (low - 2**32 if low >= 2**31 else low) == r.any4
    fours = {r.v: r.h4 for r in rows}
    assert fours[4] == "00000004" and fours[-1] == "FFFFFFFF"


def test_wrong_widths_and_text(spark):
    df = spark.createDataFrame([(bytearray(b),) for b in [b"", b"\x01\x02\x03", b"\xff\xfe", b"abc", b"\x00\x00\x00\x05"]], "b binary")
    rows = df.select(decode_int("b").alias("i"), decode_utf8("b").alias("t")).collect()
    assert [r.i for r in rows] == [None, None, None, None, 5]
    assert [r.t for r in rows] == ["", "\x01\x02\x03", None, "abc", "\x00\x00\x00\x05"]


def test_md5_forms(spark):
    urls = ["a", "https://x.test/ ", "HTTPS://X.TEST/"]
    rows = one_col(spark, urls).select("s", md5_hex("s").alias("h"), unpadded_hex(md5_hex("s")).alias("u")).collect()
    for r in rows:
        h = hashlib.md5(r.s.encode("utf-8")).hexdigest()
        assert r.h == h and r.u == (h.lstrip("0") or "0")
    zeros = one_col(spark, ["000", "0a0", "00f"]).select(unpadded_hex("s").alias("u")).collect()
    assert [r.u for r in zeros] == ["0", "a0", "f"]


def test_hour_labels_and_ticks(spark):
    millis = [0, 1_772_323_200_000, 1_772_326_799_999, 1_772_326_800_000, -1, 1_700_000_000]
    rows = spark.createDataFrame([(m,) for m in millis], "m bigint").select("m", hour_label_from_millis("m").alias("h")).collect()
    for r in rows:
        want = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r.m)).strftime("%Y%m%d%H")
        assert r.h == want
    ts = spark.createDataFrame([(dt.datetime(2026, 3, 1, 0, 0, 7, 500000, tzinfo=dt.timezone.utc),)], "t timestamp")
    got = ts.select(tick_start("t", 5).alias("a"), tick_start("t", 10).alias("b")).first()
    assert got.a.replace(tzinfo=None) == dt.datetime(2026, 3, 1, 0, 0, 5)
    assert got.b.replace(tzinfo=None) == dt.datetime(2026, 3, 1, 0, 0, 0)


@pytest.mark.parametrize("width", [1, 2, 3, 5, 7, 9])
def test_other_widths_are_null(spark, width):
    df = spark.createDataFrame([(bytearray(b"\x01" * width),)], "b binary")
    assert df.select(decode_int("b").alias("i")).first().i is None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="+-0123456789１٣.aX \t", min_size=0, max_size=12), min_size=1, max_size=15))
def test_int32_rule_matches_brute_force(spark, tokens):
    rows = one_col(spark, tokens).select("s", int32_value("s").alias("v")).collect()
    for r in rows:
        assert r.v == python_int32(r.s), r.s
