"""Finds credentials in whole texts, and keys that are confirmed by what they decode to.

Three kinds are found by their looks: values assigned to a name such as ``password`` (``assign``),
access key ids (``access``) and long runs of hex digits (``hex``). Three more are reported only after
their structure has been checked:

- ``jwt``: a signed token whose first part decodes to a JSON object that names an algorithm and whose
  second part decodes to a JSON object;
- ``private_key``: base64 or hex that decodes to a private key in DER, in which every nested length
  fits the one around it, or to an OpenSSH private key with its length-prefixed fields.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

KINDS = ["assign", "access", "hex", "jwt", "private_key"]

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
TOKEN = re.compile(r"(?:(?<![A-Za-z0-9_-])|(?<=\\[nrt]))(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]*")
# base64 of a DER sequence starts with M, that of an OpenSSH key with b3BlbnNzaC1rZXkt
KEY_START = re.compile("M[A-P]|b3BlbnNzaC1rZXkt")
# lines may be indented, and line breaks and slashes escaped as in JSON; an escaped break may also stand before the key
ENCODED = re.compile(r"(?:M[A-P]|b3(?=BlbnNzaC1rZXkt))(?:(?<![A-Za-z0-9+/]..)|(?<=\\[nrt]..))[A-Za-z0-9+/]{38,}"
                     r"(?:(?:(?:\r?\n|(?:\\+r)?\\+n)(?:[ \t]|\\+t)*|\\+(?=/))[A-Za-z0-9+/]+)*={0,2}")
SYMBOL = re.compile(r"\\+[nrt]|[A-Za-z0-9+/]")
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])(?:30[0-9A-Fa-f]{2}|6[Ff]70656[Ee])[0-9A-Fa-f]{60,}")
SSH_MAGIC = b"openssh-key-v1\0"


def der_fields(data: bytes, at: int, end: int) -> list[tuple[int, int, int]] | None:
    """(tag, start, stop) of the values that fill data[at:end] exactly; None if a length does not fit."""
    out = []
    while at < end:
        if at + 2 > end:
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 128:
            width = size - 128
            if not 1 <= width <= 4 or at + width > end:
                return None
            size, at = int.from_bytes(data[at:at + width]), at + width
        if at + size > end:
            return None
        out.append((tag, at, at + size))
        at += size
    return out


def der_length(data: bytes) -> int:
    """Bytes that the outermost DER value takes by its own length; 0 if it has none."""
    if len(data) < 6 or data[0] != 0x30:
        return 0
    width = data[1] - 128 if data[1] >= 128 else 0
    if width < 0 or width > 4:
        return 0
    return 2 + width + (int.from_bytes(data[2:2 + width]) if width else data[1])


def private_key_length(data: bytes) -> int:
    """Length of the private key that ``data`` starts with, or 0.

    Known forms: an RSA or DSA key (a version and at least five integers), an elliptic-curve key
    (version 1 and a byte string), PKCS 8 (version, algorithm with an identifier, byte string) and
    its encrypted form (algorithm, byte string), and the OpenSSH container.
    """
    if data.startswith(SSH_MAGIC):
        at = len(SSH_MAGIC)
        for field in range(6):            # cipher, derivation, its options, number of keys, public, private
            if at + 4 > len(data):
                return 0
            size, at = int.from_bytes(data[at:at + 4]), at + 4
            if field == 3:
                continue
            if at + size > len(data):
                return 0
            at += size
        return at
    whole = der_length(data)
    if not whole or whole > len(data):
        return 0
    top = der_fields(data, 0, whole)
    fields = der_fields(data, top[0][1], top[0][2]) if top else None
    if not fields or len(fields) < 2:
        return 0
    tags = [tag for tag, _, _ in fields]
    first = data[fields[0][1]:fields[0][2]]

    def algorithm(field: tuple[int, int, int]) -> bool:
        inner = der_fields(data, field[1], field[2]) if field[0] == 0x30 else None
        return bool(inner) and inner[0][0] == 0x06

    versioned = tags[0] == 0x02 and first in (b"\0", b"\1")
    numbers = versioned and len(tags) >= 6 and set(tags[:6]) == {0x02}
    curve = versioned and first == b"\1" and tags[1] == 0x04
    wrapped = versioned and len(tags) >= 3 and algorithm(fields[1]) and tags[2] == 0x04
    encrypted = len(tags) == 2 and algorithm(fields[0]) and tags[1] == 0x04
    return whole if numbers or curve or wrapped or encrypted else 0


def _json_part(part: str) -> dict | None:
    try:
        value = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _decoded(letters: str) -> bytes:
    letters = letters[:-1] if len(letters) % 4 == 1 else letters
    return base64.b64decode(letters + "=" * (-len(letters) % 4))


def _encoded_keys(lines: str) -> Iterator[tuple[int, int]]:
    """Start and end of the private keys in lines of base64, each of which begins a line."""
    places = [m.start() for m in SYMBOL.finditer(lines) if m[0][0] != "\\"]
    letters, end = "".join(lines[i] for i in places), 0
    for i, place in enumerate(places):
        if place < end or (i and places[i - 1] == place - 1) or not KEY_START.match(letters, i):
            continue
        declared = der_length(_decoded(letters[i:i + 12]))
        whole = private_key_length(_decoded(letters[i:i - (-declared * 4 // 3)] if declared else letters[i:]))
        if whole:
            end = places[i - (-whole * 4 // 3) - 1] + 1
            while lines[end:end + 1] == "=":
                end += 1
            yield place, end


def _confirmed(text: str) -> Iterator[tuple[int, int, int]]:
    if "eyJ" in text:
        for m in TOKEN.finditer(text):
            header = _json_part(m[1])
            if header and isinstance(header.get("alg"), str) and _json_part(m[2]) is not None:
                yield m.start(), m.end(), 3
    for m in ENCODED.finditer(text):
        for start, end in _encoded_keys(m[0]):
            yield m.start() + start, m.start() + end, 4
    for m in HEX_KEY.finditer(text):
        whole = private_key_length(binascii.unhexlify(m[0][:len(m[0]) // 2 * 2]))
        if whole:
            yield m.start(), m.start() + 2 * whole, 4


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """(start, end, index in KINDS) of every secret, in order; offsets count code points."""
    if not text:
        return []
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    found += _confirmed(text)
    return sorted(found, key=lambda span: (span[0], span[2], span[1]))


def scan_secrets(docs: DataFrame, text_col: str = "text", out_col: str = "secrets") -> DataFrame:
    """Adds ``secrets``: a list of (start, end, kind) in order of start, then of KINDS.

    Null and empty texts have an empty list. A column named ``out_col`` is replaced; others stay.
    Offsets count code points and ``end`` is exclusive.
    """
    @F.pandas_udf("array<array<int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(find_secrets)

    names = F.array(*map(F.lit, KINDS))
    return docs.withColumn(out_col, F.transform(spans(F.col(text_col)), lambda s: F.struct(
        s[0].alias("start"), s[1].alias("end"), F.get(names, s[2]).alias("kind"))))


def span_list(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the plain kinds and all spans."""
    plain = ["assign", "access", "hex"]
    found = scan_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    found = found.withColumn("plain", F.filter("secrets", lambda s: s["kind"].isin(plain)))
    kinds = F.transform("plain", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in plain]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("plain")), 256).alias("base_sha256"),
                        span_list(F.col("secrets")).alias("spans"))
