"""Replaces personal numbers, dates and addresses with pseudonyms of the same format.

A value is checked (card check digits, valid dates, octets up to 255), read as a number within the
set of all values of its format, and moved by a keyed permutation of that set. Equal values get equal
pseudonyms in every document, different values different ones, and none stays what it was. Nothing
about the corpus is stored: the key alone decides.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import secrets
import warnings
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

KINDS = ["email", "card", "iban", "national_id", "phone", "ip", "date"]

_EMAIL = r"(?P<email>(?<![\w.+%-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"
_IBAN = r"(?P<iban>(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w))"
_IP = r"(?P<ip>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d))"
_DATE = (r"(?P<date>(?<![\w.,/-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4})"
         r"(?![\w/-]|[.,]\d))")
_SSN = r"(?P<national_id>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
# Numbers without a country code: France; Germany and Britain; Spain; North America with blanks
_NATIONAL = (r"(?:(?<!\d[.,])(?:0[1-9](?P<pair>[ .-]?)\d{2}(?:(?P=pair)\d{2}){3}|0[1-9]\d{8,9}"
             r"|(?:\(0[1-9]\d{1,4}\) ?|0[1-9]\d{1,4}(?: ?/ ?|[ -]))"
             r"(?:\d{5,8}|\d{3,4}[ -]\d{3,4}|\d{2,3}(?:[ -]\d{2}){0,2}[ -]\d{2,3})"
             r"|[6-9]\d{2}(?P<part>[ -])(?:\d{3}(?P=part)\d{3}|\d{2}(?P=part)\d{2}(?P=part)\d{2})"
             r"|[2-9]\d{2} \d{3}[ -]\d{4}))")
NATIONAL = re.compile(_NATIONAL, re.ASCII)
_PHONE = (r"(?P<phone>(?<![\w+])(?:\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
          r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,5}"
          r"|\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}|\d{3}(?P<gap>[.-])\d{3}(?P=gap)\d{4}|" + _NATIONAL + r")(?!\w))")
# Calling codes of one and two digits; all others have three
COUNTRY_CODE = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}", re.ASCII)
_CARD = (r"(?P<card>(?<!\w)(?:\d{13,19}|\d{4}(?P<by>[ -])\d{4}(?P=by)\d{4}(?P=by)\d{4}"
         r"|\d{4}(?P<by6>[ -])\d{6}(?P=by6)\d{5})(?!\w))")
WITH_DIGITS = re.compile("|".join([_IP, _DATE, _SSN, _CARD, _PHONE, _IBAN]), re.ASCII)
EMAIL = re.compile(_EMAIL, re.ASCII)


def _round(key: bytes, tweak: bytes, number: int, value: int, bits: int) -> int:
    digest = hashlib.blake2b(value.to_bytes(32 + bits // 8), key=key, salt=number.to_bytes(16),
                             person=tweak[:16]).digest()
    return int.from_bytes(digest) & ((1 << bits) - 1)


def permute(value: int, size: int, key: bytes, tweak: str) -> int:
    """Where a keyed permutation of range(size) without fixed points (size > 1) sends ``value``.

    An eight-round Feistel network permutes the next larger even number of bits. The value goes
    through it, one step ahead, and back, which makes one cycle of all numbers; the walk along the
    cycle goes on until it is inside the range again.
    """
    half = max(2, (max(1, size - 1).bit_length() + 1) // 2)
    low, name = (1 << half) - 1, f"{tweak}:{size}".encode()
    name = hashlib.blake2b(name, digest_size=16).digest()
    while True:
        left, right = value >> half, value & low
        for number in range(8):
            left, right = right, left ^ _round(key, name, number, right, half)
        ahead = ((left << half | right) + 1) & ((1 << 2 * half) - 1)
        left, right = ahead >> half, ahead & low
        for number in reversed(range(8)):
            left, right = right ^ _round(key, name, number, left, half), left
        value = left << half | right
        if value < size:
            return value


def _by_alphabet(text: str, key: bytes, tweak: str) -> str:
    """Letters become letters of the same case and digits digits; other characters stay."""
    sets = ["0123456789" if c.isdigit() else "abcdefghijklmnopqrstuvwxyz" if c.islower() else
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ" if c.isupper() else c for c in text]
    value, size = 0, 1
    for c, letters in zip(text, sets):
        value, size = value * len(letters) + letters.index(c), size * len(letters)
    value, out = permute(value, size, key, tweak), []
    for letters in reversed(sets):
        value, i = divmod(value, len(letters))
        out.append(letters[i])
    return "".join(reversed(out))


def _with_digits(pattern: str, digits: str) -> str:
    """``pattern`` with its letters and digits replaced in turn by those of ``digits``."""
    new = iter(digits)
    return "".join(next(new) if c.isalnum() else c for c in pattern)


def luhn_digit(digits: str) -> str:
    """The check digit that payment cards add to ``digits``."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _card(found: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", found)
    if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    new = digits[:1] + _by_alphabet(digits[1:-1], key, "card")
    return _with_digits(found, new + luhn_digit(new))


def _iban(found: str, key: bytes) -> str | None:
    plain = found.replace(" ", "")

    def number(text: str) -> int:
        return int("".join(str(int(c, 36)) for c in text))

    if not 15 <= len(plain) <= 34 or number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    account = _by_alphabet(plain[4:], key, "iban")
    check = 98 - number(account + plain[:2] + "00") % 97
    return _with_digits(found, f"{plain[:2]}{check:02d}{account}")


def _national_id(found: str, key: bytes) -> str | None:
    def valid(digits: str) -> bool:
        return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"

    digits = found.replace("-", "")
    if not valid(digits):
        return None
    digits = _by_alphabet(digits, key, "national_id")
    while not valid(digits):
        digits = _by_alphabet(digits, key, "national_id")
    return _with_digits(found, digits)


def _phone(found: str, key: bytes) -> str | None:
    """All ways to write a number share a pseudonym: country code and trunk 0 stay, as does the digit after them."""
    digits = re.sub(r"\D", "", found)
    if not (9 <= len(digits) <= 12 if NATIONAL.fullmatch(found) else 8 <= len(digits) <= 15):
        return None
    kept = COUNTRY_CODE.match(digits).end() if found[0] == "+" else 0
    kept += digits[kept] == "0"
    first, rest = digits[kept], digits[kept + 1:]
    return _with_digits(found, digits[:kept] + first + _by_alphabet(rest, key, "phone" + first))


def _ip(found: str, key: bytes) -> str | None:
    """Every octet keeps its number of digits."""
    octets, value, size, ranges = found.split("."), 0, 1, []
    for octet in octets:
        low, high = {1: (0, 9), 2: (10, 99), 3: (100, 255)}[len(octet)]
        if not low <= int(octet) <= high:
            return None
        ranges.append((low, high - low + 1))
        value, size = value * ranges[-1][1] + int(octet) - low, size * ranges[-1][1]
    value, out = permute(value, size, key, "ip"), []
    for low, count in reversed(ranges):
        value, i = divmod(value, count)
        out.append(str(low + i))
    return ".".join(reversed(out))


def _date(found: str, key: bytes) -> str | None:
    """Dates of the years 1900 to 2099; a date with slashes has the month first where that is valid."""
    parts = re.split(r"\D", found)
    gap = found[len(parts[0])]
    orders = {"-": ["ymd"], "/": ["mdy", "dmy"], ".": ["dmy"]}[gap]
    first, days = dt.date(1900, 1, 1), (dt.date(2100, 1, 1) - dt.date(1900, 1, 1)).days
    for order in orders:
        named = dict(zip(order, parts))
        try:
            day = (dt.date(int(named["y"]), int(named["m"]), int(named["d"])) - first).days
        except ValueError:
            continue
        if 0 <= day < days:
            new = first + dt.timedelta(days=permute(day, days, key, "date"))
            values = {"y": new.year, "m": new.month, "d": new.day}
            return gap.join(f"{values[c]:0{len(p)}d}" for c, p in zip(order, parts))
    return None


def _email(found: str, key: bytes) -> str | None:
    """The part before the @ changes; the domain stays."""
    local, _, domain = found.partition("@")
    return f"{_by_alphabet(local, key, 'email:' + domain.lower())}@{domain}" if re.search("[A-Za-z0-9]", local) else None


_REPLACE: dict[str, Callable[[str, bytes], str | None]] = {
    "email": _email, "card": _card, "iban": _iban, "national_id": _national_id, "phone": _phone, "ip": _ip,
    "date": _date}


def secret_key(key: str | bytes | None) -> bytes:
    """``key`` as bytes; without one a random key, whose pseudonyms link values within one run only."""
    if key:
        return key.encode() if isinstance(key, str) else key
    warnings.warn("no pseudonym key is set: this run uses a random one, so its pseudonyms differ from other runs'")
    return secrets.token_bytes(32)


def pseudonymise(text: str | None, key: bytes) -> tuple[str | None, dict[str, int]]:
    """The text with pseudonyms, and how many values of each kind were replaced."""
    counts = dict.fromkeys(KINDS, 0)
    if not text:
        return text, counts

    def new(m: re.Match) -> str:
        kind = next(k for k in KINDS if k in m.re.groupindex and m[k] is not None)
        value = _REPLACE[kind](m[0], key)
        counts[kind] += value is not None
        return m[0] if value is None else value

    text = WITH_DIGITS.sub(new, text)
    return (EMAIL.sub(new, text) if "@" in text else text), counts


def pseudonymise_texts(docs: DataFrame, key: bytes, text_col: str = "text", counts_col: str = "replaced") -> DataFrame:
    """``docs`` with pseudonyms in ``text_col`` and ``counts_col``, a struct of the replacements per kind.

    Null and empty texts stay as they are, with counts of 0. Other columns pass through; a column
    named like ``counts_col`` is replaced. ``key`` has 16 to 64 bytes and should be kept secret.
    """
    fields = ", ".join(f"{kind}: int" for kind in KINDS)

    @F.pandas_udf(f"new_text string, {fields.replace(':', '')}")
    def replace(texts: pd.Series) -> pd.DataFrame:
        done = [pseudonymise(text, key) for text in texts]
        return pd.DataFrame({"new_text": pd.Series([t for t, _ in done], dtype=object),
                             **{kind: [c[kind] for _, c in done] for kind in KINDS}})

    found = docs.withColumn(counts_col, replace(F.col(text_col)))
    return (found.withColumn(text_col, F.col(counts_col)["new_text"])
            .withColumn(counts_col, F.col(counts_col).dropFields("new_text")))


def document_pseudonyms(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Every document with its personal data replaced, and how much of each kind was found."""
    docs = read_table(spark, data_dir, "documents")
    return pseudonymise_texts(docs, secret_key(key)).select(*docs.columns, "replaced.*")
