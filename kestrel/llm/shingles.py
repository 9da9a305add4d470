"""Hashes of words and word n-grams, computed over whole Arrow batches with numpy.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return; A-Z count as a-z. Hashes have 64 bits, so different n-grams count as equal with a
chance of about n * n / 2**64 for two texts of n words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SLICE_BYTES = 1 << 20  # texts are hashed in groups of about this size; a longer text is one group


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the result depends on every bit of the input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its texts; null is an empty text."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)), offsets


def _powers(n: int, kept: dict) -> tuple[np.ndarray, np.ndarray]:
    if kept.get("n", -1) < n:
        kept["n"] = n
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(n + 1, base)
            steps[0] = 1
            kept[name] = np.cumprod(steps)
    return kept["up"], kept["down"]


def _word_hashes(data: np.ndarray, ends: np.ndarray, kept: dict) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and the number of words up to the end of each text."""
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    first = np.ones(len(data) + 1, bool)     # a text's first byte starts a word even after a letter
    first[1:-1] = blank[:-1]
    first[ends] = True
    starts = np.flatnonzero(first[:-1] & ~blank)
    last = np.ones(len(data), bool)
    last[:-1] = first[1:-1] | blank[1:]
    stops = np.flatnonzero(last & ~blank) + 1
    up, down = _powers(len(data), kept)
    lowered = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((lowered.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * down[starts]), np.searchsorted(starts, ends)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    data, offsets = text_bytes(column)
    kept: dict = {}
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _SLICE_BYTES, side="right")) - 1)
        words, ends = _word_hashes(data[offsets[at]:offsets[to]], offsets[at + 1:to + 1] - offsets[at], kept)
        grams = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for j in range(size):
            grams = mix(grams + words[j:j + len(grams)] + np.uint64(j + 1))
        start = 0
        for end in ends.tolist():
            if end - start >= size:
                yield np.unique(grams[start:end - size + 1])
            elif end > start:
                short = np.zeros(1, np.uint64)
                for j in range(start, end):
                    short = mix(short + words[j:j + 1] + np.uint64(j - start + 1))
                yield mix(short + np.uint64(end - start))
            else:
                yield np.empty(0, np.uint64)
            start = end
        at = to
