"""Byte-level BPE by prefix tables: encoding, decoding, exact appends and edits.

For every prefix of a piece of text there is exactly one token that can end its encoding: the one
that forms a stable pair with the token ending the prefix before it. A table of these last tokens
holds the encodings of all prefixes at once. Appending bytes only adds entries, and after an edit the
entries before it still hold; the ids are read off backwards from the end.

A vocabulary is a rank file with one line per token: the token in base64, a space, its rank.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.sources.tables import read_table

# Pieces of text that are encoded separately: contractions, words, numbers, other signs, blanks.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_KEPT_PIECES = 300_000  # encodings of pieces that a process remembers, about 200 bytes each
_KEPT_PAIRS = 300_000
_NEVER = 1 << 60        # above every rank
_ROWS = 500             # texts encoded before their ids leave the task


def read_ranks(lines: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


class Vocabulary:
    """Tokens, their ranks, and which pairs of tokens stay apart when their bytes are merged."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pairs: dict[int, bool] = {}                  # what ``stable`` has found so far, by ``pair``
        self.longest_ending: dict[bytes, int] = {}        # by the last two bytes of a token
        for token in ranks:
            self.longest_ending[token[-2:]] = max(len(token), self.longest_ending.get(token[-2:], 1))

    def _merged(self, data: bytes) -> list[int]:
        """Ids after always merging the neighbours whose union has the lowest rank."""
        parts, rank_of = [data[i:i + 1] for i in range(len(data))], self.ranks.get
        costs = [rank_of(x + y, _NEVER) for x, y in zip(parts, parts[1:])]
        while costs and (least := min(costs)) != _NEVER:
            i = costs.index(least)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del costs[i]
            if i:
                costs[i - 1] = rank_of(parts[i - 1] + parts[i], _NEVER)
            if i < len(costs):
                costs[i] = rank_of(parts[i] + parts[i + 1], _NEVER)
        return [self.ranks[p] for p in parts]

    @staticmethod
    def pair(before: int, token: int) -> int:
        return (before + 1 << 32) + token

    def stable(self, before: int, token: int) -> bool:
        """Whether ``token`` may follow ``before`` (-1 at the start of a piece) in an encoding."""
        if len(self.pairs) >= _KEPT_PAIRS:
            self.pairs.clear()
        pair = [token] if before < 0 else [before, token]
        fits = self.pairs[self.pair(before, token)] = self._merged(b"".join(self.tokens[t] for t in pair)) == pair
        return fits


class PrefixTable:
    """The encodings of all prefixes of one piece of text."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def append(self, more: bytes) -> None:
        """Extend the piece; the entries of its earlier prefixes stay as they are."""
        rank_of, known, stable, last = self.vocabulary.ranks.get, self.vocabulary.pairs, self.vocabulary.stable, self.last
        start, self.data = len(self.data), self.data + more
        data, longest = self.data, self.vocabulary.longest_ending
        for end in range(start + 1, len(data) + 1):
            for begin in range(max(0, end - longest.get(data[max(0, end - 2):end], 1)), end):
                token = rank_of(data[begin:end])
                if token is None:
                    continue
                before = last[begin - 1] if begin else -1
                fits = known.get((before + 1 << 32) + token)
                if stable(before, token) if fits is None else fits:
                    last.append(token)
                    break
            else:
                raise ValueError(f"the vocabulary has no token for byte {data[end - 1]}")

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Exchange data[start:stop]; only entries from ``start`` on are worked out again."""
        rest = new + self.data[stop:]
        self.data = self.data[:start]
        del self.last[start:]
        self.append(rest)

    def ids(self, end: int | None = None) -> list[int]:
        """Encoding of the first ``end`` bytes, by default of the whole piece.

        A piece that is itself a token is that token, even if no merges lead to it.
        """
        end = len(self.data) if end is None else end
        whole = self.vocabulary.ranks.get(self.data[:end])
        if whole is not None:
            return [whole]
        out = []
        while end:
            out.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


class Encoder:
    """Encodes and decodes whole texts, remembering the encodings of pieces that return."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.vocabulary = Vocabulary(ranks)
        self.split = regex.compile(pattern).findall
        self._pieces: dict[str, bytes] = {}      # ids as 32-bit integers
        tokens = self.vocabulary.tokens
        self._tokens = pa.array(map(tokens.get, range(max(tokens, default=-1) + 1)), pa.large_binary())

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces in sorted order: each is an edit of the one before, after their common start."""
        table = PrefixTable(self.vocabulary)
        for data, piece in sorted((piece.encode(), piece) for piece in pieces):
            same, before = 0, table.data
            for x, y in zip(data, before):
                if x != y:
                    break
                same += 1
            table.replace(same, len(before), data[same:])
            self._pieces[piece] = array("i", table.ids()).tobytes()

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The token ids of each text."""
        if len(self._pieces) >= _KEPT_PIECES:
            self._pieces.clear()
        split = [self.split(text) for text in texts]
        self._learn(list(set().union(*split).difference(self._pieces)))
        known = self._pieces.__getitem__
        ids = [b"".join(map(known, pieces)) for pieces in split]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids; null stays null."""
        flat = self._tokens.take(ids.flatten())
        if flat.null_count:
            raise ValueError("the vocabulary has no token for some id")
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))])
        starts = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset:flat.offset + len(flat) + 1] if len(flat) else np.zeros(1, np.int64)
        joined = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(starts[ends].copy()), flat.buffers()[2]])
        return pc.if_else(ids.is_valid(), joined, None).cast(pa.binary())


@lru_cache(maxsize=1)
def worker_encoder(ranks: bytes) -> Encoder:
    """The encoder of this process: tasks that follow one another share what it remembers."""
    return Encoder(read_ranks(ranks))


def default_rank_path() -> str:
    """The vocabulary for many languages in the folder that TOKENIZER_DIR names."""
    return "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def rank_file(spark: SparkSession, path: str) -> bytes:
    """Content of a rank file, read through Spark so that any file system will do."""
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def encode_texts(docs: DataFrame, ranks: bytes, text_col: str = "text", ids_col: str = "token_ids",
                 decoded_col: str | None = None) -> DataFrame:
    """``docs`` with ``ids_col``, the token ids of the whole text, in place of the text.

    ``ranks`` is the content of a rank file (about a megabyte; it travels with the tasks). Null and
    empty texts have no ids. With ``decoded_col``, the ids are decoded again in the same task and
    their bytes returned too. Other columns pass through; one with a new column's name is replaced.
    """
    added = [T.StructField(ids_col, T.ArrayType(T.IntegerType(), False), False)]
    added += [T.StructField(decoded_col, T.BinaryType(), False)] if decoded_col else []
    kept = [f for f in docs.schema if f.name not in (text_col, ids_col, decoded_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(ranks)
        for batch in batches:
            for part in (batch.slice(i, _ROWS) for i in range(0, len(batch), _ROWS)):
                ids = encoder.encode([text or "" for text in part.column(len(kept)).to_pylist()])
                new = [ids, encoder.decode(ids)] if decoded_col else [ids]
                yield pa.record_batch([*part.columns[:len(kept)], *new], [f.name for f in [*kept, *added]])

    columns = [docs[f"`{f.name}`"] for f in kept]
    return docs.select(*columns, F.col(text_col).alias("text to encode")).mapInArrow(run, T.StructType([*kept, *added]))


def decode_ids(encoded: DataFrame, ranks: bytes, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """Adds ``text_col``, the text of the ids; null ids give null, bytes that are no UTF-8 become U+FFFD."""
    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        return pa.array(None if x is None else x.decode(errors="replace")
                        for x in worker_encoder(ranks).decode(ids).to_pylist())

    return encoded.withColumn(text_col, text(F.col(ids_col)))


def document_tokens(spark: SparkSession, data_dir: str, rank_path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, rank_file(spark, rank_path or default_rank_path()), decoded_col="decoded")
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
