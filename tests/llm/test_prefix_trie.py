"""The trie of conversation beginnings against one built turn by turn from nested dictionaries."""

from __future__ import annotations

import hashlib
import random

import pytest

from kestrel.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth int"


def plain_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """``conversations`` maps ids to their (role, text) turns."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    out = []
    for top, own in members.items():
        below = [n for n in members if n[:len(top)] == top]
        children = [n for n in below if len(n) == len(top) + 1]
        leaves = [n for n in below if not any(m[:len(n)] == n and len(m) > len(n) for m in below)]
        saved = sum((len(members[n]) - 1) * len((n[-1][1] if n else "").encode()) for n in below)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(top))
        out.append((min(own), len(top), min(members[top[:-1]]) if top else None, len(own), len(children), len(leaves),
                    saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def made_up_conversations(seed: int, n: int = 90) -> dict[int, list[tuple]]:
    """Conversations with shared starts, whole copies, empty ones and a long one."""
    draw = random.Random(seed)
    found: dict[int, list[tuple]] = {}
    for i in range(n):
        start = found[draw.choice(list(found))] if found and draw.random() < 0.8 else []
        own = [(draw.choice(["user", "assistant", ""]), draw.choice(["", "a", "é", "text " * 3, f"t{i}"])) for _ in range(draw.randrange(5))]
        found[draw.randrange(-10**6, 10**6) * 10 + i % 10] = start[:draw.randrange(len(start) + 1)] + own
    found.update({10**12 + i: [("user", "hi"), ("assistant", "hello")] for i in range(40)})
    found[7] = [("user", str(i % 3)) for i in range(60)]
    found[8] = found[7][:50] + [("user", "else")] * 3
    return found


def as_rows(conversations: dict[int, list[tuple]]) -> list[tuple]:
    return [(c, i or None, role or None, text or None, 5) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("seed,sketch_bytes", [(1, 1 << 26), (2, 2048)])
def test_trie_equals_plain_version(spark, seed, sketch_bytes):
    """A sketch too small for its rows sends more of them to be grouped, but changes nothing."""
    talks = made_up_conversations(seed)
    turns = spark.createDataFrame(as_rows(talks) + [(None, 1, "user", "x", 1)], TURNS).repartition(5)
    ids = spark.createDataFrame([(c,) for c in talks] + [(None,)], "conv_id long")
    got = prefix_trie.prefix_trie(turns, ids, sketch_bytes)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == plain_trie(talks)


def test_small_batches_keep_their_place(spark):
    """A conversation that reaches over several Arrow batches is still screened as one."""
    talks = made_up_conversations(3)
    kept = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        rows = prefix_trie.prefix_trie(spark.createDataFrame(as_rows(talks), TURNS)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", kept)
    assert sorted(map(tuple, rows), key=repr) == plain_trie({c: t for c, t in talks.items() if t})


def test_no_turns_and_no_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie.prefix_trie(none).collect() == []
    only = prefix_trie.prefix_trie(none, spark.createDataFrame([(5,), (3,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == plain_trie({5: [], 3: []})


def test_repeated_and_tied_turns(spark):
    rows = [(c, 0, "user", text, 1) for c in (1, 2) for text in ("b", "a", "a")]
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS).repartition(3)).collect()
    assert sorted((r.depth, r.n_convs, r.saved_tokens) for r in got) == [(0, 2, 3), (1, 2, 3), (2, 2, 2), (3, 2, 1)]
