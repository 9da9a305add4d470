"""Reply trees as conversations, against plain walks through small trees. All messages are made up here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from kestrel.llm import reply_paths

LINKS = "thread long, id long, parent long, score double"
SAID = "thread long, id long, role string, text string, rank string"

# texts that hold the format's own marks, escaped and not, whole and cut
ODD_TEXTS = ["", "<|end|>\n", "<\\|end|>", "<\\\\|text|>\\", "a<|turn|>b<|text|>c", "<", "<|en", "<<|end|>|end|>",
             "back\\slash $1", "日本語 🎉\n", "<|end|><|end|>", "\\### Assistant: </turn> ok"]


def plain_paths(links: list[tuple], paths: int | None) -> list[tuple]:
    """(thread, leaf, rank, ids from the root down) by walking up from every leaf."""
    nodes = {(t, i): (p, s or 0.0) for t, i, p, s in links if t is not None and i is not None}
    answered = {(t, p) for (t, _), (p, _) in nodes.items()}
    found: dict = {}
    for thread, leaf in nodes:
        if (thread, leaf) in answered:
            continue
        path, at = [], leaf
        while (thread, at) in nodes and at not in path:
            path.append(at)
            at = nodes[thread, at][0]
        if at in path:
            continue      # a circle
        mean = sum(nodes[thread, i][1] for i in path) / len(path)
        found.setdefault((thread, path[-1]), []).append((-mean, leaf, path[::-1]))
    return sorted((thread, leaf, rank + 1, tuple(path)) for (thread, _), leaves in found.items()
                  for rank, (_, leaf, path) in enumerate(sorted(leaves)[:paths]))


def tree(thread: int, size: int, seed: int) -> list[tuple]:
    draw = random.Random(seed)
    return [(thread, i, draw.randrange(max(0, i - 4), i) if i else None, float(draw.randrange(8))) for i in range(size)]


@pytest.mark.parametrize("paths", [1, 3, None])
def test_paths_equal_plain_walks(spark, paths):
    links = [row for t in range(6) for row in tree(t, 5 + 9 * t, t)]
    links += [(10, i, i - 1 if i else None, None) for i in range(70)]             # one long chain without scores
    links += [(11, 1, 99, 1.0), (11, 2, 1, 1.0), (11, 3, 99, 5.0)]                # parent 99 does not exist
    links += [(12, 1, 2, 1.0), (12, 2, 1, 1.0), (12, 3, 1, 1.0), (12, 4, 4, 1.0)]  # circles, and a reply to one
    links += [(13, i, 0 if i else None, 1.0) for i in range(40)]                  # ties among many replies
    frame = spark.createDataFrame(links + links[:20] + [(None, 1, None, 1.0), (1, None, 2, 1.0)], LINKS).repartition(3)
    rows = reply_paths.best_paths(frame, paths).groupBy("thread", "leaf", "rank").agg(
        F.sort_array(F.collect_list(F.struct("place", "id"))).alias("path")).collect()
    assert all([m.place for m in r.path] == list(range(1, len(r.path) + 1)) for r in rows)
    assert sorted((r.thread, r.leaf, r["rank"], tuple(m.id for m in r.path)) for r in rows) == plain_paths(links, paths)


def test_texts_come_back_from_the_format(spark):
    said = [(1, i, "assistant" if i % 2 else text[:9], text, "x") for i, text in enumerate(ODD_TEXTS)]
    said += [(2, 0, None, None, "x"), (2, 1, "assistant", "long " * 50_000, "x")]
    links = [(t, i, i - 1 if i else None, 1.0) for t, i, *_ in said]
    messages = spark.createDataFrame(said + said[:3], SAID)        # the column rank is not used
    out = reply_paths.format_reply_paths(messages, spark.createDataFrame(links, LINKS)).withColumn(
        "turns", reply_paths.read_turns(F.col("formatted"))).withColumn(
        "trained", reply_paths.read_trained_text(F.col("formatted"), F.col("loss"))).collect()
    assert len(out) == 2
    for row in out:
        want = [(r or "", x or "") for t, _, r, x, _ in said if t == row.thread]
        assert [tuple(t) for t in row.turns] == want
        assert row.trained == "".join(x for r, x in want if r == "assistant")
        assert row.formatted.count(reply_paths.END) == row.formatted.count(reply_paths.TURN) == len(want)


def test_no_messages(spark):
    none = reply_paths.format_reply_paths(spark.createDataFrame([], SAID), spark.createDataFrame([], LINKS))
    assert none.collect() == [] and reply_paths.formatted_digests(none).collect() == []


def test_no_python_workers(spark):
    links, said = spark.createDataFrame([(1, 1, None, 1.0)], LINKS), spark.createDataFrame([(1, 1, "user", "hi", "")], SAID)
    plan = reply_paths.formatted_digests(reply_paths.format_reply_paths(said, links))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
