"""Turns reply trees into training conversations.

A tree of messages holds one conversation per leaf: the messages from the root down to it. Repeated
self-joins, each of which doubles the distance looked up, find how deep every message lies and how well
the messages above it score. The best leaves of each tree are chosen from that, and only the messages of
their paths meet their texts. Each path becomes one formatted text with its loss mask.

A turn is written as ``<|turn|>role<|text|>text<|end|>`` and a line feed. Where a role or text holds one
of the three marks, a backslash after its ``<`` takes the mark's meaning away; where backslashes stand there
already, one more is added, so the text can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import job_folder

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
TRAINED_ROLE = "assistant"


def escape_marks(text: Column) -> Column:
    """``text`` without any live mark."""
    return F.regexp_replace(text, r"<(\\*\|(?:turn|text|end)\|>)", r"<\\$1")


def restore_marks(text: Column) -> Column:
    """The text that ``escape_marks`` was given."""
    return F.regexp_replace(text, r"<\\(\\*\|(?:turn|text|end)\|>)", r"<$1")


def read_turns(formatted: Column) -> Column:
    """The (role, text) structs of a formatted conversation, in order."""
    turns = F.split(formatted, r"<\|end\|>\n", -1)
    body = F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.substring(t, len(TURN) + 1, 2 ** 31 - 1))
    return F.transform(body, lambda t: F.struct(
        restore_marks(F.split_part(t, F.lit(TEXT), F.lit(1))).alias("role"),
        restore_marks(F.split_part(t, F.lit(TEXT), F.lit(2))).alias("text")))


def read_trained_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, restored and joined without anything between."""
    return F.array_join(F.transform(loss, lambda s: restore_marks(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def _nodes(replies: DataFrame) -> DataFrame:
    """One row per message, and one with no ``steps`` per missing message that others reply to."""
    own = F.struct(F.lit(1).alias("steps"), F.col("parent").alias("up"), F.coalesce("score", F.lit(0.0)).alias("total"))
    rows = replies.where("thread is not null and id is not null").select("thread", "id", own.alias("own"))
    above = replies.where("thread is not null and parent is not null").select(
        "thread", F.col("parent").alias("id"), F.lit(None).cast(rows.schema["own"].dataType).alias("own"))
    merged = rows.unionByName(above).groupBy("thread", "id").agg(
        F.min("own").alias("own"), (F.count("own") == F.count(F.lit(1))).alias("leaf"))
    return merged.select("thread", "id", "own.up", F.coalesce("own.steps", F.lit(0)).alias("steps"),
                         F.coalesce("own.total", F.lit(0.0)).alias("total"), F.when(F.col("own").isNotNull(), F.col("id")).alias("top"),
                         "leaf")


def _paths_to_root(replies: DataFrame, folder: str) -> list[DataFrame]:
    """Tables of messages with their ``steps`` and ``total`` up to, but without, the message ``up``.

    Table i looks up to 2**i messages ahead and holds those messages that had not reached their root
    before; ``up`` is null once they have.
    """
    spark = replies.sparkSession
    _nodes(replies).write.parquet(f"{folder}/0")
    tables = [spark.read.parquet(f"{folder}/0")]
    most = tables[0].count()
    while 2 ** (len(tables) - 1) <= most and not tables[-1].where("up is not null").isEmpty():
        climbing = tables[-1].where("up is not null")
        known = climbing
        for table in tables:
            known = known.unionByName(table.where("up is null"))
        known = known.select("thread", F.col("id").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more steps"),
                             F.col("total").alias("more"), F.col("top").alias("higher"))
        path = f"{folder}/{len(tables)}"
        climbing.join(known, ["thread", "up"]).select(
            "thread", "id", F.col("next").alias("up"), (F.col("steps") + F.col("more steps")).alias("steps"),
            (F.col("total") + F.col("more")).alias("total"), F.coalesce("higher", "top").alias("top"), "leaf").write.parquet(path)
        tables.append(spark.read.parquet(path))
    return tables


def best_paths(replies: DataFrame, paths: int | None = 1) -> DataFrame:
    """(thread, leaf, rank, id, place): the messages of the ``paths`` best root-to-leaf paths of each tree.

    ``replies`` has the columns thread, id, parent and score; ids are unique within a thread, and a
    repeated row counts once. Paths rank by their messages' mean score (null counts as 0), then by
    the leaf's id. ``place`` numbers a path's messages from 1. A message whose parent is null or
    missing is a root. Rows without thread or id are left out, as are messages that reply to each other
    in a circle. All paths of a tree may hold the square of its messages; ask for few where trees are deep.
    """
    spark = replies.sparkSession
    folder = job_folder(spark, "reply-paths", fresh=True)
    tables = _paths_to_root(replies, folder)
    ended = tables[0].where("up is null and leaf and steps > 0")
    for table in tables[1:]:
        ended = ended.unionByName(table.where("up is null and leaf"))
    order = Window.partitionBy("thread", "top").orderBy(F.desc(F.col("total") / F.col("steps")), "id")
    leaves = ended.withColumn("rank", F.row_number().over(order))
    found = (leaves if paths is None else leaves.where(F.col("rank") <= paths)).select(
        "thread", F.col("id").alias("leaf"), "rank", "id", F.col("steps").alias("place"))
    for i in reversed(range(len(tables))):
        # every message found so far brings the one 2**i places above it
        above = tables[i].where("up is not null").select("thread", "id", "up")
        both = F.array(F.struct("id", "place"), F.struct(F.col("up").alias("id"), (F.col("place") - 2 ** i).alias("place")))
        found = found.join(above, ["thread", "id"], "left").select(
            "thread", "leaf", "rank", F.explode(F.filter(both, lambda m: m["id"].isNotNull())).alias("message")).select(
            "thread", "leaf", "rank", "message.*")
    found.where("place > 0").write.parquet(f"{folder}/found")
    return spark.read.parquet(f"{folder}/found")


def format_reply_paths(messages: DataFrame, replies: DataFrame, paths: int | None = 1) -> DataFrame:
    """(thread, leaf, rank, formatted, loss): one formatted conversation per chosen path.

    ``messages`` has the columns thread, id, role and text; null roles and texts are empty. For
    ``replies`` and ``paths`` see ``best_paths``; further columns of either are ignored. ``loss`` lists the
    spans (start, length, in code points of ``formatted``) that hold the assistant's texts. Of several
    messages with the same id, the one with the smallest role and text counts. Empty input gives an empty result.
    """
    chosen = best_paths(replies, paths)
    said = messages.select("thread", "id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    path = Window.partitionBy("thread", "leaf").orderBy("place", "role", "text")
    turns = (chosen.join(said, ["thread", "id"])
             .withColumn("before", F.lag("place").over(path)).where("before is null or before < place")
             .withColumn("head", F.concat(F.lit(TURN), escape_marks(F.col("role")), F.lit(TEXT)))
             .withColumn("body", escape_marks(F.col("text"))))
    size = F.char_length("head") + F.char_length("body") + len(END)
    earlier = F.coalesce(F.sum(size).over(path.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    span = F.struct((earlier + F.char_length("head")).cast("int").alias("start"), F.char_length("body").alias("length"))
    parts = turns.select("thread", "leaf", "rank", F.struct(
        "place", F.concat("head", "body", F.lit(END)).alias("turn"), F.when(F.col("role") == TRAINED_ROLE, span).alias("span")).alias("part"))
    return (parts.groupBy("thread", "leaf", "rank").agg(F.sort_array(F.collect_list("part")).alias("parts"))
            .select("thread", "leaf", "rank", F.array_join("parts.turn", "").alias("formatted"),
                    F.filter("parts.span", lambda s: s.isNotNull()).alias("loss")))


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation gives back when it is read: turns, trained text and sizes."""
    turns = read_turns(F.col("formatted"))
    read = formatted.select("thread", "formatted", turns.alias("turns"),
                            read_trained_text(F.col("formatted"), F.col("loss")).alias("trained"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("thread", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))
