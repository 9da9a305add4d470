"""The trie of conversation beginnings: which conversations start alike, and what sharing that saves.

Every conversation has one digest per beginning (its first d turns). A count-min sketch of all digests
screens them: where it counts one, no other conversation starts that way, so the rest of the conversation
is a branch of its own and its nodes are written where they are. Only beginnings that may be shared
are shuffled, to be grouped exactly; no text is.

A node is known by its smallest conversation id. A conversation leads all nodes from some depth on, so
its own nodes are its last ones; sums over subtrees then become sums over the members of a node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import job_folder, shared_folder

_ROWS, _SEGMENT = 2, 1 << 12      # hash rows of the sketch; counters sent together
_EMPTY = hashlib.sha256(b"").hexdigest()
_BLOCK = 12                       # ids that agree but for this many low bits are joined to one text


def _digests(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, depth, length, k1, k2, size, through): one row per beginning, the empty one included.

    k1 and k2 identify the turns so far; ``size`` is the bytes of the last text, ``through`` of all so far.
    """
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    known = turns.where("conv_id is not null").select(
        conv_id, F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    own = known.select("conv_id", F.lit(1).alias("own"), "turn", F.xxhash64("role", "text").alias("a"),
                       F.xxhash64(F.lit(1), "text", "role").alias("b"), F.octet_length("text").cast("long").alias("size"))
    ids = turns.select(conv_id)
    if conversations is not None:
        ids = ids.unionByName(conversations.select(conv_id))
    none = F.lit(0).cast("long")
    tops = ids.where("conv_id is not null").distinct().select(
        "conv_id", F.lit(0).alias("own"), none.alias("turn"), none.alias("a"), none.alias("b"), none.alias("size"))
    order = Window.partitionBy("conv_id").orderBy("own", F.col("turn").asc_nulls_first(), "a", "b")
    so_far, depth = order.rowsBetween(Window.unboundedPreceding, 0), F.col("depth")
    placed = own.unionByName(tops).withColumn("depth", F.row_number().over(order).cast("long") - 1)
    return placed.select(
        "conv_id", "depth", (F.count(F.lit(1)).over(Window.partitionBy("conv_id")) - 1).alias("length"),
        *[F.when(depth > 0, F.bit_xor(F.when(depth > 0, F.xxhash64("depth", lane)).otherwise(0)).over(so_far)).otherwise(0).alias(k)
          for lane, k in (("a", "k1"), ("b", "k2"))],
        "size", F.sum("size").over(so_far).alias("through"))


def _buckets(k1: np.ndarray, k2: np.ndarray, width: int) -> list[np.ndarray]:
    return [(k.view(np.uint64) >> np.uint64(7)) & np.uint64(width - 1) for k in (k1, k2)]


def _columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch.column(name).to_numpy(zero_copy_only=False) for name in names]


def _sketch_parts(width: int):
    """Counts the beginnings of one task, up to two, and sends the parts of the sketch that hold any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((_ROWS, width), np.uint8)
        for batch in batches:
            for row, at in zip(counts, _buckets(*_columns(batch, "k1", "k2"), width)):
                found, times = np.unique(at, return_counts=True)
                row[found] = np.minimum(row[found] + np.minimum(times, 2), 2)
        for number, part in enumerate(counts.reshape(-1, min(width, _SEGMENT))):
            if part.any():
                yield pa.record_batch([pa.array([number], pa.int32()), pa.array([part.tobytes()], pa.binary())], ["part", "counts"])
    return run


def _added_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up equal parts of the sketch; holds each part once."""
    parts: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
            more = np.frombuffer(counts.as_buffer(), np.uint8)
            parts[number] = np.minimum(parts[number] + more, 2) if number in parts else more.copy()
    for number, counts in parts.items():
        yield pa.record_batch([pa.array([number], pa.int32()), pa.array([counts.tobytes()], pa.binary())], ["part", "counts"])


def count_min_sketch(keys: DataFrame, most_bytes: int) -> np.ndarray:
    """Counters of the digests k1, k2 that stop at two; two rows, together at most ``most_bytes``.

    The sketch grows with the number of rows up to that bound. A counter below two proves that a digest
    occurs once; a full sketch proves less, and more rows are grouped exactly.
    """
    width = 1 << max(10, min((4 * keys.count()).bit_length(), (most_bytes // _ROWS).bit_length() - 1))
    parts = keys.mapInArrow(_sketch_parts(width), "part int, counts binary").repartition("part").mapInArrow(
        _added_parts, "part int, counts binary")
    sketch = np.zeros((_ROWS * width // min(width, _SEGMENT), min(width, _SEGMENT)), np.uint8)
    for row in parts.collect():
        sketch[row["part"]] = np.frombuffer(row["counts"], np.uint8)
    return sketch.reshape(_ROWS, width)


def _screened(sketch, tails: bool, names: list[str]):
    """Rows before (or, with ``tails``, after) the first beginning of a conversation that is its own.

    Rows of a conversation follow one another by depth, also across batches.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, last, alone = sketch.value, None, False
        for batch in batches:
            if not len(batch):
                continue
            conv, depth, k1, k2 = _columns(batch, "conv_id", "depth", "k1", "k2")
            first, second = _buckets(k1, k2, counts.shape[1])
            single = (np.minimum(counts[0][first], counts[1][second]) < 2) & (depth > 0)
            starts = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
            start = np.repeat(starts, np.diff(np.append(starts, len(conv))))
            place = np.arange(len(conv))
            before = np.append(-1, np.maximum.accumulate(np.where(single, place, -1))[:-1])   # the last single one so far
            inner = before >= start
            if alone and conv[0] == last:
                inner |= start == 0
            last, alone = conv[-1], bool(inner[-1] or single[-1])
            kept = batch.filter(pa.array(inner if tails else ~(inner | single)))
            yield pa.record_batch([kept.column(name) for name in names], names)
    return run


def _hashed_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each group's joined texts; groups follow one another, their texts in order."""
    key, digest = None, None
    for batch in batches:
        done = []
        for k1, k2, ids in zip(*[batch.column(c).to_pylist() for c in ("k1", "k2", "ids")]):
            if key == (k1, k2):
                digest.update(b",")
            else:
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = (k1, k2), hashlib.sha256()
            digest.update(ids.encode())
        yield _digest_rows(done)
    if key:
        yield _digest_rows([(*key, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))],
                           ["k1", "k2", "ends_sha256"])


def _ended_here(shared: DataFrame) -> DataFrame:
    """(k1, k2, ends_sha256) of the beginnings that are whole conversations.

    Ids are joined in blocks that cannot exceed a fixed number, and the blocks pass a digest one by one.
    """
    blocks = (shared.where("depth = length").groupBy("k1", "k2", F.shiftright("conv_id", _BLOCK).alias("block"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return (blocks.repartition("k1", "k2").sortWithinPartitions("k1", "k2", "block").select("k1", "k2", "ids")
            .mapInArrow(_hashed_lists, "k1 long, k2 long, ends_sha256 string"))


def _with_leaders(shared: DataFrame, rows: int) -> DataFrame:
    """Adds each beginning's smallest conversation, ``leader``, and the ``longest`` of its conversations.

    Beginnings that hold a ten-thousandth of all rows are at most ten thousand, so these are broadcast
    and their many rows stay in place; the others are joined by a shuffle.
    """
    groups = shared.groupBy("k1", "k2").agg(F.min("conv_id").alias("leader"), F.max("length").alias("longest"),
                                            F.count(F.lit(1)).alias("n")).checkpoint()
    hot = F.col("n") * 10_000 >= rows
    often = F.broadcast(groups.where(hot).select("k1", "k2", "leader", "longest"))
    rest = groups.where(~hot).select("k1", "k2", "leader", "longest")
    seldom = shared.join(often, ["k1", "k2"], "left_anti").join(rest, ["k1", "k2"])
    return shared.join(often, ["k1", "k2"]).unionByName(seldom)


def _own_nodes(rows: DataFrame, parent: Column, depth: Column) -> DataFrame:
    """Nodes that only one conversation passes through."""
    one, more = F.lit(1).cast("long"), depth < F.col("length")
    ends = F.when(more, F.lit(_EMPTY)).otherwise(F.sha2(F.col("conv_id").cast("string"), 256))
    return rows.select("conv_id", depth.alias("depth"), parent.alias("parent_conv_id"), one.alias("n_convs"),
                       more.cast("long").alias("n_children"), one.alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
                       ends.alias("ends_sha256"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, sketch_bytes: int = 1 << 26) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one (depth 0) on.

    ``turns`` has the columns conv_id, turn, role and text; others are ignored. Turns are ordered by
    ``turn``, null first, ties by content; each repeated row is a turn of its own. Null roles and texts are
    empty; rows without conv_id are left out. ``conversations`` may name further ids, which have no turns.
    Without any conversation the result is empty.

    Columns: conv_id (the smallest id starting that way), depth, parent_conv_id (the parent's conv_id),
    n_convs, n_children, n_leaves (childless nodes below, or the node itself), saved_tokens (bytes of texts
    that need not be repeated below or at the node) and ends_sha256 (digest of the ids, ascending and joined
    by commas, of the conversations that end there). ``sketch_bytes`` bounds what is broadcast.
    Sequences are told apart by 128 bits.
    """
    spark = turns.sparkSession
    shared_folder(spark)
    rows = _digests(turns, conversations).checkpoint()
    sketch = spark.sparkContext.broadcast(count_min_sketch(rows.where("depth > 0").select("k1", "k2"), sketch_bytes))
    tails = rows.mapInArrow(_screened(sketch, True, ["conv_id", "depth", "length"]), "conv_id long, depth long, length long")
    folder = job_folder(spark, "prefix-trie", fresh=True)
    rows.mapInArrow(_screened(sketch, False, rows.columns), rows.schema).write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")

    led = _with_leaders(shared, shared.count())
    whole = Window.partitionBy("conv_id")
    # the deepest beginning that another conversation leads; all after it are led by this one
    other = F.max(F.when(F.col("leader") != F.col("conv_id"), F.struct("depth", "leader", "through"))).over(whole)
    last = F.max(F.struct("depth", "leader", "longest")).over(whole)
    known = led.withColumn("other", other).withColumn("last", last)
    depth, length, first_own = F.col("depth"), F.col("length"), F.coalesce(F.col("other.depth") + 1, F.lit(0))
    leaf = (F.col("last.depth") < length) | ((F.col("last.leader") == F.col("conv_id")) & (F.col("last.longest") == length))
    leads = F.col("leader") == F.col("conv_id")
    above = F.when(first_own < depth, F.col("conv_id")).otherwise(F.col("other.leader"))
    saved = F.greatest(F.lit(0), F.coalesce("other.through", F.lit(0)) - (F.col("through") - F.col("size")))
    known.select("conv_id", "depth", "length", "k1", "k2", "leader", F.when(leads, above).alias("parent"),
                 ((depth < length) & (first_own <= depth + 1)).cast("long").alias("child"), leaf.cast("long").alias("leaf"),
                 F.when(first_own > depth, saved).otherwise(0).alias("saved"),
                 (depth == F.col("last.depth")).alias("deepest")).write.parquet(f"{folder}/led")
    known = spark.read.parquet(f"{folder}/led")

    nodes = known.groupBy("k1", "k2").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.max("parent").alias("parent_conv_id"),
        F.count(F.lit(1)).alias("n_convs"), F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"))
    nodes = nodes.join(_ended_here(known), ["k1", "k2"], "left").select(
        *nodes.columns[2:], F.coalesce("ends_sha256", F.lit(_EMPTY)).alias("ends_sha256"))
    branches = _own_nodes(known.where("deepest and depth < length"), F.col("leader"), F.col("depth") + 1)
    return nodes.unionByName(branches).unionByName(_own_nodes(tails, F.col("conv_id"), F.col("depth")))
