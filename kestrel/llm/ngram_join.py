"""Join of documents whose sets of word n-grams are similar, and the groups that the links form.

Every pair at or above the threshold is found:

1. Each distinct set is hashed into so many groups that a similar set must hold at least one whole
   group unchanged. The hash of a group's content is a key; sets that share a key become candidates.
   A passage that many documents share rarely fills a whole group, so it makes few candidates.
2. Sets with a common key are compared as count vectors in an R-tree (``count_tree``), which
   bounds the overlap of a pair, or of two whole subtrees, by summed coordinate minima.
3. From the pairs that remain, those that would connect the most similar sets first are verified
   on the texts. Pairs that could still connect two separate groups are verified after that.

Groups of a key with more members than fit one task are split into blocks, each pair of which meets
in a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.count_tree import pairs_within
from kestrel.llm.shingles import mix, shingle_sets
from kestrel.operators.joins import broadcast_if_small
from kestrel.session import shared_folder
from kestrel.sources.tables import read_table

_BAND = 1.7          # sets are keyed in bands of sizes; a band's largest size is this many times its smallest
_BLOCK = 4096        # members of one key compared in one task
_RUN_ROWS = 1 << 20  # rows of one key held to recognise keys with the same members


def _band(number: int) -> tuple[int, int]:
    return math.ceil(_BAND ** number - 1e-9), math.ceil(_BAND ** (number + 1) - 1e-9) - 1


def set_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set (sorted distinct hashes), of which every similar but different set shares one.

    Sets a and b that reach the threshold differ in at most
    (100 - percent) / (100 + percent) * (|a| + |b|) elements. With more groups than that, one group
    at least is the same in both; a few groups are added as some may be empty. Where so many are empty
    that those elements could touch all others, which is common only in small sets, each element is a
    key too. A set is keyed for its own band of sizes and for each higher band in which a similar
    larger set can lie.
    """
    n = len(grams)
    own = next(i for i in range(64) if n <= _band(i)[1]) if n else 0
    out = [np.empty(0, np.uint64)]
    for band in range(own, 64 if n else own):
        low, high = _band(band)
        differ = (100 - percent) * 2 * high // (100 + percent)
        if band > own and 100 * n < percent * low:
            break
        if not differ:
            continue
        groups = differ + 4 + differ // 50
        group = ((grams >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        held = np.add.reduceat(mix(grams ^ np.uint64(band + 1)), starts)
        out.append(mix(held + mix(group[starts] + np.uint64(band << 40))))
        largest = min(high, 100 * n // percent)   # of the similar sets in this band
        if len(starts) <= (100 - percent) * (n + largest) // (100 + percent):
            out.append(mix(grams + np.uint64(band + 1)))
    return np.concatenate(out)


def count_vector(grams: np.ndarray) -> np.ndarray:
    """Elements per group in single bytes, in a power of two of groups, at least half as many as elements."""
    bits = max(5, int(len(grams) // 2).bit_length())
    while (counts := np.bincount((grams >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)).max() > 255:
        bits += 1
    return counts.astype(np.uint8)


def _folded(vectors: list[np.ndarray]) -> np.ndarray:
    """Vectors of different lengths brought to the shortest by adding up neighbouring groups."""
    width = min(map(len, vectors))
    return np.stack([v.reshape(width, -1).sum(axis=1, dtype=np.uint16) for v in vectors])


def _set_hash(grams: np.ndarray) -> int:
    return int(np.add.reduce(mix(grams)).view(np.int64)) if len(grams) else 0


def _profiles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), size))
            yield pa.record_batch([batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                                   pa.array([_set_hash(s) if len(s) else None for s in sets], pa.int64()),
                                   pa.array([count_vector(s).tobytes() for s in sets], pa.binary())],
                                  ["id", "n_shingles", "node", "counts"])
    return run


def _keys(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, nodes, seen = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], set()
            for grams in shingle_sets(batch.column(0), size):
                node = _set_hash(grams)
                if len(grams) and node not in seen:
                    seen.add(node)
                    keys.append(set_keys(grams, percent))
                    nodes.append(np.full(len(keys[-1]), node))
            yield pa.record_batch([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(nodes))],
                                  ["key", "node"])
    return run


def _shared_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows (key, node) sorted by key: (group, node) of the keys that several nodes have.

    A group is named by its members, so keys with the same members give the same group.
    """
    def groups(keys: np.ndarray, nodes: np.ndarray, whole: bool) -> pa.RecordBatch:
        if len(keys):
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            several = np.minimum.reduceat(nodes, starts) != np.maximum.reduceat(nodes, starts)
            several |= not whole
            keep = np.repeat(several, np.diff(np.append(starts, len(keys))))
            keys, nodes = keys[keep], nodes[keep]
        if len(keys):
            order = np.lexsort((nodes, keys))
            keys, nodes = keys[order], nodes[order]
            keep = np.concatenate([[True], (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])])
            keys, nodes = keys[keep], nodes[keep]
            if whole:
                starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
                named = mix(np.add.reduceat(mix(nodes.view(np.uint64)), starts)).view(np.int64)
                keys = np.repeat(named, np.diff(np.append(starts, len(keys))))
        return pa.record_batch([pa.array(keys, pa.int64()), pa.array(nodes, pa.int64())], ["group", "node"])

    held_keys, held_nodes, streaming = np.empty(0, np.int64), np.empty(0, np.int64), None
    for batch in batches:
        keys = np.concatenate([held_keys, batch.column(0).to_numpy()])
        nodes = np.concatenate([held_nodes, batch.column(1).to_numpy()])
        if streaming is not None:             # a key too large to hold goes on under its own name
            more = int(np.searchsorted(keys, streaming, side="right"))
            yield groups(keys[:more], nodes[:more], False)
            keys, nodes = keys[more:], nodes[more:]
        if len(keys):
            streaming = None
            last = int(np.searchsorted(keys, keys[-1]))
            yield groups(keys[:last], nodes[:last], True)
            keys, nodes = keys[last:], nodes[last:]
            if len(keys) > _RUN_ROWS:
                streaming = keys[-1]
                yield groups(keys, nodes, False)
                keys, nodes = keys[:0], nodes[:0]
        held_keys, held_nodes = keys, nodes
    yield groups(held_keys, held_nodes, True)


def _strongest_links(a: np.ndarray, b: np.ndarray, strength: np.ndarray, nodes: np.ndarray) -> list[int]:
    """Indexes of the pairs that connect all that the pairs connect, strongest pairs first."""
    root = list(range(len(nodes)))
    out = []
    for k in np.lexsort((nodes[b], nodes[a], -strength)).tolist():
        x, y = int(a[k]), int(b[k])
        while root[x] != x:
            root[x] = x = root[root[x]]
        while root[y] != y:
            root[y] = y = root[root[y]]
        if x != y:
            root[max(x, y)] = min(x, y)
            out.append(k)
    return out


def _candidate_pairs(percent: int, rest: bool):
    """From members sorted by group and block: pairs (a, b) of nodes to verify.

    With ``rest``, all pairs between different components that the bound leaves; otherwise only as
    many as connect what the bound leaves.
    """
    def of_group(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        nodes, sizes = table["node"].to_numpy(), table["n_shingles"].to_numpy()
        points = _folded([np.frombuffer(x, np.uint8) for x in table["counts"].to_pylist()])
        component = table["component"].to_numpy() if rest else None
        a, b, most = pairs_within(points, sizes, percent, component)
        swap = nodes[a] > nodes[b]
        a, b = np.where(swap, b, a), np.where(swap, a, b)
        if not rest:
            keep = _strongest_links(a, b, most / (sizes[a] + sizes[b] - most), nodes)
            a, b = a[keep], b[keep]
        return nodes[a], nodes[b]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _and_end(batches):
            table = held if batch is None else pa.Table.from_batches([batch]) if held is None else \
                pa.concat_tables([held, pa.Table.from_batches([batch])])
            if table is None or not len(table):
                continue
            table = table.combine_chunks()
            group, block = table["group"].to_numpy(), table["block"].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]) | (block[1:] != block[:-1])]))
            stops = np.append(starts[1:], len(table))
            if batch is not None:
                held, starts, stops = table.slice(starts[-1]), starts[:-1], stops[:-1]
            found = [of_group(table.slice(i, j - i)) for i, j in zip(starts.tolist(), stops.tolist()) if j - i > 1]
            if found:
                yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b"])
    return run


def _and_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def _verified(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(shingle_sets(batch["text_a"], size), shingle_sets(batch["text_b"], size)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.record_batch([batch["a"], batch["b"], pa.array(linked, pa.bool_())], ["a", "b", "linked"])
    return run


def _verify(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b, linked) for each pair of nodes, decided on the shingles of one text of each node."""
    used = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = broadcast_if_small(nodes.join(used, "node").select("node", "id"))
    texts = docs.join(wanted, "id").select("node", "text")
    return (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .mapInArrow(_verified(size, percent), "a long, b long, linked boolean"))


def _in_blocks(members: DataFrame) -> DataFrame:
    """Adds ``block``: 0, or for groups over the limit each pair of blocks that the member belongs to."""
    large = (members.groupBy("group").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") > _BLOCK)
             .select("group", F.ceil(2 * F.col("held") / _BLOCK).cast("long").alias("parts")))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    others = F.expr("sequence(0L, parts - 1)")
    blocks = F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(others, lambda o: F.least(o, part) * F.col("parts") + F.greatest(o, part)))
    return members.join(large, "group", "left").withColumn("block", F.explode(blocks)).drop("parts")


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                   percent: int = 80) -> DataFrame:
    """One row per document: id, ``n_shingles`` and ``component_id``, the smallest id it is linked to.

    Documents are linked when the Jaccard similarity of their sets of ``size``-word shingles is at
    least ``percent`` / 100. A text with fewer words is one shingle; null, empty and blank texts have
    none and are linked with nothing. Equal texts are one node of the graph, so repeated rows cost
    little. Ids must be unique and not null; other columns are ignored.
    """
    shared_folder(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    profiles = docs.mapInArrow(_profiles(size), "id long, n_shingles long, node long, counts binary").checkpoint()
    groups = (docs.select("text").mapInArrow(_keys(size, percent), "key long, node long")
              .repartition("key").sortWithinPartitions("key")
              .mapInArrow(_shared_members, "group long, node long").distinct().checkpoint())
    candidates = groups.select("node").distinct()
    nodes = (profiles.join(candidates, "node", "left_semi").groupBy("node")
             .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"),
                  F.first("counts").alias("counts")).checkpoint())

    def pairs(groups: DataFrame, rest: bool) -> DataFrame:
        return (_in_blocks(groups).join(nodes.drop("id"), "node").repartition("group", "block").sortWithinPartitions("group", "block")
                .mapInArrow(_candidate_pairs(percent, rest), "a long, b long").distinct())

    first = _verify(pairs(groups, False).checkpoint(), docs, nodes, size, percent).checkpoint()
    near = connected_components(first.where("linked"))
    named = groups.join(near.checkpoint(), "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = named.groupBy("group").agg((F.min("component") < F.max("component")).alias("split")).where("split")
    left = pairs(named.join(split.select("group"), "group", "left_semi").checkpoint(), True).join(first, ["a", "b"], "left_anti").checkpoint()
    second = _verify(left, docs, nodes, size, percent).where("linked").checkpoint()
    links = first.where("linked").unionByName(second).select("a", "b")
    linked = connected_components(links) if not second.isEmpty() else near

    ids = profiles.where("node is not null").groupBy("node").agg(F.min("id").alias("least"),
                                                                 F.count(F.lit(1)).alias("copies"))
    named = ids.join(linked, "node", "left")
    smallest = (named.where("component is not null").groupBy("component").agg(F.min("least").alias("component_id")))
    known = (named.where("component is not null or copies > 1").join(smallest, "component", "left")
             .select("node", F.coalesce("component_id", "least").alias("component_id")).checkpoint())
    return (profiles.select("id", "n_shingles", "node").join(known, "node", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return similar_groups(read_table(spark, data_dir, "documents"), size=4, percent=85)
