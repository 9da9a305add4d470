"""Exact top-k search by integer inner product, as a Voronoi join.

A bounded sample of vectors serves as pivots; each vector belongs to the cell of its nearest pivot.
A summary of each cell (its radius and the distances of its innermost vectors) bounds the scores that a
query can find there: with pivot p and any x of the cell, the score q * x lies within |q| * |x - p| of
q * p. A query is sent only to cells whose best possible score can still be among its top k. Where vectors
lie in all directions that is nearly every cell, so cells are few, and large ones are cut into parts that fit
a task: a query is copied once per part, never once per block of rows. A task holds one part at a time
and lets the queries pass by. The search is exact for any pivots.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

_QUERIES = 2048          # about as many queries are compared with a part at once
_BOUNDS = 1 << 21        # as many bounds are held at once while queries are sent to cells
_PART = 1 << 18          # a task holds about as many vectors at most
_TILE = 512              # vectors that are scored at once
_LEAST, _MOST = 64, 4096


def _vectors(batch: pa.RecordBatch, size: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scaled vectors, rounded down, of the rows whose vector has ``size`` finite components."""
    batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column(1)), size), False))
    flat = pc.list_flatten(batch.column(1)).cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
    known = np.isfinite(flat).all(axis=1) & batch.column(0).is_valid().to_numpy(zero_copy_only=False)
    ids = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False)
    return ids[known], np.floor(scale * flat[known])


def _cells(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest pivot of each vector, and the distance to it."""
    cell = np.argmin((pivots ** 2).sum(axis=1) - 2 * vectors @ pivots.T, axis=1)
    return cell, np.sqrt(((vectors - pivots[cell]) ** 2).sum(axis=1))


def _summaries(pivots: np.ndarray, scale: float, near: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, vectors = _vectors(batch, pivots.shape[1], scale)
            cell, far = _cells(vectors, pivots)
            length = np.sqrt((vectors ** 2).sum(axis=1))
            rows = [(int(c), float(far[cell == c].max()), np.sort(far[cell == c])[:near].tolist(), int((cell == c).sum()),
                     float(length[cell == c].max())) for c in np.unique(cell)]
            kinds = (pa.int32(), pa.float64(), pa.list_(pa.float64()), pa.int64(), pa.float64())
            yield pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                  ["cell", "radius", "near", "n", "length"])
    return run


def _packed(query: bool, rows: list[tuple[int, np.ndarray, np.ndarray]], kind: type) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[0] for r in rows], pa.int32()), pa.array([query] * len(rows), pa.bool_()),
                            pa.array([r[1].astype(np.int64).tobytes() for r in rows], pa.binary()),
                            pa.array([r[2].astype(kind).tobytes() for r in rows], pa.binary())], ["part", "query", "ids", "vectors"])


def _blocks(pivots: np.ndarray, scale: float, first: np.ndarray, parts: np.ndarray, kind: type):
    """Packs each batch of vectors by part. Cell c has ``parts[c]`` parts, numbered from ``first[c]``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = _vectors(batch, pivots.shape[1], scale)
            cell, _ = _cells(vectors, pivots)
            mixed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
            part = first[cell] + mixed.astype(np.int64) % parts[cell]
            yield _packed(False, [(int(p), ids[part == p], vectors[part == p]) for p in np.unique(part)], kind)
    return run


def _routed(pivots: np.ndarray, scale: float, k: int, cells: np.ndarray, radii: np.ndarray, near: list[np.ndarray],
            first: np.ndarray, parts: np.ndarray, kind: type):
    """Packs queries by the parts of the cells that can hold one of their top k."""
    step = max(1, _BOUNDS // ((k + 1) * max(1, len(cells))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_ids, all_queries = _vectors(batch, pivots.shape[1], scale)
            for start in range(0, len(all_ids), step):
                ids, queries = all_ids[start:start + step], all_queries[start:start + step]
                middle, length = queries @ pivots[cells].T, np.sqrt((queries ** 2).sum(axis=1))[:, None]
                sure = np.hstack([middle[:, i:i + 1] - length * near[i] for i in range(len(cells))])
                # the query itself may be among the known vectors, so one more than k has to be as good
                least = np.full((len(ids), 1), -np.inf)
                if sure.shape[1] > k:
                    least = -np.partition(-sure, k, axis=1)[:, k][:, None]
                reach = middle + length * radii >= least - 1e-6 * (1 + np.abs(least))
                for i, c in enumerate(cells):
                    if reach[:, i].any():
                        sent = ids[reach[:, i]], queries[reach[:, i]]
                        yield _packed(True, [(int(first[c] + p), *sent) for p in range(parts[c])], kind)
    return run


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` best vectors of each query, without those that have its id. ``ids`` ascend."""
    low, high = np.searchsorted(ids, query_ids), np.searchsorted(ids, query_ids, "right")

    def scored(start: int) -> np.ndarray:
        scores = queries @ vectors[start:start + _TILE].T
        for row in np.flatnonzero((low < start + _TILE) & (high > np.maximum(low, start))):
            scores[row, max(low[row] - start, 0):high[row] - start] = -np.inf
        return scores

    # the k highest scores so far, the lowest of them first; at the start all just below the k-th of the first tile
    top = np.full((len(queries), k), -np.inf, queries.dtype)
    least = np.partition(np.hstack([top, scored(0)]), -k, axis=1)[:, -k]
    top[:] = np.nextafter(least, queries.dtype.type(-np.inf))[:, None]
    found = []
    for start in range(0, len(ids), _TILE):
        scores = scored(start)
        rows = np.flatnonzero(scores.max(axis=1) > top[:, 0])     # an equal score comes too late: its id is larger
        scores, before = scores[rows], top[rows]
        row, place = np.nonzero(scores > before[:, :1])
        score, column = scores[row, place], np.arange(len(row)) - np.searchsorted(row, row)
        better = np.full((len(rows), column.max(initial=0) + 1), -np.inf, scores.dtype)
        better[row, column] = score
        top[rows] = np.partition(np.hstack([before, better]), -k, axis=1)[:, -k:]
        kept = score >= top[rows[row], 0]
        found.append((rows[row[kept]], start + place[kept], score[kept]))
    row, place, score = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((place, -score, row))
    row, place, score = row[order], place[order], score[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return pa.record_batch([pa.array(query_ids[row[kept]]), pa.array(ids[place[kept]]), pa.array(score[kept].astype(np.int64))],
                           ["query_id", "vec_id", "score"])


def _best_of_parts(size: int, k: int, kind: type, exact: type):
    """Gathers the vectors of a part, which come first, and compares the queries that follow with them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, blocks, ids, vectors = None, [], None, None
        for batch in batches:
            for row in range(len(batch)):
                number, query = batch["part"][row].as_py(), batch["query"][row].as_py()
                block = (np.frombuffer(batch["ids"][row].as_py(), np.int64),
                         np.frombuffer(batch["vectors"][row].as_py(), kind).reshape(-1, size))
                if number != part:
                    part, blocks, ids, vectors = number, [], None, None
                if not query:
                    blocks.append(block)
                    continue
                if blocks:
                    ids, vectors = (np.concatenate(x) for x in zip(*blocks))
                    order = np.argsort(ids, kind="stable")
                    ids, vectors, blocks = ids[order], vectors[order].astype(exact), []
                if ids is not None:
                    yield _best(block[0], block[1].astype(exact), ids, vectors, k)
    return run


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0, pivots: int | None = None,
                id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` other rows with the highest inner product per query row.

    Components are multiplied by ``scale`` and rounded down; scores are exact while they stay below
    2**53. Equal scores rank by smaller id. Rows take no part if their id or vector is null, if a
    component is null or not finite, or if the vector is not as long as most of the pivots'. ``pivots``
    bounds the sample that reaches the driver; by default there is one per 262,144 rows, but at least 64 and at
    most 4,096. Ids must be unique; without queries the result is empty.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("query"))
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    if pivots is None:
        pivots = min(_MOST, max(_LEAST, vectors.count() // _PART))
    sample = [r[0] for r in rows.where("id is not null and vector is not null").where(whole)
              .orderBy(F.xxhash64("id"), "id").select("vector").limit(pivots).collect()]
    lengths = [len(v) for v in sample]
    size = max(set(lengths), key=lengths.count) if sample else 0
    if not size:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    middle = np.unique(np.floor(scale * np.array([v for v in sample if len(v) == size], np.float64)), axis=0)

    plain = rows.select("id", "vector")
    found = (plain.mapInArrow(_summaries(middle, scale, k + 1), "cell int, radius double, near array<double>, n long, length double")
             .groupBy("cell").agg(F.max("radius").alias("radius"), F.sum("n").alias("n"), F.max("length").alias("length"),
                                  F.slice(F.sort_array(F.flatten(F.collect_list("near"))), 1, k + 1).alias("near"))
             .orderBy("cell").collect())
    cells, radii = np.array([r["cell"] for r in found]), np.array([r["radius"] for r in found])
    parts = np.zeros(len(middle), np.int64)
    part = min(_PART, max(_TILE, sum(r["n"] for r in found) // _LEAST))
    parts[cells] = [-(-r["n"] // part) for r in found]
    first = np.cumsum(parts) - parts
    # no sum of products exceeds the square of the greatest length, and single precision is exact below 2**24
    kind, exact = (np.int16, np.float32) if max(r["length"] for r in found) < 2 ** 12 else (np.float64, np.float64)
    asked = rows.where("query").select("id", "vector")
    schema = "part int, query boolean, ids binary, vectors binary"
    routed = (asked.repartition(asked.count() // _QUERIES + 1)
              .mapInArrow(_routed(middle, scale, k, cells, radii, [np.array(r["near"]) for r in found], first, parts, kind), schema))
    blocks = plain.mapInArrow(_blocks(middle, scale, first, parts, kind), schema)
    best = (blocks.union(routed).repartition("part").sortWithinPartitions("part", "query")
            .mapInArrow(_best_of_parts(size, k, kind, exact), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_matches(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
