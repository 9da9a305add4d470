"""Clusters vectors around centroids, exactly and in integers.

Every vector goes to its nearest centroid. Most centroids are ruled out without computing a distance:
for vectors of n components with sums s and t and with deviations (lengths after taking off the mean)
u and v, the squared distance is at least (s - t)**2 / n + (u - v)**2. Centroids are kept sorted by their
sum, so the search for a vector starts at its own sum and goes outward, and it ends once the sums alone
lie too far apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import job_folder
from kestrel.sources.tables import read_table

_ROWS = 4096           # vectors compared at once
_LARGEST = 1 << 30     # components up to this, divided by their number, keep all sums of squares within 64 bits
_RESULT = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def _scaled(values: np.ndarray, scale: int) -> np.ndarray:
    """Rows of components times ``scale``, rounded down to integers."""
    scaled = np.floor(scale * values)
    if len(scaled) and np.abs(scaled).max() * scaled.shape[1] > _LARGEST:
        raise ValueError("a scaled component is too large for exact distances in 64 bits")
    return scaled.astype(np.int64)


def _whole_vectors(column: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold ``size`` finite components, and these rows' components times ``scale``, rounded down."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(column), size), False)
    flat = pc.list_flatten(column.filter(fits)).cast(pa.float64())
    values = flat.fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, size)
    finite = np.isfinite(values).all(axis=1)
    kept = np.flatnonzero(fits.to_numpy(zero_copy_only=False))[finite]
    return kept, _scaled(values[finite], scale)


class NearestCentroid:
    """Finds nearest centroids; of equally near ones, that with the smallest number."""

    def __init__(self, centroids: np.ndarray):
        self.number = np.argsort(centroids.sum(axis=1), kind="stable")
        self.centroids = centroids[self.number]
        self.sums = self.centroids.sum(axis=1)
        self.deviations = self._deviations(self.centroids, self.sums)

    @staticmethod
    def _deviations(vectors: np.ndarray, sums: np.ndarray) -> np.ndarray:
        size = vectors.shape[1]
        return np.sqrt((size * (vectors ** 2).sum(axis=1) - sums ** 2) / size)

    def find(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Centroid number and squared distance of each vector."""
        n, size = vectors.shape
        sums = vectors.sum(axis=1)
        deviations = self._deviations(vectors, sums)
        best = np.full(n, np.iinfo(np.int64).max)
        number = np.full(n, len(self.number))
        right = np.searchsorted(self.sums, sums)
        left = right - 1
        open_rows = np.arange(n)
        while len(open_rows):
            l, r, s = left[open_rows], right[open_rows], sums[open_rows]
            gap_left = np.where(l >= 0, s - self.sums[np.maximum(l, 0)], np.inf)
            gap_right = np.where(r < len(self.sums), self.sums[np.minimum(r, len(self.sums) - 1)] - s, np.inf)
            to_left = gap_left <= gap_right
            by_sums = np.minimum(gap_left, gap_right) ** 2 / size
            # the bounds are rounded, so only those clearly above the best distance rule anything out
            limit = best[open_rows] * (1 + 1e-9) + 1e-3
            going = by_sums <= limit
            open_rows, to_left, by_sums, limit = open_rows[going], to_left[going], by_sums[going], limit[going]
            at = np.where(to_left, l[going], r[going])
            left[open_rows[to_left]] -= 1
            right[open_rows[~to_left]] += 1
            near = by_sums + (deviations[open_rows] - self.deviations[at]) ** 2 <= limit
            rows, at = open_rows[near], at[near]
            distance = ((vectors[rows] - self.centroids[at]) ** 2).sum(axis=1)
            better = (distance < best[rows]) | ((distance == best[rows]) & (self.number[at] < number[rows]))
            best[rows[better]], number[rows[better]] = distance[better], self.number[at[better]]
        return number, best


def _slices(batches: Iterator[pa.RecordBatch], size: int, scale: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for part in (batch.slice(i, _ROWS) for i in range(0, len(batch), _ROWS)):
            kept, vectors = _whole_vectors(part.column(part.num_columns - 1), size, scale)
            if len(kept):
                yield part.take(pa.array(kept)), vectors


def _cluster_sums(centroids: np.ndarray, scale: int):
    """Per slice of vectors, the number and the componentwise sum of the vectors nearest to each centroid."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NearestCentroid(centroids)
        for _, vectors in _slices(batches, centroids.shape[1], scale):
            number, _ = search.find(vectors)
            order = np.argsort(number, kind="stable")
            found, starts = np.unique(number[order], return_index=True)
            sums = np.add.reduceat(vectors[order], starts, axis=0)
            counts = np.diff(np.append(starts, len(order)))
            yield pa.record_batch([pa.array(found, pa.int32()), pa.array(counts, pa.int64()),
                                   pa.array(list(sums), pa.list_(pa.int64()))], ["cluster", "n", "sums"])
    return run


def _assigned(centroids: np.ndarray, scale: int, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NearestCentroid(centroids)
        for rows, vectors in _slices(batches, centroids.shape[1], scale):
            number, distance = search.find(vectors)
            yield pa.record_batch([*rows.columns[:-1], pa.array(number, pa.int32()), pa.array(distance)], names)
    return run


def _moved(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Centroids after one round: each the mean of its vectors, rounded down; one without vectors stays."""
    sums = vectors.mapInArrow(_cluster_sums(centroids, scale), "cluster int, n long, sums array<long>")
    exact = [F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for row in sums.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*exact).alias("sums")).collect():
        moved[row["cluster"]] = [int(total) // row["n"] for total in row["sums"]]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64,
                    seed: Column | None = None, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per clustered vector: its id, ``cluster``, ``distance`` (squared), ``cluster_inertia``,
    ``inertia`` and ``centroid_sha256``.

    Components are multiplied by ``scale`` and rounded down. The first centroids are the ``clusters``
    vectors with the smallest ``seed`` (by default a hash of the id; null last, ties by vector); each of the
    ``rounds`` assigns all vectors and moves the centroids. Inertia is the distance summed over a
    cluster, or over all. Vectors that are null, not of ``size`` components, or hold one that is null or not
    finite take no part. Repeated rows and null ids count like any other row. With fewer vectors than
    ``clusters`` each starts a cluster; without any the result is empty. Scaled components beyond 2**30 / ``size``
    are an error. Only centroids and their sums reach the driver. ``vectors`` is read once per round.
    """
    spark = vectors.sparkSession
    key = F.col(f"`{id_col}`")
    rows = vectors.select(key, F.col(f"`{vector_col}`").alias("vector to cluster"))
    vector = F.col("vector to cluster")
    whole = (F.size(vector) == size) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    seed = F.sha2(key.cast("string"), 256) if seed is None else seed
    first = (rows.where(vector.isNotNull()).where(whole).select(seed.alias("seed"), vector.alias("vector"))
             .orderBy(F.col("seed").asc_nulls_last(), "vector").limit(clusters).collect())
    id_type = vectors.schema[id_col].dataType.simpleString()
    if not first:
        return spark.createDataFrame([], f"`{id_col}` {id_type}, {_RESULT}")
    centroids = _scaled(np.array([r["vector"] for r in first], np.float64), scale)
    for _ in range(rounds):
        centroids = _moved(rows.select("vector to cluster"), centroids, scale)

    folder = job_folder(spark, "clusters", fresh=True)
    rows.mapInArrow(_assigned(centroids, scale, [id_col, "cluster", "distance"]),
                    f"`{id_col}` {id_type}, cluster int, distance long").write.parquet(folder)
    assigned = spark.read.parquet(folder)
    sums = {r[0]: r[1] for r in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    about = [(i, sums.get(i, 0), sum(sums.values()), hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest())
             for i, c in enumerate(centroids)]
    known = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(known), "cluster").select(
        f"`{id_col}`", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of the embeddings, started from the vectors whose ids have the smallest digests."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"),
                           seed=F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256))
