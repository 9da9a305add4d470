"""Centroid clustering against a plain version that computes every distance."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import centroids


def plain_clusters(rows: list[tuple], clusters: int, rounds: int, size: int, scale: int) -> list[tuple]:
    """Every distance in Python integers; rows are (id, vector)."""
    kept = [(i, [math.floor(scale * float(x)) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted((i for i in kept if i[0] is not None), key=lambda r: hashlib.sha256(str(r[0]).encode()).hexdigest())
    centre = [v for _, v in first[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centre))

    for _ in range(rounds):
        found = [nearest(v)[1] for _, v in kept]
        for k in range(len(centre)):
            own = [v for (_, v), f in zip(kept, found) if f == k]
            if own:
                centre[k] = [sum(x) // len(own) for x in zip(*own)]
    placed = [(i, *nearest(v)) for i, v in kept]
    inertia = {k: sum(d for _, d, j in placed if j == k) for k in range(len(centre))}
    return sorted(((i, k, d, inertia[k], sum(inertia.values()),
                    hashlib.sha256(",".join(map(str, centre[k])).encode()).hexdigest()) for i, d, k in placed), key=repr)


@pytest.mark.parametrize("shift", [0.0, 40.0])
def test_clusters_equal_plain_version(spark, shift):
    random = np.random.default_rng(5)
    middle = random.normal(size=(9, 8)) * 2
    rows = [(i, (middle[i % 9] + random.normal(size=8) * (1 + i % 3) + shift).tolist()) for i in range(400)]
    rows += [(400 + i, [float(i % 2)] * 8) for i in range(20)]       # equal vectors and ties
    rows += [(500, None), (501, []), (502, [1.0] * 7), (503, [1.0] * 7 + [None]), (504, [math.nan] * 8),
             (505, [math.inf] + [0.0] * 7), (506, [0.0] * 9)]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string")
    got = centroids.cluster_vectors(vectors.repartition(5), clusters=12, rounds=4, size=8)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == plain_clusters(rows, 12, 4, 8, 64)


def test_ties_go_to_the_smaller_number():
    points = np.array([[5, 5], [0, 0], [5, 5], [0, 2], [-9, 9]])
    number, distance = centroids.NearestCentroid(points).find(np.array([[5, 5], [0, 1], [-9, 8], [100, -100]]))
    assert number.tolist() == [0, 1, 4, 1] and distance.tolist() == [0, 1, 1, 20000]


def test_few_repeated_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert centroids.cluster_vectors(spark.createDataFrame([], schema), size=2).collect() == []
    assert centroids.cluster_vectors(spark.createDataFrame([(1, None)], schema), size=2).collect() == []
    rows = [(1, [1.0, 1.0]), (1, [1.0, 1.0]), (None, [9.0, 9.0])]
    got = centroids.cluster_vectors(spark.createDataFrame(rows, schema), clusters=2, size=2, scale=1).collect()
    # the repeated row starts both clusters; the smaller number takes all three, then holds their mean
    assert sorted((r[0] or 0, r["distance"]) for r in got) == [(0, 0), (1, 0), (1, 0)]
    with pytest.raises(Exception, match="too large"):
        centroids.cluster_vectors(spark.createDataFrame([(1, [1e30, 0.0])], schema), size=2).collect()


def test_query_on_odd_rows(spark, odd_dir):
    got = centroids.embedding_clusters(spark, odd_dir)
    vectors = spark.read.parquet(f"{odd_dir}/embeddings.parquet")
    whole = vectors.where(F.size("embedding") == 64).where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert got.count() == whole.count() and got.agg(F.sum("distance")).first()[0] == got.first()["inertia"]
