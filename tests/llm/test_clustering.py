"""Clusters against plain k-means over all vectors. Vectors are made up for the tests, except those of the tables."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from starmart.llm import clustering, queries
from tests.conftest import sf_dir


def plain(rows, k=8, rounds=10, dims=64):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    named = sorted((i is None, hashlib.sha256(f"3:{i}".encode()).hexdigest(), v) for i, v in kept)
    centroids = np.array([v for *_, v in named[:k]])
    x = np.array([v for _, v in kept])
    for step in range(rounds + 1):
        squares = ((x[:, None] - centroids) ** 2).sum(2)
        owner = squares.argmin(1)
        if step < rounds:
            centroids = np.array([x[owner == c].sum(0) // (owner == c).sum() if (owner == c).any() else old
                                  for c, old in enumerate(centroids)])
    distance = squares.min(1)
    names = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    return Counter((i, int(c), int(d), int(distance[owner == c].sum()), int(distance.sum()), names[c])
                   for (i, _), c, d in zip(kept, owner, distance))


def test_clusters_of_embeddings(spark):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_dir('sf0.1')}/embeddings.parquet")
            .select("vec_id", "embedding").collect()]
    assert Counter(map(tuple, queries.vector_clusters(spark, sf_dir("sf0.1")).collect())) == plain(rows)


@pytest.mark.parametrize("n", [0, 1, 5, 300])
def test_odd_vectors(spark, n):
    random = np.random.default_rng(n)
    rows = [(k, (random.integers(-3, 4, 4) / 1024).tolist()) for k in range(n)]  # many ties and copies
    rows += [(None, [0.5, 0.5, 0.5, 0.5])] * (n > 1) + rows[:3]
    bad = [(900, None), (901, []), (902, [1.0, None, 0.0, 0.0]), (903, [1.0, math.nan, 0.0, 0.0]),
           (904, [1.0, math.inf, 0.0, 0.0]), (905, [1.0, 1.0, 1.0])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows + bad], "vec_id long, vector array<double>, cluster int")
    got = clustering.cluster(vectors, dims=4)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert Counter(map(tuple, got.collect())) == (plain(rows, dims=4) if rows else Counter())


def test_few_vectors_are_compared_again():
    """Vectors far from any border stay in their heap while the centroids move little."""
    random = np.random.default_rng(1)
    centroids = np.array([[0, 0], [10_000, 0]])
    vectors = (np.repeat(centroids, 500, 0) + random.integers(-500, 500, (1000, 2))).astype("<i4")
    batch = clustering.pa.RecordBatch.from_pylist([{"block": 0, "vectors": vectors.tobytes()}])
    first = next(clustering._advance([batch], centroids, np.zeros(2))).to_pylist()[0]
    row = clustering.pa.RecordBatch.from_pylist([first | {"vectors": vectors.tobytes()}])
    later = next(clustering._advance([row], centroids + 10, np.full(2, 30.0))).to_pylist()[0]
    assert later["gaps"] == first["gaps"] and later["counts"] == [0, 0] and first["counts"] == [500, 500]
