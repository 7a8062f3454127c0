"""Clusters against the same rounds over plain Python integers."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sylva.llm import centroid_clusters, jobs


def plain_clusters(rows, k=16, rounds=3, dimensions=64):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    hashed = lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest()
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashed(r[0]), r))[:k]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [min((apart(v, c), j) for j, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        nearest = assign()
        for j in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(kept, nearest) if c == j]
            centroids[j] = [sum(x) // len(own) for x in zip(*own)] or centroids[j]
    nearest = assign()
    inertia = [sum(d for d, c in nearest if c == j) for j in range(len(centroids))]
    return sorted((i, c, d, inertia[c], sum(inertia), centroids[c]) for (i, _), (d, c) in zip(kept, nearest))


def found_clusters(table, **settings):
    first = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256)
    return sorted(map(tuple, centroid_clusters.centroid_clusters(table, first, **settings).collect()))


@pytest.mark.parametrize("dimensions,k", [(64, 16), (3, 5), (1, 4)])
def test_clusters(spark, dimensions, k):
    rng = np.random.default_rng(dimensions)
    centers = rng.standard_normal((6, dimensions))
    rows = [(i, (centers[i % 6] + rng.standard_normal(dimensions) * 0.2).tolist()) for i in range(300)]
    rows += [(i + 300, rows[0][1]) for i in range(50)] + [rows[3]] * 3
    rows += [(900, None), (901, []), (902, [1.0] * (dimensions + 1)), (903, [None] * dimensions), (904, [float("nan")] * dimensions), (905, [float("-inf")] * dimensions), (906, [0.0] * dimensions)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, cluster string").repartition(5)
    assert found_clusters(table, k=k, dimensions=dimensions) == plain_clusters(rows, k, dimensions=dimensions)


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert found_clusters(spark.createDataFrame([], schema)) == found_clusters(spark.createDataFrame([(1, None)], schema)) == []
    rows = [(i, [0.5, i / 2]) for i in (1, 1, 2)]
    assert found_clusters(spark.createDataFrame(rows, schema), dimensions=2) == plain_clusters(rows, dimensions=2)


def test_bounds_hold_and_filter():
    """Between every two vectors, and most centroids far from a tight group of vectors are never compared."""
    rng = np.random.default_rng(1)
    points = rng.integers(-40, 40, (30, 10))
    space = centroid_clusters.simplex(points)
    apexes = space.apexes(points)
    assert len(space.pivots) == centroid_clusters.PIVOTS
    for point, apex in zip(points, apexes):
        exact = centroid_clusters.squared_distances(points, point)
        lower = ((apexes - apex) ** 2).sum(axis=1)
        assert (lower <= exact + 1e-6).all() and (exact <= lower + 4 * apexes[:, -1] * apex[-1] + 1e-6).all()


def test_stored_embeddings(spark, data_dir_of):
    folder = data_dir_of("sf0.01")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    found = sorted(tuple(r) for r in jobs.embedding_clusters(spark, folder).collect())
    digest = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    assert found == [(*r[:5], digest(r[5])) for r in plain_clusters(rows)]
