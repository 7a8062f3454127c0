"""Clusters of integer vectors around moving centroids, with an n-simplex projection as a filter.

A few pivots span a simplex. A vector's distances to them, measured once and stored, place it as one more corner (apex)
of that simplex. The Euclidean distance of two apexes is never above the distance of their vectors, and with one apex
mirrored at the simplex it is never below it. A centroid whose lower bound exceeds another one's upper bound cannot be
the nearest, so only the others are compared, exactly and in integers.

An assignment sends on the count and sums of each cluster, once per task; the new centroids are made from their totals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.session import new_work_dir

#: Most pivots, and least height of a pivot above those before it, as a share of the largest distance.
PIVOTS, HEIGHT = 8, 0.05
#: Components from here on have squared distances beyond 64 bits.
LARGEST = 1 << 26


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact, for integers."""
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


@dataclass(frozen=True)
class Simplex:
    pivots: np.ndarray = field(repr=False)  #: pivot x component
    corners: np.ndarray = field(repr=False)  #: where the pivots after the first lie, as a lower triangle

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """The coordinates of each vector as a corner of the simplex; the last is its height above the pivots."""
        squares = np.stack([squared_distances(vectors, p) for p in self.pivots], axis=1).astype(float)
        right = (squares[:, :1] - squares[:, 1:] + (self.corners**2).sum(axis=1)) / 2
        base = np.linalg.solve(self.corners, right.T).T if len(self.corners) else right
        height = np.sqrt(np.maximum(squares[:, 0] - (base**2).sum(axis=1), 0))
        return np.column_stack([base, height])


def simplex(points: np.ndarray) -> Simplex:
    """Pivots from ``points``, each as far as can be from the space that those before it span."""
    apart = (points - points[0]).astype(float)
    chosen, axes, rest = [0], [], apart.copy()
    while len(chosen) < min(PIVOTS, len(points)):
        heights = np.linalg.norm(rest, axis=1)
        at = int(heights.argmax())
        if heights[at] <= HEIGHT * np.linalg.norm(apart, axis=1).max():
            break
        chosen.append(at)
        axes.append(rest[at] / heights[at])
        rest -= np.outer(rest @ axes[-1], axes[-1])
    corners = np.tril(apart[chosen[1:]] @ np.array(axes).T) if axes else np.empty((0, 0))
    return Simplex(points[chosen], corners)


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the smaller number on a tie, and its squared distance."""
    lower = np.stack([((apexes - c) ** 2).sum(axis=1) for c in centroid_apexes], axis=1)
    upper = lower + 4 * apexes[:, -1:] * centroid_apexes[:, -1]
    # the bounds are floating-point numbers, so they get some room
    room = 1e-6 * ((apexes**2).sum(axis=1) + (centroid_apexes**2).sum(axis=1).max() + 1)
    possible = lower <= (upper.min(axis=1) + room)[:, None]
    best, distance = np.zeros(len(vectors), np.int32), np.full(len(vectors), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, number])
        found = squared_distances(vectors[rows], centroid)
        nearer = found < distance[rows]
        best[rows[nearer]], distance[rows[nearer]] = number, found[nearer]
    return best, distance


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def integer_vectors(vectors: DataFrame, vec_id: str, embedding: str, dimensions: int, scale: int) -> DataFrame:
    """``id`` and ``v``, the whole part of ``scale`` times each component, of the vectors that can be compared."""
    scaled = lambda x: x.cast("double") * scale
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(scaled(x)) < LARGEST)
    usable = (F.size(embedding) == dimensions) & F.forall(embedding, fits)
    return vectors.filter(usable).select(F.col(vec_id).alias("id"), F.transform(embedding, lambda x: F.floor(scaled(x)).cast("int")).alias("v"))


def centroid_clusters(vectors: DataFrame, first: Column, vec_id: str = "vec_id", embedding: str = "embedding", k: int = 16,
                      rounds: int = 3, dimensions: int = 64, scale: int = 64) -> DataFrame:
    """Per vector its ``cluster``, the squared ``distance`` to the centroid, ``cluster_inertia``, ``inertia`` and the ``centroid``.

    The ``k`` vectors with the smallest ``first``, a column over ``id``, are the first centroids, numbered in that order. Every round assigns
    all vectors and moves each centroid to the whole part of its vectors' mean; a centroid without vectors stays. Vectors
    of another length, and those with a null, non-finite or huge component (2**26 and more when scaled), are left out.
    With fewer than ``k`` vectors each is a centroid; without any the result is empty. Repeated rows all count.
    """
    spark = vectors.sparkSession
    whole = integer_vectors(vectors, vec_id, embedding, dimensions, scale)
    id_type = whole.schema["id"].dataType.simpleString()
    chosen = whole.select(first.alias("rank"), "id", "v").orderBy("rank", "id", "v").limit(k).collect()
    schema = f"{vec_id} {id_type}, cluster int, distance long"
    if not chosen:
        return spark.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid array<long>")
    centroids = np.array([r.v for r in chosen], np.int64)
    space = simplex(centroids)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                apexes = pa.array(list(space.apexes(_matrix(batch.column(1), np.int64))), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, apexes], ["id", "v", "apex"])

    path = new_work_dir(spark, "clusters")
    whole.mapInArrow(place, f"id {id_type}, v array<int>, apex array<double>").write.parquet(path)
    placed = spark.read.schema(f"id {id_type}, v array<int>, apex array<double>").parquet(path)

    def assigned(batch: pa.RecordBatch, around: np.ndarray, apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        v = _matrix(batch.column("v"), np.int64)
        return v, *nearest(v, _matrix(batch.column("apex"), float), around, apexes)

    for _ in range(rounds):
        around, apexes = centroids, space.apexes(centroids)

        def totals(batches: Iterator[pa.RecordBatch], around=around, apexes=apexes) -> Iterator[pa.RecordBatch]:
            counts, sums = np.zeros(len(around), np.int64), np.zeros(around.shape, np.int64)
            for batch in batches:
                if len(batch):
                    v, cluster, _ = assigned(batch, around, apexes)
                    counts += np.bincount(cluster, minlength=len(around))
                    np.add.at(sums, cluster, v)
            there = np.flatnonzero(counts)
            columns = [pa.array(there.astype(np.int32)), pa.array(counts[there]), pa.array(list(sums[there]), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", "sums"])

        parts = placed.mapInArrow(totals, "cluster int, n long, sums array<long>")
        summed = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[j]) for j in range(dimensions)]).alias("sums"))
        centroids = centroids.copy()
        for r in summed.collect():
            centroids[r.cluster] = [s // r.n for s in r.sums]

    around, apexes = centroids, space.apexes(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                _, cluster, distance = assigned(batch, around, apexes)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster), pa.array(distance)], [vec_id, "cluster", "distance"])

    path = new_work_dir(spark, "clusters")
    placed.mapInArrow(assign, schema).write.parquet(path)
    found = spark.read.schema(schema).parquet(path)
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    described = [(c, total, sum(inertia.values()), centroids[c].tolist()) for c, total in inertia.items()]
    clusters = spark.createDataFrame(described, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(clusters), "cluster").select(vec_id, "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def digest(centroid: Column | str) -> Column:
    """SHA-256 of the components as decimal numbers joined by commas."""
    return F.sha2(F.concat_ws(",", F.col(centroid).cast("array<string>") if isinstance(centroid, str) else centroid.cast("array<string>")), 256)
