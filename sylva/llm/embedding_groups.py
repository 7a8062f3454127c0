"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

Vectors are turned into binary codes whose bits are balanced: a rotation is learned that brings the
principal components of a sample as close as possible to the corners of a cube (iterative
quantisation). Several rotations from different starts give independent codes. The codes are cut into
short keys, one table for each, and vectors that share a key in any table are compared by the
cosine of the original vectors, in double precision.

Exact copies are compared once and counted by weight. Keys with many vectors are dealt out in
blocks, each pair of blocks to a task of its own. A pair is counted in the first table that finds it,
and a block hands on links that connect its vectors, not all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.llm.components import connected_components, merge_labels
from sylva.session import cut_lineage

#: Vectors that the rotations are learned on, least tables, bits of a key, and vectors in a block.
SAMPLE, TABLES, KEY_BITS, BLOCK = 20_000, 16, 16, 2048


@dataclass(frozen=True)
class Quantiser:
    center: np.ndarray = field(repr=False)
    rotations: np.ndarray = field(repr=False)  #: rotation x dimension x bit

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """For every vector its key in each table."""
        bits = ((vectors - self.center) @ self.rotations > 0).transpose(1, 0, 2)
        width = min(KEY_BITS, bits.shape[2])
        cut = bits[:, :, : bits.shape[2] // width * width].reshape(len(vectors), -1, width)
        return cut @ (1 << np.arange(width))


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = np.asarray(vectors, np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn(sample: np.ndarray, tables: int = TABLES, steps: int = 30) -> Quantiser:
    """Learn on a sample of unit vectors as many rotations as ``tables`` tables take."""
    rotations = -(-tables // max(1, sample.shape[1] // KEY_BITS))
    center = sample.mean(axis=0)
    axes = np.linalg.svd(np.cov(sample - center, rowvar=False).reshape(sample.shape[1], -1))[0]
    spread, found, rng = (sample - center) @ axes, [], np.random.default_rng(3)
    for _ in range(rotations):
        turn = np.linalg.qr(rng.standard_normal(axes.shape))[0]
        for _ in range(steps):
            left, _, right = np.linalg.svd(spread.T @ np.where(spread @ turn > 0, 1.0, -1.0))
            turn = left @ right
        found.append(axes @ turn)
    return Quantiser(center, np.stack(found))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _folded(column: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors of any lengths brought to one: what lies beyond is added from the start on, which keeps near vectors near."""
    sizes = np.diff(column.offsets.to_numpy())
    if (sizes == dimensions).all():
        return _matrix(column)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    folded = np.zeros((len(sizes), dimensions))
    np.add.at(folded, (np.repeat(np.arange(len(sizes)), sizes), place % dimensions), column.flatten().to_numpy(zero_copy_only=False))
    folded[~folded.any(axis=1), 0] = 1.0
    return folded


def _usable(vector: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def near_duplicate_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label", cosine: float = 0.98) -> DataFrame:
    """Per vector ``n_links`` (others of its label at ``cosine`` or more) and ``component_id``.

    The component is the smallest id reachable over links. Rows without a label link with nothing, nor do
    vectors that are null, zero, or hold a null, NaN or infinity; others only link with those of their length. Ids are
    whole numbers, each used once. Links are searched with a recall near one, and none is false.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"), F.col(embedding).alias("v"))
    common = rows.filter(F.size("v") > 0).groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return rows.select(F.col("id").alias(vec_id), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    usable = F.coalesce(F.col("label").isNotNull() & _usable(F.col("v")), F.lit(False))
    same = F.when(usable, F.struct(F.xxhash64("label", "v"), F.xxhash64(F.lit(1), "label", "v"))).cast("struct<a:long,b:long>")
    marks = rows.select("id", same.alias("same"))

    distinct = rows.filter(usable).withColumn("same", same).groupBy("same").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first(F.struct("label", F.size("v").alias("size"))).alias("label"), F.first("v").alias("v"))
    distinct = cut_lineage(distinct)
    total = distinct.count()
    chosen = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < min(1.0, SAMPLE / max(1, total)) * (1 << 30)
    sample = _folded(distinct.filter(chosen).select("v").toArrow().column(0).combine_chunks(), common.n) if total else np.empty((0, common.n))
    quantiser = learn(unit(sample) if len(sample) > 1 else np.vstack([np.eye(common.n), -np.eye(common.n)]))

    @F.arrow_udf("array<int>")
    def keys(batch: pa.Array) -> pa.Array:
        return pa.array(list(quantiser.keys(unit(_folded(batch, common.n))).astype(np.int32)), pa.list_(pa.int32()))

    coded = cut_lineage(distinct.select("id", "copies", "label", "v", keys("v").alias("keys")))
    entries = coded.select("id", "label", F.posexplode("keys").alias("t", "key"))
    crowded = cut_lineage(entries.groupBy("label", "t", "key").agg(F.count("*").alias("n")).filter("n > 1"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = entries.join(crowded, ["label", "t", "key"]).withColumn("own", F.pmod(F.xxhash64("id", F.lit("block")), blocks).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    cells = dealt.select("id", "own", F.struct("label", "t", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).alias("cell"))
    cells = cells.join(coded.select("id", "copies", "v", "keys"), "id").select("id", "own", "copies", "v", "keys", F.col("cell.*"))

    def compare(cell: pa.Table) -> pa.Table:
        """Links in one pair of blocks: weights for each vector, and links to the first vector of each component."""
        column = lambda name: cell.column(name).to_numpy()
        order = np.argsort(column("id"))
        ids, own, copies = (column(name)[order] for name in ("id", "own", "copies"))
        v, codes = unit(_matrix(cell.column("v")))[order], _matrix(cell.column("keys"))[order]
        table, i, j = (cell.column(name)[0].as_py() for name in ("t", "i", "j"))
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        weight, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for start in range(0, len(left), 256):
            part = left[start : start + 256]
            near = v[part] @ v[right].T >= cosine
            near &= part[:, None] != right if i != j else part[:, None] < right
            x, y = np.nonzero(near)
            x, y = part[x], right[y]
            new = ~(codes[x, :table] == codes[y, :table]).any(axis=1)
            np.add.at(weight, x[new], copies[y[new]])
            np.add.at(weight, y[new], copies[x[new]])
            labels = merge_labels(labels, x, y)
        moved = labels != np.arange(len(ids))
        a, b = ids[moved], ids[labels[moved]]
        counted = weight > 0
        rows = [np.concatenate(x) for x in ((ids[counted], a), (weight[counted], np.zeros(len(a), np.int64)), (ids[counted], b))]
        return pa.table(dict(zip(("a", "weight", "b"), rows)))

    found = cut_lineage(cells.groupBy("label", "t", "key", "i", "j").applyInArrow(compare, "a long, weight long, b long"))
    linked = found.groupBy(F.col("a").alias("id")).agg(F.sum("weight").alias("links"))
    joined = connected_components(found.filter("a != b").select("a", "b")).select(F.col("node").alias("id"), "component")
    groups = distinct.select("id", "same", "copies").join(linked, "id", "left").join(joined, "id", "left")
    groups = cut_lineage(groups.select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    return marks.join(groups, "same", "left").select(F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))

