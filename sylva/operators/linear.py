"""Linear and logistic models trained by gradient descent.

Each batch update, in order (the bias is never penalized and the penalties are
not scaled by the learning rate):

1. residual ``r = link(b + x.w) - y`` (sigmoid for log loss, identity for l2);
2. ``w -= rate * mean(r x)`` and ``b -= rate * mean(r)``;
3. ``w *= (1 - 2 l2)``;
4. ``w = sign(w) * max(0, |w| - l1)``.

Four ways to run the batches, all giving the same arithmetic:

* full batch: each epoch is one pass over stored blocks of rows that adds up the
  gradient (:mod:`sylva.operators.descent`); only ``d + 1`` sums reach the driver.
* large minibatches: the rows of each epoch are ranked in the seeded shuffle
  order and written to the shared folder partitioned by batch range; each
  batch is one aggregate that reads only its own files.
* small minibatches (down to one row): the order is inherently sequential, so
  each bounded chunk of consecutive batches is processed in order by one
  Arrow-fed task, the weights carried from chunk to chunk by the driver.
  Chunks have at most ``chunk_rows`` rows whatever the table size.
* minibatches of any size under squared loss: a batch is a linear map of the
  weights, so the maps are made and multiplied in parallel
  (:func:`fit_least_squares`).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylva.functions.numeric import sigmoid
from sylva.functions.vectors import dot_with_constants, scaled_element
from sylva.operators.descent import Scaling, descend, store_blocks, sum_over_blocks
from sylva.operators.prepare import minibatches
from sylva.session import new_work_dir

LOSSES = ("logloss", "l2")
#: Numbers in the maps of batches that a task multiplies.
MAP_CELLS = 1 << 22


def normalize_loss(loss: str) -> str:
    """Loss names ignore case and surrounding blanks; only 'logloss' and 'l2' exist."""
    name = (loss or "").strip().lower()
    if name not in LOSSES:
        raise ValueError(f"unknown loss {loss!r}; expected one of {LOSSES}")
    return name


@dataclass(frozen=True)
class LinearModel:
    """Weights and bias, with the scaling statistics applied before them (if any)."""

    weights: tuple
    bias: float
    loss: str = "logloss"
    means: tuple | None = None
    sds: tuple | None = None

    @property
    def width(self) -> int:
        return len(self.weights)

    def scaled(self, features: Column) -> list[Column]:
        if self.means is None:
            return [features.getItem(j) for j in range(self.width)]
        return [scaled_element(features.getItem(j), self.means[j], self.sds[j]) for j in range(self.width)]

    def margin(self, features: Column) -> Column:
        """b + sum_j w_j z_j, unrolled; for a log-loss model this is the log-odds."""
        expr = F.lit(float(self.bias))
        for w, z in zip(self.weights, self.scaled(features)):
            expr = expr + F.lit(float(w)) * z
        return expr

    def affine(self) -> tuple[float, list[float]]:
        """(c, a) with margin = c + sum_j a_j x_j for finite raw x: the scaling folded into the weights.

        A position whose deviation is 0 or missing contributes 0, as its
        scaled value is defined to be 0.
        """
        if self.means is None:
            return float(self.bias), [float(w) for w in self.weights]
        c = float(self.bias)
        a = []
        for w, m, sd in zip(self.weights, self.means, self.sds):
            if sd is None or sd == 0 or m is None:
                a.append(0.0)
                continue
            a.append(float(w) / float(sd))
            c -= float(w) * float(m) / float(sd)
        return c, a

    def margin_finite(self, features: Column) -> Column:
        """The margin for rows whose features are all finite: c + sum a_j x_j, unrolled, zero terms skipped."""
        c, a = self.affine()
        expr = F.lit(c)
        for j, aj in enumerate(a):
            if aj != 0.0:
                expr = expr + F.lit(aj) * features.getItem(j)
        return expr

    def probability(self, features: Column) -> Column:
        if self.loss != "logloss":
            raise ValueError("probabilities need a log-loss model; this model was fitted on l2")
        return sigmoid(self.margin(features))

    def transform(self, df: DataFrame, features: str = "features") -> DataFrame:
        """Add ``margin`` (and ``probability`` for log loss): a projection, no shuffle, no action."""
        out = df.withColumn("margin", self.margin(F.col(features)))
        if self.loss == "logloss":
            out = out.withColumn("probability", sigmoid(F.col("margin")))
        return out

    def rows(self) -> list[tuple]:
        out = []
        for j, w in enumerate(self.weights):
            m = None if self.means is None else self.means[j]
            s = None if self.sds is None else self.sds[j]
            out.append((j, float(w) + 0.0, m, s))
        out.append((-1, float(self.bias) + 0.0, None, None))
        return out

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """(feature, weight, mean, sd), the bias as feature -1."""
        schema = "feature int, weight double, mean double, sd double"
        return spark.createDataFrame(self.rows(), schema)


def _penalize(w: np.ndarray, l1: float, l2: float) -> np.ndarray:
    if l2:
        w = (1.0 - 2.0 * l2) * w
    if l1:
        w = np.sign(w) * np.maximum(0.0, np.abs(w) - l1)
    return w


def _residual_expr(margin: Column, label: Column, loss: str) -> Column:
    return (sigmoid(margin) if loss == "logloss" else margin) - label


def gradient_sums(df: DataFrame, width: int, residual: Column, features: str = "z", keys: Sequence[str] = ()) -> DataFrame:
    """Per group: n, sum(r) and sum(r * x_j) for every position, in one partial+final aggregate."""
    rows = df.select(*keys, F.col(features).alias("_x"), residual.alias("_r"))
    x, r = F.col("_x"), F.col("_r")
    aggs = [F.count(F.lit(1)).alias("_n"), F.sum(r).alias("_g_bias")]
    aggs += [F.sum(r * x.getItem(j)).alias(f"_g_{j}") for j in range(width)]
    return rows.groupBy(*keys).agg(*aggs)


def mean_gradient(df: DataFrame, model: LinearModel, features: str = "z", label: str = "y") -> DataFrame:
    """(feature, gradient): mean(r x_j) per position and mean(r) as feature -1, at ``model`` (unclipped)."""
    residual = _residual_expr(dot_with_constants(F.col(features), model.weights, model.bias), F.col(label), model.loss)
    sums = gradient_sums(df, model.width, residual, features)
    entries = [F.struct(F.lit(-1).alias("feature"), (F.col("_g_bias") / F.col("_n")).alias("gradient"))]
    entries += [F.struct(F.lit(j).alias("feature"), (F.col(f"_g_{j}") / F.col("_n")).alias("gradient")) for j in range(model.width)]
    return sums.filter(F.col("_n") > 0).select(F.inline(F.array(*entries)))


def _apply_step(w, b, row, width, rate, l1, l2):
    n = row["_n"]
    g = np.array([row[f"_g_{j}"] for j in range(width)], dtype=float) / n
    w = w - rate * g
    b = b - rate * (row["_g_bias"] / n)
    return _penalize(w, l1, l2), b


def fit_full_batch(
    df: DataFrame,
    width: int,
    loss: str = "logloss",
    rate: float = 1.0,
    epochs: int = 10,
    l1: float = 0.0,
    l2: float = 0.0,
    features: str = "z",
    label: str = "y",
) -> LinearModel:
    """Full-batch descent from zero on features as they are: one pass over the stored rows per epoch."""
    loss = normalize_loss(loss)
    blocks = store_blocks(df, width, features, label)
    n = sum_over_blocks(blocks, lambda x, y, *_: np.array([float(len(y))]), (1,))
    if not n[0]:
        raise ValueError("no training rows")
    as_is = Scaling(n, np.zeros((1, width)), np.ones((1, width)))
    models, _ = descend(blocks, np.ones((1, 1)), as_is, loss, rate, epochs, l1, l2)
    return LinearModel(tuple(models.weights[0].tolist()), float(models.bias[0]), loss)


def _sgd_chunk_function(width, loss, rate, l1, l2, features, label):
    """A self-contained function (NumPy and pandas only, so Python workers need nothing else)
    that applies consecutive batch updates to one ordered chunk of rows."""

    def one_by_one(x, y, w, b):
        """Batches of one row: the same steps in place, without the means."""
        step, size = np.empty_like(w), np.empty_like(w)
        for row, label in zip(x, y.tolist()):
            m = float(row.dot(w)) + b
            r = (float(1.0 / (1.0 + np.exp(-m))) if loss == "logloss" else m) - label
            np.multiply(row, r, out=step)
            np.multiply(step, rate, out=step)
            np.subtract(w, step, out=w)
            b -= rate * r
            if l2:
                np.multiply(w, 1.0 - 2.0 * l2, out=w)
            if l1:
                np.abs(w, out=size)
                np.subtract(size, l1, out=size)
                np.maximum(size, 0.0, out=size)
                np.copysign(size, w, out=w)
        return w, b

    def apply_chunk(pdf, w0, b0):
        w = np.array(w0, dtype=float)
        b = float(b0)
        if len(pdf):
            pdf = pdf.sort_values("position", kind="stable")
            x = np.stack(pdf[features].to_numpy())
            y = pdf[label].to_numpy(dtype=float)
            bid = pdf["batch_id"].to_numpy()
            starts = np.flatnonzero(np.r_[True, bid[1:] != bid[:-1]])
            ends = np.r_[starts[1:], len(bid)]
            with np.errstate(over="ignore"):
                if len(starts) == len(x):
                    return one_by_one(x, y, w, b)
                for s, e in zip(starts, ends):
                    xb = x[s:e]
                    m = xb @ w + b
                    p = 1.0 / (1.0 + np.exp(-m)) if loss == "logloss" else m
                    r = p - y[s:e]
                    w = w - rate * (r @ xb) / (e - s)
                    b = b - rate * float(np.mean(r))
                    if l2:
                        w = (1.0 - 2.0 * l2) * w
                    if l1:
                        w = np.sign(w) * np.maximum(0.0, np.abs(w) - l1)
        return w, b

    def for_partition(w0, b0):
        def run(batches):
            frames = list(batches)
            pdf = pd.concat(frames, ignore_index=True) if frames else pd.DataFrame({features: [], label: [], "position": [], "batch_id": []})
            w, b = apply_chunk(pdf, w0, b0)
            yield pd.DataFrame({"w": [w.tolist()], "b": [b], "rows": [len(pdf)]})

        return run

    return for_partition


def fit_minibatch(
    df: DataFrame,
    width: int,
    loss: str = "logloss",
    rate: float = 0.02,
    batch_size: int | None = 1,
    epochs: int = 1,
    l1: float = 0.0,
    l2: float = 0.0,
    seed=5,
    id_col: str = "id",
    features: str = "z",
    label: str = "y",
    chunk_rows: int = 2_000_000,
    aggregate_batch_rows: int = 200_000,
) -> LinearModel:
    """Minibatch descent from zero, rows reshuffled every epoch by u(seed, 'shuffle', epoch, id).

    Batches are consecutive runs of ``batch_size`` rows in that order and the
    short last batch is kept.  Batches of at least ``aggregate_batch_rows``
    rows are distributed aggregates; smaller ones are applied in order inside
    chunks of at most ``chunk_rows`` rows.
    """
    loss = normalize_loss(loss)
    spark = df.sparkSession
    rows = df.select(id_col, features, label)
    n = rows.count()
    if n == 0:
        raise ValueError("no training rows")
    if batch_size is None or batch_size >= n:
        return fit_full_batch(rows, width, loss, rate, epochs, l1, l2, features, label)
    m = int(batch_size)
    per_chunk = 1 if m >= aggregate_batch_rows else max(1, chunk_rows // m)
    work = new_work_dir(spark, "minibatch")
    w = np.zeros(width)
    b = 0.0
    out_schema = "w array<double>, b double, rows bigint"
    for e in range(int(epochs)):
        ordered = minibatches(rows, m, id_col, seed, e).withColumn("_chunk", F.floor(F.col("batch_id") / F.lit(per_chunk)).cast("bigint"))
        path = f"{work}/epoch={e}"
        ordered.select(id_col, features, label, "position", "batch_id", "_chunk").write.partitionBy("_chunk").parquet(path)
        n_chunks = int(math.ceil(math.ceil(n / m) / per_chunk))
        stored = spark.read.parquet(path)
        for c in range(n_chunks):
            chunk = stored.filter(F.col("_chunk") == c)
            if m >= aggregate_batch_rows:
                margin = dot_with_constants(F.col(features), w.tolist(), b)
                row = gradient_sums(chunk, width, _residual_expr(margin, F.col(label), loss), features).first()
                w, b = _apply_step(w, b, row, width, rate, l1, l2)
            else:
                runner = _sgd_chunk_function(width, loss, rate, l1, l2, features, label)(w.tolist(), b)
                res = chunk.repartition(1).sortWithinPartitions("position").mapInPandas(runner, out_schema).first()
                w, b = np.array(res["w"], dtype=float), float(res["b"])
    return LinearModel(tuple(w.tolist()), float(b), loss)


def fit_least_squares(df: DataFrame, width: int, rate: float = 0.1, batch_size: int = 1, epochs: int = 1, l2: float = 0.0, seed=5,
                      id_col: str = "id", features: str = "z", label: str = "y") -> LinearModel:
    """The model of :func:`fit_minibatch` under squared loss without ``l1``, with all batches of an epoch handled at once.

    What a batch does to the weights and the bias is a linear map, whatever they are.  So tasks add up the moments of each
    batch and multiply the maps of consecutive batches, until one map is left that is the whole epoch; only that
    one reaches the driver.
    """
    n = df.count()
    if not n:
        raise ValueError("no training rows")
    size = width + 2  # the features, a one for the bias, and the label
    joined = max(2, MAP_CELLS // size**2)
    keep = np.append(np.full(width, 1.0 - 2.0 * l2), [1.0, 1.0])[:, None]
    told = lambda at, maps: pa.table({"at": pa.array(at, pa.int64()), "map": pa.array([m.tobytes() for m in maps], pa.binary())})
    read = lambda value: np.frombuffer(value.as_py()).reshape(size, size)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            if not len(batch):
                continue
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), width)
            at = batch.column("batch_id").to_numpy()
            order = np.argsort(at, kind="stable")
            rows = np.column_stack([x, np.ones(len(x)), batch.column("y").to_numpy()])[order]
            found, starts = np.unique(at[order], return_index=True)
            for number, part in zip(found.tolist(), np.split(rows, starts[1:])):
                held[number] = held.get(number, 0.0) + part.T @ part
            if len(held) > joined:
                yield from told(list(held), held.values()).to_batches()
                held = {}
        yield from told(list(held), held.values()).to_batches()

    def first_maps(key: tuple, parts: pa.Table) -> pa.Table:
        sums: dict[int, np.ndarray] = {}
        for at, part in zip(parts.column("at").to_pylist(), parts.column("map")):
            sums[at] = sums.get(at, 0.0) + read(part)
        whole = np.eye(size)
        for _, total in sorted(sums.items()):
            step = rate * total / total[width, width]
            step[-1] = 0.0
            whole = keep * (whole - step @ whole)
        return told([key[0].as_py()], [whole])

    def product(key: tuple, maps: pa.Table) -> pa.Table:
        whole = np.eye(size)
        for one in maps.sort_by("at").column("map"):
            whole = read(one) @ whole
        return told([key[0].as_py()], [whole])

    kind, group = "at long, map binary", F.floor(F.col("at") / joined)
    state = np.append(np.zeros(width + 1), -1.0)
    for epoch in range(epochs):
        ordered = minibatches(df.select(id_col, F.col(features).alias("x"), F.col(label).cast("double").alias("y")), batch_size, id_col, seed, epoch)
        maps = ordered.select("batch_id", "x", "y").mapInArrow(moments, kind).groupBy(group).applyInArrow(first_maps, kind)
        left = math.ceil(math.ceil(n / batch_size) / joined)
        while left > 1:
            maps, left = maps.groupBy(group).applyInArrow(product, kind), math.ceil(left / joined)
        state = np.frombuffer(maps.first()["map"]).reshape(size, size) @ state
    return LinearModel(tuple(state[:width].tolist()), float(state[width]), "l2")


def model_from_rows(rows: Sequence, loss: str = "logloss", width: int | None = None) -> LinearModel:
    """A model from stored (feature, weight, mean, sd) rows; the features must be exactly 0..width-1 and -1."""
    by_feature = {}
    for r in rows:
        f = int(r["feature"])
        if f in by_feature:
            raise ValueError(f"feature {f} appears twice")
        by_feature[f] = r
    if -1 not in by_feature:
        raise ValueError("stored model has no bias row (feature -1)")
    feats = sorted(k for k in by_feature if k >= 0)
    expected = list(range(width if width is not None else len(feats)))
    if feats != expected:
        raise ValueError(f"stored model features are not exactly 0..{len(expected) - 1}")
    weights = tuple(float(by_feature[j]["weight"]) for j in expected)
    means = tuple(by_feature[j]["mean"] for j in expected)
    sds = tuple(by_feature[j]["sd"] for j in expected)
    has_stats = any(v is not None for v in means)
    return LinearModel(
        weights,
        float(by_feature[-1]["weight"]),
        normalize_loss(loss),
        means if has_stats else None,
        sds if has_stats else None,
    )


def fit_averaged_grouped(
    df: DataFrame,
    keys: Sequence[str],
    width: int,
    loss: str = "logloss",
    rate: float = 0.02,
    batch_size: int = 1,
    epochs: int = 1,
    l1: float = 0.0,
    l2: float = 0.0,
    seed: int = 5,
    shards: int = 32,
    task_rows: int = 100_000,
    id_col: str = "id",
    features: str = "z",
    label: str = "y",
) -> dict[tuple, LinearModel]:
    """Small-batch fits, one per key: descent on disjoint shards of the rows, and the mean of their models.

    This is parallel descent by averaging (Zinkevich et al., NIPS 2010).  A task holds ``shards`` shards
    of together about ``task_rows`` rows and moves their models side by side, so the number of tasks
    grows with the rows and no epoch needs a shuffle.  Each shard is reshuffled every epoch.  Fewer shards
    are used where they would have under 50 batches an epoch, as their models would then lag behind.
    """
    loss = normalize_loss(loss)
    keys = list(keys)
    sizes = df.groupBy(*keys).count().agg(F.count(F.lit(1)), F.max("count")).first()
    if not sizes[0]:
        raise ValueError("no training rows")
    blocks = math.ceil(sizes[1] / task_rows)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(id_col)
        n = len(pdf)
        # One more row of zeros fills the shorter shards; it has no part in any gradient.
        x = np.vstack([np.stack(pdf[features].to_numpy()), np.zeros((1, width))])
        y, counts = np.append(pdf[label].to_numpy(dtype=float), 0.0), np.append(np.ones(n), 0.0)
        lanes = max(1, min(shards, n // (50 * batch_size)))
        rng = np.random.default_rng([seed, n])
        dealt = np.append(rng.permutation(n), np.full(-n % lanes, n)).reshape(-1, lanes).T
        w, b = np.zeros((lanes, width)), np.zeros(lanes)
        with np.errstate(over="ignore"):
            for _ in range(epochs):
                dealt = rng.permuted(dealt, axis=1)
                for start in range(0, dealt.shape[1], batch_size):
                    at = dealt[:, start:start + batch_size]
                    xb, present = x[at], counts[at]
                    margin = (xb @ w[:, :, None])[:, :, 0] + b[:, None]
                    predicted = 1.0 / (1.0 + np.exp(-margin)) if loss == "logloss" else margin
                    residual = (predicted - y[at]) * present / np.maximum(present.sum(axis=1), 1.0)[:, None]
                    w = (1.0 - 2.0 * l2) * (w - rate * (residual[:, None, :] @ xb)[:, 0])
                    b = b - rate * residual.sum(axis=1)
                    if l1:
                        w = np.sign(w) * np.maximum(0.0, np.abs(w) - l1)
        return pdf[keys].head(1).assign(w=[w.mean(axis=0).tolist()], b=b.mean(), n=n)

    block = F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(blocks)).alias("_block")
    rows = df.select(*keys, id_col, features, label, block).repartition(sizes[0] * blocks, *keys, "_block")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.select(*keys).schema.fields) + ", w array<double>, b double, n bigint"
    parts = rows.groupBy(*keys, "_block").applyInPandas(fit, schema)
    share = F.col("n") / F.sum("n").over(Window.partitionBy(*keys))
    parts = parts.withColumn("_share", share)
    sums = [F.sum(F.col("_share") * F.col("w")[j]) for j in range(width)]
    found = parts.groupBy(*keys).agg(F.array(*sums).alias("w"), F.sum(F.col("_share") * F.col("b")).alias("b")).collect()
    return {tuple(r[k] for k in keys): LinearModel(tuple(r["w"]), float(r["b"]), loss) for r in found}
