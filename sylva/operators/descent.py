"""Full-batch descent of many linear models at once, one pass over the examples an epoch.

The examples are stored once, in blocks of numbers that a task reads as a matrix.  A pass multiplies each
block by the weights of all models and adds up their gradients, so that the reads do not grow with the
number of models; a few sums for each model reach the driver.

Every example belongs to a part (a fold, a month, a split), and a table of parts by models says which
examples a model learns from.  Each model scales the features by the moments of its own examples, which
are merged from the moments of the parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.functions.numeric import DEFAULT_TRIM
from sylva.operators.prepare import feature_stats
from sylva.session import cut_lineage

#: Numbers in a block's matrix; the table of blocks is read once an epoch.
BLOCK_CELLS = 1 << 19


def packed(numbers: np.ndarray) -> bytes:
    """The compressed bytes of some numbers, after the size that they have."""
    return np.int64(numbers.nbytes).tobytes() + pa.compress(numbers.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, kind: type = float) -> np.ndarray:
    size = int(np.frombuffer(data, np.int64, 1)[0])
    return np.frombuffer(pa.decompress(data[8:], size, "zstd") if size else b"", kind)


def store_blocks(rows: DataFrame, width: int, features: str = "x", label: str = "y", part: str | None = None, weights: str | Column | None = None,
                 weigh: Callable[[pa.Array], np.ndarray] | None = None) -> DataFrame:
    """The examples as stored blocks: ``x`` (row by row), ``y``, ``part`` and ``weights``, each the bytes of its numbers.

    ``weights`` is an array of small whole numbers, such as how often each tree of a forest draws the example.  It is
    compressed, and so is ``x``.  With ``weigh`` the arrays are what it makes (row x tree) of the values of ``weights``.  A task gives its blocks only after its last row: megabytes sent back while rows
    still arrive can stall the connection for good.  So it holds the compressed blocks of one partition.
    """
    size = max(1, BLOCK_CELLS // max(1, width))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        done: list[pa.RecordBatch] = []

        def settle() -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            x = table.column("x").combine_chunks().flatten().to_numpy(zero_copy_only=False)
            times = table.column("weights").combine_chunks()
            times = weigh(times) if weigh else times.flatten().to_numpy(zero_copy_only=False)
            y, of = table.column("y").to_numpy().astype(float), table.column("part").to_numpy().astype(np.int32)
            columns = [packed(x.astype(float)), y.tobytes(), of.tobytes(), packed(times.astype(np.int8))]
            held.clear()
            done.append(pa.RecordBatch.from_arrays([pa.array([c], pa.binary()) for c in columns], ["x", "y", "part", "weights"]))

        for batch in batches:
            if len(batch):
                held.append(batch)
            if sum(map(len, held)) >= size:
                settle()
        if held:
            settle()
        yield from done

    of = F.lit(0) if part is None else F.col(part)
    chosen = rows.select(F.col(features).alias("x"), F.col(label).cast("double").alias("y"), of.cast("int").alias("part"),
                         (F.array().cast("array<tinyint>") if weights is None else F.col(weights) if isinstance(weights, str) else weights).alias("weights"))
    return cut_lineage(chosen.mapInArrow(pack, "x binary, y binary, part binary, weights binary"))


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``x`` (example x feature), ``y``, ``part`` and ``weights`` (example x tree) of each block that a task reads."""
    for batch in batches:
        for x, y, part, weights in zip(*batch.columns):
            y = np.frombuffer(y.as_py())
            yield unpacked(x.as_py()).reshape(len(y), -1), y, np.frombuffer(part.as_py(), np.int32), unpacked(weights.as_py(), np.int8).reshape(len(y), -1)


def sum_over_blocks(blocks: DataFrame, measure: Callable[..., np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of ``measure(x, y, part, weights)``, an array of ``shape``, over all blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for block in read_blocks(batches):
            total += measure(*block)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    total = np.zeros(shape)
    for r in blocks.mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).collect():
        total.flat[r["at"]] = r["value"]
    return total


@dataclass(frozen=True)
class Scaling:
    """Examples, means and deviations of each model (model x feature)."""

    n: np.ndarray
    means: np.ndarray
    sds: np.ndarray


def part_scaling(rows: DataFrame, width: int, uses: np.ndarray, features: str = "x", part: str | None = None) -> Scaling:
    """The moments of each model's examples, merged from those of the parts that ``uses`` (part x model) gives it."""
    n, mean, spread = np.zeros(len(uses)), np.zeros((len(uses), width)), np.zeros((len(uses), width))
    keyed = rows.select(F.col(features).alias("x"), (F.lit(0) if part is None else F.col(part)).alias("part"))
    for r in feature_stats(keyed, width, "x", ["part"]).collect():
        n[r["part"]], mean[r["part"], r["feature"]], spread[r["part"], r["feature"]] = r["n"], r["mean"], r["sd"] ** 2
    counts = uses.T @ n
    means, sds = np.zeros((uses.shape[1], width)), np.zeros((uses.shape[1], width))
    for model, used in enumerate(uses.T):
        of = np.flatnonzero(used * n)
        if len(of):
            # the mean as a distance from one part's mean, so that equal means stay equal
            apart = mean[of] - mean[of[0]]
            shift = n[of] @ apart / counts[model]
            means[model] = mean[of[0]] + shift
            sds[model] = np.sqrt(n[of] @ (spread[of] + (apart - shift) ** 2) / counts[model])
    return Scaling(counts, means, sds)


@dataclass(frozen=True)
class Models:
    """Several linear models; a feature without deviation counts as 0."""

    weights: np.ndarray  #: model x feature, for scaled features
    bias: np.ndarray
    scaling: Scaling = field(repr=False)
    loss: str = "logloss"

    def unscaled(self) -> tuple[np.ndarray, np.ndarray]:
        """(features x models, bias) for features as they are stored."""
        sds = self.scaling.sds
        slopes = np.divide(self.weights, sds, out=np.zeros_like(self.weights), where=sds > 0)
        return slopes.T, self.bias - (slopes * self.scaling.means).sum(axis=1)


def stacked(groups: Sequence[Models]) -> Models:
    """Several groups as one."""
    scaling = Scaling(*(np.concatenate([getattr(g.scaling, f) for g in groups]) for f in ("n", "means", "sds")))
    return Models(np.concatenate([g.weights for g in groups]), np.concatenate([g.bias for g in groups]), scaling, groups[0].loss)


def predictions(x: np.ndarray, slopes: np.ndarray, bias: np.ndarray, loss: str) -> np.ndarray:
    """Example x model."""
    margin = x @ slopes + bias
    if loss == "l2":
        return margin
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-margin))


def descend(blocks: DataFrame, uses: np.ndarray | None, scaling: Scaling, loss: str = "logloss", rate: float = 1.0, epochs: int = 50,
            l1: float | Sequence[float] = 0.0, l2: float | Sequence[float] = 0.0, snapshots: Sequence[int] = (),
            classes: Sequence[float] | None = None) -> tuple[Models, dict[int, Models]]:
    """All models after ``epochs`` steps from zero, and after the epochs (from 0) listed in ``snapshots``.

    A step moves the weights by ``rate`` times the mean gradient over all of a model's examples, shrinks them by
    ``1 - 2 l2``, then draws them towards zero by ``l1``.  The bias is not penalized.  ``l1`` and ``l2`` may differ by model.
    With ``classes`` each model learns whether the label equals its class.  Without ``uses`` each model learns from
    the examples as often as the blocks' ``weights`` say, which has a column for each.
    """
    n_models, width = scaling.means.shape
    l1, l2 = (np.broadcast_to(np.asarray(p, float), n_models)[:, None] for p in (l1, l2))
    models, found = Models(np.zeros((n_models, width)), np.zeros(n_models), scaling, loss), {}
    n, scaled = np.maximum(scaling.n, 1), scaling.sds > 0
    for epoch in range(epochs):
        slopes, bias = models.unscaled()

        def gradients(x, y, part, weights, slopes=slopes, bias=bias):
            truth = y[:, None] if classes is None else y[:, None] == np.asarray(classes)
            missed = (predictions(x, slopes, bias, loss) - truth) * (weights if uses is None else uses[part])
            return np.column_stack([missed.T @ x, missed.sum(axis=0)])

        sums = sum_over_blocks(blocks, gradients, (n_models, width + 1))
        by_bias = sums[:, -1]
        by_weight = np.divide(sums[:, :-1] - scaling.means * by_bias[:, None], scaling.sds, out=np.zeros((n_models, width)), where=scaled)
        weights = (models.weights - rate * by_weight / n[:, None]) * (1.0 - 2.0 * l2)
        weights = np.sign(weights) * np.maximum(0.0, np.abs(weights) - l1)
        models = Models(weights, models.bias - rate * by_bias / n, scaling, loss)
        if epoch in snapshots:
            found[epoch] = models
    return models, found


def losses(blocks: DataFrame, models: Models, tests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per model the examples of the parts that ``tests`` (part x model) gives it, and its mean loss over them.

    The loss is the clipped log loss, or half the squared error for models of squared loss; NaN without examples.
    """
    slopes, bias = models.unscaled()

    def measure(x, y, part, _):
        found, y = predictions(x, slopes, bias, models.loss), y[:, None]
        if models.loss == "l2":
            each = 0.5 * (y - found) ** 2
        else:
            found = np.clip(found, DEFAULT_TRIM, 1 - DEFAULT_TRIM)
            each = -(y * np.log(found) + (1 - y) * np.log(1 - found))
        return np.stack([tests[part].sum(axis=0), (each * tests[part]).sum(axis=0)])

    n, total = sum_over_blocks(blocks, measure, (2, tests.shape[1]))
    return n.astype(int), np.divide(total, n, out=np.full(len(n), np.nan), where=n > 0)


def score_parts(blocks: DataFrame, models: Models, model_of_part: Sequence[int]) -> DataFrame:
    """``part``, ``label`` and ``score`` of each example, by the one model that its part is scored with (-1: by none)."""
    slopes, bias = models.unscaled()
    chosen = np.asarray(model_of_part)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, y, part, _ in read_blocks(batches):
            at = np.flatnonzero(chosen[part] >= 0)
            by = chosen[part[at]]
            margin = (x[at] * slopes.T[by]).sum(axis=1)[:, None]
            score = predictions(margin, np.ones((1, 1)), bias[by][:, None], models.loss)[:, 0]
            yield pa.RecordBatch.from_arrays([pa.array(part[at]), pa.array(y[at]), pa.array(score)], ["part", "label", "score"])

    return blocks.mapInArrow(run, "part int, label double, score double")


def margins(models: Models, features: str, part: str, models_of_part: np.ndarray) -> Column:
    """An array with the margins of the models that ``models_of_part`` (part x place) lists for the example's part."""
    slopes, bias = models.unscaled()

    @F.arrow_udf("array<double>")
    def of(x: pa.Array, part: pa.Array) -> pa.Array:
        matrix = x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), len(slopes))
        found = np.take_along_axis(matrix @ slopes + bias, models_of_part[part.to_numpy(zero_copy_only=False)], axis=1)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * found.shape[1]), pa.array(found.ravel()))

    return of(features, part)
