"""Trees and forests of limited depth, grown from one stored copy of the examples.

The examples are stored in blocks, each example once with how often every tree draws it.  All trees grow
together, one pass over the blocks a level: a task sends the examples of a block down the trees found so far and adds
up, for every open node, the weights and labels at each threshold.  The sums of a tree are brought together
and its nodes split there, so that only the splits reach the driver: at most ``2 ** depth`` for each tree.

A forest may hold several groups of trees, one for each class of a label; the trees of all groups with the same number
draw the same examples and features.

:func:`grow_exact` looks for thresholds midway between the values that a node really has, instead of among
percentiles.  Its counts are of (node, feature, value), so there may be any number of values.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.numeric import binary_entropy
from sylva.operators.descent import read_blocks, sum_over_blocks
from sylva.operators.ordering import running_totals
from sylva.operators.trees import STEPS, TreeParams, drawn_features
from sylva.session import cut_lineage

#: Losses closer than this, as a share, are equal: the order of summing must not decide.
TIE = 1e-9
#: Sums that a task holds at once; a level of more is grown some trees at a time.
HELD_SUMS = 1 << 24
#: A label's weight beside that of its example, where both are added up as one number: above what the examples of a piece weigh together.
PACK = float(1 << 26)
#: Examples that a task sends down the trees together, about.
PIECE_ROWS = 1 << 16
#: Examples at a node, on average, from which its features are counted one by one.
ROWS_APART = 256
#: Counts of single values that a task holds to add them up before it tells them.
HELD_COUNTS = 1 << 21
#: Counts of buckets of values, over all trees and features, that a task tells at most, about.
BUCKETS = 1 << 18


@dataclass
class Forest:
    """Trees as arrays over node numbers: the root is 1, and below node ``i`` are ``2 i`` (left) and ``2 i + 1``."""

    trees: int  #: in each group
    groups: int
    depth: int
    there: np.ndarray = field(init=False, repr=False)  #: tree x node, as all below
    feature: np.ndarray = field(init=False, repr=False)  #: -1 where a node does not split
    values: dict[str, np.ndarray] = field(init=False, repr=False)  #: n, mean, loss, threshold, split_loss

    def __post_init__(self):
        shape = (self.groups * self.trees, 2 << self.depth)
        self.there, self.feature = np.zeros(shape, bool), np.full(shape, -1)
        self.values = {name: np.full(shape, np.nan) for name in ("n", "mean", "loss", "threshold", "split_loss")}

    @classmethod
    def joined(cls, forests: Sequence[Forest]) -> Forest:
        """Forests of one group and equal depth as one."""
        whole = cls(sum(f.trees for f in forests), 1, forests[0].depth)
        whole.there, whole.feature = (np.concatenate([getattr(f, name) for f in forests]) for name in ("there", "feature"))
        whole.values = {name: np.concatenate([f.values[name] for f in forests]) for name in whole.values}
        return whole

    def place(self, tree: int, x: np.ndarray) -> np.ndarray:
        """The deepest node that each example reaches."""
        at, rows, threshold = np.ones(len(x), np.int64), np.arange(len(x)), self.values["threshold"][tree]
        for _ in range(self.depth):
            feature = self.feature[tree, at]
            down = np.where(feature >= 0, 2 * at + (x[rows, feature] >= threshold[at]), 0)
            at = np.where(self.there[tree, down], down, at)
        return at

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The mean over the trees of each group, example x group."""
        each = np.stack([self.values["mean"][tree, self.place(tree, x)] for tree in range(len(self.there))], axis=1)
        return each.reshape(len(x), self.groups, self.trees).mean(axis=2)

    def prediction(self, features: Column | str) -> Column:
        """An array with the mean prediction of each group."""

        @F.arrow_udf("array<double>")
        def of(batch: pa.Array) -> pa.Array:
            x = batch.flatten().to_numpy(zero_copy_only=False).astype(float)
            return pa.array(list(self.predict(x.reshape(len(batch), -1))) if len(batch) else [], pa.list_(pa.float64()))

        return of(features)

    def frame(self, spark: SparkSession) -> DataFrame:
        """(group, tree_id, path, depth, n, mean, loss, feature, threshold, split_loss) of every node."""
        rows = []
        for tree, node in np.argwhere(self.there):
            path = "r" + bin(node)[3:]
            n, mean, loss, threshold, split_loss = (v[tree, node].item() for v in self.values.values())
            split = (int(self.feature[tree, node]), threshold, split_loss) if self.feature[tree, node] >= 0 else (None, None, None)
            rows.append((int(tree // self.trees), int(tree % self.trees), path, len(path) - 1, int(n), mean, loss, *split))
        schema = "group int, tree_id int, path string, depth int, n bigint, mean double, loss double, feature int, threshold double, split_loss double"
        return spark.createDataFrame(rows, schema)

    def open_nodes(self, level: int, params: TreeParams) -> np.ndarray:
        """Tree x node of a level: those with enough examples and something left to explain."""
        at = slice(1 << level, 2 << level)
        return self.there[:, at] & (self.values["n"][:, at] >= params.effective_min_split) & (self.values["loss"][:, at] > 0)

    def split(self, tree: int, node: int, feature: int, threshold: float, loss: float, sides: Sequence[Sequence[float]], params: TreeParams, center: float) -> None:
        """Split a node; each side (n, s, q) with enough examples becomes a node of its own."""
        self.feature[tree, node] = feature
        self.values["threshold"][tree, node], self.values["split_loss"][tree, node] = threshold, loss
        for side, sums in enumerate(sides):
            if sums[0] >= params.min_samples_leaf:
                self.add(tree, 2 * node + side, sums, params, center)

    def add(self, tree: int, node: int, sums: Sequence[float], params: TreeParams, center: float) -> None:
        n, s, q = sums
        self.there[tree, node] = True
        cost = float(_cost(np.float64(n), np.float64(s), np.float64(q), params.loss))
        for name, value in (("n", n), ("mean", s / n + center), ("loss", _mean_loss(cost, n, params.loss))):
            self.values[name][tree, node] = value


def _cost(n: np.ndarray, s: np.ndarray, q: np.ndarray, loss: str) -> np.ndarray:
    """Summed loss of examples that predict their own mean; 0 for none, and for equal labels whatever the rounding."""
    with np.errstate(divide="ignore", invalid="ignore"):
        if loss == "l2":
            error = np.where(n > 0, q - s * s / n, 0.0)
            return np.where(error > 1e-13 * q, error, 0.0)
        p = s / n
        return np.where((p > 0) & (p < 1), -n * (p * np.log(p) + (1 - p) * np.log(1 - p)), 0.0)


def _mean_loss(cost: np.ndarray, n: np.ndarray, loss: str) -> np.ndarray:
    return np.sqrt(0.5 * cost / n) if loss == "l2" else cost / n


def _bucket_edges(blocks: DataFrame, width: int, most: int) -> list[np.ndarray]:
    """Up to ``most`` values of each feature that part its values into buckets of about equal size, from some rows of each block."""

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [x[:: -(-len(x) // 64)] for x, *_ in read_blocks(batches)]
        if found:
            rows = np.concatenate(found)
            feature = np.tile(np.arange(width, dtype=np.int32), len(rows))
            yield pa.RecordBatch.from_arrays([pa.array(feature), pa.array(rows.ravel())], ["feature", "value"])

    edges = [np.empty(0)] * width
    shares = F.percentile_approx("value", F.array(*[F.lit(k / most) for k in range(most)]), 10 * most).alias("edges")
    for r in blocks.mapInArrow(some, "feature int, value double").groupBy("feature").agg(shares).collect():
        edges[r["feature"]] = np.unique(r["edges"])
    return edges


def _weights_by(code: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes, and how often every tree draws the examples of each (code x tree)."""
    order = np.argsort(code, kind="stable")
    found, starts = np.unique(code[order], return_index=True)
    return found, np.add.reduceat(weights[order].astype(np.int64), starts)


def tree_cuts(blocks: DataFrame, width: int, trees: int, steps: int = STEPS) -> list[list[np.ndarray]]:
    """Per tree and feature the distinct interpolated percentiles of the examples it draws, copies included.

    A first pass counts the draws of each tree in buckets of values.  They tell in which buckets the percentiles lie, and a
    second pass looks up the exact values in those alone, unless all their values are equal.
    """
    edges = _bucket_edges(blocks, width, int(np.clip(BUCKETS // (trees * width), 2 * steps, 500)))
    buckets = max(map(len, edges)) + 1
    lower_edge = np.full((width, buckets + 1), np.nan)
    for feature, edge in enumerate(edges):
        lower_edge[feature, 1 : len(edge) + 1] = edge

    def count(x, _y, _part, weights):
        # the last column counts the values that lie inside their bucket, not at its edge
        total = np.zeros((width, buckets, trees + 1))
        for feature, column in enumerate(np.ascontiguousarray(x.T)):
            code = np.searchsorted(edges[feature], column, "right").astype(np.int16)
            order = np.argsort(code, kind="stable")
            sorted_weights, starts = weights[order], np.searchsorted(code[order], np.arange(buckets + 1, dtype=np.int16))
            for bucket in np.flatnonzero(np.diff(starts)):
                total[feature, bucket, :-1] = sorted_weights[starts[bucket] : starts[bucket + 1]].sum(axis=0, dtype=np.int32)
            inside = column != lower_edge[feature, code]
            total[feature, :, -1] = np.bincount(code[inside], minlength=buckets)
        return total

    counted = sum_over_blocks(blocks, count, (width, buckets, trees + 1)).astype(np.int64)
    drawn, inside = counted[..., :-1].transpose(2, 0, 1), counted[..., -1] > 0
    n = drawn[:, 0].sum(axis=1)
    q = np.arange(1, steps)
    low, rest = np.divmod(q * (np.maximum(n, 1)[:, None] - 1), steps)
    places = np.stack([low, low + (rest > 0)])  # low or high x tree x percentile
    upto = drawn.cumsum(axis=2)
    # the bucket of each place: low or high x tree x feature x percentile
    of = (upto[None, :, :, None, :] <= places[:, :, None, :, None]).sum(axis=4, dtype=np.int32)
    needed = np.zeros((width, buckets + 1), bool)
    needed[np.arange(width)[:, None], of[:, n > 0].transpose(2, 0, 1, 3).reshape(width, -1)] = True
    needed[:, :-1] &= inside

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in range(width)]
        for x, _, _, weights in read_blocks(batches):
            for feature, column in enumerate(x.T):
                rows = np.flatnonzero(needed[feature, np.searchsorted(edges[feature], column, "right")])
                if len(rows):
                    held[feature].append(_weights_by(column[rows], weights[rows]))
        for feature, parts in enumerate(held):
            if parts:
                value, times = _weights_by(*map(np.concatenate, zip(*parts)))
                bucket = np.searchsorted(edges[feature], value, "right").astype(np.int32)
                columns = [pa.array(np.full(len(value), feature, np.int32)), pa.array(bucket), pa.array(value), pa.array([t.tobytes() for t in times], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["feature", "bucket", "value", "times"])

    def look_up(key: tuple, rows: pa.Table) -> pa.Table:
        feature, bucket = (k.as_py() for k in key)
        rows = rows.sort_by("value")
        value = rows.column("value").to_numpy()
        times = np.frombuffer(b"".join(rows.column("times").to_pylist()), np.int64).reshape(len(value), trees).cumsum(axis=0)
        side, tree, at = np.nonzero((of[:, :, feature] == bucket) & (n > 0)[:, None])
        before = upto[tree, feature, bucket] - drawn[tree, feature, bucket]
        found = [value[np.searchsorted(times[:, t], place, "right")] for t, place in zip(tree, places[side, tree, at] - before)]
        columns = [np.full(len(tree), feature), side, tree, at, np.array(found, float)]
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, [pa.int32()] * 4 + [pa.float64()])], ["feature", "side", "tree", "at", "value"])

    exact = np.zeros((2, trees, width, steps - 1))
    for feature, edge in enumerate(lower_edge):
        exact[:, :, feature] = edge[of[:, :, feature]]
    if needed.any():
        stored = blocks.mapInArrow(values, "feature int, bucket int, value double, times binary")
        for r in stored.groupBy("feature", "bucket").applyInArrow(look_up, "feature int, side int, tree int, at int, value double").collect():
            exact[r["side"], r["tree"], r["feature"], r["at"]] = r["value"]
    lower, upper = exact
    between = np.where(lower == upper, lower, lower + (rest / steps)[:, None] * (upper - lower))
    return [[np.unique(cut) if n[tree] else np.empty(0) for cut in of_tree] for tree, of_tree in enumerate(between)]


def _coded(batches: Iterator[pa.RecordBatch], every: Sequence[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pieces of the examples: how many of the thresholds in ``every`` lie at or below each value (feature x example), labels, and weights (tree x example)."""
    held, n = [], 0
    kind = np.uint8 if max(map(len, every)) < 256 else np.int32

    def piece():
        codes, y, weights = zip(*held)
        held.clear()
        return np.concatenate(codes, axis=1), np.concatenate(y), np.concatenate(weights, axis=1)

    for x, y, _, weights in read_blocks(batches):
        held.append((np.stack([np.searchsorted(e, column, "right").astype(kind) for e, column in zip(every, np.ascontiguousarray(x.T))]), y, weights.T))
        n += len(y)
        if n >= PIECE_ROWS:
            yield piece()
            n = 0
    if held:
        yield piece()


def _truth(y: np.ndarray, group: int, classes: Sequence[float] | None, center: float) -> np.ndarray:
    return y - center if classes is None else (y == classes[group]).astype(float)


def grow(blocks: DataFrame, width: int, cuts: list[list[np.ndarray]], params: TreeParams, classes: Sequence[float] | None = None, center: float = 0.0) -> Forest:
    """Grow as many trees as ``cuts`` has, or as many for each of ``classes``, on the examples they draw.

    A node splits at the threshold of least loss if that is below its own; ties go to the lowest feature, then the lowest threshold.
    ``center`` should be near the mean label under squared loss.  A tree that draws no example has no node and predicts NaN.
    """
    n_trees, groups = len(cuts), len(classes or [0])
    forest = Forest(n_trees, groups, params.max_depth)
    every = [np.unique(np.concatenate([of[f] for of in cuts])) for f in range(width)]
    # bins[tree][feature, code]: how many thresholds of the tree lie at or below values with this code
    longest = max(map(len, every)) + 1
    bins = np.zeros((n_trees, width, longest), np.int64)
    for tree, of in enumerate(cuts):
        for f in range(width):
            bins[tree, f, 1 : len(every[f]) + 1] = np.searchsorted(of[f], every[f], "right")
    slots, moments = min(width, params.max_features or width), 3 if params.loss == "l2" else 2
    whole = moments == 2 and classes is not None

    for level in range(max(1, params.max_depth)):
        nodes = 1 << level
        is_open = forest.open_nodes(level, params) if level else np.ones((groups * n_trees, 1), bool)
        growing = np.flatnonzero(is_open.any(axis=1))
        names = ["r" + bin(nodes + k)[3:] for k in range(nodes)]
        features = np.array([[drawn_features(params.seed, t, name, width, params.max_features) for name in names] for t in range(n_trees)])
        size = nodes * slots * STEPS
        split_codes = np.zeros(forest.feature.shape, np.int32)
        for tree, node in np.argwhere(forest.feature >= 0):
            split_codes[tree, node] = np.searchsorted(every[forest.feature[tree, node]], forest.values["threshold"][tree, node], "right")
        for chosen in np.array_split(growing, -(-len(growing) * size * moments // HELD_SUMS)) if len(growing) else ():

            def sums(batches: Iterator[pa.RecordBatch], chosen=chosen, nodes=nodes, is_open=is_open, features=features, split_codes=split_codes) -> Iterator[pa.RecordBatch]:
                total = np.zeros((len(chosen), moments, nodes, slots, STEPS))
                for codes, y, weights in _coded(batches, every):
                    drawn = {}
                    for k, tree in enumerate(chosen):
                        group, number = divmod(int(tree), n_trees)
                        if number not in drawn:
                            rows = np.flatnonzero(weights[number])
                            drawn[number] = rows, weights[number, rows].astype(float), y[rows]
                        rows, value, labels = drawn[number]
                        truth = _truth(labels, group, classes, center)
                        values = [value, value * truth, value * truth * truth][:moments]
                        if whole:
                            # whole numbers: both sums fit one
                            values = [value + PACK * values[1]]
                        there = [(node - nodes, at) for node, at in _sent_down(forest, codes, tree, split_codes[tree], rows, nodes) if is_open[tree, node - nodes]]
                        sums = _sums_at(there, codes, rows, values, features[number], bins[number], nodes)
                        if whole:
                            positive = np.floor(sums[0] / PACK)
                            sums = [sums[0] - PACK * positive, positive]
                        for m in range(moments):
                            total[k, m] += sums[m]
                found = [pa.array(chosen.astype(np.int32)), pa.array([t.tobytes() for t in total], pa.binary())]
                yield pa.RecordBatch.from_arrays(found, ["tree", "sums"])

            def splits(batches: Iterator[pa.RecordBatch], nodes=nodes, features=features) -> Iterator[pa.RecordBatch]:
                whole: dict[int, np.ndarray] = {}
                for batch in batches:
                    for tree, part in zip(*batch.columns):
                        part = np.frombuffer(part.as_py()).reshape(moments, nodes, slots, STEPS)
                        whole[tree.as_py()] = whole.get(tree.as_py(), 0) + part
                rows = [(tree, *found) for tree, total in whole.items() for found in _best_splits(total, params.loss, features[tree % n_trees])]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(zip(*rows), _SPLITS.values())], list(_SPLITS))

            parts = blocks.mapInArrow(sums, "tree int, sums binary")
            spread = parts.repartition(max(1, min(len(chosen), spread_of(blocks))), "tree")
            for r in spread.mapInArrow(splits, ", ".join(f"{name} {kind}" for name, (kind, _) in _SPLITS.items())).collect():
                tree, node = r["tree"], nodes + r["node"]
                if level == 0:
                    forest.add(tree, 1, r["own"], params, center)
                    if not forest.open_nodes(0, params)[tree, 0] or not params.max_depth:
                        continue
                if r["feature"] >= 0:
                    threshold = float(cuts[tree % n_trees][r["feature"]][r["k"] - 1])
                    forest.split(tree, node, r["feature"], threshold, r["loss"], (r["left"], r["right"]), params, center)
    return forest


def _sent_down(forest: Forest, codes: np.ndarray, tree: int, split_codes: np.ndarray, rows: np.ndarray, nodes: int) -> Iterator[tuple[int, np.ndarray]]:
    """The nodes of the level that starts with node ``nodes`` that examples of a tree reach, and the places of these among ``rows``."""
    waiting = [(1, np.arange(len(rows)))]
    while waiting:
        node, at = waiting.pop()
        if node >= nodes:
            yield node, at
        elif forest.feature[tree, node] >= 0:
            right = codes[forest.feature[tree, node]][rows[at]] >= split_codes[node]
            waiting += [(2 * node + side, at.take(np.flatnonzero(right == side))) for side in (0, 1) if forest.there[tree, 2 * node + side]]


def _sums_at(there: Sequence[tuple[int, np.ndarray]], codes: np.ndarray, rows: np.ndarray, values: Sequence[np.ndarray], features: np.ndarray, bins: np.ndarray,
             nodes: int) -> list[np.ndarray]:
    """The sums of each of ``values`` by node, place among the node's features, and bin."""
    slots = features.shape[1]
    if sum(len(at) for _, at in there) >= ROWS_APART * len(there):
        sums = [np.zeros((nodes, slots, STEPS)) for _ in values]
        for node, at in there:
            here, some = rows[at], [v[at] for v in values]
            for slot, feature in enumerate(features[node]):
                found, of = codes[feature].take(here), bins[feature]
                for total, value in zip(sums, some):
                    total[node, slot] = np.bincount(of, np.bincount(found, value, len(of)), STEPS)
        return sums
    node, at = np.repeat([node for node, _ in there], [len(at) for _, at in there]), np.concatenate([at for _, at in there])
    of = features[node]
    cells = (node[:, None] * slots + np.arange(slots)) * STEPS + bins[of, codes[of, rows[at][:, None]]]
    return [np.bincount(cells.ravel(), np.repeat(v[at], slots), nodes * slots * STEPS).reshape(nodes, slots, STEPS) for v in values]


#: What is told of a node whose sums are complete; the sums are (n, s, q).
_SPLITS = {"tree": ("int", pa.int32()), "node": ("int", pa.int32()), "feature": ("int", pa.int32()), "k": ("int", pa.int32()), "loss": ("double", pa.float64()),
           **{name: ("array<double>", pa.list_(pa.float64())) for name in ("own", "left", "right")}}


def spread_of(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _best_splits(total: np.ndarray, loss: str, features: np.ndarray) -> Iterator[tuple]:
    """(node, feature, k, loss, own sums, left sums, right sums) of the nodes of a tree; feature -1 without a better split."""
    if len(total) == 2:
        total = np.concatenate([total, np.zeros_like(total[:1])])
    right = total[..., ::-1].cumsum(axis=3)[..., -2::-1]  # from bin k up, for k = 1, 2, ...
    for node in np.flatnonzero(total[0, :, 0].sum(axis=1)):
        own = total[:, node, 0].sum(axis=1)
        r = right[:, node]
        left = own[:, None, None] - r
        losses = _mean_loss(_cost(*left, loss) + _cost(*r, loss), own[0], loss)
        losses = np.where((r[0] > 0) & (left[0] > 0), losses, np.inf)
        least = losses.min()
        if least < _mean_loss(_cost(*own, loss), own[0], loss) * (1 - TIE):
            slot, k = np.unravel_index((losses <= least * (1 + TIE)).argmax(), losses.shape)
            yield int(node), int(features[node, slot]), int(k) + 1, float(losses[slot, k]), own.tolist(), left[:, slot, k].tolist(), r[:, slot, k].tolist()
        else:
            yield int(node), -1, 0, 0.0, own.tolist(), [], []


def _added(counts: Sequence[pa.Table]) -> pa.Table:
    """Counts of the same tree, node, feature and value as one."""
    *keys, n, s = counts[0].column_names
    whole = pa.concat_tables(counts).group_by(keys, use_threads=False).aggregate([(n, "sum"), (s, "sum")])
    return whole.select([*keys, f"{n}_sum", f"{s}_sum"]).rename_columns([*keys, n, s])


def grow_exact(blocks: DataFrame, width: int, params: TreeParams, classes: Sequence[float]) -> Forest:
    """One log-loss tree for each class, with thresholds midway between neighbouring values of a node.

    Splits that leave a side with too few examples are ruled out, so both sides of a split are nodes.
    """
    forest = Forest(1, len(classes), params.max_depth)
    for level in range(params.max_depth):
        nodes = 1 << level
        is_open = forest.open_nodes(level, params) if level else np.ones((len(classes), 1), bool)
        if not is_open.any():
            break

        def count(batches: Iterator[pa.RecordBatch], nodes=nodes, is_open=is_open) -> Iterator[pa.RecordBatch]:
            names, held = ["tree", "node", "feature", "value", "n", "s"], []
            for x, y, _, _ in read_blocks(batches):
                values = [np.unique(column, return_inverse=True) for column in x.T]
                for tree in np.flatnonzero(is_open.any(axis=1)):
                    at = forest.place(tree, x) - nodes
                    rows = np.flatnonzero((at >= 0) & is_open[tree, at])
                    positive, told = _truth(y[rows], tree, classes, 0.0), []
                    for feature, (distinct, code) in enumerate(values):
                        cells = at[rows] * len(distinct) + code[rows]
                        n, s = (np.bincount(cells, w, nodes * len(distinct)) for w in (None, positive))
                        found = np.flatnonzero(n)
                        told.append((np.full(len(found), tree, np.int32), (found // len(distinct)).astype(np.int32), np.full(len(found), feature, np.int32),
                                     distinct[found % len(distinct)], n[found].astype(np.int64), s[found].astype(np.int64)))
                    columns = [pa.array(np.concatenate(c)) for c in zip(*told)]
                    yield pa.RecordBatch.from_arrays(columns, ["tree", "node", "feature", "value", "n", "s"])

        keys = ["tree", "node", "feature"]
        parts = blocks.mapInArrow(count, "tree int, node int, feature int, value double, n long, s long")
        counts = cut_lineage(parts.groupBy(*keys, "value").agg(F.sum("n").alias("n"), F.sum("s").alias("s")))
        run = running_totals(counts, keys, ["value"], ["n", "s"])
        n, s = F.col("n_total"), F.col("s_total")
        right, right_s = n - F.col("n_cum"), s - F.col("s_cum")
        cost = F.col("n_cum") * binary_entropy(F.col("s_cum") / F.col("n_cum")) + right * binary_entropy(F.try_divide(right_s, right))
        candidates = run.filter((F.col("n_cum") >= max(1, params.min_samples_leaf)) & (right >= max(1, params.min_samples_leaf)))
        candidates = candidates.withColumn("loss", cost / n).withColumn("own", binary_entropy(s / n))
        ratio = F.bround(F.try_divide("loss", "own"), 9).alias("ratio")  # null where all labels are equal
        better = candidates.select("tree", "node", F.struct(ratio, "feature", "value", "loss", "n_cum", "s_cum", "n_total", "s_total").alias("b"))
        best = cut_lineage(better.filter("b.ratio < 1").groupBy("tree", "node").agg(F.min("b").alias("b")).select("tree", "node", "b.*"))
        above = counts.select(*keys, F.col("value").alias("above")).join(F.broadcast(best), keys).filter("above > value")
        following = above.groupBy("tree", "node").agg(F.min("above").alias("above"))
        if level == 0:
            for r in counts.filter("feature = 0").groupBy("tree").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).collect():
                forest.add(r["tree"], 1, (r["n"], r["s"], 0), params, 0.0)
        for r in best.join(following, ["tree", "node"]).collect():
            if forest.open_nodes(level, params)[r["tree"], r["node"]]:
                left = (r["n_cum"], r["s_cum"], 0)
                sides = left, (r["n_total"] - left[0], r["s_total"] - left[1], 0)
                forest.split(r["tree"], nodes + r["node"], r["feature"], (r["value"] + r["above"]) / 2, r["loss"], sides, params, 0.0)
    return forest
