"""Decision trees grown level by level as aggregates, and scoring with stored trees.

Growth follows the histogram scheme of PLANET (Panda et al., VLDB 2009): all
open nodes of a depth, of every tree being grown, are handled by the same few
jobs.

* Thresholds are computed once per tree at the root: the distinct linearly
  interpolated percentiles k/20 (k = 1..19) of each feature, from a value
  histogram and running counts, so no task holds a whole column.
* Each row carries ``bins``: for feature j, the number of thresholds <= x_j.
  ``x_j >= threshold_k`` exactly when ``bins[j] >= k``.
* Per level: one aggregate sums weight, weighted label and weighted squared
  label per (tree, node, feature, bin); running sums over at most 20 bins give
  both sides of every candidate; the best candidate per node is a ``min`` over
  a struct; rows move to their child with a join to the (small) table of the
  level's splits.  The level's rows are checkpointed to cut lineage.
* A node with few enough rows for one task leaves the levels: its rows go to one
  task, which grows all that is left below it.

Rules: a node splits when its weighted count is at least the split minimum,
its depth is below the maximum and the best candidate's loss is strictly
below its own (compared as ratios rounded to 10 places, so summation order
cannot invent a gain); ties go to the lowest feature, then the lowest
threshold.  A side with fewer rows than the leaf minimum gets no child, and
its rows keep the parent's mean.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sylva.functions.hashing import hash_uniform
from sylva.functions.numeric import binary_entropy
from sylva.operators.blocks import meet
from sylva.operators.ordering import interpolated_percentiles
from sylva.session import cut_lineage

STEPS = 20
#: Nodes of stored trees in a task, about, and pairs of a row and a tree that it routes together.
NODES_AT_ONCE, REACHED_AT_ONCE = 200_000, 250_000


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None, steps: int = STEPS) -> DataFrame:
    """(keys..., k, threshold): the distinct interpolated percentiles in ascending order, numbered from 1."""
    found = interpolated_percentiles(df, keys, value, weight, steps).select(*keys, F.col("percentile").alias("threshold")).distinct()
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("threshold"))
    return found.select(*keys, rank.cast("int").alias("k"), "threshold")


def approx_percentiles(df: DataFrame, keys: Sequence[str], value: str, steps: int = STEPS, accuracy: int = 1000) -> DataFrame:
    """(keys..., k, threshold) from ``percentile_approx``: bounded memory, rank error about n/accuracy."""
    keys = list(keys)
    probs = F.array(*[F.lit(q / steps) for q in range(1, steps)])
    out = df.groupBy(*keys).agg(F.percentile_approx(F.col(value), probs, accuracy).alias("_p"))
    thr = out.select(*keys, F.explode(F.array_distinct("_p")).alias("threshold"))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("threshold"))
    return thr.select(*keys, rank.cast("int").alias("k"), "threshold")


def feature_values(rows: DataFrame, keys: Sequence[str], features: str = "x", weight: str | None = None) -> DataFrame:
    """Long (keys..., feature, value[, weight]) from an array column."""
    cols = [*keys, F.posexplode(F.col(features)).alias("feature", "value")]
    if weight:
        cols.append(F.col(weight))
    out = rows.select(*cols)
    return out.withColumn("feature", F.col("feature").cast("int"))


def split_candidates(rows: DataFrame, keys: Sequence[str], features: str = "x", weight: str | None = None, approx: bool = False,
                     accuracy: int = 1000) -> DataFrame:
    """(keys..., feature, k, threshold): the thresholds a tree may use, per feature."""
    long = feature_values(rows, keys, features, weight)
    if approx:
        return approx_percentiles(long, [*keys, "feature"], "value", accuracy=accuracy)
    return exact_percentiles(long, [*keys, "feature"], "value", weight)


@dataclass(frozen=True)
class TreeParams:
    """Growth rules; ``max_depth`` None is unlimited and ``max_features`` None uses every feature.

    A node of at most ``task_rows`` rows is grown to its leaves by one task (some 100 MB at 64 features).
    """

    loss: str = "logloss"
    max_depth: int | None = None
    min_samples_split: int = 20
    min_samples_leaf: int = 10
    max_features: int | None = None
    seed: int = 5
    task_rows: int = 100_000

    @property
    def effective_min_split(self) -> int:
        return max(int(self.min_samples_split), int(self.min_samples_leaf))


def node_loss(n: Column, s: Column, q: Column, loss: str) -> Column:
    """Loss of predicting the node mean: binary entropy of the rate, or sqrt(0.5 * SSE / n)."""
    if loss == "logloss":
        return binary_entropy(s / n)
    sse = F.greatest(q - s * s / n, F.lit(0.0))
    return F.sqrt(F.lit(0.5) * sse / n)


def _side_cost(n: Column, s: Column, q: Column, loss: str) -> Column:
    """Weighted loss of one side; 0 for an empty side (such candidates are dropped afterwards)."""
    if loss == "logloss":
        cost = n * binary_entropy(s / n)
    else:
        cost = F.greatest(q - s * s / n, F.lit(0.0))
    return F.when(n > 0.0, cost).otherwise(F.lit(0.0))


def split_loss(nl, sl, ql, nr, sr, qr, n, loss: str) -> Column:
    """Loss of a split when each side predicts its own mean."""
    total = _side_cost(nl, sl, ql, loss) + _side_cost(nr, sr, qr, loss)
    if loss == "logloss":
        return total / n
    return F.sqrt(F.lit(0.5) * total / n)


def threshold_table(thresholds: DataFrame, tree_key: str, width: int) -> DataFrame:
    """Per tree: ``_thr``, an array over features 0..width-1 of ascending threshold arrays."""
    per_f = thresholds.groupBy(tree_key, "feature").agg(F.array_sort(F.collect_list("threshold")).alias("t"))
    per_t = per_f.groupBy(tree_key).agg(F.map_from_entries(F.collect_list(F.struct("feature", "t"))).alias("_m"))
    arr = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda j: F.coalesce(F.col("_m")[j], F.array().cast("array<double>")))
    return per_t.select(tree_key, arr.alias("_thr"))


#: Most bytes, about, that are sent to every task; joins to larger tables are salted.
BROADCAST_BYTES, SALTS = 100_000_000, 64
#: The same as nodes of about 100 bytes.
BROADCAST_NODES = BROADCAST_BYTES // 100


def join_side(rows: DataFrame, side: DataFrame, keys: Sequence[str], spread_by: Sequence[str], limit: int) -> DataFrame:
    """``rows`` with the columns that the stored table ``side`` has for their ``keys``; rows without any go.

    ``side`` is broadcast while it has at most ``limit`` rows.  Beyond that, it is repeated per salt, which is drawn from the
    columns ``spread_by``, so that many rows with equal keys are still dealt to many tasks.
    """
    if side.count() <= limit:
        return rows.join(F.broadcast(side), [*keys])
    repeated = side.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(SALTS)).cast("int"))
    return salted.join(repeated.hint("shuffle_hash"), [*keys, "_salt"]).drop("_salt")


def bin_rows(rows: DataFrame, thresholds: DataFrame, tree_key: str, width: int, features: str = "x", limit: int = BROADCAST_BYTES) -> DataFrame:
    """Rows with ``bins``: per feature, how many of the tree's thresholds are <= the value.

    The thresholds become one row per tree, with at most 19 for a feature; up to ``limit`` bytes of them are broadcast.
    """
    thr = cut_lineage(threshold_table(thresholds, tree_key, width))
    joined = join_side(rows, thr, [tree_key], [features], limit // (8 * STEPS * width))
    bins = F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                       lambda j: F.size(F.filter(F.col("_thr")[j], lambda t: t <= F.col(features)[j])).cast("tinyint"))
    return joined.withColumn("bins", bins).drop("_thr")


def join_nodes(rows: DataFrame, nodes: DataFrame, tree_key: str, limit: int = BROADCAST_NODES) -> DataFrame:
    """``rows`` with the columns of their node in the stored table ``nodes``; rows at other nodes go."""
    return join_side(rows, nodes, [tree_key, "path"], ["bins", "y"], limit)


def node_feature_subsets(nodes: DataFrame, tree_key: str, width: int, k: int, seed: int, tree_label: Column | None = None) -> DataFrame:
    """(tree, path, feature) for the ``k`` features with the smallest (u(seed, 'feat', tree, path, feature), feature)."""
    label = F.col(tree_key) if tree_label is None else tree_label
    ex = nodes.select(tree_key, "path", label.alias("_lbl"), F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("feature"))
    if k >= width:
        return ex.select(tree_key, "path", "feature")
    u = hash_uniform(seed, "feat", F.col("_lbl"), F.col("path"), F.col("feature"))
    rn = F.row_number().over(Window.partitionBy(tree_key, "path").orderBy(u, F.col("feature")))
    return ex.withColumn("_rn", rn).filter(F.col("_rn") <= k).select(tree_key, "path", "feature")


def score_candidates(rows: DataFrame, nodes: DataFrame, thresholds: DataFrame, tree_key: str, loss: str,
                     subsets: DataFrame | None = None) -> DataFrame:
    """Every two-sided candidate of every node in ``nodes``.

    ``rows``: (tree, path, bins, w, y); ``nodes``: (tree, path, n, s, q, loss);
    ``thresholds``: (tree, feature, k, threshold).  Returns (tree, path,
    feature, k, threshold, n_left, n_right, s_left, s_right, loss).
    """
    t = tree_key
    open_keys = nodes.select(t, "path")
    feats = open_keys if subsets is None else subsets.groupBy(t, "path").agg(F.collect_list("feature").alias("_fs"))
    r = join_nodes(rows, cut_lineage(feats), t)
    wy = F.col("w") * F.col("y")
    if subsets is None:
        ex = r.select(t, "path", F.posexplode("bins").alias("feature", "bin"), F.col("w").cast("double").alias("w"), wy.alias("wy"),
                      (wy * F.col("y")).alias("wyy"))
    else:
        pairs = F.transform("_fs", lambda f: F.struct(f.alias("feature"), F.col("bins")[f].alias("bin")))
        ex = r.select(t, "path", F.inline(pairs), F.col("w").cast("double").alias("w"), wy.alias("wy"), (wy * F.col("y")).alias("wyy"))
    hist = ex.groupBy(t, "path", "feature", "bin").agg(F.sum("w").alias("hn"), F.sum("wy").alias("hs"), F.sum("wyy").alias("hq"))
    # One zero row per candidate, so that every threshold index has a running total.
    kcount = thresholds.groupBy(t, "feature").agg(F.max("k").alias("_K"))
    base = open_keys.join(kcount, t) if subsets is None else subsets.join(kcount, [t, "feature"])
    zeros = base.select(t, "path", "feature", F.explode(F.sequence(F.lit(1), F.col("_K"))).alias("bin"),
                        F.lit(0.0).alias("hn"), F.lit(0.0).alias("hs"), F.lit(0.0).alias("hq"))
    allrows = hist.filter(F.col("bin") > 0).unionByName(zeros)
    merged = allrows.groupBy(t, "path", "feature", "bin").agg(F.sum("hn").alias("hn"), F.sum("hs").alias("hs"), F.sum("hq").alias("hq"))
    wdesc = Window.partitionBy(t, "path", "feature").orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    right = merged.select(t, "path", "feature", F.col("bin").alias("k"),
                          F.sum("hn").over(wdesc).alias("nr"), F.sum("hs").over(wdesc).alias("sr"), F.sum("hq").over(wdesc).alias("qr"))
    c = right.join(nodes.select(t, "path", "n", "s", "q", F.col("loss").alias("node_loss")), [t, "path"])
    c = c.join(thresholds, [t, "feature", "k"])
    nl, sl, ql = F.col("n") - F.col("nr"), F.col("s") - F.col("sr"), F.col("q") - F.col("qr")
    c = c.select(t, "path", "feature", "k", "threshold", "node_loss",
                 nl.alias("n_left"), F.col("nr").alias("n_right"), sl.alias("s_left"), F.col("sr").alias("s_right"),
                 split_loss(nl, sl, ql, F.col("nr"), F.col("sr"), F.col("qr"), F.col("n"), loss).alias("loss"))
    return c.filter((F.col("n_left") > 0) & (F.col("n_right") > 0))


def best_splits(candidates: DataFrame, tree_key: str) -> DataFrame:
    """Per node, the candidate with the lowest loss if strictly better than the node's own loss.

    Losses are compared as ratios to the node loss rounded to 10 places;
    ties go to the lowest feature, then the lowest threshold.
    """
    t = tree_key
    ratio = F.bround(F.col("loss") / F.col("node_loss"), 10)
    c = candidates.filter(F.col("node_loss") > 0.0).withColumn("_ratio", ratio).filter(F.col("_ratio") < 1.0)
    best = c.groupBy(t, "path").agg(
        F.min(F.struct("_ratio", "feature", "k", "threshold", "loss", "n_left", "n_right")).alias("_b")
    )
    return best.select(t, "path", F.col("_b.feature").alias("feature"), F.col("_b.k").alias("k"), F.col("_b.threshold").alias("threshold"),
                       F.col("_b.loss").alias("split_loss"), F.col("_b.n_left").alias("n_left"), F.col("_b.n_right").alias("n_right"))


def summarize_nodes(rows: DataFrame, tree_key: str, loss: str, center: float = 0.0) -> DataFrame:
    """(tree, path, depth, n, s, q, mean, loss) of the rows at each node (y already centred by ``center``)."""
    wy = F.col("w") * F.col("y")
    s = rows.groupBy(tree_key, "path").agg(
        F.sum("w").cast("double").alias("n"), F.sum(wy).alias("s"), F.sum(wy * F.col("y")).alias("q"),
        (F.max("y") > F.min("y")).alias("mixed"), F.count(F.lit(1)).alias("rows"),
    )
    return s.select(tree_key, "path", (F.length("path") - 1).alias("depth"), "n", "s", "q",
                    (F.col("s") / F.col("n") + F.lit(center)).alias("mean"),
                    node_loss(F.col("n"), F.col("s"), F.col("q"), loss).alias("loss"), "mixed", "rows")


@lru_cache(1 << 16)
def drawn_features(seed: int, tree: int, path: str, width: int, k: int | None) -> tuple[int, ...]:
    """The features of one node, as :func:`node_feature_subsets` draws them."""
    if k is None or k >= width:
        return tuple(range(width))
    draw = {f: hashlib.md5(f"{seed}:feat:{tree}:{path}:{f}".encode()).hexdigest()[:8] for f in range(width)}
    return tuple(sorted(sorted(draw, key=lambda f: (draw[f], f))[:k]))


def _subtree_grower(tree_key: str, params: TreeParams, width: int, center: float) -> Callable[[pa.Table], pa.Table]:
    """A function from the rows at one node to the nodes of the subtree below it, by the rules of this module."""
    min_split, squared = params.effective_min_split, params.loss == "l2"

    def cost(n, s, q):
        """Summed loss of rows that predict their own mean; 0 for none."""
        with np.errstate(divide="ignore", invalid="ignore"):
            if squared:
                return np.where(n > 0, np.maximum(q - s * s / n, 0.0), 0.0)
            p = s / n
            return np.where((p > 0) & (p < 1), -n * (p * np.log(p) + (1 - p) * np.log(1 - p)), 0.0)

    def mean_loss(total, n):
        return np.sqrt(0.5 * total / n) if squared else total / n

    def best(bins, sums, n, s, q, own, features):
        """(feature, k, loss, goes right) of the best split of a node, or None if none is better than ``own``."""
        cells = (bins[:, features] + np.arange(len(features)) * STEPS).ravel()
        hists = (np.bincount(cells, np.repeat(v, len(features)), len(features) * STEPS) for v in sums)
        # sums over the bins from k up, for k = 1, 2, ...
        nr, sr, qr = (h.reshape(-1, STEPS)[:, ::-1].cumsum(axis=1)[:, -2::-1] for h in hists)
        losses = mean_loss(cost(n - nr, s - sr, q - qr) + cost(nr, sr, qr), n)
        ratio = np.where((nr > 0) & (nr < n), np.round(losses / own, 10), np.inf)
        at, k = np.unravel_index(ratio.argmin(), ratio.shape)
        if ratio[at, k] >= 1.0:
            return None
        return int(features[at]), int(k) + 1, float(losses[at, k]), bins[:, features[at]] > k

    def subtree(tree, top, bins, w, y):
        found, waiting = [], [(top, np.arange(len(y)))]
        while waiting:
            path, rows = waiting.pop()
            labels, weights = y[rows], w[rows]
            sums = weights, weights * labels, weights * labels * labels
            n, s, q = (v.sum() for v in sums)
            own, depth, split = mean_loss(cost(n, s, q), n), len(path) - 1, None
            if n >= min_split and own > 0 and labels.min() < labels.max() and (params.max_depth is None or depth < params.max_depth):
                features = np.array(drawn_features(params.seed, tree, path, width, params.max_features))
                split = best(bins[rows], sums, n, s, q, own, features)
            feature, k, loss, right = split or (None, None, None, None)
            found.append((tree, path, depth, int(n), s / n + center, float(own), feature, k, loss))
            if split:
                for side, mask in (("0", ~right), ("1", right)):
                    if weights[mask].sum() >= params.min_samples_leaf:
                        waiting.append((path + side, rows[mask]))
        return found

    def grow(table: pa.Table) -> pa.Table:
        first, top, y = table[tree_key][0].as_py(), table["path"][0].as_py(), table["y"].to_numpy()
        bins = table["bins"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        weights = table["weights"].combine_chunks().flatten().to_numpy().reshape(len(y), -1).astype(float)
        found = []
        for tree, w in enumerate(weights.T, first):
            if w.any():
                found += subtree(tree, top, bins[w > 0], w[w > 0], y[w > 0])
        types = [table.schema.field(tree_key).type, pa.string(), pa.int32(), pa.int64(), pa.float64(), pa.float64(), pa.int32(), pa.int32(), pa.float64()]
        names = [tree_key, "path", "depth", "n", "mean", "loss", "feature", "k", "split_loss"]
        return pa.table([pa.array([row[i] for row in found], kind) for i, kind in enumerate(types)], names)

    return grow


def grow_in_tasks(rows: DataFrame, params: TreeParams, width: int, tree_key: str, n_nodes: int, center: float = 0.0) -> DataFrame:
    """The subtrees below the ``n_nodes`` nodes that ``rows`` (tree, path, bins, weights, y) stand at, each grown by one task.

    ``weights`` has the row's weight in the tree and in those numbered after it, so that a forest needs no copies of its rows.
    """
    kind = rows.schema[tree_key].dataType.simpleString()
    schema = f"{tree_key} {kind}, path string, depth int, n bigint, mean double, loss double, feature int, k int, split_loss double"
    # An explicit number of partitions: the work is in the computing, so small ones must not be merged by their bytes.
    spread = rows.repartition(max(1, min(n_nodes, 16 * rows.sparkSession.sparkContext.defaultParallelism)), tree_key, "path")
    return spread.groupBy(tree_key, "path").applyInArrow(_subtree_grower(tree_key, params, width, center), schema)


def grow_trees(rows: DataFrame, thresholds: DataFrame, params: TreeParams, width: int, tree_key: str = "tree_id",
               features: str = "x", label: str = "y", weight: str | None = None) -> DataFrame:
    """Grow one tree per ``tree_key`` value, all trees together.

    ``rows``: (tree, id, x, y[, weight]) with positive weights; ``thresholds``:
    (tree, feature, k, threshold).  Returns the node table (tree, path, depth,
    n, mean, loss, feature, threshold, split_loss).
    """
    return grow_binned(bin_rows(rows, thresholds, tree_key, width, features), thresholds, params, width, tree_key, label, weight)


def grow_binned(rows: DataFrame, thresholds: DataFrame, params: TreeParams, width: int, tree_key: str = "tree_id",
                label: str = "y", weight: str | None = None) -> DataFrame:
    """As :func:`grow_trees`, for rows that have their ``bins``."""
    t = tree_key
    loss = params.loss
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    level = cut_lineage(rows.select(t, F.lit("r").alias("path"), "bins", w.alias("w"), F.col(label).cast("double").alias("y")))
    center = 0.0
    if loss == "l2":
        center = float(level.agg((F.sum(F.col("w") * F.col("y")) / F.sum("w")).alias("c")).first()["c"] or 0.0)
        level = level.withColumn("y", F.col("y") - F.lit(center))
    grown, for_tasks, n_for_tasks = [], [], 0
    while True:
        summary = cut_lineage(summarize_nodes(level, t, loss, center))
        small, large = summary.filter(F.col("rows") <= params.task_rows), summary.filter(F.col("rows") > params.task_rows)
        n_small, n_large = small.count(), large.count()
        if n_small:
            for_tasks.append(join_nodes(level, small.select(t, "path"), t) if n_large else level)
            n_for_tasks += n_small
        if n_large == 0:
            break
        # A node whose labels are all equal never splits, whatever rounding leaves in its loss.
        open_nodes = large.filter((F.col("n") >= params.effective_min_split) & (F.col("loss") > 0.0) & F.col("mixed"))
        if params.max_depth is not None:
            open_nodes = open_nodes.filter(F.col("depth") < params.max_depth)
        subsets = None
        if params.max_features is not None:
            subsets = node_feature_subsets(open_nodes, t, width, int(params.max_features), params.seed)
        cands = score_candidates(level, open_nodes, thresholds, t, loss, subsets)
        splits = cut_lineage(best_splits(cands, t))
        grown.append(large.join(splits, [t, "path"], "left").select(
            t, "path", F.col("depth").cast("int"), F.col("n").cast("bigint"), "mean", "loss",
            F.col("feature").cast("int"), F.col("k").cast("int"), "split_loss"))
        if splits.count() == 0:
            break
        go_right = F.col("bins")[F.col("feature")] >= F.col("k")
        side_n = F.when(go_right, F.col("n_right")).otherwise(F.col("n_left"))
        nxt = join_nodes(level, splits.select(t, "path", "feature", "k", "n_left", "n_right"), t)
        nxt = nxt.filter(side_n >= F.lit(float(params.min_samples_leaf)))
        nxt = nxt.select(t, F.concat(F.col("path"), F.when(go_right, F.lit("1")).otherwise(F.lit("0"))).alias("path"), "bins", "w", "y")
        level = cut_lineage(nxt)
    if for_tasks or not grown:
        grown.append(grow_in_tasks(reduce(DataFrame.unionByName, for_tasks or [level]).withColumn("weights", F.array("w")), params, width, t, n_for_tasks, center))
    nodes = cut_lineage(reduce(DataFrame.unionByName, grown))
    return nodes.join(thresholds.select(t, "feature", "k", "threshold"), [t, "feature", "k"], "left").select(
        t, "path", "depth", "n", "mean", "loss", "feature", "threshold", "split_loss")


def packed_trees(nodes: DataFrame, keys: Sequence[str], tree_key: str) -> DataFrame:
    """One row per ``keys`` with ``trees``: for each of its trees, an array of its nodes.

    A node has its mean, feature and threshold and the positions of its children in the array, counted
    from 1; where a side has no node, the position is 0.  The root comes first.
    """
    at = F.row_number().over(Window.partitionBy(*keys, tree_key).orderBy("path"))
    placed = nodes.select(*keys, tree_key, "path", "mean", "feature", "threshold", at.cast("int").alias("_at"))
    parent, side = F.expr("left(path, length(path) - 1)"), F.right("path", F.lit(1))
    child = placed.select(*keys, tree_key, parent.alias("path"), side.alias("_side"), F.col("_at").alias("_child"))
    child = child.groupBy(*keys, tree_key, "path").agg(*[F.max(F.when(F.col("_side") == s, F.col("_child"))).alias(n) for s, n in (("0", "left"), ("1", "right"))])
    whole = placed.join(child, [*keys, tree_key, "path"], "left").fillna(0, ["left", "right"])
    trees = whole.groupBy(*keys, tree_key).agg(F.array_sort(F.collect_list(F.struct("_at", "mean", "feature", "threshold", "left", "right"))).alias("_tree_nodes"))
    return trees.groupBy(*keys).agg(F.collect_list("_tree_nodes").alias("trees"))


def packed_mean(trees: Column, x: Column, depth: int) -> Column:
    """Mean prediction of :func:`packed_trees` of at most ``depth`` levels for the features ``x``, within the row."""

    def leaf(tree):
        def step(at, _):
            node = tree[at - 1]
            down = F.when(x[node["feature"]] >= node["threshold"], node["right"]).otherwise(node["left"])
            return F.when(node["feature"].isNull() | (down == 0), at).otherwise(down)

        return tree[F.aggregate(F.sequence(F.lit(1), F.lit(max(1, depth))), F.lit(1), step) - 1]["mean"]

    return F.aggregate(F.transform(trees, leaf), F.lit(0.0), lambda a, b: a + b) / F.size(trees)


def _placed(rows: pa.Table) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """The nodes of some trees in order, the places of their children (left, right; -1 if missing) and those of their roots."""
    of = rows.to_pandas().drop_duplicates(["tree_id", "path"]).sort_values(["tree_id", "path"], ignore_index=True)
    index = pd.MultiIndex.from_frame(of[["tree_id", "path"]])
    children = np.stack([index.get_indexer(pd.MultiIndex.from_arrays([of.tree_id, of.path + side])) for side in "01"])
    children[:, of.feature.isna()] = -1
    return of, children, np.flatnonzero(of.path == "r")


def _reached(x: np.ndarray, of: pd.DataFrame, children: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Tree x row: the place of the deepest node on the row's path."""
    feature, threshold = of.feature.fillna(0).to_numpy(int), of.threshold.to_numpy(float)
    at = np.repeat(roots[:, None], len(x), axis=1)
    while True:
        value = x[np.arange(len(x)), feature[at]]
        # NaN is above every threshold; nothing else reaches a missing one
        right = (value >= threshold[at]) | np.isnan(value)
        down = children[right.astype(int), at]
        if (down < 0).all():
            return at
        at = np.where(down < 0, at, down)


def _by_trees(df: DataFrame, nodes: DataFrame, x: str, keep: Sequence[str], tell, extra: str, block: int, copies: bool) -> DataFrame:
    """``tell(nodes, reached)`` gives the columns ``extra`` (by row, or by tree and row) for each share of the rows and block of trees."""
    found = nodes.agg(F.count("*").alias("nodes"), F.countDistinct("tree_id").alias("trees"),
                      F.countDistinct(F.when(F.col("path") == "r", F.col("tree_id"))).alias("roots")).first()
    if found.nodes == 0:
        raise ValueError("no stored trees")
    if found.roots < found.trees:
        raise ValueError("a stored tree has no root node")
    schema = T.StructType([*df.select(*keep).schema, *T.StructType.fromDDL(extra)])
    kinds = to_arrow_schema(schema)

    def score(trees: pa.Table, pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, children, roots = _placed(trees)
        step = max(1, REACHED_AT_ONCE // len(roots))
        for piece in pieces:
            for start in range(0, len(piece), step):
                part = piece.slice(start, step)
                values = pc.fill_null(part.column("_x").flatten(), -np.inf).to_numpy(zero_copy_only=False)
                columns = tell(of, _reached(values.reshape(len(part), -1), of, children, roots))
                row = pa.array(np.arange(len(columns[0])) % len(part))
                told = pa.table([*[part.column(k).take(row) for k in keep], *columns], kinds.names)
                yield from told.cast(kinds).to_batches()

    shared = nodes.select(F.col("tree_id").cast("int").alias("tree_id"), "path", F.col("mean").cast("double").alias("mean"), "feature", F.col("threshold").cast("double").alias("threshold"))
    return meet(df.select(*keep, F.col(x).alias("_x")), shared, "tree_id", -(-found.nodes // block), score, schema, copies)


def route_rows(df: DataFrame, nodes: DataFrame, x: str = "pixels", keep: Sequence[str] = ("scan_id",), block: int = NODES_AT_ONCE,
               copies: bool = False) -> DataFrame:
    """(keep..., tree_id, path, prediction) for every row and stored tree: the deepest existing node on the row's path and its mean.

    A row goes right where its feature is at least the threshold, and stays where that side has no node. A task gets a
    share of the rows and the trees of about ``block`` nodes, so the trees never pass through the driver; a single tree has
    to fit one task. All rows have equally many features; a missing one goes left. The first column of ``keep``
    identifies a row; with ``copies``, one of the rows that are equal in it is kept. A tree without a root, or no tree at
    all, is an error.
    """
    def tell(of, at):
        at = pa.array(at.ravel())
        return [pa.array(of[c]).take(at) for c in ("tree_id", "path", "mean")]

    return _by_trees(df, nodes, x, keep, tell, "tree_id int, path string, prediction double", block, copies)


def forest_mean(df: DataFrame, nodes: DataFrame, x: str = "pixels", keep: Sequence[str] = ("scan_id",), block: int = NODES_AT_ONCE,
                copies: bool = False) -> DataFrame:
    """(keep..., prediction, n_trees): the unweighted mean of what :func:`route_rows` predicts; tasks add up their trees first."""
    def tell(of, at):
        return [pa.array(of["mean"].to_numpy()[at].sum(axis=0)), pa.array(np.full(at.shape[1], len(at)))]

    sums = _by_trees(df, nodes, x, keep, tell, "total double, trees int", block, copies)
    return sums.groupBy(*keep).agg((F.sum("total") / F.sum("trees")).alias("prediction"), F.sum("trees").cast("int").alias("n_trees"))
