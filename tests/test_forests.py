"""Trees and forests on the small tables against recursive trees in NumPy, with the jobs' default parameters."""

import hashlib
import math

import numpy as np
import pytest

from sylva.operators import descent, forests
from sylva.operators.descent import store_blocks
from sylva.operators.forests import tree_cuts
from sylva.operators.trees import TreeParams
from sylva.plans import trees
from tests.test_fits import auc, draw

CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(20)])


def scans(spark, folder):
    pdf = spark.read.parquet(f"{folder}/digit_scans.parquet").toPandas().drop_duplicates("scan_id")
    good = [p is not None and len(p) == 64 and np.isfinite(p).all() and d is not None and 0 <= d <= 9 for p, d in zip(pdf.pixels, pdf.digit)]
    pdf = pdf[good]
    return pdf.scan_id.to_numpy(), np.stack(pdf.pixels), pdf.digit.to_numpy()


def draws(ids, tree):
    return np.searchsorted(CDF, [draw(5, "boot", tree, i) for i in ids], "right")


def percentiles(x):
    return [np.unique(np.percentile(column, np.arange(5, 100, 5))) for column in x.T]


def midpoints(x):
    return [(v[1:] + v[:-1]) / 2 for v in map(np.unique, x.T)]


def loss(y, kind):
    if kind == "l2":
        return math.sqrt(0.5 * y.var())
    p = y.mean()
    return 0.0 if p in (0, 1) else -p * math.log(p) - (1 - p) * math.log(1 - p)


def split_loss(a, b, kind):
    parts = [(len(s) * (loss(s, kind) ** 2 if kind == "l2" else loss(s, kind))) for s in (a, b)]
    mean = sum(parts) / (len(a) + len(b))
    return math.sqrt(mean) if kind == "l2" else mean


def recursive_tree(x, y, kind, depth, features, cuts=None, exact=False, path="r"):
    """{path: (n, mean, feature, threshold)} of a tree on examples repeated as often as they are drawn."""
    own, best = loss(y, kind), None
    if len(y) >= 20 and len(path) <= depth and own > 1e-9:
        here = midpoints(x) if exact else cuts
        for f in features(path):
            for t in here[f]:
                right = x[:, f] >= t
                if min(right.sum(), (~right).sum()) < (10 if exact else 1):
                    continue
                found = split_loss(y[~right], y[right], kind)
                if found < own * (1 - 1e-9) and (best is None or found < best[0] * (1 - 1e-9)):
                    best = found, f, t
    nodes = {path: (len(y), y.mean(), *(best[1:] if best else (None, None)))}
    if best:
        right = x[:, best[1]] >= best[2]
        for side, of in (("0", ~right), ("1", right)):
            if of.sum() >= 10:
                nodes |= recursive_tree(x[of], y[of], kind, depth, features, cuts, exact, path + side)
    return nodes


def predict(nodes, x):
    def one(v):
        path = "r"
        while nodes[path][2] is not None and (down := path + str(int(v[nodes[path][2]] >= nodes[path][3]))) in nodes:
            path = down
        return nodes[path][1]

    return np.array([one(v) for v in x])


def subset(tree, width=64, k=12):
    hashed = lambda path, f: hashlib.md5(f"5:feat:{tree}:{path}:{f}".encode()).hexdigest()[:8]
    return lambda path: sorted(sorted(range(width), key=lambda f: (hashed(path, f), f))[:k])


def assert_nodes(found, expected):
    assert {r.path for r in found} == expected.keys()
    for r in found:
        n, mean, feature, threshold = expected[r.path]
        assert (r.n, r.feature) == (n, feature) and np.isclose(r["mean"], mean)
        assert r.threshold == threshold or np.isclose(r.threshold, threshold)


def log_loss(y, p):
    p = np.clip(p, 1e-9, 1 - 1e-9)
    return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))


def test_forest_nodes(spark, small_dir):
    ids, x, digit = scans(spark, small_dir)
    found = trees.fit_forest(spark, small_dir).collect()
    assert {r.tree_id for r in found} == set(range(50))
    for tree in (0, 31):
        times = draws(ids, tree)
        tx, ty = np.repeat(x, times, axis=0), np.repeat(digit == 0, times).astype(float)
        assert_nodes([r for r in found if r.tree_id == tree], recursive_tree(tx, ty, "logloss", 4, subset(tree), percentiles(tx)))
    assert trees.train_digit_forest(spark, small_dir, n_trees=2).count() == len([r for r in found if r.tree_id < 2])


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_single_trees(spark, folder, request):
    folder = request.getfixturevalue(folder)
    _, x, digit = scans(spark, folder)
    every = lambda width: lambda path: range(width)
    assert_nodes(trees.fit_probability_tree(spark, folder).collect(), recursive_tree(x, (digit == 0).astype(float), "logloss", 6, every(64), percentiles(x)))
    loans = trees.finite_feature_loans(spark.read.parquet(f"{folder}/loan_records.parquet")).toPandas()
    lx, ly = np.stack(loans.features), loans.recovered.to_numpy()
    assert_nodes(trees.fit_regression_tree(spark, folder).collect(), recursive_tree(lx, ly, "l2", 4, every(5), percentiles(lx)))


def test_forest_report(spark, small_dir):
    ids, x, digit = scans(spark, small_dir)
    held = np.array([draw(5, "split", i) < 0.25 for i in ids])
    found = {r.target: r for r in trees.forest_holdout_report(spark, small_dir, n_trees=6).collect()}
    assert found.keys() == set(range(10))
    for target in (0, 8):
        scores = []
        for tree in range(6):
            times = draws(ids[~held], tree)
            tx, ty = np.repeat(x[~held], times, axis=0), np.repeat(digit[~held] == target, times).astype(float)
            scores.append(predict(recursive_tree(tx, ty, "logloss", 4, subset(tree), percentiles(tx)), x[held]))
        y, p, r = (digit[held] == target).astype(float), np.mean(scores, axis=0), found[target]
        assert r.n == held.sum() and np.isclose(r.base_rate, y.mean())
        assert np.isclose(r.log_loss, log_loss(y, p)) and np.isclose(r.norm_ll, 1 - log_loss(y, p) / loss(y, "logloss")) and np.isclose(r.roc_auc, auc(y, p.round(12)), atol=1e-6)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_tree_sources(spark, folder, request):
    folder = request.getfixturevalue(folder)
    ids, x, digit = scans(spark, folder)
    held = np.array([draw(5, "split", i) < 0.25 for i in ids])
    found = {(r.target, r.source): r for r in trees.compare_tree_sources(spark, folder).collect()}
    assert len(found) == 20
    for target in (0, 3):
        y = (digit == target).astype(float)
        for source in ("own", "library"):
            tree = recursive_tree(x[~held], y[~held], "logloss", 6, lambda path: range(64), percentiles(x[~held]), source == "library")
            p, r = predict(tree, x[held]), found[target, source]
            assert np.isclose(r.log_loss, log_loss(y[held], p)) and np.isclose(r.roc_auc, auc(y[held], p)), (target, source)


def test_cuts_of_drawn_examples(spark):
    """Exact percentiles for each tree, without telling every value of every tree."""
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.normal(size=5000), rng.integers(0, 4, 5000), np.full(5000, 2.5)])
    w = rng.poisson(1.0, (5000, 4))
    w[:, 3] = 0
    rows = spark.createDataFrame([(a.tolist(), 0.0, b.tolist()) for a, b in zip(x, w)], "x array<double>, y double, w array<tinyint>")
    told, sent = [], type(rows).mapInArrow
    with pytest.MonkeyPatch.context() as patch:
        blocks = store_blocks(rows, 3, weights="w")
        patch.setattr(type(rows), "mapInArrow", lambda self, *a: told.append(sent(self, *a)) or told[-1])
        cuts = tree_cuts(blocks, 3, 4)
    for tree in range(3):
        for feature, expected in enumerate(percentiles(np.repeat(x, w[:, tree], axis=0))):
            np.testing.assert_allclose(cuts[tree][feature], expected, rtol=1e-12)
    assert [len(c) for c in cuts[3]] == [0, 0, 0]
    assert sum(d.count() for d in told if "at" not in d.columns) < 5000


def test_cuts_of_few_values_need_one_pass(spark, monkeypatch):
    """No value is looked up again where every bucket holds a single one."""
    w = np.random.default_rng(3).poisson(1.0, (400, 2))
    rows = spark.createDataFrame([([float(i % 7), 1.0], 0.0, b.tolist()) for i, b in enumerate(w)], "x array<double>, y double, w array<tinyint>")
    blocks, told, sent = store_blocks(rows, 2, weights="w"), [], type(rows).mapInArrow
    monkeypatch.setattr(type(rows), "mapInArrow", lambda self, *a: told.append(a[1]) or sent(self, *a))
    cuts = tree_cuts(blocks, 2, 2)
    for tree in range(2):
        drawn = np.repeat([[i % 7, 1.0] for i in range(400)], w[:, tree], axis=0)
        assert all(np.allclose(found, expected) for found, expected in zip(cuts[tree], percentiles(drawn)))
    assert not [schema for schema in told if "times" in schema]


@pytest.mark.parametrize("loss", ["logloss", "l2"])
def test_nodes_of_few_and_of_many_examples(spark, monkeypatch, loss):
    """A forest is the same whether the features of its nodes are counted apart or together, and in pieces of any size."""
    rng = np.random.default_rng(4)
    x, w = rng.integers(0, 9, (900, 6)).astype(float), rng.poisson(1.0, (900, 3))
    y = (x[:, 0] + x[:, 1] > 8).astype(float) + (x[:, 2] > 4)
    rows = spark.createDataFrame([(a.tolist(), float(b), c.tolist()) for a, b, c in zip(x, y, w)], "x array<double>, y double, w array<tinyint>")
    blocks = store_blocks(rows, 6, weights="w")
    params, cuts, found = TreeParams(loss, 3, max_features=3), tree_cuts(blocks, 6, 3), []
    for apart, piece in ((0, 1 << 16), (1 << 30, 1 << 16), (40, 1)):
        monkeypatch.setattr(forests, "ROWS_APART", apart)
        monkeypatch.setattr(forests, "PIECE_ROWS", piece)
        forest = forests.grow(blocks, 6, cuts, params, None if loss == "l2" else [0.0, 1.0, 2.0])
        found.append([forest.there, forest.feature, *forest.values.values()])
    assert all(np.allclose(a, b, equal_nan=True) for other in found[1:] for a, b in zip(found[0], other))
    assert found[0][0].sum() > 3 * len(cuts)


@pytest.mark.parametrize("held", [1 << 21, 8])
def test_values_are_counted_once_a_task(spark, monkeypatch, held):
    """Blocks with the same values add up to the same tree, and are told as one where they fit."""
    monkeypatch.setattr(descent, "BLOCK_CELLS", 20)
    monkeypatch.setattr(forests, "HELD_COUNTS", held)
    rows = spark.createDataFrame([([float(i % 4), 1.0], float(i % 4 > 1)) for i in range(400)], "x array<double>, y double").coalesce(1)
    blocks, told, sent = store_blocks(rows, 2), [], type(rows).mapInArrow
    monkeypatch.setattr(type(rows), "mapInArrow", lambda self, *a: told.append(sent(self, *a)) or told[-1])
    forest = forests.grow_exact(blocks, 2, TreeParams("logloss", 1), [1.0])
    assert (forest.feature[0, 1], forest.values["threshold"][0, 1]) == (0, 1.5)
    assert forest.values["n"][0, 1:4].tolist() == [400, 200, 200]
    if held > 8:
        assert told[0].count() == 5
