"""Trees: thresholds, growth rules, the level-wise fit against a direct recursive one, and scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sylva.operators import trees as TR
from sylva.plans import trees
from sylva.plans.trees import NODE_COLUMNS, fit_single_tree


def rows(spark, x, y, w=None):
    data = [(i, [float(v) for v in xi], float(yi)) + (() if w is None else (int(w[i]),)) for i, (xi, yi) in enumerate(zip(x, y))]
    schema = "id bigint, x array<double>, y double" + ("" if w is None else ", weight int")
    return spark.createDataFrame(data, schema)


def nodes_by_path(df):
    return {r["path"]: r for r in df.collect()}


def test_thresholds_of_0_to_20(spark):
    x = np.arange(21.0)[:, None]
    thr = TR.split_candidates(rows(spark, x, np.zeros(21)).withColumn("_t", F.lit(0)), ["_t"], "x")
    assert [r["threshold"] for r in thr.orderBy("k").collect()] == [float(k) for k in range(1, 20)]


def test_percentiles_match_numpy_linear(spark):
    rng = np.random.default_rng(11)
    x = np.round(rng.normal(size=(777, 2)) * 3, 1)
    thr = TR.split_candidates(rows(spark, x, np.zeros(777)).withColumn("_t", F.lit(0)), ["_t"], "x").collect()
    for j in range(2):
        got = sorted(r["threshold"] for r in thr if r["feature"] == j)
        exp = sorted(set(np.percentile(x[:, j], [5 * k for k in range(1, 20)], method="linear")))
        assert np.allclose(got, exp, atol=1e-12)


def test_weighted_percentiles_equal_repeated_rows(spark):
    rng = np.random.default_rng(12)
    x = rng.integers(0, 30, size=(200, 1)).astype(float)
    w = rng.integers(1, 4, 200)
    a = TR.split_candidates(rows(spark, x, np.zeros(200), w).withColumn("_t", F.lit(0)), ["_t"], "x", weight="weight").collect()
    rep = np.repeat(x, w, axis=0)
    b = TR.split_candidates(rows(spark, rep, np.zeros(len(rep))).withColumn("_t", F.lit(0)), ["_t"], "x").collect()
    assert sorted(r["threshold"] for r in a) == sorted(r["threshold"] for r in b)


def test_small_side_keeps_parent_mean(spark):
    x = np.arange(21.0)[:, None]
    y = (x[:, 0] >= 18).astype(float)
    nodes = nodes_by_path(fit_single_tree(rows(spark, x, y), TR.TreeParams("logloss"), 1))
    root = nodes["r"]
    assert root["mean"] == pytest.approx(1 / 7) and root["loss"] == pytest.approx(0.410116, abs=1e-6)
    assert root["threshold"] == 18.0
    assert nodes["r0"]["mean"] == 0.0 and "r1" not in nodes
    leaf1 = nodes_by_path(fit_single_tree(rows(spark, x, y), TR.TreeParams("logloss", min_samples_leaf=1), 1))
    assert leaf1["r1"]["mean"] == 1.0


def test_regression_tree_and_no_split(spark):
    x = np.arange(21.0)[:, None]
    y = np.where(x[:, 0] >= 10, 5.0, 1.0)
    nodes = nodes_by_path(fit_single_tree(rows(spark, x, y), TR.TreeParams("l2"), 1))
    assert nodes["r"]["mean"] == pytest.approx(3.095238, abs=1e-6)
    assert nodes["r"]["loss"] == pytest.approx(1.412609, abs=1e-6)
    assert nodes["r"]["threshold"] == 10.0
    assert nodes["r0"]["mean"] == pytest.approx(1.0) and nodes["r1"]["mean"] == pytest.approx(5.0)
    stump = nodes_by_path(fit_single_tree(rows(spark, x, y), TR.TreeParams("l2", max_depth=0), 1))
    assert list(stump) == ["r"] and stump["r"]["mean"] == pytest.approx(3.095238, abs=1e-6)


def entropy(m):
    return 0.0 if m <= 0 or m >= 1 else -(m * np.log(m) + (1 - m) * np.log(1 - m))


def direct_tree(x, y, max_depth, min_split, min_leaf):
    """A plain recursive tree with the same rules, for comparison."""
    thr = [sorted(set(np.percentile(x[:, j], [5 * k for k in range(1, 20)], method="linear"))) for j in range(x.shape[1])]
    out = {}

    def grow(idx, path):
        n, m = len(idx), y[idx].mean()
        loss = entropy(m)
        node = {"n": n, "mean": m, "loss": loss, "feature": None, "threshold": None}
        out[path] = node
        if n < max(min_split, min_leaf) or len(path) - 1 >= max_depth or loss <= 0:
            return
        best = None
        for j in range(x.shape[1]):
            for t in thr[j]:
                right = x[idx, j] >= t
                nr = right.sum()
                nl = n - nr
                if nl == 0 or nr == 0:
                    continue
                sl = (nl * entropy(y[idx][~right].mean()) + nr * entropy(y[idx][right].mean())) / n
                key = (round(sl / loss, 10), j, t)
                if key[0] < 1 and (best is None or key < best[0]):
                    best = (key, sl, right)
        if best is None:
            return
        (_, j, t), sl, right = best
        node.update(feature=j, threshold=t, split_loss=sl)
        if (~right).sum() >= min_leaf:
            grow(idx[~right], path + "0")
        if right.sum() >= min_leaf:
            grow(idx[right], path + "1")

    grow(np.arange(len(y)), "r")
    return out


@pytest.mark.parametrize("task_rows", [150, 100_000])
def test_levels_and_tasks_equal_recursive(spark, task_rows):
    rng = np.random.default_rng(21)
    x = rng.integers(0, 17, size=(600, 5)).astype(float)
    y = ((x[:, 0] + x[:, 1] - x[:, 2] + rng.normal(0, 4, 600)) > 14).astype(float)
    got = nodes_by_path(fit_single_tree(rows(spark, x, y), TR.TreeParams("logloss", 4, 20, 10, task_rows=task_rows), 5))
    exp = direct_tree(x, y, 4, 20, 10)
    assert set(got) == set(exp)
    for p, e in exp.items():
        g = got[p]
        assert g["n"] == e["n"] and g["mean"] == pytest.approx(e["mean"]) and g["loss"] == pytest.approx(e["loss"])
        assert g["feature"] == e["feature"]
        if e["threshold"] is not None:
            assert g["threshold"] == pytest.approx(e["threshold"]) and g["split_loss"] == pytest.approx(e["split_loss"])


def stored(spark, nodes):
    return spark.createDataFrame(nodes, "tree_id int, path string, mean double, feature int, threshold double")


def test_forest_mean_equals_members(spark):
    nodes = [
        {"tree_id": 0, "path": "r", "mean": 0.2, "feature": 0, "threshold": 1.0},
        {"tree_id": 0, "path": "r1", "mean": 0.9, "feature": None, "threshold": None},
        {"tree_id": 1, "path": "r", "mean": 0.4, "feature": 1, "threshold": 0.5},
        {"tree_id": 1, "path": "r0", "mean": 0.1, "feature": None, "threshold": None},
        {"tree_id": 1, "path": "r1", "mean": 0.7, "feature": None, "threshold": None},
    ]
    trees = stored(spark, nodes)
    df = spark.createDataFrame([(1, [2.0, 0.0]), (2, [0.0, 1.0])], "scan_id bigint, pixels array<double>")
    members = {(r["scan_id"], r["tree_id"]): r["prediction"] for r in TR.route_rows(df, trees).collect()}
    assert members == {(1, 0): 0.9, (1, 1): 0.1, (2, 0): 0.2, (2, 1): 0.7}
    mean = {r["scan_id"]: r["prediction"] for r in TR.forest_mean(df, trees).collect()}
    assert mean[1] == pytest.approx(0.5) and mean[2] == pytest.approx(0.45)


@pytest.mark.parametrize("score", [TR.route_rows, TR.forest_mean])
def test_tree_without_root_is_an_error(spark, score):
    df = spark.createDataFrame([(1, [2.0])], "scan_id bigint, pixels array<double>")
    leaf = {"mean": 0.1, "feature": None, "threshold": None}
    for nodes in ([], [{"tree_id": 0, "path": "r", **leaf}, {"tree_id": 1, "path": "r0", **leaf}]):
        with pytest.raises(ValueError):
            score(df, stored(spark, nodes))


def test_forest_nodes_have_weighted_counts(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 10, size=(300, 3)).astype(float)
    y = (x[:, 0] > 5).astype(float)
    from sylva.operators.prepare import bootstrap_weights

    df = bootstrap_weights(rows(spark, x, y), 3, "id")
    thr = TR.split_candidates(df, ["tree_id"], "x", weight="weight")
    nodes = TR.grow_trees(df, thr, TR.TreeParams("logloss", 2, 20, 10, max_features=2), 3, weight="weight")
    roots = {r["tree_id"]: r["n"] for r in nodes.filter("path = 'r'").collect()}
    sums = {r["tree_id"]: r["s"] for r in df.groupBy("tree_id").agg(F.sum("weight").alias("s")).collect()}
    assert roots == sums
    assert set(NODE_COLUMNS) <= set(nodes.columns)


@pytest.mark.parametrize("loss", ["logloss", "l2"])
def test_weighted_trees_do_not_depend_on_where_they_grow(spark, loss):
    from sylva.operators.prepare import bootstrap_weights

    rng = np.random.default_rng(17)
    x = rng.integers(0, 12, size=(400, 6)).astype(float)
    y = ((x[:, 0] + rng.normal(0, 3, 400)) > 6).astype(float)
    df = bootstrap_weights(rows(spark, x, y), 3, "id")
    thr = TR.split_candidates(df, ["tree_id"], "x", weight="weight")
    grown = []
    for task_rows in (0, 100_000):
        params = TR.TreeParams(loss, 2, 20, 5, max_features=3, task_rows=task_rows)
        grown.append({(r["tree_id"], r["path"]): r for r in TR.grow_trees(df, thr, params, 6, weight="weight").collect()})
    assert grown[0].keys() == grown[1].keys() and len(grown[0]) > 10
    for key, node in grown[0].items():
        other = grown[1][key]
        assert (node["n"], node["feature"], node["threshold"]) == (other["n"], other["feature"], other["threshold"])
        assert node["loss"] == pytest.approx(other["loss"], abs=1e-12) and node["mean"] == pytest.approx(other["mean"])


def test_forest_from_weight_arrays_equals_one_from_copied_rows(spark):
    from sylva.operators.prepare import bootstrap_weight_array, bootstrap_weights

    rng = np.random.default_rng(19)
    x = rng.integers(0, 12, size=(400, 4)).astype(float)
    df = rows(spark, x, (x[:, 0] + rng.normal(0, 3, 400) > 6).astype(float)).withColumn("_t", F.lit(0))
    thr = TR.split_candidates(df, ["_t"], "x")
    binned = TR.bin_rows(df, thr, "_t", 4)
    params = TR.TreeParams("logloss", None, 20, 5)
    whole = binned.select("_t", F.lit("r").alias("path"), "bins", "y", bootstrap_weight_array(3).alias("weights"))
    one = {(r["_t"], r["path"]): (r["n"], r["feature"], r["k"]) for r in TR.grow_in_tasks(whole, params, 4, "_t", 1).collect()}
    copied = bootstrap_weights(binned, 3).select(F.col("tree_id").alias("_t"), F.lit("r").alias("path"), "bins", "y", F.array("weight").alias("weights"))
    many = {(r["_t"], r["path"]): (r["n"], r["feature"], r["k"]) for r in TR.grow_in_tasks(copied, params, 4, "_t", 3).collect()}
    assert one == many and {t for t, _ in one} == {0, 1, 2} and len(one) > 10


def _brute_route(nodes, x):
    """Walk one row down one tree in plain Python: the deepest existing node on its path."""
    by = {n["path"]: n for n in nodes}
    path = "r"
    while by[path]["feature"] is not None:
        nxt = path + ("1" if x[by[path]["feature"]] >= by[path]["threshold"] else "0")
        if nxt not in by:
            break
        path = nxt
    return path, by[path]["mean"]


@pytest.mark.parametrize("block", [1, 200_000])
def test_routing_equals_brute_force(spark, block):
    # Two made-up trees: tree 0 has a split whose left side got no child (the row keeps the parent's mean).
    nodes = [
        {"tree_id": 0, "path": "r", "mean": 0.5, "feature": 0, "threshold": 1.0},
        {"tree_id": 0, "path": "r1", "mean": 0.8, "feature": 1, "threshold": 2.0},
        {"tree_id": 0, "path": "r10", "mean": 0.6, "feature": None, "threshold": None},
        {"tree_id": 0, "path": "r11", "mean": 0.95, "feature": None, "threshold": None},
        {"tree_id": 1, "path": "r", "mean": 0.4, "feature": 1, "threshold": 0.5},
        {"tree_id": 1, "path": "r0", "mean": 0.1, "feature": None, "threshold": None},
        {"tree_id": 1, "path": "r1", "mean": 0.7, "feature": 0, "threshold": 3.0},
        {"tree_id": 1, "path": "r11", "mean": 0.9, "feature": None, "threshold": None},
    ]
    xs = [[2.0, 0.0], [0.0, 1.0], [2.0, 5.0], [1.0, 2.0], [3.0, 0.5], [-1.0, -1.0], [5.0, 9.0]]
    df = spark.createDataFrame([*enumerate(xs)], "scan_id bigint, pixels array<double>")
    trees = stored(spark, nodes)
    brute = {(i, t): _brute_route([n for n in nodes if n["tree_id"] == t], x) for i, x in enumerate(xs) for t in (0, 1)}
    routed = TR.route_rows(df, trees, block=block).collect()
    assert len(routed) == len(brute) and {(r.scan_id, r.tree_id): (r.path, r.prediction) for r in routed} == brute
    halves = {i: pytest.approx((brute[i, 0][1] + brute[i, 1][1]) / 2) for i in range(len(xs))}
    means = TR.forest_mean(df, trees, block=block).collect()
    assert len(means) == len(xs) and {r.scan_id: r.prediction for r in means} == halves and {r.n_trees for r in means} == {2}
    packed = df.crossJoin(TR.packed_trees(trees.withColumn("g", F.lit(0)), ["g"], "tree_id"))
    assert {r[0]: r[1] for r in packed.select("scan_id", TR.packed_mean(F.col("trees"), F.col("pixels"), 2)).collect()} == halves


def test_a_missing_value_goes_left_and_nan_goes_right(spark):
    leaf = {"tree_id": 7, "feature": None, "threshold": None}
    nodes = [{"tree_id": 7, "path": "r", "mean": 0.5, "feature": 0, "threshold": 1.0}, {"path": "r0", "mean": 0.0, **leaf}, {"path": "r1", "mean": 1.0, **leaf}]
    df = spark.createDataFrame([("a", [None]), ("b", [float("nan")])], "scan_id string, pixels array<double>")
    assert {(r.scan_id, r.path) for r in TR.route_rows(df, stored(spark, nodes)).collect()} == {("a", "r0"), ("b", "r1")}


def test_trees_of_thousands_of_nodes(spark):
    """A whole tree of 13 levels tells the interval that a value lies in."""
    depth = 12
    paths = [format(k, f"0{d}b") if d else "" for d in range(depth + 1) for k in range(1 << d)]
    middle = lambda p: (int(p or "0", 2) + 0.5) * 2.0 ** (depth - len(p))
    nodes = [(0, "r" + p, middle(p), 0 if len(p) < depth else None, middle(p) if len(p) < depth else None) for p in paths]
    df = spark.range(1 << depth).select(F.col("id").alias("scan_id"), F.array(F.col("id") + F.lit(0.0)).alias("pixels"))
    rows = TR.route_rows(df, stored(spark, nodes)).collect()
    assert len(rows) == 1 << depth and all(r.prediction == r.scan_id + 0.5 for r in rows)


@pytest.mark.parametrize("limit", [0, TR.BROADCAST_BYTES])
def test_bins_count_the_thresholds_up_to_a_value(spark, limit):
    """NaN is above every number, and a missing value is at no threshold."""
    rng = np.random.default_rng(11)
    x = rng.integers(0, 7, size=(200, 4)).astype(float)
    x[3, 1] = np.nan
    df = rows(spark, x, np.zeros(200)).withColumn("_t", F.lit(0))
    # a row whose feature array holds a NULL element
    df = df.unionByName(spark.createDataFrame([(999, [1.0, None, 2.0, 3.0], 0.0, 0)], "id bigint, x array<double>, y double, _t int"))
    thr = TR.split_candidates(df.filter("id < 999"), ["_t"], "x")
    found = {r["id"]: list(r["bins"]) for r in TR.bin_rows(df, thr, "_t", 4, limit=limit).collect()}
    steps = [[r["threshold"] for r in thr.filter(F.col("feature") == j).collect()] for j in range(4)]
    reached = lambda v, t: v is not None and (np.isnan(v) or t <= v)
    assert found == {r["id"]: [sum(reached(v, t) for t in steps[j]) for j, v in enumerate(r["x"])] for r in df.collect()}


def test_joins_to_few_and_many_nodes_agree(spark):
    level = spark.range(300).select(F.lit(0).alias("t"), F.when(F.col("id") < 250, "r0").otherwise("r1").alias("path"),
                                    F.array("id").alias("bins"), F.col("id").cast("double").alias("y"))
    nodes = spark.createDataFrame([(0, "r0", 7)], "t int, path string, feature int")
    few, many = (sorted(map(tuple, TR.join_nodes(level, nodes, "t", limit).collect())) for limit in (1, 0))
    assert few == many and len(few) == 250


def test_squared_loss_tree_stops_at_pure_nodes(spark):
    # y is fully determined by x0 >= 5; after the first split both sides hold one label value only.
    # Centring by the overall mean leaves rounding noise in their squared error, which must not open them.
    n = 300
    x = np.array([[float(i % 10), float((7 * i) % 13)] for i in range(n)])
    y = (x[:, 0] >= 5).astype(float) * 0.7 + 0.1
    thr = TR.split_candidates(rows(spark, x, y).withColumn("_t", F.lit(0)), ["_t"], "x")
    nodes = TR.grow_trees(rows(spark, x, y).withColumn("_t", F.lit(0)), thr, TR.TreeParams("l2", None, 20, 10), 2, "_t")
    paths = sorted(r["path"] for r in nodes.collect())
    assert paths == ["r", "r0", "r1"]


def test_routed_scans_are_dealt_once(spark, small_dir, capsys):
    trees.route_rows(spark, small_dir).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_no_value_reaches_a_missing_threshold(spark):
    nodes = spark.createDataFrame([(0, "r", 0.5, 0, None), (0, "r0", 0.1, None, None), (0, "r1", 0.9, None, None)],
                                  "tree_id int, path string, mean double, feature int, threshold double")
    rows = spark.createDataFrame([(1, [3.0])], "scan_id long, pixels array<double>")
    assert [r["path"] for r in TR.route_rows(rows, nodes).collect()] == ["r0"]
