"""Descent: update order and penalties, agreement with a NumPy fit, gradients against finite differences."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sylva.operators import linear as L


def rows(spark, x, y):
    return spark.createDataFrame([(i, [float(v) for v in xi], float(yi)) for i, (xi, yi) in enumerate(zip(x, y))], "id bigint, z array<double>, y double")


def numpy_descent(x, y, loss, rate, epochs, l1=0.0, l2=0.0, order=None, batch=None):
    w, b = np.zeros(x.shape[1]), 0.0
    batch = batch or len(y)
    for _ in range(epochs):
        idx = np.arange(len(y)) if order is None else order
        for s in range(0, len(y), batch):
            i = idx[s:s + batch]
            m = x[i] @ w + b
            p = 1 / (1 + np.exp(-m)) if loss == "logloss" else m
            r = p - y[i]
            w = w - rate * (r @ x[i]) / len(i)
            b = b - rate * r.mean()
            w = (1 - 2 * l2) * w
            w = np.sign(w) * np.maximum(0, np.abs(w) - l1)
    return w, b


def test_update_order_two_rows(spark):
    # (x, y) = (1, 2) then (2, 3): squared loss, batch 1, rate 0.1, l2 0.05, l1 0.01.
    w, b = np.zeros(1), 0.0
    for x, y in [(1.0, 2.0), (2.0, 3.0)]:
        r = (w[0] * x + b) - y
        w = w - 0.1 * r * x
        b = b - 0.1 * r
        w = (1 - 2 * 0.05) * w
        w = np.sign(w) * np.maximum(0, np.abs(w) - 0.01)
    assert w[0] == pytest.approx(0.5858) and b == pytest.approx(0.446)
    df = rows(spark, [[1.0], [2.0]], [2.0, 3.0])
    # The shuffled order of these two ids under seed 5, epoch 0 decides which row comes first.
    from sylva.operators.prepare import shuffle_positions

    order = [r["id"] for r in shuffle_positions(df, "id").orderBy("position").collect()]
    model = L.fit_minibatch(df, 1, "l2", 0.1, 1, 1, l1=0.01, l2=0.05)
    xs, ys = np.array([[1.0], [2.0]]), np.array([2.0, 3.0])
    ew, eb = numpy_descent(xs, ys, "l2", 0.1, 1, 0.01, 0.05, order=np.array(order), batch=1)
    assert model.weights[0] == pytest.approx(ew[0]) and model.bias == pytest.approx(eb)
    if order == [0, 1]:
        assert model.weights[0] == pytest.approx(0.5858) and model.bias == pytest.approx(0.446)


def test_full_batch_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 4))
    y = (x @ [1.0, -2.0, 0.5, 0.0] + rng.normal(size=300) > 0).astype(float)
    model = L.fit_full_batch(rows(spark, x, y), 4, "logloss", 1.0, 10, l2=0.001)
    ew, eb = numpy_descent(x, y, "logloss", 1.0, 10, l2=0.001)
    assert np.allclose(model.weights, ew, atol=1e-10) and model.bias == pytest.approx(eb, abs=1e-10)


def test_minibatch_sequential_matches_numpy(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(200, 3))
    y = (x[:, 0] > 0).astype(float)
    df = rows(spark, x, y)
    from sylva.operators.prepare import shuffle_positions

    model = L.fit_minibatch(df, 3, "logloss", 0.05, 16, 2, l1=0.001, l2=0.0001)
    w, b = np.zeros(3), 0.0
    for e in range(2):
        order = np.array([r["id"] for r in shuffle_positions(df, "id", epoch=e).orderBy("position").collect()])
        for s in range(0, 200, 16):
            i = order[s:s + 16]
            p = 1 / (1 + np.exp(-(x[i] @ w + b)))
            r = p - y[i]
            w = w - 0.05 * (r @ x[i]) / len(i)
            b = b - 0.05 * r.mean()
            w = (1 - 2 * 0.0001) * w
            w = np.sign(w) * np.maximum(0, np.abs(w) - 0.001)
    assert np.allclose(model.weights, w, atol=1e-12) and model.bias == pytest.approx(b, abs=1e-12)


def test_aggregate_batches_equal_sequential_batches(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(120, 2))
    y = x[:, 0] * 2 + 1
    df = rows(spark, x, y)
    a = L.fit_minibatch(df, 2, "l2", 0.1, 32, 2)
    b = L.fit_minibatch(df, 2, "l2", 0.1, 32, 2, aggregate_batch_rows=1)
    assert np.allclose(a.weights, b.weights, atol=1e-12) and a.bias == pytest.approx(b.bias, abs=1e-12)


@pytest.mark.parametrize("batch_size", [1, 7, 500])
@pytest.mark.parametrize("cells", [1, 1 << 22])
def test_maps_of_batches_equal_sequential_batches(spark, monkeypatch, batch_size, cells):
    """Also when the maps are multiplied two at a time."""
    monkeypatch.setattr(L, "MAP_CELLS", cells)
    rng = np.random.default_rng(9)
    x = rng.normal(size=(30, 2))
    df = rows(spark, x, x[:, 0] * 2 + 1 + rng.normal(size=30))
    one_by_one = L.fit_minibatch(df, 2, "l2", 0.1, batch_size, 2, l2=0.01)
    at_once = L.fit_least_squares(df, 2, 0.1, batch_size, 2, l2=0.01)
    assert np.allclose(at_once.weights, one_by_one.weights, atol=1e-12) and at_once.bias == pytest.approx(one_by_one.bias, abs=1e-12)
    with pytest.raises(ValueError):
        L.fit_least_squares(df.limit(0), 2)


def test_gradient_matches_finite_differences(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(50, 3))
    y = (rng.random(50) < 0.4).astype(float)
    w, b = np.array([0.3, -0.2, 0.1]), 0.05
    got = {r["feature"]: r["gradient"] for r in L.mean_gradient(rows(spark, x, y), L.LinearModel(tuple(w), b)).collect()}

    def loss(w, b):
        p = 1 / (1 + np.exp(-(x @ w + b)))
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    h = 1e-6
    for j in range(3):
        d = np.zeros(3)
        d[j] = h
        assert got[j] == pytest.approx((loss(w + d, b) - loss(w - d, b)) / (2 * h), abs=1e-6)
    assert got[-1] == pytest.approx((loss(w, b + h) - loss(w, b - h)) / (2 * h), abs=1e-6)


def test_squared_gradient_is_half_mse_gradient(spark):
    x = np.array([[1.0], [2.0], [3.0]])
    y = np.array([1.0, 2.0, 2.0])
    got = {r["feature"]: r["gradient"] for r in L.mean_gradient(rows(spark, x, y), L.LinearModel((0.5,), 0.1, "l2")).collect()}
    r = x[:, 0] * 0.5 + 0.1 - y
    assert got[0] == pytest.approx(np.mean(r * x[:, 0])) and got[-1] == pytest.approx(np.mean(r))


def test_lasso_gives_exact_zeros(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(100, 3))
    y = (x[:, 0] > 0).astype(float)
    model = L.fit_full_batch(rows(spark, x, y), 3, "logloss", 0.1, 3, l1=0.05)
    assert 0.0 in model.weights


def test_unknown_loss_and_l2_probability():
    with pytest.raises(ValueError):
        L.normalize_loss("hinge")
    assert L.normalize_loss(" LogLoss ") == "logloss"
    with pytest.raises(ValueError):
        L.LinearModel((1.0,), 0.0, "l2").probability(None)


def test_averaged_shards_come_near_the_least_squares_weights(spark):
    """Groups of unequal size, and one with fewer rows than shards; one or several tasks a group."""
    rng = np.random.default_rng(30)
    data = []
    for g, n in enumerate((900, 333, 5)):
        for i in range(n):
            x = rng.normal(size=2)
            data.append((g, i, [float(v) for v in x], float(2 * x[0] - x[1] + g)))
    df = spark.createDataFrame(data, "g int, id bigint, z array<double>, y double")
    for task_rows in (100_000, 300):
        models = L.fit_averaged_grouped(df, ["g"], 2, "l2", 0.05, 2, 60, shards=8, task_rows=task_rows)
        assert models.keys() == {(0,), (1,), (2,)}
        for g in (0, 1):
            assert np.allclose([*models[g,].weights, models[g,].bias], [2, -1, g], atol=0.02)
