"""Fitting jobs on the small tables with their default parameters, each against the same descent in NumPy."""

import datetime
import hashlib

import numpy as np
import pyarrow as pa
import pytest

from sylva.operators import linear as L
from sylva.operators import descent
from sylva.operators.descent import descend, part_scaling, read_blocks, store_blocks
from sylva.plans import fits
from tests.test_linear import numpy_descent


def draw(*key):
    return int(hashlib.md5(":".join(map(str, key)).encode()).hexdigest()[:8], 16) / 2**32


def scaled(x, by):
    mean, sd = by.mean(axis=0), by.std(axis=0)
    return np.where(sd > 0, (x - mean) / np.where(sd > 0, sd, 1), 0)


def split_arrays(rows):
    """Training and holdout arrays, scaled by the training rows."""
    pdf = rows.select("x", "y", "split").toPandas()
    x, y, train = np.stack(pdf.x), pdf.y.to_numpy(), (pdf.split == "train").to_numpy()
    z = scaled(x, x[train])
    return z[train], y[train], z[~train], y[~train]


def log_loss(y, z, w, b):
    p = np.clip(1 / (1 + np.exp(-(z @ w + b))), 1e-9, 1 - 1e-9)
    return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))


def auc(y, score):
    pos, neg = score[y == 1], score[y == 0]
    return np.mean((pos[:, None] > neg) + 0.5 * (pos[:, None] == neg)) if len(pos) and len(neg) else None


def test_elastic_logistic_matches_numpy_and_has_zeros(spark, small_dir):
    x, y, _, _ = split_arrays(fits.digit_training_rows(spark, small_dir))
    w, b = numpy_descent(x, y, "logloss", 1.0, 4, l1=0.01, l2=0.001)
    found = {r.feature: r for r in fits.fit_elastic_logistic(spark, small_dir, epochs=4, l1=0.01, l2=0.001).collect()}
    assert np.allclose([found[j].weight for j in range(64)], w, atol=1e-9) and np.isclose(found[-1].weight, b)
    assert {j for j in range(64) if found[j].is_zero} == set(np.flatnonzero(w == 0))


def test_scaled_fit_history_and_report_agree(spark, small_dir):
    """The stored model, its history and the one-row report describe the same fit."""
    x, y, hx, hy = split_arrays(fits.digit_training_rows(spark, small_dir))
    history = fits.training_history(spark, small_dir).orderBy("epoch").collect()
    assert [r.epoch for r in history] == [0, 1, 2, 4, 8, 9]
    for r in history:
        w, b = numpy_descent(x, y, "logloss", 1.0, r.epoch + 1)
        assert np.isclose(r.bias, b) and np.isclose(r.holdout_loss, log_loss(hy, hx, w, b))
        rate = hy.mean()
        assert np.isclose(r.normalized_loss, 1 + r.holdout_loss / (rate * np.log(rate) + (1 - rate) * np.log(1 - rate)))
    model = {r.feature: r.weight for r in fits.fit_standardized(spark, small_dir).collect()}
    assert np.allclose([model[j] for j in range(64)], w) and np.isclose(model[-1], b)
    report = fits.evaluate_model(spark, small_dir, holdout=0.2).first()
    assert np.isclose(report.log_loss, log_loss(hy, hx, w, b)) and np.isclose(report.roc_auc, auc(hy, hx @ w + b))
    assert np.isclose(report.train_log_loss, log_loss(y, x, w, b)) and np.isclose(report.train_roc_auc, auc(y, x @ w + b))


def test_digit_models(spark, small_dir):
    """The written model of the end-to-end job, and one-vs-rest models that share their passes."""
    x, y, _, _ = split_arrays(fits.digit_training_rows(spark, small_dir, fraction=0.25))
    w, b = numpy_descent(x, y, "logloss", 1.0, 10)
    model = {r.feature: r.weight for r in fits.train_digit_logistic(spark, small_dir).collect()}
    assert np.allclose([model[j] for j in range(64)], w) and np.isclose(model[-1], b)
    found = {(r.target, r.feature): r.weight for r in fits.fit_one_vs_rest(spark, small_dir).collect()}
    assert len(found) == 650
    for target in (0, 7):
        pdf = fits.digit_training_rows(spark, small_dir, target).toPandas()
        x = np.stack(pdf.x)
        w, b = numpy_descent(scaled(x, x), pdf.y.to_numpy(), "logloss", 1.0, 10, l2=0.0001)
        assert np.allclose([found[target, j] for j in range(64)], w) and np.isclose(found[target, -1], b)


def test_small_batch_fits(spark, small_dir):
    """One pass of single-row steps over the training scans in their shuffled order."""
    pdf = fits.digit_training_rows(spark, small_dir).filter("split = 'train'").toPandas()
    order = np.array(sorted(range(len(pdf)), key=lambda i: (draw(5, "shuffle", 0, pdf.id[i]), pdf.id[i])))
    x, y = np.stack(pdf.x), pdf.y.to_numpy()
    for job, l1, l2 in ((fits.fit_logistic, 0, 0), (fits.fit_ridge, 0, 0.0001), (fits.fit_lasso_elastic, 0.001, 0.0001)):
        w, b = numpy_descent(x, y, "logloss", 0.02, 1, l1, l2, order, 1)
        found = {r.feature: r.weight for r in job(spark, small_dir).collect()}
        assert np.allclose([found[j] for j in range(64)], w) and np.isclose(found[-1], b)


def test_least_squares_by_batches(spark, small_dir):
    x, y, _, _ = split_arrays(fits.loan_training_rows(spark, small_dir, "recovered"))
    w, b = numpy_descent(x, y, "l2", 0.1, 5)  # all training loans fit one batch
    found = {r.feature: r for r in fits.fit_linear(spark, small_dir).collect()}
    assert np.allclose([found[j].weight for j in range(5)], w) and np.isclose(found[-1].weight, b)
    assert np.isclose(found[0].l2_loss, np.sqrt(0.5 * np.mean((x @ w + b - y) ** 2)))


def test_parts_and_classes(spark):
    """Models that learn from different parts, with penalties and classes of their own, equal single fits."""
    rng = np.random.default_rng(6)
    x, y, part = rng.normal(size=(300, 3)) * [1, 5, 0] + 2, rng.integers(0, 3, 300), rng.integers(0, 4, 300)
    rows = spark.createDataFrame([(v.tolist(), float(a), int(p)) for v, a, p in zip(x, y, part)], "x array<double>, y double, part int").repartition(3)
    uses = np.array([[1, 1, 0], [0, 1, 0], [1, 0, 0], [0, 1, 1]], float)
    l1, l2, classes = [0, 0.01, 0], [0.001, 0, 0], [0, 1, 2]
    models, _ = descend(store_blocks(rows, 3, part="part"), uses, part_scaling(rows, 3, uses, part="part"), "logloss", 0.5, 7, l1, l2, classes=classes)
    for k in range(3):
        of = uses[part, k] == 1
        w, b = numpy_descent(scaled(x[of], x[of]), (y[of] == k).astype(float), "logloss", 0.5, 7, l1[k], l2[k])
        assert np.allclose(models.weights[k], w) and np.isclose(models.bias[k], b)


def test_full_batch_needs_rows(spark):
    with pytest.raises(ValueError):
        L.fit_full_batch(spark.createDataFrame([], "z array<double>, y double"), 2)


def test_blocks_follow_the_last_row(spark, monkeypatch):
    """A task that gives a block while rows still arrive can stall, so each block has to know all rows of its task."""
    rows = spark.createDataFrame([([1.0, 2.0], 0.0)], "x array<double>, y double")
    seen, pack = [], type(rows).mapInArrow

    def watched(self, function, schema):
        batches = [pa.record_batch({"x": [[float(i), 0.5]] * 9, "y": [1.0] * 9, "part": pa.array([i] * 9, pa.int32()), "weights": pa.array([[i]] * 9, pa.list_(pa.int8()))}) for i in range(4)]
        left = iter(batches)
        for block in function(left):
            seen.append(next(left, None))
            x, y, part, weights = next(read_blocks([block]))
            assert (x[:, 0] == part).all() and (x[:, 1] == 0.5).all() and (weights[:, 0] == part).all() and len(y) == len(x)
        return pack(self, function, schema)

    monkeypatch.setattr(type(rows), "mapInArrow", watched)
    monkeypatch.setattr(descent, "BLOCK_CELLS", 18)
    store_blocks(rows, 2)
    assert seen == [None] * 4
