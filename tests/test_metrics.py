"""Metric golden values and invariants."""

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sylva.functions.numeric import logit, sigmoid
from sylva.operators import metrics as M
from sylva.plans import scores


def frame(spark, labels, scores, extra=None):
    rows = [(i, float(y), float(s)) for i, (y, s) in enumerate(zip(labels, scores))]
    return spark.createDataFrame(rows, "id bigint, label double, score double")


def test_roc_curve_golden(spark):
    df = frame(spark, [0, 1, 0, 0, 1, 1, 0, 1], range(8))
    got = {r["rank"]: (r["tpr"], r["fpr"]) for r in M.roc_curve(df, [], "id").collect()}
    tpr = [0.25, 0.25, 0.5, 0.75, 0.75, 0.75, 1.0, 1.0]
    fpr = [0.0, 0.25, 0.25, 0.25, 0.5, 0.75, 0.75, 1.0]
    assert [got[i + 1] for i in range(8)] == list(zip(tpr, fpr))


def test_auc_golden_and_per_row(spark):
    df = frame(spark, [0, 1, 0, 0, 1, 1, 0, 1], range(8))
    assert M.roc_auc(df, []).first()["roc_auc"] == pytest.approx(0.6875)
    assert M.roc_auc_per_row(df, [], "id").first()["roc_auc"] == pytest.approx(0.6875)


def test_tied_scores_half_credit(spark):
    df = frame(spark, [0, 0, 1, 1], [0.2, 0.5, 0.5, 0.8])
    assert M.roc_auc(df, []).first()["roc_auc"] == pytest.approx(0.875)
    # Ties ordered by descending id put the positive (id 2) before the negative (id 1).
    assert M.roc_auc_per_row(df, [], "id").first()["roc_auc"] == pytest.approx(1.0)


def test_large_auc_against_pair_count(spark):
    rng = np.random.default_rng(11)
    s = np.round(rng.beta(2, 3, 7000), 3)  # rounding makes ties
    y = (rng.random(7000) < 0.2 + 0.5 * s).astype(float)
    pos, neg = s[y == 1], s[y == 0]
    expected = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    got = M.roc_auc(frame(spark, y, s), [], ranges=20).first()["roc_auc"]
    assert got == pytest.approx(expected, abs=1e-12)


def test_auc_invalid_groups(spark):
    positives = frame(spark, [1] * 7, [0.3, 0.3, 0.9, 0, 1, 0.5, 0.2])
    assert M.roc_auc(positives, []).first()["roc_auc"] is None
    with pytest.raises(PySparkException):
        M.roc_auc(positives, [], strict=True).collect()
    odd = frame(spark, [1, 0.5, 0, 1, -1, 1], [0.25, 0.5, 0.75, 0.1, 0.2, 0.9])
    assert M.label_check(odd, []).first()[:] == (3, 1, 2, 0, False)


def test_log_loss_golden(spark):
    df = spark.createDataFrame([(1.0, 0.9), (1.0, 0.8), (1.0, 0.7), (0.0, 0.6), (0.0, 0.5), (0.0, 0.4)], "label double, score double")
    assert M.log_loss(df, []).first()["log_loss"] == pytest.approx(0.4675738, abs=1e-7)


@pytest.mark.parametrize("score", [0.0, 1e-12, 3e-4, 0.25])
def test_clipping(spark, score):
    """A sure but wrong prediction costs no more than one at the trim."""
    df = spark.createDataFrame([(1.0, score), (0.0, 1.0 - score)], "label double, score double")
    assert M.log_loss(df, [], trim=1e-3).first()["log_loss"] == pytest.approx(-math.log(max(score, 1e-3)))


def test_normalized_log_loss_golden(spark):
    df = spark.createDataFrame([(1.0, 0.9), (1.0, 0.8), (1.0, 0.7), (1.0, 0.6), (1.0, 0.5), (0.0, 0.4)], "label double, score double")
    assert M.normalized_log_loss(df, []).first()["norm_ll"] == pytest.approx(0.1122266, abs=1e-7)


def test_normalized_log_loss_undefined_rate(spark):
    df = spark.createDataFrame([(1.0, 0.9), (1.0, 0.8)], "label double, score double")
    assert M.normalized_log_loss(df, []).first()["norm_ll"] is None


def test_logit_and_sigmoid(spark):
    df = spark.createDataFrame([(0.1,), (0.5,), (0.7,), (0.0,), (1.0,), (None,), (1.5,)], "p double")
    rows = df.select("p", logit(F.col("p")).alias("z")).select("p", "z", sigmoid(F.col("z")).alias("back")).collect()
    by = {r["p"]: r for r in rows}
    assert by[0.1]["z"] == pytest.approx(math.log(1 / 9))
    assert by[0.5]["z"] == pytest.approx(0.0)
    assert by[0.7]["z"] == pytest.approx(math.log(7 / 3))
    assert by[0.0]["z"] == float("-inf") and by[0.0]["back"] == 0.0
    assert by[1.0]["z"] == float("inf") and by[1.0]["back"] == 1.0
    assert by[None]["z"] is None and by[1.5]["z"] is None
    for p in (0.1, 0.5, 0.7):
        assert by[p]["back"] == pytest.approx(p)


def test_margin_log_loss_is_capped(spark):
    df = spark.createDataFrame([(1.0, -1000.0)], "label double, margin double")
    assert M.margin_log_loss(df, []).first()["log_loss"] == pytest.approx(-math.log(1e-9))


def test_approx_auc_within_bound(spark, small_dir):
    from sylva.plans import scores

    exact = {(r["model"], r["source"]): r["roc_auc"] for r in M.roc_auc(M.binary_rows(spark.read.parquet(f"{small_dir}/scored_rows.parquet").filter(F.col("score").between(0.0, 1.0))), ["model", "source"]).collect()}
    for r in scores.approx_roc_auc(spark, small_dir).collect():
        e = exact[(r["model"], r["source"])]
        if e is None:
            assert r["roc_auc"] is None
        else:
            assert abs(r["roc_auc"] - e) <= 0.002


def test_results_ignore_partitioning(spark):
    rng = np.random.default_rng(1)
    rows = [(i, float(rng.random() < 0.3), float(np.round(rng.random(), 2))) for i in range(3000)]
    df = spark.createDataFrame(rows, "id bigint, label double, score double")
    a = M.roc_auc(df.repartition(1), []).first()["roc_auc"]
    b = M.roc_auc(df.repartition(7, "score"), [], ranges=7).first()["roc_auc"]
    assert a == pytest.approx(b, abs=1e-15)


def test_report_over_few_ranges_of_a_group_with_one_class(spark):
    df = spark.createDataFrame([("a", 1.0, 0.2), ("a", 1.0, 0.7), ("b", 0.0, 0.1), ("b", 1.0, 0.9)], "g string, label double, score double")
    assert {r.g: r.roc_auc for r in M.binary_report(df, ["g"], ranges=2).collect()} == {"a": None, "b": 1.0}


def test_a_day_computed_twice_is_replaced(spark, small_dir, scratch):
    first = scores.daily_model_metrics(spark, small_dir, f"{scratch}/days").count()
    again = scores.daily_model_metrics(spark, small_dir, f"{scratch}/days")
    assert first == again.count() == again.select("day", "model").distinct().count()


def test_numbered_report_equals_the_general_one(spark, monkeypatch):
    """Made-up scores with ties across batches and ranges, NaN, and numbers that lack a class."""
    monkeypatch.setattr(M, "COLLAPSED_ROWS", 50)
    rng = np.random.default_rng(6)
    scores = np.where(rng.random(3000) < 0.4, 0.5, rng.random(3000).round(3))
    rows = [(int(k % 3), float(s), float(rng.random() < s)) for k, s in enumerate(scores)] + [(7, 0.25, 1.0), (7, 0.5, 1.0), (8, float("nan"), 1.0), (8, float("nan"), 0.0)]
    df = spark.createDataFrame(rows, "number int, score double, label double").repartition(5)
    columns = ["number", "n", "base_rate", "log_loss", "norm_ll", "roc_auc"]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = sorted(map(tuple, M.numbered_report(df).select(columns).collect()))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = sorted(map(tuple, M.binary_report(df, ["number"]).select(columns).collect()))
    assert [[v is None for v in r] for r in found] == [[v is None for v in r] for r in expected]
    assert np.allclose(np.array(found, float), np.array(expected, float), equal_nan=True)
    assert M.numbered_report(df.limit(0)).collect() == []
