"""Scaling, splits, shuffles, minibatches and bootstrap weights."""

from collections import Counter
from hashlib import md5

import numpy as np
import pytest
from pyspark.sql import functions as F

from sylva.operators import prepare as P


def arrays(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in r], float(i)) for i, r in enumerate(rows)], "id bigint, features array<double>, label double")


def test_self_scaling_moments(spark):
    rng = np.random.default_rng(12)
    data = np.exp(rng.normal(0, 2, (35, 3))) * [1, -40, 0.01]
    out = np.array([r["features"] for r in P.standardize(arrays(spark, data), 3).orderBy("id").collect()])
    assert np.allclose(out.mean(axis=0), 0, atol=1e-6)
    assert np.allclose(out.std(axis=0), 1, atol=1e-6)


def test_supplied_scalar_scaling(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(2, 4, (20, 3))
    out = np.array([r["features"] for r in P.standardize_with(arrays(spark, data), 1.0, 3.0, width=3).orderBy("id").collect()])
    assert np.allclose(out.mean(axis=0), (data.mean(axis=0) - 1) / 3)
    assert np.allclose(out.std(axis=0), data.std(axis=0) / 3)


def test_scaling_constant_column(spark):
    df = arrays(spark, [[1, 7], [2, 7], [3, 7]])
    out = [r["features"] for r in P.standardize(df, 2).orderBy("id").collect()]
    assert [round(r[0], 6) for r in out] == [-1.224745, 0.0, 1.224745]
    assert [r[1] for r in out] == [0.0, 0.0, 0.0]


def test_non_finite_cells_become_zero(spark):
    df = arrays(spark, [[1, float("nan")], [3, 2], [5, 4]])
    out = [r["features"] for r in P.standardize(df, 2).orderBy("id").collect()]
    assert out[0][1] == 0.0 and out[1][1] == pytest.approx(-1.0) and out[2][1] == pytest.approx(1.0)


def test_holdout_ignores_partitioning_and_grows_with_fraction(spark):
    df = spark.range(0, 5000)
    a = {r["id"] for r in P.holdout_split(df.repartition(1), "id", 0.25).filter("split = 'holdout'").collect()}
    b = {r["id"] for r in P.holdout_split(df.repartition(13), "id", 0.25).filter("split = 'holdout'").collect()}
    c = {r["id"] for r in P.holdout_split(df, "id", 0.4).filter("split = 'holdout'").collect()}
    assert a == b and a <= c and 1000 < len(a) < 1500


def test_exact_holdout_size(spark):
    out = P.holdout_split_exact(spark.range(0, 1001), "id", 0.25).filter("split = 'holdout'").count()
    assert out == 251


def test_shuffle_keeps_pairs_and_changes_order(spark):
    df = spark.createDataFrame([(i, [float(i)], float(i)) for i in range(100)], "id bigint, features array<double>, label double")
    out = P.shuffle_positions(df, "id", epoch=0).orderBy("position").collect()
    assert all(r["features"][0] == r["label"] for r in out)
    assert sorted(r["position"] for r in out) == list(range(100))
    assert [r["id"] for r in out] != list(range(100))
    other = [r["id"] for r in P.shuffle_positions(df, "id", epoch=1).orderBy("position").collect()]
    assert other != [r["id"] for r in out]


def test_minibatch_sizes(spark):
    sizes = [r["count"] for r in P.minibatches(spark.range(0, 1000), 256).groupBy("batch_id").count().orderBy("batch_id").collect()]
    assert sizes == [256, 256, 256, 232]


def test_bootstrap_weights(spark):
    n = 4000
    df = spark.range(0, n)
    poisson = P.bootstrap_weights(df, 5).groupBy("tree_id").agg(F.sum("weight").alias("w")).collect()
    assert all(abs(r["w"] - n) < 6 * np.sqrt(n) for r in poisson)
    exact = P.bootstrap_weights_exact(df, 3).groupBy("tree_id").agg(F.sum("weight").alias("w")).collect()
    assert sorted(r["w"] for r in exact) == [n, n, n]


def test_exact_bootstrap_moves_each_draw_once(spark, capsys, monkeypatch):
    monkeypatch.setattr(P, "DRAWS_AT_ONCE", 3000)  # so that tasks tell their draws in several goes
    n, trees = 20_000, 3
    found = P.bootstrap_weights_exact(spark.range(0, 2 * n, 2), trees)
    found.explain()
    assert "hashpartitioning(tree_id" not in capsys.readouterr().out
    expected = Counter((t, 2 * int(int(md5(f"5:boot:{t}:{i}".encode()).hexdigest()[:8], 16) / 2**32 * n)) for t in range(trees) for i in range(n))
    assert {(r["tree_id"], r["id"]): r["weight"] for r in found.collect()} == expected


def test_bootstrap_of_many_rows_at_once(spark):
    """The draws of whole arrays are those of the column, also for missing, long and non-ASCII keys."""
    rows = spark.createDataFrame([(key,) for key in ["7", "", None, "é" * 9, "x" * 44, "x" * 45, "y" * 200, *map(str, range(300))]], "id string")
    key, weigh = P.bootstrap_weigher(12)
    found = rows.select(key.alias("key"), P.bootstrap_weight_array(12).alias("w")).toArrow().combine_chunks()
    for part in (found, found.slice(1), found.slice(0, 1), found.slice(0, 0)):
        assert weigh(part.column("key").combine_chunks()).tolist() == part.column("w").to_pylist()
