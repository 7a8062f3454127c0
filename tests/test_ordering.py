"""Running sums over ranges equal one ordered pass, ties across their edges included; percentiles equal NumPy's."""

import numpy as np
import pandas as pd

from pyspark.sql import functions as F

from sylva.operators.ordering import interpolated_percentiles, ranks, running_totals


def test_running_totals_match_pandas(spark):
    rng = np.random.default_rng(7)
    n = 4000
    pdf = pd.DataFrame({
        "g": rng.integers(0, 3, n),
        "k": rng.integers(0, 50, n).astype(float),  # many ties on the first key
        "id": np.arange(n),
        "v": rng.random(n),
    })
    pdf.loc[pdf.g == 2, "g"] = 0  # one group holds most rows
    df = spark.createDataFrame(pdf)
    out = running_totals(df, ["g"], ["k", "id"], ["v"], ranges=40).toPandas()
    exp = pdf.sort_values(["g", "k", "id"]).assign(v_cum=lambda d: d.groupby("g")["v"].cumsum())
    merged = out.merge(exp[["id", "v_cum"]], on="id", suffixes=("", "_exp"))
    assert len(merged) == n
    assert np.allclose(merged["v_cum"], merged["v_cum_exp"])
    totals = pdf.groupby("g")["v"].sum()
    assert np.allclose(out.groupby("g")["v_total"].first().sort_index(), totals.sort_index())


def test_ranks_are_a_permutation(spark):
    df = spark.range(0, 2500).withColumnRenamed("id", "i")
    out = ranks(df, [], ["i"], ranges=26).toPandas()
    assert sorted(out["position"]) == list(range(2500))
    assert (out.sort_values("i")["position"].to_numpy() == np.arange(2500)).all()


def test_percentiles_match_numpy_with_a_null_group(spark):
    rng = np.random.default_rng(11)
    groups = {"a": rng.integers(0, 30, 501).astype(float), "b": rng.random(8), None: np.array([2.0, np.inf])}
    df = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs], "g string, v double")
    got = {(r.g, r.q): r.percentile for r in interpolated_percentiles(df, ["g"], "v", steps=4).collect()}
    for g in ("a", "b"):
        for q in (1, 2, 3):
            assert np.isclose(got[g, q], np.quantile(groups[g], q / 4))
    assert got[None, 2] == np.inf


def test_no_task_takes_a_whole_group(spark):
    """Also where nothing is small enough to broadcast."""
    df = spark.range(5000).select((F.col("id") % 2).alias("g"), F.xxhash64("id").alias("k"), F.lit(1).alias("v"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        sizes = running_totals(df, ["g"], ["k"], ["v"], ranges=16).groupBy("g", F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert sum(r["count"] for r in sizes) == 5000
    assert max(r["count"] for r in sizes) < 2500
