"""Analysis of model-comparison results: long form, spreads, timings and correlations.

A results table has one row per (run, target, model, source) with holdout and
training normalized log loss and AUC plus fit and scoring times.  These
operators reshape and summarize it; they never pair rows one by one, so the
correlation of two models is computed from per-pair sums over a pivoted
table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.functions.numeric import is_finite
from sylva.operators.ordering import interpolated_percentiles, join_groups

METRIC_LABELS = {"norm_ll": "Norm LogLoss", "roc_auc": "ROC AUC"}

# (column, split, metric label) of the four measures in long form.
LONG_MEASURES = [
    ("norm_ll", "holdout", "Norm LogLoss"),
    ("roc_auc", "holdout", "ROC AUC"),
    ("train_norm_ll", "training", "Norm LogLoss"),
    ("train_roc_auc", "training", "ROC AUC"),
]

RUN_SIZE = 60


def with_run(results: DataFrame, run_size: int = RUN_SIZE) -> DataFrame:
    """The run number of stored rows: row_id div ``run_size`` (rows come in blocks per run)."""
    return results.withColumn("run", F.floor(F.col("row_id") / F.lit(run_size)).cast("bigint"))


def metrics_long(results: DataFrame, run_size: int = RUN_SIZE) -> DataFrame:
    """Four rows per result row: (split, metric, value) for holdout and training loss and AUC; NaN and NULL kept."""
    entries = F.array(*[
        F.struct(F.lit(split).alias("split"), F.lit(label).alias("metric"), F.col(col).cast("double").alias("value"))
        for col, split, label in LONG_MEASURES
    ])
    return with_run(results, run_size).select("row_id", "run", "target", "model", "source", F.inline(entries))


def with_median(summary: DataFrame, rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``summary`` (one row per group) with the exact ``median`` of each group's values."""
    medians = interpolated_percentiles(rows, keys, value, steps=2).select(*keys, F.col("percentile").alias("median"))
    return join_groups(summary, medians, keys)


def spread(df: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Per group: n, min, median (mean of the two middle values for an even count), mean and max.

    NULL and NaN values are skipped.
    """
    v = F.col(value)
    rows = df.filter(v.isNotNull() & ~F.isnan(v))
    summary = rows.groupBy(*keys).agg(F.count(v).alias("n"), F.min(v).alias("min"), F.avg(v).alias("mean"), F.max(v).alias("max"))
    return with_median(summary, rows, keys, value).select(*keys, "n", "min", "median", "mean", "max")


def timing_summary(results: DataFrame) -> DataFrame:
    """Per (phase, model, source): n, min, median, max and geometric mean of positive times."""
    entries = F.array(
        F.struct(F.lit("train").alias("phase"), F.col("train_time").alias("t")),
        F.struct(F.lit("predict").alias("phase"), F.col("pred_time").alias("t")),
    )
    t, keys = F.col("t"), ["phase", "model", "source"]
    rows = results.select("model", "source", F.inline(entries)).filter(~F.isnan(t) & (t > 0.0))
    summary = rows.groupBy(*keys).agg(F.count(t).alias("n"), F.min(t).alias("min"), F.max(t).alias("max"), F.exp(F.avg(F.log(t))).alias("geo_mean"))
    return with_median(summary, rows, keys, "t").select(*keys, "n", "min", "median", "max", "geo_mean")


def model_correlations(results: DataFrame, metrics: Sequence[str] = ("norm_ll", "roc_auc"), run_size: int = RUN_SIZE) -> DataFrame:
    """Pearson correlation of each holdout metric between every ordered pair of models, rounded to 2 places.

    Rows of two models pair when they share (run, target, source).  The
    metric is pivoted to one column per model (the model names are a handful
    of distinct values), then one aggregate computes every pair's sums over
    the pairs where both values are finite.
    """
    models = sorted(r[0] for r in results.select("model").distinct().collect())
    base = with_run(results, run_size)
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    long = base.select("run", "target", "source", "model", F.inline(entries))
    wide = long.groupBy("metric", "run", "target", "source").pivot("model", models).agg(F.first("value"))
    aggs = []
    for i, a in enumerate(models):
        for j, b in enumerate(models):
            both = is_finite(F.col(f"`{a}`")) & is_finite(F.col(f"`{b}`"))
            xa = F.when(both, F.col(f"`{a}`"))
            xb = F.when(both, F.col(f"`{b}`"))
            aggs += [
                F.count(xa).alias(f"n_{i}_{j}"),
                F.covar_pop(xa, xb).alias(f"c_{i}_{j}"),
                F.stddev_pop(xa).alias(f"sa_{i}_{j}"),
                F.stddev_pop(xb).alias(f"sb_{i}_{j}"),
            ]
    sums = wide.groupBy("metric").agg(*aggs)
    pairs = []
    for i, a in enumerate(models):
        for j, b in enumerate(models):
            n = F.col(f"n_{i}_{j}")
            sa, sb = F.col(f"sa_{i}_{j}"), F.col(f"sb_{i}_{j}")
            ok = (n >= 2) & (sa > 0.0) & (sb > 0.0)
            corr = F.when(ok, F.bround(F.col(f"c_{i}_{j}") / (sa * sb), 2))
            pairs.append(F.struct(F.lit(a).alias("model_a"), F.lit(b).alias("model_b"), n.alias("n"), corr.alias("corr")))
    return sums.select("metric", F.inline(F.array(*pairs)))


def compare_sources(results: DataFrame, ours: str = "own", theirs: str = "library", run_size: int = RUN_SIZE) -> DataFrame:
    """Per model: how the learners of one source do beside those of another on the same run and target.

    Differences are means of ours minus theirs, slowdowns geometric means of our time over theirs, and ``auc_wins`` is the
    share of pairs with our AUC higher, ties counting half.  Each measure skips the pairs where a value is not finite,
    or a time not above 0; a model without any pair is left out.
    """
    values, keys = ["norm_ll", "roc_auc", "train_time", "pred_time"], ["model", "run", "target"]
    based = with_run(results, run_size)
    side = lambda source, mark: based.filter(F.col("source") == source).select(*keys, *[F.when(is_finite(F.col(v)), F.col(v)).alias(mark + v) for v in values])
    pairs = side(ours, "a_").join(side(theirs, "b_"), keys)
    apart = lambda v: F.col(f"a_{v}") - F.col(f"b_{v}")

    def slowdown(v):
        a, b = (F.when(F.col(mark + v) > 0, F.log(mark + v)) for mark in ("a_", "b_"))
        return F.exp(F.avg(a - b))

    auc = apart("roc_auc")
    return pairs.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(apart("norm_ll")).alias("norm_ll_diff"),
        F.avg(auc).alias("roc_auc_diff"),
        F.avg((F.signum(auc) + 1) / 2).alias("auc_wins"),
        slowdown("train_time").alias("train_slowdown"),
        slowdown("pred_time").alias("pred_slowdown"),
    )
