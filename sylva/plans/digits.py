"""Jobs that prepare scanned digits for learning: ingest, labels, splits, order, bootstrap, scaling.

``digit_scans`` holds one 8x8 image per row with dirty rows (missing or
misshapen pixel arrays, NaN elements, missing or impossible classes) and exact
re-deliveries.  Valid scans have 64 finite pixels and a class 0 to 9.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.hashing import hash_uniform
from sylva.functions.vectors import scaled_element
from sylva.operators import prepare as P
from sylva.plans import sqltext as sql
from sylva.session import cut_lineage, new_work_dir
from sylva.sources import digits as D
from sylva.sources.tables import read_table

WIDTH = D.N_PIXELS


def _scans(spark, data_dir):
    return read_table(spark, data_dir, "digit_scans")


def ingest_scans(spark: SparkSession, scans: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean examples table and the quarantine under ``out_dir``; return the examples as written."""
    examples_path = os.path.join(out_dir, "examples")
    quarantine_path = os.path.join(out_dir, "quarantine")
    D.scan_examples(scans).write.parquet(examples_path)
    D.quarantined_scans(scans).write.parquet(quarantine_path)
    return spark.read.parquet(examples_path)


def ingest_digit_scans(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw scans, drop repeats, write clean examples and a quarantine with reasons."""
    out = out_dir or new_work_dir(spark, "ingest_digit_scans")
    return ingest_scans(spark, _scans(spark, data_dir), out)


INGEST_DIGIT_SCANS_SQL = f"""
WITH {sql.VALID_SCANS}
SELECT scan_id AS id, pixels AS features, CAST(digit AS DOUBLE) AS label, writer_id, scanned_at FROM valid
"""


def device_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of distinct scans by normalized device and first failing check ('ok' when valid)."""
    return D.device_outcomes(_scans(spark, data_dir))


DEVICE_QUALITY_REPORT_SQL = f"""
SELECT coalesce(lower(trim(device)), 'unknown') AS device,
       CASE WHEN pixels IS NULL THEN 'null_pixels'
            WHEN len(pixels) <> 64 THEN 'bad_width'
            WHEN NOT {sql.finite_list('pixels')} THEN 'non_finite'
            WHEN digit IS NULL THEN 'null_digit'
            WHEN digit NOT BETWEEN 0 AND 9 THEN 'bad_digit'
            ELSE 'ok' END AS reason,
       count(*) AS n
FROM (SELECT DISTINCT ON (scan_id) * FROM digit_scans)
GROUP BY ALL
"""


def one_vs_rest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each distinct scan with a class 0-9 and each target 0-9: label 1.0 when the class is the target."""
    scans = D.distinct_scans(_scans(spark, data_dir).filter(D.digit_ok()).select("scan_id", "digit"))
    ex = scans.select("scan_id", F.col("digit").cast("double").alias("label"))
    return D.one_vs_rest(ex).select("scan_id", "target", "label")


ONE_VS_REST_LABELS_SQL = """
SELECT scan_id, CAST(t AS INTEGER) AS target, CASE WHEN digit = t THEN 1.0 ELSE 0.0 END AS label
FROM (SELECT DISTINCT ON (scan_id) scan_id, digit FROM digit_scans WHERE digit BETWEEN 0 AND 9), range(10) r(t)
"""


def _distinct_ids(spark, data_dir):
    return _scans(spark, data_dir).select("scan_id").distinct()


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 5, fraction: float = 0.25) -> DataFrame:
    """Each distinct scan to 'train' or 'holdout' by u(seed, 'split', scan_id) < fraction."""
    return P.holdout_split(_distinct_ids(spark, data_dir), "scan_id", fraction, seed).select("scan_id", "u", "split")


HOLDOUT_SPLIT_SQL = f"""
SELECT scan_id, {sql.u('5', 'split', 'scan_id')} AS u,
       CASE WHEN {sql.u('5', 'split', 'scan_id')} < 0.25 THEN 'holdout' ELSE 'train' END AS split
FROM (SELECT DISTINCT scan_id FROM digit_scans)
"""


def holdout_split_exact(spark: SparkSession, data_dir: str, seed: int = 5, fraction: float = 0.25) -> DataFrame:
    """Exactly ceil(fraction * n) holdout scans: the first by (u, scan_id), with each scan's rank."""
    return P.holdout_split_exact(_distinct_ids(spark, data_dir), "scan_id", fraction, seed).select("scan_id", "rank", "split")


HOLDOUT_SPLIT_EXACT_SQL = f"""
SELECT scan_id, rank, CASE WHEN rank < ceil(0.25 * n) THEN 'holdout' ELSE 'train' END AS split
FROM (
  SELECT scan_id, row_number() OVER (ORDER BY {sql.u('5', 'split', 'scan_id')}, scan_id) - 1 AS rank, count(*) OVER () AS n
  FROM (SELECT DISTINCT scan_id FROM digit_scans)
)
"""


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pixel position: count of finite values, their mean and population deviation."""
    rows = D.distinct_scans(_scans(spark, data_dir).filter(F.col("pixels").isNotNull() & (F.size("pixels") == WIDTH)))
    return P.feature_stats(rows, WIDTH, "pixels")


FEATURE_STATS_SQL = """
WITH d AS (SELECT DISTINCT ON (scan_id) * FROM digit_scans WHERE pixels IS NOT NULL AND len(pixels) = 64),
e AS (SELECT unnest(range(64)) AS feature, unnest(pixels) AS x FROM d)
SELECT CAST(feature AS INTEGER) AS feature,
       count(x) FILTER (WHERE isfinite(x)) AS n,
       avg(x) FILTER (WHERE isfinite(x)) AS mean,
       stddev_pop(x) FILTER (WHERE isfinite(x)) AS sd
FROM e GROUP BY feature
"""


def _scale_sql(stats_cte: str) -> str:
    """A list expression scaling ``pixels`` by list columns ``m`` and ``sd`` of one statistics row."""
    z = "((pixels[j + 1] - m[j + 1]) / sd[j + 1])"
    return (
        f"list_transform(range(64), lambda j: CASE WHEN sd[j + 1] IS NULL OR sd[j + 1] = 0 OR NOT isfinite(pixels[j + 1]) "
        f"OR NOT isfinite({z}) THEN 0.0 ELSE {z} END)"
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct 64-element scan scaled by the data's own finite-value statistics; undefined results are 0."""
    rows = D.distinct_scans(_scans(spark, data_dir).filter(F.col("pixels").isNotNull() & (F.size("pixels") == WIDTH)))
    rows = cut_lineage(rows.select("scan_id", "pixels", F.col("digit").cast("double").alias("label")))
    means, sds = P.collect_stats(rows, WIDTH, "pixels")
    return P.standardize_with(rows, means, sds, "pixels", "features").select("scan_id", "features", "label")


STANDARDIZE_SQL = f"""
WITH d AS (SELECT DISTINCT ON (scan_id) * FROM digit_scans WHERE pixels IS NOT NULL AND len(pixels) = 64),
e AS (SELECT unnest(range(64)) AS feature, unnest(pixels) AS x FROM d),
st AS (SELECT feature, avg(x) FILTER (WHERE isfinite(x)) AS mean, stddev_pop(x) FILTER (WHERE isfinite(x)) AS sd FROM e GROUP BY feature),
sl AS (SELECT list(mean ORDER BY feature) AS m, list(sd ORDER BY feature) AS sd FROM st)
SELECT scan_id, {_scale_sql('sl')} AS features, CAST(digit AS DOUBLE) AS label FROM d, sl
"""


def standardize_with(spark: SparkSession, data_dir: str, seed: int = 5, fraction: float = 0.25) -> DataFrame:
    """Valid scans of both splits scaled by statistics of the training split only."""
    rows = D.valid_scans(_scans(spark, data_dir)).select("scan_id", "pixels", F.col("digit").cast("double").alias("label"))
    rows = cut_lineage(P.holdout_split(rows, "scan_id", fraction, seed))
    means, sds = P.collect_stats(rows.filter(F.col("split") == "train"), WIDTH, "pixels")
    return P.standardize_with(rows, means, sds, "pixels", "features", finite_input=True).select("scan_id", "split", "features", "label")


STANDARDIZE_WITH_SQL = f"""
WITH {sql.VALID_SCANS},
sp AS (SELECT *, CASE WHEN {sql.u('5', 'split', 'scan_id')} < 0.25 THEN 'holdout' ELSE 'train' END AS split FROM valid),
e AS (SELECT unnest(range(64)) AS feature, unnest(pixels) AS x FROM sp WHERE split = 'train'),
st AS (SELECT feature, avg(x) AS mean, stddev_pop(x) AS sd FROM e GROUP BY feature),
sl AS (SELECT list(mean ORDER BY feature) AS m, list(sd ORDER BY feature) AS sd FROM st)
SELECT scan_id, split, {_scale_sql('sl')} AS features, CAST(digit AS DOUBLE) AS label FROM sp, sl
"""


def shuffle_rows(spark: SparkSession, data_dir: str, seed: int = 5, epoch: int = 0) -> DataFrame:
    """A seeded permutation of the distinct scans; pixels and class travel with their scan."""
    rows = D.distinct_scans(_scans(spark, data_dir)).select("scan_id", "pixels", "digit")
    return P.shuffle_positions(rows, "scan_id", seed, epoch).select("scan_id", "position", "pixels", "digit")


SHUFFLE_ROWS_SQL = f"""
SELECT scan_id, row_number() OVER (ORDER BY {sql.u('5', 'shuffle', '0', 'scan_id')}, scan_id) - 1 AS position, pixels, digit
FROM (SELECT DISTINCT ON (scan_id) * FROM digit_scans)
"""


def minibatches(spark: SparkSession, data_dir: str, seed: int = 5, epoch: int = 0, batch_size: int = 256) -> DataFrame:
    """Consecutive batches of ``batch_size`` scans in the shuffled order; the last may be short."""
    return P.minibatches(_distinct_ids(spark, data_dir), batch_size, "scan_id", seed, epoch).select("scan_id", "position", "batch_id")


MINIBATCHES_SQL = f"""
SELECT scan_id, position, position // 256 AS batch_id FROM (
  SELECT scan_id, row_number() OVER (ORDER BY {sql.u('5', 'shuffle', '0', 'scan_id')}, scan_id) - 1 AS position
  FROM (SELECT DISTINCT scan_id FROM digit_scans)
)
"""


def bootstrap_sample(spark: SparkSession, data_dir: str, seed: int = 5, n_trees: int = 50) -> DataFrame:
    """Poisson(1) bootstrap weight per (tree, distinct scan); zero weights omitted."""
    return P.bootstrap_weights(_distinct_ids(spark, data_dir), n_trees, "scan_id", seed).select("tree_id", "scan_id", "weight")


def _poisson_sql(u_sql: str) -> str:
    from sylva.functions.hashing import poisson_one_weight_sql

    return poisson_one_weight_sql(u_sql)


BOOTSTRAP_SAMPLE_SQL = f"""
SELECT * FROM (
  SELECT CAST(t AS INTEGER) AS tree_id, scan_id, CAST({_poisson_sql(sql.u('5', 'boot', 't', 'scan_id'))} AS INTEGER) AS weight
  FROM (SELECT DISTINCT scan_id FROM digit_scans), range(50) r(t)
) WHERE weight > 0
"""


def bootstrap_sample_exact(spark: SparkSession, data_dir: str, seed: int = 5, n_trees: int = 50) -> DataFrame:
    """Exactly n draws per tree: seeded positions mapped to scans ranked by id, counted per scan."""
    return P.bootstrap_weights_exact(_distinct_ids(spark, data_dir), n_trees, "scan_id", seed).select("tree_id", "scan_id", "weight")


BOOTSTRAP_SAMPLE_EXACT_SQL = f"""
WITH ids AS (SELECT scan_id, row_number() OVER (ORDER BY scan_id) - 1 AS rk FROM (SELECT DISTINCT scan_id FROM digit_scans)),
n AS (SELECT count(*) AS n FROM ids),
draws AS (SELECT i // n AS t, i % n AS d, n FROM n, range(50 * (SELECT n FROM n)) r(i)),
picks AS (SELECT t, CAST(floor({sql.u('5', 'boot', 't', 'd')} * n) AS BIGINT) AS rk FROM draws)
SELECT CAST(t AS INTEGER) AS tree_id, ids.scan_id, CAST(count(*) AS INTEGER) AS weight
FROM picks JOIN ids ON picks.rk = ids.rk GROUP BY t, ids.scan_id
"""


def _cases(runs: int, targets=range(10)):
    """An in-row generator of the (run, target) cases with their seeds 10*run + target."""
    cases = [F.struct(F.lit(r).alias("run"), F.lit(t).alias("target"), F.lit(10 * r + t).alias("seed")) for r in range(runs) for t in targets]
    return F.inline(F.array(*cases))


def experiment_split_rows(scans: DataFrame, runs: int = 3, fraction: float = 0.25) -> DataFrame:
    """Valid scans expanded to every (run, target) case with split and one-vs-rest label."""
    rows = D.valid_scans(scans).select("scan_id", "pixels", "digit", _cases(runs))
    u = hash_uniform(F.col("seed"), "split", F.col("scan_id"))
    return rows.select(
        "run", "target", "scan_id", "pixels",
        F.when(u < F.lit(float(fraction)), F.lit("holdout")).otherwise(F.lit("train")).alias("split"),
        (F.col("digit") == F.col("target")).cast("double").alias("label"),
    )


def experiment_splits(spark: SparkSession, data_dir: str, runs: int = 3, fraction: float = 0.25) -> DataFrame:
    """Train or holdout for every valid scan in every (run, target) case of the repeated holdout."""
    return experiment_split_rows(_scans(spark, data_dir), runs, fraction).select("run", "target", "scan_id", "split", "label")


EXPERIMENT_SPLITS_SQL = f"""
WITH {sql.VALID_SCANS}
SELECT CAST(r AS INTEGER) AS run, CAST(t AS INTEGER) AS target, scan_id,
       CASE WHEN {sql.u('10 * r + t', 'split', 'scan_id')} < 0.25 THEN 'holdout' ELSE 'train' END AS split,
       CASE WHEN digit = t THEN 1.0 ELSE 0.0 END AS label
FROM valid, range(3) a(r), range(10) b(t)
"""


def experiment_scaling_stats(spark: SparkSession, data_dir: str, runs: int = 3, fraction: float = 0.25) -> DataFrame:
    """Training-set count, mean and population deviation of each pixel for every (run, target) case."""
    rows = experiment_split_rows(_scans(spark, data_dir), runs, fraction).filter(F.col("split") == "train")
    return P.feature_stats(rows, WIDTH, "pixels", ["run", "target"])


EXPERIMENT_SCALING_STATS_SQL = f"""
WITH {sql.VALID_SCANS},
c AS (SELECT r, t, pixels FROM valid, range(3) a(r), range(10) b(t) WHERE {sql.u('10 * r + t', 'split', 'scan_id')} >= 0.25),
e AS (SELECT r, t, unnest(range(64)) AS feature, unnest(pixels) AS x FROM c)
SELECT CAST(r AS INTEGER) AS run, CAST(t AS INTEGER) AS target, CAST(feature AS INTEGER) AS feature,
       count(x) AS n, avg(x) AS mean, stddev_pop(x) AS sd
FROM e GROUP BY r, t, feature
"""


def experiment_grid(spark: SparkSession, data_dir: str, runs: int = 3) -> DataFrame:
    """Every (run, target, configuration) case of the repeated holdout with its seed."""
    settings = read_table(spark, data_dir, "fit_settings").select("setting_id", "model", "source")
    return settings.select("*", _cases(runs)).select("run", "target", "setting_id", "seed", "model", "source")


EXPERIMENT_GRID_SQL = """
SELECT CAST(r AS INTEGER) AS run, CAST(t AS INTEGER) AS target, setting_id, CAST(10 * r + t AS INTEGER) AS seed, model, source
FROM fit_settings, range(3) a(r), range(10) b(t)
"""
