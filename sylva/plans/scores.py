"""Jobs over stored predictions (``scored_rows``): losses, ROC curves, AUC and audits.

Each stored row is one prediction of a one-vs-rest model for a scan.  Binary
metrics use rows whose label is exactly 0 or 1 and whose score is present.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.numeric import logit, sigmoid
from sylva.operators import metrics as M
from sylva.operators.calibration import rising_fit
from sylva.plans import sqltext as sql
from sylva.sources.digits import distinct_scans
from sylva.session import new_work_dir
from sylva.sources.tables import read_table

KEYS = ["model", "source", "target"]


def _scored(spark, data_dir):
    return read_table(spark, data_dir, "scored_rows")


def _binary(spark, data_dir):
    return M.binary_rows(_scored(spark, data_dir))


def evaluate_stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (model, source, target): n, base rate, clipped log loss, normalized log loss and AUC.

    Repeated scorings (same scan, model, source, target, label and score) count once.
    """
    rows = _binary(spark, data_dir).dropDuplicates(["scan_id", "model", "source", "target", "label", "score"])
    return M.binary_report(rows, KEYS).select(*KEYS, "n", "base_rate", "log_loss", "norm_ll", "roc_auc")


EVALUATE_STORED_SCORES_SQL = f"""
WITH b AS (
  SELECT DISTINCT scan_id, model, source, target, label AS y, score AS s
  FROM scored_rows WHERE label IN (0, 1) AND score IS NOT NULL
),
{sql.auc_cte('auc', 'b', KEYS)},
l AS (
  SELECT model, source, target, count(*) AS n, avg(y) AS base_rate, avg({sql.row_log_loss('y', 's')}) AS log_loss
  FROM b GROUP BY model, source, target
)
SELECT l.model, l.source, l.target, l.n, l.base_rate, l.log_loss, {sql.norm_ll('l.log_loss', 'l.base_rate')} AS norm_ll, auc.roc_auc
FROM l JOIN auc USING (model, source, target)
"""


def base_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (model, source, target): rows with a 0/1 label and their mean label."""
    rows = _scored(spark, data_dir).filter(F.col("label").isin(0.0, 1.0))
    return M.base_rate(rows, KEYS)


BASE_RATE_SQL = """
SELECT model, source, target, count(*) AS n, avg(label) AS base_rate
FROM scored_rows WHERE label IN (0, 1) GROUP BY model, source, target
"""


def log_loss(spark: SparkSession, data_dir: str, trim: float = 1e-9) -> DataFrame:
    """Per (model, source): n and the clipped binary cross-entropy."""
    return M.log_loss(_binary(spark, data_dir), ["model", "source"], trim=trim)


LOG_LOSS_SQL = f"""
SELECT model, source, count(*) AS n, avg({sql.row_log_loss('label', 'score')}) AS log_loss
FROM scored_rows WHERE label IN (0, 1) AND score IS NOT NULL GROUP BY model, source
"""


def normalized_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (model, source, target): base rate, log loss and 1 - loss / H(base rate)."""
    return M.normalized_log_loss(_binary(spark, data_dir), KEYS).select(*KEYS, "base_rate", "log_loss", "norm_ll")


NORMALIZED_LOG_LOSS_SQL = f"""
SELECT model, source, target, base_rate, log_loss, {sql.norm_ll('log_loss', 'base_rate')} AS norm_ll
FROM (
  SELECT model, source, target, avg(label) AS base_rate, avg({sql.row_log_loss('label', 'score')}) AS log_loss
  FROM scored_rows WHERE label IN (0, 1) AND score IS NOT NULL GROUP BY model, source, target
)
"""


def l2_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (model, source): sqrt(0.5 * mean squared error) over rows with any label and a score."""
    rows = _scored(spark, data_dir).filter(F.col("label").isNotNull() & F.col("score").isNotNull())
    return M.l2_loss(rows, ["model", "source"])


L2_LOSS_SQL = """
SELECT model, source, count(*) AS n, sqrt(0.5 * avg((label - score) * (label - score))) AS l2_loss
FROM scored_rows WHERE label IS NOT NULL AND score IS NOT NULL GROUP BY model, source
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ROC point per row per (model, source), by descending score then descending score_id."""
    return M.roc_curve(_binary(spark, data_dir), ["model", "source"], "score_id")


ROC_CURVE_SQL = """
SELECT model, source,
       row_number() OVER w AS rank, score_id,
       CASE WHEN P > 0 AND N > 0 THEN sum(label) OVER w / P END AS tpr,
       CASE WHEN P > 0 AND N > 0 THEN sum(1 - label) OVER w / N END AS fpr
FROM (
  SELECT *, sum(label) OVER (PARTITION BY model, source) AS P, sum(1 - label) OVER (PARTITION BY model, source) AS N
  FROM scored_rows WHERE label IN (0, 1) AND score IS NOT NULL
)
WINDOW w AS (PARTITION BY model, source ORDER BY score DESC, score_id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def roc_curve_presorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ROC point per row per (model, source), in the order of scoring whatever the scores are."""
    return M.roc_curve(_binary(spark, data_dir), ["model", "source"], "score_id", order=[F.col("scored_at"), F.col("score_id")])


ROC_CURVE_PRESORTED_SQL = ROC_CURVE_SQL.replace("score DESC, score_id DESC", "scored_at, score_id")


def roc_auc(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Per (model, source, target): AUC with half credit for tied scores (NULL when a class is missing)."""
    return M.roc_auc(_binary(spark, data_dir), KEYS, strict=strict)


ROC_AUC_SQL = f"""
WITH b AS (SELECT model, source, target, label AS y, score AS s FROM scored_rows WHERE label IN (0, 1) AND score IS NOT NULL),
{sql.auc_cte('auc', 'b', KEYS)}
SELECT * FROM auc
"""


def roc_auc_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (model, source): trapezoid area under the per-row ROC curve, ties by descending score_id."""
    return M.roc_auc_per_row(_binary(spark, data_dir), ["model", "source"], "score_id")


ROC_AUC_PER_ROW_SQL = """
SELECT model, source, CASE WHEN sum(label) > 0 AND sum(1 - label) > 0
       THEN sum(CASE WHEN label = 0 THEN tp ELSE 0 END) / (sum(label) * sum(1 - label)) END AS roc_auc
FROM (
  SELECT *, sum(label) OVER (PARTITION BY model, source ORDER BY score DESC, score_id DESC
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp
  FROM scored_rows WHERE label IN (0, 1) AND score IS NOT NULL
)
GROUP BY model, source
"""


def approx_roc_auc(spark: SparkSession, data_dir: str, n_bins: int = 1000) -> DataFrame:
    """Per (model, source): AUC from 0.001-wide score histograms, for inputs too large to sort."""
    rows = _binary(spark, data_dir).filter(F.col("score").between(0.0, 1.0))
    return M.approx_roc_auc(rows, ["model", "source"], n_bins=n_bins)


def calibrate_stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, source, target and distinct score: rows, positives and the calibrated probability.

    Scorings that differ only in their id count once.
    """
    rows = read_table(spark, data_dir, "scored_rows").filter(F.col("label").isin(0.0, 1.0) & F.col("score").between(0.0, 1.0))
    once = rows.dropDuplicates([c for c in rows.columns if c != "score_id"])
    keys = ["model", "source", "target"]
    counts = once.groupBy(*keys, "score").agg(F.count(F.lit(1)).alias("n"), F.sum("label").cast("bigint").alias("positives"))
    return rising_fit(counts, keys)


def label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (model, source, target): label and score audit over all rows."""
    return M.label_check(_scored(spark, data_dir), KEYS)


LABEL_CHECK_SQL = """
SELECT model, source, target,
       count(*) FILTER (WHERE label = 1) AS n_pos,
       count(*) FILTER (WHERE label = 0) AS n_neg,
       count(*) FILTER (WHERE label IS NULL OR label NOT IN (0, 1)) AS n_other,
       count(*) FILTER (WHERE score IS NULL) AS n_unscored,
       (count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0
        AND count(*) FILTER (WHERE label IS NULL OR label NOT IN (0, 1)) = 0
        AND count(*) FILTER (WHERE score IS NULL) = 0) AS valid
FROM scored_rows GROUP BY model, source, target
"""


def scores_to_log_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored probability as log-odds, unclipped: -inf at 0, +inf at 1, NULL outside [0, 1]."""
    return _scored(spark, data_dir).select("score_id", "score", logit(F.col("score")).alias("margin"))


SCORES_TO_LOG_ODDS_SQL = """
SELECT score_id, score,
       CASE WHEN score = 0 THEN CAST('-infinity' AS DOUBLE) WHEN score = 1 THEN CAST('infinity' AS DOUBLE)
            WHEN score > 0 AND score < 1 THEN ln(score / (1 - score)) END AS margin
FROM scored_rows
"""


def scores_to_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-odds of each stored score turned back into a probability by the sigmoid."""
    z = logit(F.col("score"))
    return _scored(spark, data_dir).select("score_id", z.alias("margin")).withColumn("probability", sigmoid(F.col("margin")))


SCORES_TO_PROBABILITY_SQL = """
SELECT score_id, margin,
       CASE WHEN margin = CAST('-infinity' AS DOUBLE) THEN 0.0 WHEN margin = CAST('infinity' AS DOUBLE) THEN 1.0
            ELSE 1 / (1 + exp(-margin)) END AS probability
FROM (
  SELECT score_id,
         CASE WHEN score = 0 THEN CAST('-infinity' AS DOUBLE) WHEN score = 1 THEN CAST('infinity' AS DOUBLE)
              WHEN score > 0 AND score < 1 THEN ln(score / (1 - score)) END AS margin
  FROM scored_rows
)
"""


def daily_metrics_frame(scored: DataFrame) -> DataFrame:
    """Per (day of scored_at, model): n, clipped log loss and AUC of binary rows."""
    rows = M.binary_rows(scored).withColumn("day", F.to_date(F.col("scored_at")))
    return M.binary_report(rows, ["day", "model"]).select("day", "model", "n", "log_loss", "roc_auc")


def refresh_daily_metrics(spark: SparkSession, scored: DataFrame, new_rows: DataFrame, table_path: str, version: str) -> None:
    """Recompute only the days that ``new_rows`` touch and add them to the table as a new version.

    The table is partitioned by day and version; a reader takes each day's
    latest version, so re-running a day replaces its row without deleting
    the older files (they can be expired later by age).
    """
    days = new_rows.select(F.to_date(F.col("scored_at")).alias("day")).distinct()
    touched = scored.withColumn("day", F.to_date(F.col("scored_at"))).join(days, "day", "left_semi").drop("day")
    out = daily_metrics_frame(touched).withColumn("version", F.lit(version))
    out.repartition("day").write.mode("append").partitionBy("day", "version").parquet(table_path)


def read_daily_metrics(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest version of every day's rows."""
    t = spark.read.parquet(table_path)
    latest = t.groupBy("day").agg(F.max("version").alias("version"))
    return t.join(latest, ["day", "version"]).select(F.col("day").cast("date").alias("day"), "model", "n", "log_loss", "roc_auc")


def daily_model_metrics(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Per scoring day and model: count, clipped log loss and AUC, kept in a day-partitioned table.

    All stored rows are treated as new here, so every day they touch is
    (re)computed; later runs with only late rows recompute only their days.
    """
    scored = _scored(spark, data_dir)
    path = table_path or new_work_dir(spark, "daily_model_metrics")
    now = time.time_ns()
    version = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now // 10**9)) + f"{now % 10**9:09d}"
    refresh_daily_metrics(spark, scored, scored, path, version)
    return read_daily_metrics(spark, path)


DAILY_MODEL_METRICS_SQL = f"""
WITH b AS (
  SELECT CAST(scored_at AS DATE) AS day, model, label AS y, score AS s
  FROM scored_rows WHERE label IN (0, 1) AND score IS NOT NULL
),
{sql.auc_cte('auc', 'b', ['day', 'model'])}
SELECT b.day, b.model, count(*) AS n, avg({sql.row_log_loss('y', 's')}) AS log_loss, any_value(auc.roc_auc) AS roc_auc
FROM b JOIN auc ON b.day = auc.day AND b.model = auc.model
GROUP BY b.day, b.model
"""


def busiest_writer(scans: DataFrame) -> DataFrame:
    """One row: the writer with the most distinct scans (ties to the lowest id)."""
    per_writer = scans.groupBy("writer_id").agg(F.count(F.lit(1)).alias("n"))
    return per_writer.agg(F.max_by("writer_id", F.struct(F.col("n"), -F.col("writer_id"))).alias("top_writer"))


def writer_segment_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (model, segment): log loss and AUC for scans of the busiest writer versus all others."""
    scans = distinct_scans(read_table(spark, data_dir, "digit_scans").select("scan_id", "writer_id"))
    top = busiest_writer(scans)
    seg = scans.join(F.broadcast(top), how="left", on=scans["writer_id"] == top["top_writer"]).select(
        "scan_id",
        F.when(F.col("top_writer").isNotNull(), F.lit("top_writer")).otherwise(F.lit("others")).alias("segment"),
    )
    rows = _binary(spark, data_dir).join(seg, "scan_id")
    return M.binary_report(rows, ["model", "segment"]).select("model", "segment", "n", "log_loss", "roc_auc")


WRITER_SEGMENT_AUC_SQL = f"""
WITH s AS (SELECT DISTINCT ON (scan_id) scan_id, writer_id FROM digit_scans),
top AS (SELECT writer_id FROM s GROUP BY writer_id ORDER BY count(*) DESC, writer_id ASC LIMIT 1),
b AS (
  SELECT r.model, CASE WHEN s.writer_id = (SELECT writer_id FROM top) THEN 'top_writer' ELSE 'others' END AS segment,
         r.label AS y, r.score AS s
  FROM scored_rows r JOIN s ON r.scan_id = s.scan_id
  WHERE r.label IN (0, 1) AND r.score IS NOT NULL
),
{sql.auc_cte('auc', 'b', ['model', 'segment'])}
SELECT b.model, b.segment, count(*) AS n, avg({sql.row_log_loss('y', 's')}) AS log_loss, any_value(auc.roc_auc) AS roc_auc
FROM b JOIN auc ON b.model = auc.model AND b.segment = auc.segment
GROUP BY b.model, b.segment
"""


STREAM_SCORE_METRICS_SQL = f"""
SELECT model, source, count(*) AS n, CAST(sum(label) AS BIGINT) AS positives,
       avg({sql.row_log_loss('label', 'score')}) AS log_loss, max(scored_at) AS last_scored_at
FROM (SELECT DISTINCT ON (score_id) * FROM scored_rows WHERE label IN (0, 1) AND score IS NOT NULL)
GROUP BY model, source
"""
