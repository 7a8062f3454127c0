"""Fitting linear and logistic models on digits and loans, end to end.

The examples are validated and de-duplicated, a seeded holdout is withheld,
features are optionally scaled by training statistics, and the model is fitted
by gradient descent (:mod:`sylva.operators.linear`).  A fitted model is a few
dozen numbers; it is returned as a small table.
"""

from __future__ import annotations

import os
import time
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.numeric import is_finite
from sylva.operators import linear as L
from sylva.operators import metrics as M
from sylva.operators import prepare as P
from sylva.operators.descent import Models, descend, losses, part_scaling, score_parts, stacked, store_blocks
from sylva.session import cut_lineage, new_work_dir
from sylva.sources import digits as D
from sylva.sources.loans import LOAN_FEATURES, finite_feature_loans, loan_examples, loan_quarantine, labeled_table as to_examples, id_report
from sylva.sources.tables import read_table

WIDTH = D.N_PIXELS


def digit_training_rows(spark: SparkSession, data_dir: str, target: int = 0, fraction: float = 0.2, seed: int = 5) -> DataFrame:
    """Valid distinct scans as (id, x, y, split) with y = 1 for the target class."""
    ex = D.scan_examples(read_table(spark, data_dir, "digit_scans"))
    rows = ex.select(F.col("id"), F.col("features").alias("x"), (F.col("label") == F.lit(float(target))).cast("double").alias("y"))
    return P.holdout_split(rows, "id", fraction, seed).drop("u")


def _weights_frame(spark, model: L.LinearModel, with_stats: bool = False) -> DataFrame:
    df = model.to_frame(spark)
    return df if with_stats else df.select("feature", "weight")


def fit_digit_sgd(spark: SparkSession, data_dir: str, target: int = 0, seed: int = 5, rate: float = 0.02, batch_size: int = 1,
                  epochs: int = 1, holdout: float = 0.2, l1: float = 0.0, l2: float = 0.0) -> L.LinearModel:
    """Minibatch logistic descent on unscaled pixels with the holdout withheld."""
    rows = digit_training_rows(spark, data_dir, target, holdout, seed)
    train = rows.filter(F.col("split") == "train").select("id", F.col("x").alias("z"), "y")
    return L.fit_minibatch(train, WIDTH, "logloss", rate, batch_size, epochs, l1, l2, seed, "id", "z", "y")


def fit_logistic(spark: SparkSession, data_dir: str, target: int = 0, seed: int = 5, rate: float = 0.02, batch_size: int = 1,
                 epochs: int = 1, holdout: float = 0.2) -> DataFrame:
    """Minibatch logistic regression, reshuffled every epoch, fixed epochs; one row per weight and the bias (-1)."""
    model = fit_digit_sgd(spark, data_dir, target, seed, rate, batch_size, epochs, holdout)
    return _weights_frame(spark, model)


def fit_ridge(spark: SparkSession, data_dir: str, target: int = 0, seed: int = 5, rate: float = 0.02, batch_size: int = 1,
              epochs: int = 1, holdout: float = 0.2, l2: float = 0.0001) -> DataFrame:
    """As fit_logistic with multiplicative weight decay (1 - 2 l2) after every batch; the bias is exempt."""
    model = fit_digit_sgd(spark, data_dir, target, seed, rate, batch_size, epochs, holdout, l2=l2)
    return _weights_frame(spark, model)


def fit_lasso_elastic(spark: SparkSession, data_dir: str, target: int = 0, seed: int = 5, rate: float = 0.02, batch_size: int = 1,
                      epochs: int = 1, holdout: float = 0.2, l1: float = 0.001, l2: float = 0.0001) -> DataFrame:
    """As fit_ridge, then soft thresholding by l1 after every batch, giving exact zeros."""
    model = fit_digit_sgd(spark, data_dir, target, seed, rate, batch_size, epochs, holdout, l1=l1, l2=l2)
    return _weights_frame(spark, model).withColumn("is_zero", F.col("weight") == 0.0)


def scaled_split(rows: DataFrame, width: int, features: str = "x") -> tuple[DataFrame, list, list]:
    """Rows with ``z`` scaled by the training split's statistics, and those statistics."""
    rows = cut_lineage(rows)
    means, sds = P.collect_stats(rows.filter(F.col("split") == "train"), width, features)
    return P.standardize_with(rows, means, sds, features, "z", finite_input=True), means, sds


#: The splits as parts of the stored blocks: the model learns from the first and never from the second.
SPLITS = ("train", "holdout")
LEARNS, HELD_OUT = np.array([[1.0], [0.0]]), np.array([[0.0], [1.0]])


@dataclass(frozen=True)
class SplitFit:
    """A model fitted on the training rows of stored blocks."""

    blocks: DataFrame
    models: Models
    snapshots: dict[int, Models]  #: by epoch

    def frame(self, with_stats: bool = True) -> DataFrame:
        """(feature, weight[, mean, sd]), the bias as feature -1."""
        m = self.models
        model = L.LinearModel(tuple(m.weights[0].tolist()), float(m.bias[0]), m.loss, tuple(m.scaling.means[0].tolist()), tuple(m.scaling.sds[0].tolist()))
        return _weights_frame(self.blocks.sparkSession, model, with_stats)

    def scores(self) -> DataFrame:
        """``split``, ``label`` and ``score`` of every row."""
        name = F.element_at(F.array(*map(F.lit, SPLITS)), F.col("part") + 1)
        return score_parts(self.blocks, self.models, [0, 0]).select(name.alias("split"), "label", "score")

    def history(self) -> list[tuple[int, float, float]]:
        """Epoch, mean holdout loss and bias of every snapshot, all measured in one pass."""
        epochs = sorted(self.snapshots)
        group = stacked([self.snapshots[e] for e in epochs])
        _, loss = losses(self.blocks, group, np.repeat(HELD_OUT, len(epochs), axis=1))
        return [(e, float(x), float(b)) for e, x, b in zip(epochs, loss, group.bias)]


def fit_split(rows: DataFrame, width: int, loss: str = "logloss", epochs: int = 10, rate: float = 1.0, l1: float = 0.0, l2: float = 0.0,
              snapshot_epochs=()) -> SplitFit:
    """Full-batch descent on the training rows of (x, y, split), scaled by their own statistics."""
    rows = cut_lineage(rows.select("x", "y", (F.col("split") == SPLITS[1]).cast("int").alias("part")))
    scaling = part_scaling(rows, width, LEARNS, "x", "part")
    if not scaling.n[0]:
        raise ValueError("no training rows")
    blocks = store_blocks(rows, width, "x", "y", "part")
    return SplitFit(blocks, *descend(blocks, LEARNS, scaling, loss, rate, epochs, l1, l2, snapshot_epochs))


def fit_standardized(spark: SparkSession, data_dir: str, target: int = 0, seed: int = 5, holdout: float = 0.2, epochs: int = 10,
                     rate: float = 1.0) -> DataFrame:
    """Holdout withheld, pixels scaled by training statistics, full-batch descent; weights with their statistics."""
    return fit_split(digit_training_rows(spark, data_dir, target, holdout, seed), WIDTH, "logloss", epochs, rate).frame()


def checkpoint_epochs(epochs: int) -> list[int]:
    """0-based epochs 0, 1, 2, 4, 8, ... and the last."""
    out, e = [0], 1
    while e < epochs:
        out.append(e)
        e *= 2
    if epochs - 1 not in out:
        out.append(epochs - 1)
    return sorted(set(x for x in out if x < epochs))


def history_frame(fit: SplitFit) -> DataFrame:
    """Holdout loss, normalized loss and bias at each recorded epoch."""
    rate = M.base_rate(fit.scores().filter(F.col("split") == "holdout"), []).first()["base_rate"]
    out = fit.blocks.sparkSession.createDataFrame(fit.history(), "epoch int, holdout_loss double, bias double")
    norm = M.normalized_log_loss_expr(F.col("holdout_loss"), F.lit(rate).cast("double"))
    return out.select("epoch", F.nanvl("holdout_loss", F.lit(None)).alias("holdout_loss"), norm.alias("normalized_loss"), "bias")


def training_history(spark: SparkSession, data_dir: str, target: int = 0, seed: int = 5, holdout: float = 0.2, epochs: int = 10,
                     rate: float = 1.0) -> DataFrame:
    """The fit of fit_standardized evaluated on the holdout at epochs 0, 1, 2, 4, 8, ... and the last."""
    rows = digit_training_rows(spark, data_dir, target, holdout, seed)
    return history_frame(fit_split(rows, WIDTH, "logloss", epochs, rate, snapshot_epochs=checkpoint_epochs(epochs)))


def fit_one_vs_rest(spark: SparkSession, data_dir: str, epochs: int = 10, rate: float = 1.0, l2: float = 0.0001) -> DataFrame:
    """Ten one-vs-rest logistic models fitted together: each epoch is one pass over the scans, which are stored once."""
    examples = cut_lineage(D.scan_examples(read_table(spark, data_dir, "digit_scans")).select("features", "label"))
    everywhere = np.ones((1, D.N_CLASSES))
    scaling = part_scaling(examples, WIDTH, everywhere, "features")
    blocks = store_blocks(examples, WIDTH, "features", "label")
    models, _ = descend(blocks, everywhere, scaling, "logloss", rate, epochs, 0.0, l2, classes=range(D.N_CLASSES))
    out = [(t, f, w + 0.0) for t in range(D.N_CLASSES) for f, w in [*enumerate(models.weights[t].tolist()), (-1, float(models.bias[t]))]]
    return spark.createDataFrame(out, "target int, feature int, weight double")


def train_digit_logistic(spark: SparkSession, data_dir: str, target: int = 0, seed: int = 5, epochs: int = 10, rate: float = 1.0,
                         l2: float = 0.0, l1: float = 0.0, holdout: float = 0.25, out_dir: str | None = None) -> DataFrame:
    """Clean scans, label, split, scale, fit full-batch; write the model and its holdout history; return the model."""
    out = out_dir or new_work_dir(spark, "train_digit_logistic")
    rows = digit_training_rows(spark, data_dir, target, holdout, seed)
    fit = fit_split(rows, WIDTH, "logloss", epochs, rate, l1, l2, checkpoint_epochs(epochs))
    fit.frame().write.parquet(os.path.join(out, "model"))
    history_frame(fit).write.parquet(os.path.join(out, "history"))
    return spark.read.parquet(os.path.join(out, "model"))


def evaluate_model(spark: SparkSession, data_dir: str, target: int = 0, seed: int = 5, holdout: float = 0.25, epochs: int = 10,
                   rate: float = 1.0) -> DataFrame:
    """Fit one logistic model and report holdout and training loss, normalized loss, AUC and times as one row."""
    rows = digit_training_rows(spark, data_dir, target, holdout, seed)
    t0 = time.perf_counter()
    fit = fit_split(rows, WIDTH, "logloss", epochs, rate)
    train_time = time.perf_counter() - t0
    t1 = time.perf_counter()
    scored = cut_lineage(fit.scores())
    pred_time = time.perf_counter() - t1
    rep = M.binary_report(scored, ["split"]).collect()
    by = {r["split"]: r for r in rep}
    h, t = by.get("holdout"), by.get("train")
    row = (
        "Logistic Regression",
        h["norm_ll"] if h else None, h["roc_auc"] if h else None,
        t["norm_ll"] if t else None, t["roc_auc"] if t else None,
        h["log_loss"] if h else None, t["log_loss"] if t else None,
        float(train_time), float(pred_time),
    )
    schema = ("model string, norm_ll double, roc_auc double, train_norm_ll double, train_roc_auc double, "
              "log_loss double, train_log_loss double, train_time double, pred_time double")
    return spark.createDataFrame([row], schema)


def loan_training_rows(spark: SparkSession, data_dir: str, label: str, fraction: float = 0.2, seed: int = 5, require_binary: bool = False) -> DataFrame:
    loans = finite_feature_loans(read_table(spark, data_dir, "loan_records")).filter(is_finite(F.col(label)))
    if require_binary:
        loans = loans.filter(F.col(label).isin(0.0, 1.0))
    rows = loans.select(F.col("record_id").alias("id"), F.col("features").alias("x"), F.col(label).cast("double").alias("y"))
    return P.holdout_split(rows, "id", fraction, seed).drop("u")


def fit_linear(spark: SparkSession, data_dir: str, seed: int = 5, rate: float = 0.1, batch_size: int = 8192, epochs: int = 5,
               holdout: float = 0.2) -> DataFrame:
    """Least squares for the recovered amount by minibatch descent on scaled loan features, with the final l2 loss."""
    width = len(LOAN_FEATURES)
    rows = loan_training_rows(spark, data_dir, "recovered", holdout, seed)
    scaled, means, sds = scaled_split(rows, width)
    train = cut_lineage(scaled.filter(F.col("split") == "train").select("id", "z", "y"))
    model = L.fit_least_squares(train, width, rate, batch_size, epochs, seed=seed)
    loss = M.l2_loss(model.transform(train, "z"), [], label="y", pred="margin").first()["l2_loss"]
    return _weights_frame(spark, model).withColumn("l2_loss", F.lit(loss).cast("double"))


def fit_elastic_logistic(spark: SparkSession, data_dir: str, target: int = 0, seed: int = 5, holdout: float = 0.2, epochs: int = 10,
                         rate: float = 1.0, l1: float = 0.001, l2: float = 0.0001) -> DataFrame:
    """Elastic-net logistic regression for digits of any number: every epoch is one distributed pass over scaled pixels.

    ``l1`` or ``l2`` of zero gives ridge or lasso. One row per weight, the bias as feature -1, and whether it is exactly zero.
    """
    fit = fit_split(digit_training_rows(spark, data_dir, target, holdout, seed), WIDTH, "logloss", epochs, rate, l1, l2)
    return fit.frame().withColumn("is_zero", F.col("weight") == 0.0)


def ingest_loan_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate loans, drop repeats, write clean examples and a quarantine; return the examples as written."""
    out = out_dir or new_work_dir(spark, "ingest_loan_records")
    loans = read_table(spark, data_dir, "loan_records")
    loan_examples(loans).write.parquet(os.path.join(out, "examples"))
    loan_quarantine(loans).write.parquet(os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "examples"))


INGEST_LOAN_RECORDS_SQL = """
SELECT DISTINCT ON (record_id) record_id AS id,
       [CAST(income AS DOUBLE), CAST(debt_ratio AS DOUBLE), CAST(age AS DOUBLE), CAST(term_months AS DOUBLE), CAST(open_lines AS DOUBLE)] AS features,
       defaulted AS label, recovered AS amount, lower(trim(branch)) AS branch
FROM loan_records
WHERE income IS NOT NULL AND age IS NOT NULL AND defaulted IS NOT NULL AND isfinite(debt_ratio) AND defaulted IN (0, 1)
"""


def labeled_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loans as examples (every row kept) with a validity flag; the id and width report is written beside."""
    ex = to_examples(read_table(spark, data_dir, "loan_records"), "record_id", LOAN_FEATURES, "defaulted")
    out = out_dir or new_work_dir(spark, "labeled_table")
    id_report(ex, len(LOAN_FEATURES)).write.parquet(os.path.join(out, "report"))
    return ex


LABELED_TABLE_SQL = """
SELECT record_id AS id,
       [CAST(income AS DOUBLE), CAST(debt_ratio AS DOUBLE), CAST(age AS DOUBLE), CAST(term_months AS DOUBLE), CAST(open_lines AS DOUBLE)] AS features,
       defaulted AS label,
       (income IS NOT NULL AND isfinite(income) AND debt_ratio IS NOT NULL AND isfinite(debt_ratio) AND age IS NOT NULL
        AND term_months IS NOT NULL AND open_lines IS NOT NULL AND defaulted IS NOT NULL) AS valid
FROM loan_records
"""
