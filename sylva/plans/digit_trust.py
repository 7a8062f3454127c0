"""How far digit labels and digit models can be trusted: wrong labels, and writers that no model has seen.

Ten logistic models, one for each digit, are fitted for every part of the scans that is withheld.  All of them learn
in the same passes over one stored copy of the scans (:mod:`sylva.operators.descent`).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.hashing import hash_uniform
from sylva.functions.numeric import sigmoid
from sylva.operators import metrics as M
from sylva.operators.descent import Models, descend, margins, part_scaling, store_blocks
from sylva.session import cut_lineage
from sylva.sources import digits as D
from sylva.sources.tables import read_table

DIGITS = np.arange(D.N_CLASSES)


def _scans(spark: SparkSession, data_dir: str, part: Column) -> DataFrame:
    """Stored (scan_id, x, digit, part) of the valid scans."""
    scans = D.valid_scans(read_table(spark, data_dir, "digit_scans"))
    return cut_lineage(scans.select("scan_id", F.col("pixels").alias("x"), "digit", part.cast("int").alias("part")))


def _digit_models(rows: DataFrame, trains: np.ndarray, epochs: int) -> Models:
    """Ten models for each column of ``trains`` (part x group), which says what parts the group learns from."""
    uses = np.repeat(trains.astype(float), len(DIGITS), axis=1)
    blocks = store_blocks(rows, D.N_PIXELS, "x", "digit", "part")
    return descend(blocks, uses, part_scaling(rows, D.N_PIXELS, uses, "x", "part"), epochs=epochs, classes=np.tile(DIGITS, trains.shape[1]))[0]


def find_mislabelled_scans(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 5, epochs: int = 10) -> DataFrame:
    """Scans that models fitted on the other folds take for another digit, with the probabilities of both digits."""
    rows = _scans(spark, data_dir, F.floor(hash_uniform(seed, "fold", F.col("scan_id")) * folds))
    models = _digit_models(rows, ~np.eye(folds, dtype=bool), epochs)
    own = np.arange(folds * len(DIGITS)).reshape(folds, -1)
    scored = rows.select("scan_id", "digit", margins(models, "x", "part", own).alias("m"))
    named = scored.withColumn("suggested", (F.array_position("m", F.array_max("m")) - 1).cast("int")).filter("suggested <> digit")
    probability = lambda digit: sigmoid(F.element_at("m", F.col(digit) + 1)).alias(f"{digit}_probability")
    return named.select("scan_id", "digit", "suggested", probability("digit"), probability("suggested"))


def unseen_writer_report(spark: SparkSession, data_dir: str, holdout: float = 0.25, seed: int = 5, epochs: int = 10) -> DataFrame:
    """Holdout quality of the digit models when scans are withheld ('scan') and when whole writers are ('writer')."""
    held = {way: hash_uniform(seed, "split", F.col(f"{way}_id")) < holdout for way in ("scan", "writer")}
    # a part says by which of the two ways its scans are withheld
    withheld = np.array([[0, 0], [0, 1], [1, 0], [1, 1]], bool)
    rows = _scans(spark, data_dir, held["scan"].cast("int") * 2 + held["writer"].cast("int"))
    models = _digit_models(rows, ~withheld, epochs)
    everyone = np.tile(np.arange(2 * len(DIGITS)), (len(withheld), 1))
    scored = rows.filter("part > 0").select("digit", "part", F.posexplode(margins(models, "x", "part", everyone)).alias("number", "margin"))
    way, target = F.floor(F.col("number") / len(DIGITS)), F.col("number") % len(DIGITS)
    each = scored.filter(F.when(way == 0, F.col("part") >= 2).otherwise(F.col("part") % 2 == 1))
    report = M.numbered_report(each.select("number", sigmoid(F.col("margin")).alias("score"), (F.col("digit") == target).alias("label")))
    return report.select(F.when(way == 0, "scan").otherwise("writer").alias("split_by"), target.cast("int").alias("target"), "n", "log_loss", "norm_ll", "roc_auc")
