"""Validation of scanned digit images.

A scan is valid when its pixel array is present, has exactly 64 elements, all
finite, and its class is 0 to 9.  Re-delivered scans repeat the whole row, so
one row per ``scan_id`` is kept; the de-duplication is an aggregate with a
map-side partial step, which collapses a heavily repeated scan before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.functions.vectors import all_finite

N_PIXELS = 64
N_CLASSES = 10

# Rejection reasons, in the order they are checked.
REASONS = ["null_pixels", "bad_width", "non_finite", "null_digit", "bad_digit"]


def pixels_ok(pixels: Column | None = None, width: int = N_PIXELS) -> Column:
    """Pixels present, exactly ``width`` elements, every element finite."""
    pixels = F.col("pixels") if pixels is None else pixels
    return pixels.isNotNull() & (F.size(pixels) == width) & all_finite(pixels)


def digit_ok(digit: Column | None = None) -> Column:
    digit = F.col("digit") if digit is None else digit
    return digit.isNotNull() & digit.between(0, N_CLASSES - 1)


def rejection_reason(pixels: Column | None = None, digit: Column | None = None, width: int = N_PIXELS) -> Column:
    """The first failing check, or 'ok'."""
    pixels = F.col("pixels") if pixels is None else pixels
    digit = F.col("digit") if digit is None else digit
    return (
        F.when(pixels.isNull(), F.lit("null_pixels"))
        .when(F.size(pixels) != width, F.lit("bad_width"))
        .when(~all_finite(pixels), F.lit("non_finite"))
        .when(digit.isNull(), F.lit("null_digit"))
        .when(~digit.between(0, N_CLASSES - 1), F.lit("bad_digit"))
        .otherwise(F.lit("ok"))
    )


def distinct_scans(scans: DataFrame) -> DataFrame:
    """One row per scan_id (rows sharing a scan_id are copies of each other)."""
    return scans.dropDuplicates(["scan_id"])


def valid_scans(scans: DataFrame, require_digit: bool = True) -> DataFrame:
    """Distinct scans with 64 finite pixels and, when ``require_digit``, a class 0 to 9.

    The row filter runs before the de-duplication so rejected rows never reach
    the shuffle.
    """
    return distinct_scans(usable_scans(scans, require_digit))


def usable_scans(scans: DataFrame, require_digit: bool = True) -> DataFrame:
    """The scans of :func:`valid_scans` with their copies, for operators that drop these on the way."""
    cond = pixels_ok()
    if require_digit:
        cond = cond & digit_ok()
    return scans.filter(cond)


def scan_examples(scans: DataFrame) -> DataFrame:
    """Valid distinct scans as examples: id, features, label (the class as a double)."""
    return valid_scans(scans).select(
        F.col("scan_id").alias("id"),
        F.col("pixels").alias("features"),
        F.col("digit").cast("double").alias("label"),
        "writer_id",
        "scanned_at",
    )


def quarantined_scans(scans: DataFrame) -> DataFrame:
    """Distinct rejected rows, each with the first reason that applies."""
    reason = rejection_reason()
    return distinct_scans(scans.filter(reason != "ok")).withColumn("reason", rejection_reason())


def one_vs_rest(examples: DataFrame, label_col: str = "label", targets=range(N_CLASSES)) -> DataFrame:
    """One row per (example, target) with label 1.0 where the class equals the target, else 0.0.

    The expansion is a generator inside the scan stage, not a join.
    """
    tcol = F.explode(F.array(*[F.lit(int(t)) for t in targets])).alias("target")
    out = examples.select("*", tcol)
    return out.withColumn(label_col, (F.col(label_col) == F.col("target")).cast("double"))


def device_outcomes(scans: DataFrame) -> DataFrame:
    """Distinct rows counted by normalized device name and validation outcome."""
    device = F.coalesce(F.lower(F.btrim(F.col("device"), F.lit(" \t\n\r\f\v"))), F.lit("unknown"))
    return (
        distinct_scans(scans)
        .select(device.alias("device"), rejection_reason().alias("reason"))
        .groupBy("device", "reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )
