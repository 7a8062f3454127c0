"""Numeric column helpers: link functions, clipping, entropy and per-row losses.

Spark runs with ANSI arithmetic, so every division or logarithm that could
fail is guarded with an explicit branch instead of relying on NaN results.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TRIM = 1e-9


def is_finite(x: Column) -> Column:
    """True when x is not NULL, not NaN and not infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def sigmoid(z: Column) -> Column:
    """1 / (1 + exp(-z)); saturates silently to 0 or 1 for large |z|."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def logit(p: Column) -> Column:
    """ln(p / (1 - p)), unclipped: -inf at 0, +inf at 1, NULL outside [0, 1] or for NULL."""
    return (
        F.when(p == 0.0, F.lit(float("-inf")))
        .when(p == 1.0, F.lit(float("inf")))
        .when((p > 0.0) & (p < 1.0), F.log(p / (F.lit(1.0) - p)))
    )


def clip_probability(p: Column, trim: float = DEFAULT_TRIM) -> Column:
    """p limited to [trim, 1 - trim]."""
    return F.least(F.greatest(p, F.lit(float(trim))), F.lit(1.0 - float(trim)))


def binary_entropy(m: Column) -> Column:
    """-(m ln m + (1 - m) ln(1 - m)) in nats, 0 when m is 0 or 1."""
    return F.when((m <= 0.0) | (m >= 1.0), F.lit(0.0)).otherwise(
        -(m * F.log(m) + (F.lit(1.0) - m) * F.log(F.lit(1.0) - m))
    )


def row_log_loss(y: Column, p: Column, trim: float = DEFAULT_TRIM) -> Column:
    """Binary cross-entropy of one row with p clipped to [trim, 1 - trim]."""
    q = clip_probability(p, trim)
    return -(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))
