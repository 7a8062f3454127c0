"""Expressions over fixed-width feature arrays.

Dot products with known coefficients are unrolled into plain arithmetic so
that they stay inside whole-stage code generation; higher-order functions
such as ``aggregate`` or ``zip_with`` would fall out of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_finite(arr: Column) -> Column:
    """True when every element is present, not NaN and not infinite."""
    return F.forall(arr, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


def scaled_element(x: Column, mean, sd) -> Column:
    """(x - mean) / sd, or 0 when sd is 0 or NULL, or the result is not finite."""
    mean_c = mean if isinstance(mean, Column) else F.lit(float(mean))
    sd_c = sd if isinstance(sd, Column) else F.lit(float(sd))
    z = (x - mean_c) / sd_c
    ok = sd_c.isNotNull() & (sd_c != 0.0) & ~F.isnan(sd_c)
    return F.when(ok & x.isNotNull() & ~F.isnan(z) & (F.abs(z) < F.lit(float("inf"))), z).otherwise(F.lit(0.0))


def dot_with_constants(arr: Column, weights: Sequence[float], bias: float = 0.0) -> Column:
    """bias + sum_j weights[j] * arr[j], unrolled left to right."""
    expr = F.lit(float(bias))
    for j, w in enumerate(weights):
        expr = expr + F.lit(float(w)) * arr.getItem(j)
    return expr


def scaled_features(arr: Column, means: Sequence[float], sds: Sequence[float]) -> Column:
    """The array of scaled elements, one per position, with the given statistics."""
    return F.array(*[scaled_element(arr.getItem(j), means[j], sds[j]) for j in range(len(means))])
