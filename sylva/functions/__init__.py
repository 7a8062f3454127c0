"""Column expressions shared by the operators: hashing, numeric helpers, vectors."""

from sylva.functions.hashing import hash_uniform, poisson_one_weight, POISSON_ONE_CDF
from sylva.functions.numeric import (
    sigmoid,
    logit,
    clip_probability,
    binary_entropy,
    row_log_loss,
    is_finite,
)
from sylva.functions.vectors import (
    all_finite,
    dot_with_constants,
    scaled_element,
)

__all__ = [
    "hash_uniform",
    "poisson_one_weight",
    "POISSON_ONE_CDF",
    "sigmoid",
    "logit",
    "clip_probability",
    "binary_entropy",
    "row_log_loss",
    "is_finite",
    "all_finite",
    "dot_with_constants",
    "scaled_element",
]
