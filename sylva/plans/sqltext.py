"""Building blocks for the reference SQL (DuckDB dialect) kept beside each job.

Each job that has a closed-form answer carries a SQL constant recomputing it
from the input tables; the tests run both and compare.  These helpers write
the repeated fragments (the seeded hash, clipped log loss, AUC with half
credit for ties, valid scans) once.
"""

from __future__ import annotations

from sylva.functions.hashing import hash_uniform_sql

TRIM = "1e-9"


def u(seed_sql: str, tag: str, *keys: str) -> str:
    return hash_uniform_sql(seed_sql, tag, *keys)


def clip(p: str) -> str:
    return f"least(greatest({p}, {TRIM}), 1 - {TRIM})"


def row_log_loss(y: str, p: str) -> str:
    q = clip(p)
    return f"(-({y} * ln({q}) + (1 - {y}) * ln(1 - {q})))"


def entropy(b: str) -> str:
    return f"(-({b} * ln({b}) + (1 - {b}) * ln(1 - {b})))"


def norm_ll(loss: str, b: str) -> str:
    return f"(CASE WHEN {b} > 0 AND {b} < 1 THEN 1 - {loss} / {entropy(b)} END)"


def sigmoid(z: str) -> str:
    return f"(1 / (1 + exp(-({z}))))"


def auc_cte(name: str, source: str, keys: list[str], y: str = "y", s: str = "s") -> str:
    """A CTE ``name(keys..., n_pos, n_neg, roc_auc)`` over relation ``source``."""
    k = list(keys) or ["_k"]
    src = source if keys else f"(SELECT 1 AS _k, * FROM {source})"
    kc = ", ".join(k)
    return f"""{name} AS (
  SELECT {kc}, CAST(SUM(pos) AS BIGINT) AS n_pos, CAST(SUM(neg) AS BIGINT) AS n_neg,
         CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
              THEN SUM(pos * (cum_neg - 0.5 * neg)) / (SUM(pos) * SUM(neg)) END AS roc_auc
  FROM (
    SELECT {kc}, pos, neg,
           SUM(neg) OVER (PARTITION BY {kc} ORDER BY _s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_neg
    FROM (SELECT {kc}, {s} AS _s, SUM({y}) AS pos, SUM(1 - {y}) AS neg FROM {src} GROUP BY {kc}, {s})
  )
  GROUP BY {kc}
)"""


def is_nan(v: str) -> str:
    """NaN test through the text form: DuckDB may fold numeric NaN tests using Parquet column statistics."""
    return f"(lower(CAST({v} AS VARCHAR)) = 'nan')"


def finite(v: str) -> str:
    return f"({v} IS NOT NULL AND lower(CAST({v} AS VARCHAR)) NOT IN ('nan', 'inf', '-inf', 'infinity', '-infinity'))"


def finite_list(col: str) -> str:
    return f"list_bool_and(list_transform({col}, lambda x: x IS NOT NULL AND isfinite(x)))"


VALID_PIXELS = f"pixels IS NOT NULL AND len(pixels) = 64 AND {finite_list('pixels')}"

VALID_SCANS = f"""valid AS (
  SELECT DISTINCT ON (scan_id) * FROM digit_scans
  WHERE {VALID_PIXELS} AND digit BETWEEN 0 AND 9
)"""

VALID_PIXEL_SCANS = f"""valid AS (
  SELECT DISTINCT ON (scan_id) * FROM digit_scans WHERE {VALID_PIXELS}
)"""
