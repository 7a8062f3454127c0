"""Stored linear models: one row per weight."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.operators.linear import LinearModel, model_from_rows, normalize_loss


def load_linear_models(models: DataFrame, width: int, model_ids=None) -> dict[int, tuple[LinearModel, int | None]]:
    """{model_id: (model, target)} for the stored models (all, or ``model_ids``).

    Fails when a model's features are not exactly 0..width-1 plus the bias -1.
    """
    if model_ids is not None:
        models = models.filter(F.col("model_id").isin(list(model_ids)))
    rows = models.collect()
    by_id: dict[int, list] = {}
    for r in rows:
        by_id.setdefault(int(r["model_id"]), []).append(r)
    out = {}
    for mid, rs in sorted(by_id.items()):
        losses = {normalize_loss(r["loss"]) for r in rs}
        if len(losses) != 1:
            raise ValueError(f"model {mid} has mixed loss names")
        targets = {r["target"] for r in rs} - {None}
        out[mid] = (model_from_rows(rs, losses.pop(), width), targets.pop() if len(targets) == 1 else None)
    return out
