"""Evaluation of scored tables: base rate, log losses, ROC curves and AUC.

Every metric takes grouping columns, so one job evaluates many models,
targets, days or segments at once.  Sums are partial aggregates; the ROC
curve and AUC need an order within a group, which comes from the bucketed
running sums in :mod:`sylva.operators.ordering` rather than from a window over
a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylva.functions.numeric import DEFAULT_TRIM, binary_entropy, row_log_loss, sigmoid
from sylva.operators.ordering import running_totals
from sylva.session import cut_lineage

#: Rows that a task collapses to distinct scores together, about; few, as it answers while rows still arrive.
COLLAPSED_ROWS = 1 << 13
_COUNTED = ["number", "score", "pos", "neg"]


def binary_rows(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Rows usable for binary metrics: label exactly 0 or 1 and a score present."""
    return df.filter(F.col(label).isin(0.0, 1.0) & F.col(score).isNotNull())


def base_rate(df: DataFrame, keys: Sequence[str], label: str = "label") -> DataFrame:
    """Per group: n and the mean label."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(label).alias("base_rate"))


def log_loss(df: DataFrame, keys: Sequence[str], label: str = "label", prob: str = "score", trim: float = DEFAULT_TRIM) -> DataFrame:
    """Per group: n and -mean(y ln p + (1-y) ln(1-p)) with p clipped to [trim, 1-trim]."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(row_log_loss(F.col(label), F.col(prob), trim)).alias("log_loss"),
    )


def margin_log_loss(df: DataFrame, keys: Sequence[str], label: str = "label", margin: str = "margin", trim: float = DEFAULT_TRIM) -> DataFrame:
    """Log loss of sigmoid(margin), clipped, so one row's loss is at most -ln(trim)."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(row_log_loss(F.col(label), sigmoid(F.col(margin)), trim)).alias("log_loss"),
    )


def normalized_log_loss_expr(loss: Column, rate: Column) -> Column:
    """1 - loss / H(rate); NULL when the rate is 0 or 1 (the entropy is 0)."""
    h = binary_entropy(rate)
    return F.when((rate > 0.0) & (rate < 1.0), F.lit(1.0) - loss / h)


def normalized_log_loss(df: DataFrame, keys: Sequence[str], label: str = "label", prob: str = "score", trim: float = DEFAULT_TRIM) -> DataFrame:
    """Per group: base rate, clipped log loss and the normalized log loss against the group's own rate."""
    out = df.groupBy(*keys).agg(
        F.avg(label).alias("base_rate"),
        F.avg(row_log_loss(F.col(label), F.col(prob), trim)).alias("log_loss"),
    )
    return out.withColumn("norm_ll", normalized_log_loss_expr(F.col("log_loss"), F.col("base_rate")))


def l2_loss(df: DataFrame, keys: Sequence[str], label: str = "label", pred: str = "score") -> DataFrame:
    """Per group: sqrt(0.5 * mean((y - p)^2)), the root mean squared error over sqrt(2)."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.lit(0.5) * F.avg(F.pow(F.col(label) - F.col(pred), 2))).alias("l2_loss"),
    )


def roc_auc(df: DataFrame, keys: Sequence[str], label: str = "label", score: str = "score", strict: bool = False, ranges: int | None = None) -> DataFrame:
    """Per group: n_pos, n_neg and the AUC with half credit for tied scores.

    Rows are first collapsed to one row per distinct score (positives and
    negatives counted), so heavy ties cost nothing; each distinct score then
    earns pos x (negatives below + half the negatives at that score).  With
    ``strict`` a group lacking a class raises instead of giving NULL.
    """
    keys = list(keys)
    per_score = df.groupBy(*keys, score).agg(
        F.sum(F.col(label)).cast("bigint").alias("_pos"),
        F.sum(F.lit(1.0) - F.col(label)).cast("bigint").alias("_neg"),
    )
    return auc_from_counts(per_score, keys, score, "_pos", "_neg", strict, ranges)


def auc_from_counts(per_score: DataFrame, keys: Sequence[str], score: str, pos: str, neg: str, strict: bool = False, ranges: int | None = None) -> DataFrame:
    """AUC (half credit for ties) from one row per (group, distinct score) with positive and negative counts."""
    keys = list(keys)
    per_score = per_score.select(*keys, score, F.col(pos).cast("bigint").alias("_pos"), F.col(neg).cast("bigint").alias("_neg"))
    run = running_totals(per_score, keys, [score], ["_neg"], ranges)
    credit = F.col("_pos").cast("double") * (F.col("_neg_cum").cast("double") - F.lit(0.5) * F.col("_neg"))
    out = run.groupBy(*keys).agg(
        F.sum("_pos").alias("n_pos"),
        F.sum("_neg").alias("n_neg"),
        F.sum(credit).alias("_credit"),
    )
    ok = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    auc = F.when(ok, F.col("_credit") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
    if strict:
        auc = F.when(ok, auc).otherwise(F.raise_error(F.lit("AUC needs both classes in every group")))
    return out.select(*keys, "n_pos", "n_neg", auc.alias("roc_auc"))


def roc_curve(df: DataFrame, keys: Sequence[str], id_col: str, label: str = "label", score: str = "score", order: Sequence[Column] | None = None, ranges: int | None = None) -> DataFrame:
    """One point per row with running TPR and FPR, ranked by descending score then descending id.

    ``order`` gives another ascending order, for rows that are sorted already. Tied scores are not merged
    and there is no origin point; a group lacking a class gets NULL rates.
    """
    keys = list(keys)
    order = order or [-F.col(score), -F.col(id_col)]
    by = [f"_o{i}" for i in range(len(order))]
    d = df.select(
        *keys,
        F.col(id_col),
        F.col(label).alias("_y"),
        *[column.alias(name) for column, name in zip(order, by)],
        (F.lit(1.0) - F.col(label)).alias("_f"),
        F.lit(1).cast("bigint").alias("_one"),
    )
    run = running_totals(d, keys, by, ["_y", "_f", "_one"], ranges)
    tpr = F.when((F.col("_y_total") > 0) & (F.col("_f_total") > 0), F.col("_y_cum") / F.col("_y_total"))
    fpr = F.when((F.col("_y_total") > 0) & (F.col("_f_total") > 0), F.col("_f_cum") / F.col("_f_total"))
    return run.select(*keys, F.col("_one_cum").alias("rank"), F.col(id_col), tpr.alias("tpr"), fpr.alias("fpr"))


def roc_auc_per_row(df: DataFrame, keys: Sequence[str], id_col: str, label: str = "label", score: str = "score", ranges: int | None = None) -> DataFrame:
    """Trapezoid area under the per-row curve from the origin, ties ordered by descending id.

    Each negative adds the share of positives ranked at or before it.
    """
    keys = list(keys)
    d = df.select(
        *keys,
        F.col(label).alias("_y"),
        (-F.col(score)).alias("_ns"),
        (-F.col(id_col)).alias("_nid"),
    )
    run = running_totals(d, keys, ["_ns", "_nid"], ["_y"], ranges)
    out = run.groupBy(*keys).agg(
        F.sum("_y").alias("_p"),
        F.sum(F.lit(1.0) - F.col("_y")).alias("_n"),
        F.sum(F.when(F.col("_y") == 0.0, F.col("_y_cum")).otherwise(F.lit(0.0))).alias("_area"),
    )
    ok = (F.col("_p") > 0) & (F.col("_n") > 0)
    return out.select(*keys, F.when(ok, F.col("_area") / (F.col("_p") * F.col("_n"))).alias("roc_auc"))


def approx_roc_auc(df: DataFrame, keys: Sequence[str], label: str = "label", score: str = "score", n_bins: int = 1000) -> DataFrame:
    """AUC from score histograms: scores in [0, 1] grouped into ``n_bins`` equal bins, pairs in a bin counted as ties.

    The error is at most the share of positive-negative pairs that fall into
    the same bin; n_pos and n_neg are exact.  The histogram has at most
    ``n_bins`` rows per group, so its ordered pass is small.
    """
    keys = list(keys)
    b = F.least(F.floor(F.col(score) * F.lit(n_bins)), F.lit(n_bins - 1)).cast("int")
    hist = (
        df.filter(F.col(score).between(0.0, 1.0))
        .groupBy(*keys, b.alias("_bin"))
        .agg(F.sum(F.col(label)).cast("bigint").alias("_pos"), F.sum(F.lit(1.0) - F.col(label)).cast("bigint").alias("_neg"))
    )
    run = running_totals(hist, keys, ["_bin"], ["_neg"])
    credit = F.col("_pos").cast("double") * (F.col("_neg_cum").cast("double") - F.lit(0.5) * F.col("_neg"))
    out = run.groupBy(*keys).agg(F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"), F.sum(credit).alias("_c"))
    ok = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return out.select(*keys, "n_pos", "n_neg", F.when(ok, F.col("_c") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double"))).alias("roc_auc"))


def label_check(df: DataFrame, keys: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """Per group: counts of labels 1, 0, anything else (NULL included) and unscored rows, and whether all is well."""
    y = F.col(label)
    out = df.groupBy(*keys).agg(
        F.count_if(y == 1.0).alias("n_pos"),
        F.count_if(y == 0.0).alias("n_neg"),
        F.count_if(y.isNull() | ~y.isin(0.0, 1.0)).alias("n_other"),
        F.count_if(F.col(score).isNull()).alias("n_unscored"),
    )
    valid = (F.col("n_pos") > 0) & (F.col("n_neg") > 0) & (F.col("n_other") == 0) & (F.col("n_unscored") == 0)
    return out.withColumn("valid", valid)


def binary_report(df: DataFrame, keys: Sequence[str], label: str = "label", prob: str = "score", trim: float = DEFAULT_TRIM, ranges: int | None = None) -> DataFrame:
    """Per group: n, base_rate, clipped log_loss, norm_ll and roc_auc (half credit for ties)."""
    keys = list(keys)
    if not keys:
        out = binary_report(df.withColumn("_whole", F.lit(0)), ["_whole"], label, prob, trim, ranges)
        return out.drop("_whole")
    losses = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(label).alias("base_rate"),
        F.avg(row_log_loss(F.col(label), F.col(prob), trim)).alias("log_loss"),
    ).withColumn("norm_ll", normalized_log_loss_expr(F.col("log_loss"), F.col("base_rate")))
    auc = roc_auc(df, keys, label, prob, ranges=ranges).select(*keys, "roc_auc")
    return losses.join(auc, keys, "left")


def _collapsed(number: np.ndarray, score: np.ndarray, pos: np.ndarray, neg: np.ndarray) -> list[np.ndarray]:
    """One row for each distinct (number, score) of sorted rows, with its sums; NaN equals NaN."""
    same = (number[1:] == number[:-1]) & ((score[1:] == score[:-1]) | (np.isnan(score[1:]) & np.isnan(score[:-1])))
    starts = np.flatnonzero(np.append(True, ~same)[: len(number)])
    return [number[starts], score[starts], *(np.add.reduceat(v, starts) if len(starts) else v for v in (pos, neg))]


def _count_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []

    def told() -> pa.RecordBatch:
        number, score, label = (c.to_numpy() for c in pa.Table.from_batches(held).columns)
        held.clear()
        order = np.lexsort((score, number))
        pos = label[order].astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in _collapsed(number[order], score[order], pos, 1 - pos)], _COUNTED)

    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= COLLAPSED_ROWS:
            yield told()
    if sum(map(len, held)):
        yield told()


def _credit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per number its lowest score in this range, its counts, and what its positives earn from the negatives of this range."""
    found: dict[int, list] = {}
    rest = None
    for batch in batches:
        if not len(batch):
            continue
        columns = [c.to_numpy() for c in batch.columns]
        columns = _collapsed(*(columns if rest is None else [np.append(a, b) for a, b in zip(rest, columns)]))
        # the last score may go on in the next batch
        rest = [c[-1:] for c in columns]
        _earn(found, *(c[:-1] for c in columns))
    if rest is not None:
        _earn(found, *rest)
    if found:
        kinds = [pa.int32(), pa.float64(), pa.int64(), pa.int64(), pa.float64()]
        rows = [(number, *of) for number, of in found.items()]
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], ["number", "first", "pos", "neg", "credit"])


def _earn(found: dict[int, list], number: np.ndarray, score: np.ndarray, pos: np.ndarray, neg: np.ndarray) -> None:
    for of in np.unique(number).tolist():
        at = slice(*np.searchsorted(number, [of, of + 1]))
        held = found.setdefault(of, [float(score[at][0]), 0, 0, 0.0])
        below = held[2] + np.cumsum(neg[at]) - 0.5 * neg[at]
        held[3] += float(pos[at] @ below)
        held[1] += int(pos[at].sum())
        held[2] += int(neg[at].sum())


def numbered_report(df: DataFrame, trim: float = DEFAULT_TRIM) -> DataFrame:
    """The columns of :func:`binary_report` for each ``number`` of (number, score, label), in fewer passes over many rows.

    Numbers are integers, labels 0 or 1, and no score is missing.  The rows are stored once, as counts of scores, and dealt once by
    ranges of number and score; a range tells a single row for each of its numbers.
    """
    rows = df.select(F.col("number").cast("int").alias("number"), F.col("score").cast("double").alias("score"), F.col("label").cast("double").alias("label"))
    counts = cut_lineage(rows.mapInArrow(_count_scores, "number int, score double, pos long, neg long"))
    n, missed = F.col("pos") + F.col("neg"), [F.col(c) * row_log_loss(F.lit(y), F.col("score"), trim) for c, y in (("pos", 1.0), ("neg", 0.0))]
    # no product with a count of 0, which may be of an undefined loss
    loss = F.when(F.col("pos") > 0, missed[0]).otherwise(0.0) + F.when(F.col("neg") > 0, missed[1]).otherwise(0.0)
    losses = counts.groupBy("number").agg(F.sum(n).alias("n"), (F.sum("pos") / F.sum(n)).alias("base_rate"), (F.sum(loss) / F.sum(n)).alias("log_loss"))

    ordered = counts.repartitionByRange("number", "score").sortWithinPartitions("number", "score")
    ranges = ordered.mapInArrow(_credit, "number int, first double, pos long, neg long, credit double")
    before = F.coalesce(F.sum("neg").over(Window.partitionBy("number").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    earned = ranges.withColumn("credit", F.col("credit") + F.col("pos") * before).groupBy("number").agg(*[F.sum(c).alias(c) for c in ("pos", "neg", "credit")])
    pairs = F.col("pos").cast("double") * F.col("neg")
    auc = earned.select("number", F.when(pairs > 0, F.col("credit") / pairs).alias("roc_auc"))
    return losses.withColumn("norm_ll", normalized_log_loss_expr(F.col("log_loss"), F.col("base_rate"))).join(auc, "number")
