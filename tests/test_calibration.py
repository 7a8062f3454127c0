"""The rising curve against the min-max formula, on stored scores and on ranges that cut through pools."""

import numpy as np
import pytest

from sylva.operators.calibration import rising_fit
from sylva.plans.scores import calibrate_stored_scores


def rising(n, positives):
    """At each entry the largest, over starts before it, of the least mean up to an end after it."""
    total, hits = np.append(0, np.cumsum(n)), np.append(0, np.cumsum(positives))
    out = []
    for i in range(len(n)):
        starts, ends = np.arange(i + 1)[:, None], np.arange(i + 1, len(n) + 1)
        out.append(((hits[ends] - hits[starts]) / (total[ends] - total[starts])).min(axis=1).max())
    return np.array(out)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stored_scores(spark, folder, request):
    folder = request.getfixturevalue(folder)
    pdf = spark.read.parquet(f"{folder}/scored_rows.parquet").toPandas()
    pdf = pdf[pdf.label.isin([0, 1]) & pdf.score.between(0, 1)].drop_duplicates([c for c in pdf.columns if c != "score_id"])
    expected = {}
    for group, rows in pdf.groupby(["model", "source", "target"]):
        counts = rows.groupby("score").label.agg(["count", "sum"])
        for score, *told in zip(counts.index, counts["count"], counts["sum"], rising(counts["count"].to_numpy(), counts["sum"].to_numpy())):
            expected[*group, score] = told
    found = {(r.model, r.source, r.target, r.score): (r.n, r.positives, r.calibrated) for r in calibrate_stored_scores(spark, folder).collect()}
    assert found.keys() == expected.keys() and all(np.allclose(found[k], expected[k]) for k in expected)


def test_large_group_over_many_ranges(spark):
    """One group with most rows, falling shares that form one pool over all ranges, and a group with one class."""
    rng = np.random.default_rng(3)
    rows = [("noisy", float(s), int(n), int(rng.binomial(n, s / 900))) for s, n in enumerate(rng.integers(1, 5, 900))]
    rows += [("falling", float(s), 100, 100 - s) for s in range(100)] + [("none", float(s), 2, 0) for s in range(5)]
    found = rising_fit(spark.createDataFrame(rows, "g string, score double, n long, positives long"), ["g"]).toPandas().sort_values(["g", "score"])
    assert len(found) == len(rows)
    for _, of in found.groupby("g"):
        assert np.allclose(of.calibrated, rising(of.n.to_numpy(), of.positives.to_numpy()))
        assert np.isclose((of.n * of.calibrated).sum(), of.positives.sum())
