"""Models that never saw a scan, or its writer, against single fits in NumPy."""

import numpy as np
import pytest

from sylva.plans import digit_trust
from tests.test_fits import auc, draw, log_loss, scaled
from tests.test_forests import scans
from tests.test_linear import numpy_descent


def digit_margins(x, digit, held):
    """Margins of the withheld scans, one column for each digit."""
    z = scaled(x, x[~held])
    fits = [numpy_descent(z[~held], (digit[~held] == t).astype(float), "logloss", 1.0, 10) for t in range(10)]
    return np.column_stack([z[held] @ w + b for w, b in fits]), z, fits


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_mislabelled_scans(spark, folder, request):
    folder = request.getfixturevalue(folder)
    ids, x, digit = scans(spark, folder)
    fold, expected = np.array([int(5 * draw(5, "fold", i)) for i in ids]), {}
    for f in range(5):
        out = fold == f
        m, _, _ = digit_margins(x, digit, out)
        p = 1 / (1 + np.exp(-m))
        for k, (scan, own, named) in enumerate(zip(ids[out], digit[out].astype(int), m.argmax(axis=1))):
            if own != named:
                expected[scan] = own, named, p[k, own], p[k, named]
    found = {r.scan_id: tuple(r)[1:] for r in digit_trust.find_mislabelled_scans(spark, folder).collect()}
    assert found.keys() == expected.keys() and all(np.allclose(found[k], expected[k]) for k in expected)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_unseen_writers(spark, folder, request):
    folder = request.getfixturevalue(folder)
    ids, x, digit = scans(spark, folder)
    writers = {r.scan_id: r.writer_id for r in spark.read.parquet(f"{folder}/digit_scans.parquet").select("scan_id", "writer_id").collect()}
    found = {(r.split_by, r.target): r for r in digit_trust.unseen_writer_report(spark, folder).collect()}
    assert len(found) == 20
    for way, keys in (("scan", ids), ("writer", [writers[i] for i in ids])):
        held = np.array([draw(5, "split", k) < 0.25 for k in keys])
        m, z, fits = digit_margins(x, digit, held)
        for t, (w, b) in enumerate(fits):
            r, y = found[way, t], (digit[held] == t).astype(float)
            assert r.n == held.sum() and np.isclose(r.log_loss, log_loss(y, z[held], w, b))
            rate = y.mean()
            if 0 < rate < 1:
                assert np.isclose(r.roc_auc, auc(y, m[:, t]))
                assert np.isclose(r.norm_ll, 1 + r.log_loss / (rate * np.log(rate) + (1 - rate) * np.log(1 - rate)))
            else:
                assert r.roc_auc is None and r.norm_ll is None
