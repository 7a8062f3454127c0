"""Streaming jobs across several files and restarts, and stored results written and read back."""

import math
import os

import numpy as np
import pytest

from sylva.operators import metrics as M
from sylva.sources import digits as D
from sylva.sources.tables import read_table
from sylva.streaming import jobs as S


def test_stream_ingest_with_restarts_equals_batch(spark, small_dir, scratch):
    scans = read_table(spark, small_dir, "digit_scans")
    # Re-deliver some scans in a later file, as a source that repeats rows would.
    again = scans.limit(50)
    src = os.path.join(scratch, "src")
    out = os.path.join(scratch, "out")
    pdf = scans.toPandas()
    chunks = [pdf.iloc[i::3] for i in range(3)] + [again.toPandas()]
    for i, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, schema=scans.schema).write.parquet(os.path.join(src, f"batch{i}"))
        # A restart after every delivered file.
        got = S.ingest_scan_stream(spark, os.path.join(src, "*"), out, table_name=None)
    expected = D.scan_examples(scans).select(*got.columns)

    def as_set(df):
        return sorted((r["id"], tuple(r["features"]), r["label"], r["writer_id"], r["scanned_at"]) for r in df.collect())

    assert as_set(got) == as_set(expected)


def test_stream_auc_and_metrics_equal_batch(spark, small_dir, scratch):
    scored = read_table(spark, small_dir, "scored_rows")
    src = os.path.join(scratch, "scores")
    pdf = scored.toPandas()
    for i in range(2):
        spark.createDataFrame(pdf.iloc[i::2], schema=scored.schema).write.parquet(os.path.join(src, f"b{i}"))
        auc = S.roc_auc_stream(spark, os.path.join(src, "*"), os.path.join(scratch, "auc"), table_name=None)
        met = S.score_metrics_stream(spark, os.path.join(src, "*"), os.path.join(scratch, "met"), table_name=None)
    batch = {(r["model"], r["source"], r["target"]): r["roc_auc"] for r in M.roc_auc(M.binary_rows(scored), ["model", "source", "target"]).collect()}
    got = {(r["model"], r["source"], r["target"]): r["roc_auc"] for r in auc.collect()}
    assert got.keys() == batch.keys()
    for k, v in batch.items():
        assert (v is None and got[k] is None) or got[k] == pytest.approx(v, abs=1e-12)
    ll = {(r["model"], r["source"]): r["log_loss"] for r in M.log_loss(M.binary_rows(scored), ["model", "source"]).collect()}
    for r in met.collect():
        assert r["log_loss"] == pytest.approx(ll[(r["model"], r["source"])], abs=1e-12)


@pytest.mark.parametrize("files", [0, 3])
def test_stream_reads_tables_of_one_file_and_of_many(spark, small_dir, scratch, files):
    folder = small_dir
    if files:
        folder = os.path.join(scratch, "tables")
        read_table(spark, small_dir, "scored_rows").repartition(files).write.parquet(os.path.join(folder, "scored_rows.parquet"))
    out = os.path.join(scratch, "out")
    os.makedirs(os.path.join(out, "result", "batch_id=0", "attempt=1", "_temporary"))  # what a crash leaves
    got = S.score_metrics_stream(spark, folder, out)
    batch = M.log_loss(M.binary_rows(read_table(spark, small_dir, "scored_rows")), ["model", "source"])
    expected = {(r["model"], r["source"]): r["log_loss"] for r in batch.collect()}
    assert {(r["model"], r["source"]): r["log_loss"] for r in got.collect()} == pytest.approx(expected)


def test_streamed_thresholds_after_every_file(spark, small_dir, scratch):
    """After each file, some scans of which came before, thresholds stand within 1% of their rank among all scans so far."""
    scans = read_table(spark, small_dir, "digit_scans")
    pdf, src = scans.toPandas(), os.path.join(scratch, "scans")
    files, seen = [pdf.iloc[:40], pdf.iloc[20:900], pdf.iloc[500:]], set()
    for i, chunk in enumerate(files):
        spark.createDataFrame(chunk, schema=scans.schema).write.parquet(os.path.join(src, f"b{i}"))
        S.split_candidates_stream(spark, os.path.join(src, "*"), os.path.join(scratch, "thresholds"), table_name=None)
        found = S.split_candidates_stream(spark, os.path.join(src, "*"), os.path.join(scratch, "thresholds"), table_name=None).collect()
        seen |= set(chunk.scan_id)
        valid = D.valid_scans(scans).toPandas()
        values = np.sort(np.stack(valid[valid.scan_id.isin(seen)].pixels), axis=0)
        n = len(values)
        assert {(r.feature, r.k) for r in found} == {(f, k) for f in range(64) for k in range(1, 20)} and {r.n for r in found} == {n}
        for r in found:
            low, high = (math.floor(r.k / 20 * (n - 1) - 0.01 * n), math.ceil(r.k / 20 * (n - 1) + 0.01 * n))
            assert values[max(0, low), r.feature] <= r.threshold <= values[min(n - 1, high), r.feature]
