"""Streaming jobs run over the stored tables: each runs to the end of the available input, then
is restarted once from its saved progress (which must add nothing), and returns the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sylva.session import new_work_dir
from sylva.streaming import jobs as S


def stream_ingest_digit_scans(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest digit_scans as a stream with a restart; equals the batch ingest."""
    out = out_dir or new_work_dir(spark, "stream_ingest_digit_scans")
    S.ingest_scan_stream(spark, data_dir, out)
    return S.ingest_scan_stream(spark, data_dir, out)


def stream_score_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per (model, source) evaluation maintained over scored_rows read as a stream, with a restart."""
    out = out_dir or new_work_dir(spark, "stream_score_metrics")
    S.score_metrics_stream(spark, data_dir, out)
    return S.score_metrics_stream(spark, data_dir, out)


def stream_roc_auc(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per (model, source, target) AUC maintained over scored_rows read as a stream, with a restart."""
    out = out_dir or new_work_dir(spark, "stream_roc_auc")
    S.roc_auc_stream(spark, data_dir, out)
    df = S.roc_auc_stream(spark, data_dir, out)
    return df.select("model", "source", "target", "n_pos", "n_neg", "roc_auc")


def stream_split_candidates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per pixel and k: approximate k/20 percentiles maintained over digit_scans read as a stream, with a restart."""
    out = out_dir or new_work_dir(spark, "stream_split_candidates")
    S.split_candidates_stream(spark, data_dir, out)
    return S.split_candidates_stream(spark, data_dir, out)
