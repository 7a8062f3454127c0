"""Streaming ingest of scans and streaming evaluation of stored scores.

Every query reads Parquet files appended to a folder, with a declared schema,
and keeps its progress and state in a checkpoint folder, so it can be stopped
and restarted at any point: a restart resumes from the last committed batch.

* Ingest de-duplicates by ``scan_id`` in the state store (no watermark, so a
  scan delivered again much later, or after a restart, still adds nothing)
  and appends to a file sink, whose commit log makes the output exactly once.
* Evaluations keep per-group sums (or, for AUC, per-score counts) as
  streaming aggregates in complete mode; each batch writes the whole small
  result under its batch id and attempt, and readers take the latest
  finished one, so a replay after a failure changes nothing.
* Thresholds for trees come from one percentile sketch per pixel, to which
  every batch adds its scans.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.numeric import row_log_loss
from sylva.operators import metrics as M
from sylva.sources import digits as D
from sylva.sources.schemas import DIGIT_SCANS, SCORED_ROWS

#: Size of the percentile sketches; at 4,000 a rank is off by about 0.15 % of the values, rarely more.
SKETCH_SIZE = 4000


def read_stream(spark: SparkSession, folder: str, schema, name: str | None = None, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``folder`` with a declared schema.

    With ``name``, the stream reads the table ``name``.parquet, be it one file or a folder of files.
    """
    reader = spark.readStream.schema(schema)
    if name:
        folder = os.path.join(folder, f"{name}.parque[t]")  # a pattern may match a file, a plain path only a folder
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(folder)


def _run(writer, available_now: bool = True):
    q = writer.trigger(availableNow=True).start() if available_now else writer.start()
    q.awaitTermination()
    return q


def ingest_scan_stream(spark: SparkSession, source_folder: str, out_dir: str, table_name: str | None = "digit_scans",
                       max_files: int | None = 1000) -> DataFrame:
    """Consume all available scan files once (resuming from saved progress) and return the examples table.

    Valid scans go to ``out_dir/examples``, each scan_id once; rejected rows go
    to ``out_dir/quarantine`` with their first failing check.
    """
    scans = read_stream(spark, source_folder, DIGIT_SCANS, table_name, max_files)
    valid = scans.filter(D.pixels_ok() & D.digit_ok()).dropDuplicates(["scan_id"]).select(
        F.col("scan_id").alias("id"), F.col("pixels").alias("features"), F.col("digit").cast("double").alias("label"),
        "writer_id", "scanned_at")
    bad = scans.filter(D.rejection_reason() != "ok").dropDuplicates(["scan_id"]).withColumn("reason", D.rejection_reason())
    examples, quarantine = os.path.join(out_dir, "examples"), os.path.join(out_dir, "quarantine")
    _run(valid.writeStream.format("parquet").option("path", examples)
         .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "examples")).outputMode("append"))
    _run(bad.writeStream.format("parquet").option("path", quarantine)
         .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "quarantine")).outputMode("append"))
    return spark.read.parquet(examples)


def _write_batch(batch: DataFrame, result_dir: str, batch_id: int) -> None:
    """Store a batch's complete result in a folder of its own, so that a replay never meets a partial one."""
    batch.write.parquet(os.path.join(result_dir, f"batch_id={batch_id}", f"attempt={time.time_ns()}"))


def latest_result(spark: SparkSession, result_dir: str, before: int | None = None) -> DataFrame:
    """The result of the latest finished attempt at the latest batch, or the latest one ``before`` a batch."""
    written = spark.read.parquet(result_dir)
    if before is not None:
        written = written.filter(F.col("batch_id") < before)
    last = written.agg(F.max(F.struct("batch_id", "attempt")).alias("last")).select("last.*")
    return written.join(last, ["batch_id", "attempt"]).drop("batch_id", "attempt")


def _binary_scores(spark, source_folder, table_name, max_files):
    s = read_stream(spark, source_folder, SCORED_ROWS, table_name, max_files)
    return s.filter(F.col("label").isin(0.0, 1.0) & F.col("score").isNotNull()).dropDuplicates(["score_id"])


def score_metrics_stream(spark: SparkSession, source_folder: str, out_dir: str, table_name: str | None = "scored_rows",
                         max_files: int | None = 1000) -> DataFrame:
    """Per (model, source): n, positives, clipped log loss and latest scored_at over all rows seen so far."""
    rows = _binary_scores(spark, source_folder, table_name, max_files)
    agg = rows.groupBy("model", "source").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("label")).cast("bigint").alias("positives"),
        F.sum(row_log_loss(F.col("label"), F.col("score"))).alias("_loss_sum"),
        F.max("scored_at").alias("last_scored_at"),
    )

    def finish(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("model", "source", "n", "positives", (F.col("_loss_sum") / F.col("n")).alias("log_loss"), "last_scored_at")
        _write_batch(out, os.path.join(out_dir, "result"), batch_id)

    _run(agg.writeStream.outputMode("complete").foreachBatch(finish)
         .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "metrics")))
    return latest_result(spark, os.path.join(out_dir, "result"))


def roc_auc_stream(spark: SparkSession, source_folder: str, out_dir: str, table_name: str | None = "scored_rows",
                   max_files: int | None = 1000) -> DataFrame:
    """Per (model, source, target): exact AUC over all rows seen so far, from streamed per-score counts."""
    rows = _binary_scores(spark, source_folder, table_name, max_files)
    keys = ["model", "source", "target"]
    counts = rows.groupBy(*keys, "score").agg(
        F.sum(F.col("label")).cast("bigint").alias("pos"), F.sum(F.lit(1.0) - F.col("label")).cast("bigint").alias("neg"))

    def finish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # the running counts read it more than once
        out = M.auc_from_counts(batch, keys, "score", "pos", "neg")
        _write_batch(out, os.path.join(out_dir, "result"), batch_id)
        batch.unpersist()

    _run(counts.writeStream.outputMode("complete").foreachBatch(finish)
         .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "auc")))
    return latest_result(spark, os.path.join(out_dir, "result"))


def split_candidates_stream(spark: SparkSession, source_folder: str, out_dir: str, table_name: str | None = "digit_scans",
                            max_files: int | None = 1000, steps: int = 20, accuracy: int = SKETCH_SIZE) -> DataFrame:
    """Per pixel and k: the scans so far (exact) and the approximate percentile k/steps, from mergeable sketches.

    Each batch adds a sketch of its new scans to that of the batch before, so no earlier scan is read again and a replayed batch
    starts from the same sketch.  A scan delivered again adds nothing.
    """
    scans = read_stream(spark, source_folder, DIGIT_SCANS, table_name, max_files)
    new = scans.filter(D.pixels_ok() & D.digit_ok()).dropDuplicates(["scan_id"]).select("pixels")
    sketches, result = os.path.join(out_dir, "sketches"), os.path.join(out_dir, "result")

    def merge(batch: DataFrame, batch_id: int) -> None:
        values = batch.select(F.posexplode("pixels").alias("feature", "value"))
        found = values.groupBy("feature").agg(F.kll_sketch_agg_double("value", F.lit(accuracy)).alias("sketch"))
        if batch_id:
            earlier = latest_result(spark, sketches, before=batch_id)
            found = earlier.unionByName(found).groupBy("feature").agg(F.kll_merge_agg_double("sketch", F.lit(accuracy)).alias("sketch"))
        _write_batch(found, sketches, batch_id)
        ranks = F.array(*[F.lit(k / steps) for k in range(1, steps)])
        now = latest_result(spark, sketches, before=batch_id + 1).select(
            "feature", F.kll_sketch_get_n_double("sketch").alias("n"), F.posexplode(F.kll_sketch_get_quantile_double("sketch", ranks)).alias("at", "threshold"))
        _write_batch(now.select("feature", (F.col("at") + 1).alias("k"), "n", "threshold"), result, batch_id)

    _run(new.writeStream.foreachBatch(merge).option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "sketches")))
    return latest_result(spark, result)
