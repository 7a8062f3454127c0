"""Rows that stream past blocks of models."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sylva.operators.blocks import meet


@pytest.mark.parametrize("blocks", [1, 3])
def test_tasks_get_rows_in_bounded_pieces(spark, blocks):
    rows = spark.range(2000).select("id", (-F.col("id")).alias("place"))
    models = spark.range(5).select(F.col("id").alias("model"))

    def tell(held, pieces):
        for piece in pieces:
            places = piece.column("place").to_pylist()
            told = [(m, len(piece), sum(piece.column("id").to_pylist()), places == sorted(places)) for m in held.column("model").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*told)], ["model", "n", "total", "in_order"])

    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        found = meet(rows, models, "model", blocks, tell, "model long, n long, total long, in_order boolean", order=["place"]).toPandas()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert found.n.max() <= 50 and found.in_order.all()
    whole = found.groupby("model")[["n", "total"]].sum()
    assert len(whole) == 5 and (whole.n == 2000).all() and (whole.total == sum(range(2000))).all()


def test_copies_are_dropped_across_pieces(spark):
    rows = spark.range(300).select((F.col("id") % 7).alias("id"))

    def tell(held, pieces):
        for piece in pieces:
            yield piece

    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        found = meet(rows, spark.range(1), "id", 1, tell, "id long", copies=True).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(r.id for r in found) == list(range(7))
