"""Reading the input tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sylva.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``name`` from ``data_dir`` with its declared schema (inferred for other tables)."""
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
