"""From raw documents to the token ids of a clean training corpus.

The stages run in order: toxic documents go, then those in no discernible language, then all but one
of each group of near duplicates, then those that repeat the benchmark; what is left is encoded.
Each stage takes the session, the documents that are left and the folder of the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm import byte_bpe, decontaminate, jobs, language_id, simhash, toxicity
from sylva.session import new_work_dir
from sylva.sources.tables import read_table

#: Names that no column of the documents has.
VERDICT, KEY = "stage verdict", "stage key"


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, stored so that it stays: ids can be missing or shared."""
    path = new_work_dir(spark, "rows")
    docs.withColumn(KEY, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are likelier harmless than toxic; empty ones are harmless."""
    model = jobs.toxicity_model(spark, data_dir)
    judged = docs.withColumn(VERDICT, toxicity.toxicity("text", model)["score"])
    return judged.filter(F.col(VERDICT) < 0.5).drop(VERDICT)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, null texts among them, as they are in no language."""
    model = jobs.language_model(spark, data_dir)
    judged = docs.withColumn(VERDICT, language_id.language("text", model)["language"])
    return judged.filter(F.col(VERDICT) != language_id.UNDETERMINED).drop(VERDICT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group; those without an id come last."""
    rows = with_row_keys(spark, docs)
    groups = simhash.near_duplicates(rows, KEY).join(rows.select(KEY, "doc_id"), KEY)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", KEY)
    kept = groups.groupBy("component_id").agg(F.min(order).alias("first")).select(F.col("first")[KEY].alias(KEY))
    return rows.join(kept, KEY, "left_semi").drop(KEY)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    rows = with_row_keys(spark, docs)
    found = decontaminate.overlaps(rows, read_table(spark, data_dir, "benchmark"), KEY)
    return rows.join(found.filter(decontaminate.contaminated()).select(KEY), KEY, "left_anti").drop(KEY)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' ids with their token ids, and whether these decode to the very text."""
    ranks = jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken").read_bytes()
    coded = docs.select("doc_id", "text", byte_bpe.encode("text", ranks).alias("token_ids"))
    exact = byte_bpe.decode("token_ids", ranks) == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return coded.select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), exact.alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language ID", drop_unknown_language),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents; each one's result is written and read by the next."""
    docs, folder = read_table(spark, data_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
