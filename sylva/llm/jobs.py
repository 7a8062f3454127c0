"""Jobs that apply the text and vector operators to whole tables.

Each job takes a session and the folder of Parquet tables and returns a DataFrame. Tokenizer files
are read on the submitting machine from the folder that ``TOKENIZER_DIR`` names, unless a path is given.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm import byte_bpe, centroid_clusters, chat_format, decontaminate, embedding_groups, language_id, license_scan
from sylva.llm import ngram_filter, simhash, token_counts, toxicity, warc
from sylva.session import new_work_dir
from sylva.sources.tables import read_table


def _remainder(modulus: int) -> Column:
    """A stable split of documents by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, data_dir: str, rank_path: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and report its token count and both digests."""
    ranks = Path(rank_path or tokenizer_file("byte_bpe_multi_50k.tiktoken")).read_bytes()
    ids = read_table(spark, data_dir, "documents").select("doc_id", byte_bpe.encode("text", ranks).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode("ids", ranks), 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    definition = Path(tokenizer_path or tokenizer_file("byte_bpe_50k.json")).read_text(encoding="utf-8")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_counts.token_counts(docs, "text", definition).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in passages of the benchmark, and in which items."""
    found = decontaminate.overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        decontaminate.contaminated().alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def toxicity_model(spark: SparkSession, data_dir: str, sample: int = toxicity.SAMPLE) -> toxicity.ToxicityModel:
    """Fitted on at most about ``sample`` labelled documents of each class, none from the held-out fifth."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").filter("toxic in (0, 1)").filter(_remainder(5) != 0)
    chosen = toxicity.sample_of_each(labels, "toxic", "doc_id", sample)
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").collect()
    return toxicity.fit([r.text for r in rows], [r.toxic for r in rows])


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity and the places of the sentences that make it toxic."""
    model = toxicity_model(spark, data_dir)
    found = read_table(spark, data_dir, "documents").select("doc_id", toxicity.toxicity("text", model).alias("found"))
    return found.select(
        "doc_id",
        (_remainder(5) == 0).alias("held_out"),
        "found.score",
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        "found.offending",
    )


def language_model(spark: SparkSession, data_dir: str, sample: int = language_id.SAMPLE) -> language_id.LanguageModel:
    """Fitted on at most about ``sample`` documents of each language, none from the held-out third."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text").filter(_remainder(3) != 1)
    rows = toxicity.sample_of_each(docs, "lang", "doc_id", sample).orderBy("doc_id").collect()
    return language_id.fit([r.text for r in rows], [r.lang for r in rows])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language that most words of every document are in, and their share."""
    model = language_model(spark, data_dir)
    found = read_table(spark, data_dir, "documents").select("doc_id", language_id.language("text", model).alias("found"))
    return found.select("doc_id", (_remainder(3) == 1).alias("held_out"), F.col("found.language").alias("lang_pred"), "found.score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or quotes.

    ``base_labels`` come from phrases alone; ``labels`` also from notices. The score is the share of the
    best covered template.
    """
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", license_scan.licenses("text", license_scan.compile_templates()).alias("found")).select("doc_id", "found.*")
    joined = lambda labels: F.concat_ws(",", F.array_sort(F.array_distinct(labels)))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"),
        joined(F.concat("places.label", "notices.label")).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"),
        "notices",
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read these back, and list the captures from the merged index.

    Pages carry no time of capture; their ids rise as they were fetched, so an id counts seconds of 2025.
    """
    folder = new_work_dir(spark, "warc")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html", F.timestamp_seconds(F.col("page_id") + 1735689600).alias("captured"))
    warc.write_archives(pages, folder, "page_id", "url", "captured", "html")
    columns = ["payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured", "part", "place", "offset", "length"]
    return warc.capture_index(spark, folder).select(F.col("capture_id").alias("page_id"), *columns)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings; one vector of each group is kept."""
    found = embedding_groups.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents under n-gram counts of those outside the held-out seventh."""
    docs = read_table(spark, data_dir, "documents")
    model = ngram_filter.train(docs.filter(_remainder(7) != 2), "text")
    found = ngram_filter.score(docs, "doc_id", "text", model)
    return found.withColumns({"held_out": _remainder(7) == 2, "train_tokens": F.lit(model.tokens).cast("long")})


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as training texts, and describe what is read back from these."""
    found = chat_format.format_conversations(turns).withColumn("turns", chat_format.read_turns("formatted"))
    found = found.withColumn("loss", chat_format.trained_text("segments"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Clusters of the embeddings around sixteen centroids, which start at vectors chosen by a hash of ``seed`` and id."""
    first = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256)
    found = centroid_clusters.centroid_clusters(read_table(spark, data_dir, "embeddings"), first)
    return found.withColumn("centroid_sha256", centroid_clusters.digest("centroid")).drop("centroid")
