"""Base scores against exact counts, and the filter's scores on held-out texts."""

import math
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sylva.llm import jobs, ngram_filter
from sylva.llm.text import spaced_tokens_of


def tokens_of(text):
    return [*spaced_tokens_of(text), None]


@pytest.mark.parametrize("frequent", [1 << 18, 3])
def test_base_scores_and_counts(spark, monkeypatch, frequent):
    monkeypatch.setattr(ngram_filter, "FREQUENT", frequent)
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(["The", "the", "É", "fox,", "\x0b", "jumps"], rng.integers(0, 40))) for _ in range(50)] + [None, "", "unseen words only", "repeat " * 5000]
    table = spark.createDataFrame([(i % 52, t, "x") for i, t in enumerate(texts)], "id long, text string, n_tokens string").repartition(3)
    training = table.filter("text is null or text not like 'unseen%'")
    counts = Counter(t for text in texts if text != "unseen words only" for t in tokens_of(text))
    n, v = sum(counts.values()), len(counts)
    got = ngram_filter.score(table, "id", "text", ngram_filter.train(training, "text")).collect()
    expected = sorted((i % 52, len(tokens_of(t)), sum(counts[x] > 0 for x in tokens_of(t)), sum(math.log10((counts[x] + 1) / (n + v + 1)) for x in tokens_of(t))) for i, t in enumerate(texts))
    found = sorted((r.id, r.n_tokens, r.n_known, r.base_score) for r in got)
    assert [x[:3] for x in found] == [x[:3] for x in expected]
    np.testing.assert_allclose([x[3] for x in found], [x[3] for x in expected])
    assert all(r.score < 0 for r in got)


def test_filter_returns_levels():
    keys = ngram_filter.mixed(np.arange(1, 100_001, dtype=np.uint64)) >> np.uint64(32)
    levels = np.arange(len(keys)) % 9
    bits = ngram_filter.packed(keys, levels)
    assert (ngram_filter.stored_levels(keys, bits) == levels).mean() > 0.98
    empty = ngram_filter.packed(keys[:0], levels[:0])
    for start, size, expected in ((0, 8 * len(empty), 0 * levels), (8 * len(empty), 8 * len(bits), levels)):
        assert (ngram_filter.stored_levels(keys, np.concatenate([empty, bits]), start, size) == expected).mean() > 0.98
    assert list(ngram_filter.level_of(np.array([0, 1, 2, 3, 4, 1 << 40]))) == [0, 1, 2, 2, 3, 41]


def test_held_out_documents_are_likelier_than_by_single_words(spark, data_dir_of):
    rows = jobs.language_model_scores(spark, data_dir_of("sf0.01")).filter("held_out").collect()
    assert rows and all(zlib.crc32(str(r.doc_id).encode()) % 7 == 2 for r in rows)
    assert np.mean([r.score > r.base_score for r in rows]) > 0.95


def test_no_texts(spark):
    empty = spark.createDataFrame([], "id long, text string")
    model = ngram_filter.train(empty, "text")
    assert ngram_filter.score(empty, "id", "text", model).collect() == []
    some = ngram_filter.score(empty.unionByName(spark.range(1).withColumn("text", F.lit("a b"))), "id", "text", model).first()
    assert (some.n_tokens, some.n_known, some.base_score) == (3, 0, 0)


@pytest.mark.parametrize("frequent", [1 << 18, 3])
def test_scores_do_not_depend_on_the_size_of_the_filter(spark, monkeypatch, frequent):
    """Filters of one and of many shards, at every worker or asked shard by shard, know the same n-grams."""
    texts = [" ".join(f"w{i * 100 + k}" for k in range(100)) for i in range(200)]
    table = spark.createDataFrame([*enumerate(texts * 2), (400, None), (401, "new words"), (402, "w1 w2 " * 3000)], "id long, text string").repartition(3)
    table.write.parquet(path := tempfile.mkdtemp(prefix="ngrams-") + "/texts")
    table = spark.read.parquet(path)
    training = table.filter("id < 400")
    monkeypatch.setattr(ngram_filter, "FREQUENT", frequent)

    def scores():
        rows = ngram_filter.score(table, "id", "text", ngram_filter.train(training, "text")).collect()
        return [r.score for r in sorted(rows, key=lambda r: r.id)]

    expected = scores()
    monkeypatch.setattr(ngram_filter, "SHARED", 0)
    np.testing.assert_allclose(scores(), expected)
    monkeypatch.setattr(ngram_filter, "SHARD_TOKENS", 9)
    in_shards = scores()
    np.testing.assert_allclose(in_shards[:400], expected[:400], rtol=0.03)
    monkeypatch.setattr(ngram_filter, "SHARED", 1 << 12)
    np.testing.assert_allclose(scores(), in_shards)


def test_pairs_seen_once_count(spark):
    """Both texts have the same words, but only the first has pairs that were seen."""
    training = spark.createDataFrame([("a b c d e f",)], "text string")
    texts = spark.createDataFrame([(1, "a b c d e f"), (2, "f d b e c a")], "id long, text string")
    score = {r.id: r.score for r in ngram_filter.score(texts, "id", "text", ngram_filter.train(training, "text")).collect()}
    assert score[1] > score[2] + 0.1


def test_frequent_pairs_are_known_to_every_worker(spark, monkeypatch):
    """Of a filter that is too large for them, workers have the frequent n-grams and ask for the others only."""
    texts = [f"often seen words and w{i} x{i} y{i} z{i}" for i in range(3000)]
    spark.createDataFrame([*enumerate(texts)], "id long, text string").write.parquet(path := tempfile.mkdtemp(prefix="ngrams-") + "/texts")
    table = spark.read.parquet(path)
    monkeypatch.setattr(ngram_filter, "FREQUENT", 8)
    monkeypatch.setattr(ngram_filter, "SHARD_TOKENS", 12)
    expected = {r.id: r.score for r in ngram_filter.score(table, "id", "text", ngram_filter.train(table, "text")).collect()}
    monkeypatch.setattr(ngram_filter, "SHARED", 1)
    model = ngram_filter.train(table, "text")
    own, _, pair = ngram_filter._Batch(texts, model).levels()[0] == ngram_filter.ASK
    assert model.shards and 3 * len(texts) <= own.sum() <= 4 * len(texts) and 4 * len(texts) <= pair.sum() <= 5 * len(texts)
    found = {r.id: r.score for r in ngram_filter.score(table, "id", "text", model).collect()}
    np.testing.assert_allclose([found[i] for i in expected], [*expected.values()], rtol=0.02)
