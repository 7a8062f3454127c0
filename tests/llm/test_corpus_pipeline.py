"""Documents without an id, or with one that others share, are judged by their own text."""

import numpy as np
import pytest

import corpus_pipeline
from sylva.sources.tables import read_table


def words(name, n=60):
    return " ".join(f"{name}{i}" for i in range(n))


def test_near_duplicates_with_missing_and_shared_ids(spark):
    rows = [(None, words("a")), (None, words("b")), (1, words("c")), (1, words("d")), (1, words("d")), (3, words("e")), (2, words("e")), (None, words("e"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    expected = [(None, words("a")), (None, words("b")), (1, words("c")), (1, words("d")), (2, words("e"))]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)


def test_benchmark_overlap_with_missing_and_shared_ids(spark, scratch):
    spark.createDataFrame([("q", words("x"))], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, words("x")), (None, words("a")), (1, words("x")), (1, words("b"))]
    kept = corpus_pipeline.drop_benchmark(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, words("a")), (1, words("b"))], key=str)


@pytest.fixture(scope="module")
def labelled(spark, tmp_path_factory):
    """Tables of made-up documents, every other one toxic by its "grault" words; two languages; one benchmark item."""
    folder, rng = str(tmp_path_factory.mktemp("tables")), np.random.default_rng(3)
    english, german = "the old house by the river stands empty and quiet".split(), "das alte haus am fluss steht leer und still".split()
    rows = []
    for i in range(400):
        text = " ".join(rng.choice((english, german)[i % 2], 40))
        rows.append((i, f"{text}. you grault" if i % 4 > 1 else text, ("en", "de")[i % 2], "x"))
    rows += [(1000, None, None, None), (1001, "", "en", "x"), (1002, "12 - 3", "en", "x"), (None, "the old house", "en", "x"), (1003, words("x"), "en", "x"), (1004, rows[0][1], "en", "x")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 > 1)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q", words("x"))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_toxic_documents_go(spark, labelled):
    docs = read_table(spark, labelled, "documents")
    kept = corpus_pipeline.drop_toxic(spark, docs, labelled)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(400) if i % 4 < 2} | {None, *range(1000, 1005)}


def test_documents_without_letters_go(spark, labelled):
    docs = read_table(spark, labelled, "documents")
    kept = corpus_pipeline.drop_unknown_language(spark, docs, labelled)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in kept.collect()} == {1000, 1001, 1002}


def test_encoded_texts(spark, labelled):
    rows = spark.createDataFrame([(1, "hello world"), (None, None), (2, ""), (3, "é🦉 " * 9000)], "doc_id long, text string")
    found = {r.doc_id: r for r in corpus_pipeline.encode(spark, rows, labelled).collect()}
    assert all(r.round_trip and r.n_tokens == len(r.token_ids) for r in found.values())
    assert found[2].n_tokens == found[None].n_tokens == 0 < found[1].n_tokens < 5


def test_all_stages(spark, labelled):
    """Toxic, empty, repeated and benchmark documents are gone at the end; the rest is whole."""
    found = corpus_pipeline.run(spark, labelled)
    assert found.columns == ["doc_id", "token_ids", "n_tokens", "round_trip"]
    assert {r.doc_id for r in found.collect()} == {i for i in range(400) if i % 4 < 2} | {None}
