"""Toxicity and language models on held-out documents, and on odd rows."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sylva.llm import jobs, language_id, toxicity

#: Made up for the test: "gra..." words stand for insults.
CLEAN = ["the sun is out", "rain falls on the hill", "we walk home", "bread and salt", "no one knows why"]


def plain_toxicity(text, model):
    """Recomputed sentence by sentence."""
    harmless = 1.0
    for sentence in re.split(r"[.!?\n]", text):
        words = set(re.findall(r"[a-z0-9]+", sentence.lower()))
        if sentence:
            parts = [w[:n].encode() for w in words for n in (4, 5, 6) if len(w) >= n] + [b"=" + w.encode() for w in words]
            harmless *= 1 - 1 / (1 + math.exp(-model.bias - sum(model.weights.get(f, 0) for f in parts)))
    return 1 - harmless


def made_documents(n: int, seed: int) -> tuple[list[str], list[int]]:
    rng = np.random.default_rng(seed)
    texts, labels = [], []
    for i in range(n):
        sentences = list(rng.choice(CLEAN, rng.integers(1, 9)))
        if i % 2:
            at = rng.integers(len(sentences))
            sentences[at] += f" grault{rng.choice(['', 's', 'ing'])} you"
        texts.append(". ".join(sentences))
        labels.append(i % 2)
    return texts, labels


def test_offending_sentences_are_found_from_document_labels(spark):
    model = toxicity.fit(*made_documents(300, 1))
    texts, labels = made_documents(60, 2)
    rows = spark.createDataFrame(list(enumerate(texts)), "score int, text string").select("score", "text", toxicity.toxicity("text", model).alias("t")).collect()
    for r in rows:
        assert (r.t.score >= 0.5) == bool(labels[r.score])
        assert all("grault" in r.text[o.start : o.end] for o in r.t.offending)
        assert len(r.t.offending) == labels[r.score]


def test_scores_of_odd_texts_and_models(spark):
    odd = spark.createDataFrame([(None,), ("",), ("...",), ("word " * 200_000,)], "text string")
    for model in (toxicity.fit(*made_documents(300, 1)), toxicity.fit([], []), toxicity.fit(["a", None], [0, 0])):
        assert all(0 <= r.t.score < 0.5 for r in odd.select(toxicity.toxicity("text", model).alias("t")).collect())
    assert toxicity.fit(["a"], [1]).bias > 0


def test_languages_switch_inside_a_text_and_odd_texts(spark):
    english = "the water is cold and the old house by the river stands empty through the winter months while people walk past it every day".split()
    german = "das wasser ist kalt und das alte haus am fluss steht leer durch die wintermonate während leute jeden tag daran vorbei gehen und schweigen".split()
    rng = np.random.default_rng(0)
    say = lambda words, n: " ".join(rng.choice(words, n))
    model = language_id.fit([say(w, 60) for _ in range(40) for w in (english, german)], ["en", "de"] * 40)
    rows = [(say(english, 50), "en"), (say(german, 700), "de"), (say(english, 30) + " " + say(german, 10), "en"), (None, "und"), ("12 + 5 ²", "und"), ("", "und"), ("x" * 300_000, None)]
    got = spark.createDataFrame(rows, "text string, language string").select("language", language_id.language("text", model).alias("l")).collect()
    assert all(r.language in (None, r.l.language) and 0 <= r.l.score <= 1 for r in got)
    assert got[2].l.score == pytest.approx(0.75, abs=0.08)
    empty = language_id.fit([], [])
    assert spark.createDataFrame([("word",)], "text string").select(language_id.language("text", empty)["language"]).first()[0] == "und"


def test_languages_of_short_texts_and_of_long_runs_of_letters():
    """A language that only has texts of three words, and one without spaces whose texts differ after their first letters."""
    rng = np.random.default_rng(1)
    say = lambda letters, words, length: " ".join("".join(rng.choice(list(letters), length)) for _ in range(words))
    texts = [t for _ in range(60) for t in (say("abcde", 60, 6), say("klmno", 3, 6), "aaaaa" * 10 + say("vwxyz", 1, 400))]
    model = language_id.fit(texts, ["long", "short", "joined"] * 60)
    best = lambda text: model.languages[language_id._shares([language_id.words_of(text)], language_id._WordScores(model), np.exp(model.transition))[0].argmax()]
    assert best(say("abcde", 9, 6)) == "long" and best(say("klmno", 3, 6)) == "short" and best("aaaaa" * 10 + say("vwxyz", 1, 400)) == "joined"


def test_seventy_languages():
    letters = [chr(0x4E00 + 10 * k) for k in range(70)]
    model = language_id.fit([f"{c}{c} {c}{c}{c}" for c in letters * 2], [f"l{k:02}" for k in range(70)] * 2)
    shares = language_id._shares([[c + c] * 5 for c in letters], language_id._WordScores(model), np.exp(model.transition))
    assert (shares.argmax(axis=1) == np.arange(70)).mean() > 0.95


def test_toxicity_equals_a_plain_noisy_or(spark):
    """The score of a document is one minus the product of the chances that each of its sentences is harmless."""
    model = toxicity.fit(*made_documents(300, 1))
    texts = [". ".join(made_documents(1, i)[0] * (1 + i % 2)) for i in range(9)] + ["you grault. the sun is out. you graults"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", toxicity.toxicity("text", model)["score"].alias("score")).collect()
    for r in rows:
        assert r.score == pytest.approx(plain_toxicity(r.text, model), abs=1e-6)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "text string")
    assert empty.select(toxicity.toxicity("text", toxicity.fit([], [])), language_id.language("text", language_id.fit([], []))).collect() == []


def test_marginals_equal_a_sum_over_all_paths():
    from itertools import product

    rng = np.random.default_rng(4)
    scores, jump = rng.random((4, 2, 3)) + 0.1, rng.random((3, 3)) + 0.1
    forward, backward = language_id._marginals(scores.copy(), jump, np.array([4, 2]))
    for chain, n in enumerate((4, 2)):
        chance = np.zeros((n, 3))
        for path in product(range(3), repeat=n):
            weight = np.prod([scores[t, chain, s] for t, s in enumerate(path)]) * np.prod([jump[a, b] for a, b in zip(path, path[1:])])
            for t, s in enumerate(path):
                chance[t, s] += weight
        got = (forward * backward)[:n, chain]
        np.testing.assert_allclose(got / got.sum(axis=1, keepdims=True), chance / chance.sum(axis=1, keepdims=True))


def test_held_out_documents(spark, data_dir_of):
    folder = data_dir_of("sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    toxic = jobs.toxic_documents(spark, folder).filter("held_out").join(labels, "doc_id")
    assert toxic.select(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.95
    docs = spark.read.parquet(f"{folder}/documents.parquet").filter("lang is not null")
    found = jobs.document_languages(spark, folder).filter("held_out").join(docs, "doc_id")
    assert found.select(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97
