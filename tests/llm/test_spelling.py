"""Spelling variants against a comparison of all pairs of words."""

from collections import Counter

import numpy as np
import pytest

from sylva.llm import spelling


def one_edit(a, b):
    """Whether two different words are one inserted, deleted or replaced letter apart."""
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[start:] == b[start + 1 :] or a[start + 1 :] == b[start + 1 :])


def all_pairs(texts, least, count, ratio):
    runs = Counter("".join(c if c.isalpha() and (c < "\x80" or "À" <= c <= "ÿ") or c in "×÷" else " " for c in " ".join(t or "" for t in texts)).translate({i: i + 32 for i in range(65, 91)}).split())
    n = {w: c for w, c in runs.items() if len(w) >= least and c >= count}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    form = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: f if f and n[f] >= ratio * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def made_texts():
    """Made-up words over few letters, so that many are near each other, with counts far apart."""
    rng = np.random.default_rng(2)
    words = sorted({"".join(rng.choice(list("abcdeéÉ×"), rng.integers(3, 9))) for _ in range(1500)})
    texts = [" ".join(rng.permutation(words[i::7] * int(5 ** (i % 5)))) for i in range(7)]
    chain = [" ".join([w] * n) for w, n in (("zzzzz", 2), ("zzzzy", 10), ("zzzyy", 50), ("zzyyy", 250), ("zyyyy", 1250))]
    return [*texts, *chain, "Über-Straße 12 ABC abc", "", None, "q" * 300_000, f"{'q' * 300_001} x1y"]


@pytest.mark.parametrize("cell,leaf,sample", [(1 << 13, 64, 1 << 18), (20, 3, 300)])
def test_variants(spark, monkeypatch, cell, leaf, sample):
    for name, value in (("CELL", cell), ("LEAF", leaf), ("SAMPLE", sample)):
        monkeypatch.setattr(spelling, name, value)
    texts = made_texts()
    table = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(3)
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(table, "text", 3, 1, 5).collect()}
    assert found == all_pairs(texts, 3, 1, 5)
    assert found["zzzzz"][1] == "zyyyy"


def test_many_words_of_equal_letters(spark, monkeypatch):
    """No plane parts words with the same letters; they are dealt to blocks instead."""
    monkeypatch.setattr(spelling, "CELL", 8)
    texts = ["aabbcccc" + f"{i:06b}".replace("0", "ab").replace("1", "ba") for i in range(64)] + ["aabbccccabababababa"]
    found = {r.word: r.n_near for r in spelling.spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string"), "text", 3, 1).collect()}
    assert found == {w: x[3] for w, x in all_pairs(texts, 3, 1, 5).items()}


def test_no_words(spark):
    for rows in ([], [(None,), ("",), ("12 ab",)]):
        assert spelling.spelling_variants(spark.createDataFrame(rows, "text string")).collect() == []
