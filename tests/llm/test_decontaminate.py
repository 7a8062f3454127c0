"""Benchmark overlaps against a search of every window in every document."""

import random

from sylva.llm.decontaminate import WINDOW, overlaps
from sylva.llm.text import words_of


def brute_force(docs, items):
    found = {}
    for doc, text in docs:
        words, hit, names = words_of(text), set(), set()
        for item, passage in items:
            sought = words_of(passage)
            n = min(WINDOW, len(sought))
            windows = {tuple(sought[i : i + n]) for i in range(len(sought) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    names.add(item)
        found[doc] = (len(words), len(hit), sorted(str(x) for x in names if x is not None))
    return found


def test_overlaps_equal_brute_force(spark):
    rng = random.Random(3)
    word = lambda: rng.choice(["a", "b", "C", "é", "É", "d1"])  # made up, so that windows repeat and overlap
    some = lambda n: " ".join(word() for _ in range(n))
    items = [(i, some(n)) for i, n in enumerate([13, 14, 20, 40, 12, 9, 7, 13, 30])] + [(9, "x x " * 10), (10, None), (11, ""), (None, some(15)), (12, "solitary"), (0, some(16))]
    texts = [None, "", "...", "x " * 500, "solitary", items[0][1], items[3][1].upper() + " tail"]
    for _ in range(60):
        cut = [w for _, t in rng.sample(items, 3) if t for w in t.split()[rng.randint(0, 6) :]]
        texts.append(", ".join([some(rng.randint(0, 30)), *cut, some(rng.randint(0, 30))]))
    docs = list(enumerate(texts))
    got = overlaps(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n_hit int").repartition(4),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == brute_force(docs, items)
    assert len(got) == len(docs)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in overlaps(docs, items).collect()] == [(1, 2, 0, [])]
    assert overlaps(docs.limit(0), items).collect() == []
