"""Archives read back against their captures, and licence phrases against a plain search."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from sylva.llm import license_scan, warc
from sylva.llm.license_templates import NOTICES, PHRASES
from sylva.llm.text import words_of


def test_merge_of_sorted_runs():
    rng = random.Random(2)
    for k in (0, 1, 2, 3, 7, 20):
        runs = [sorted(rng.choices(range(30), k=rng.randint(0, 15))) for _ in range(k)]
        assert list(warc.merge_runs(runs, key=lambda x: x)) == sorted(x for r in runs for x in r)


@pytest.mark.parametrize("in_range", [100_000, 7])
def test_archives_hold_every_capture_and_the_index_is_in_order(spark, scratch, monkeypatch, in_range):
    monkeypatch.setattr(warc, "RANGE", in_range)
    big, small = "<p>é\r\n\r\nWARC/1.1\r\n" * 100, "x" * 999
    urls = ["http://www.b.org/x", "https://a.b.org/", "http://[bad", None, "http://a.org/a b\nc"]
    rows = [(i, urls[i % 5], f"2025-01-0{1 + i % 3} 00:00:00", body, 0) for i, body in enumerate([big, small, None, "", big, small, big + "!", "y" * 1000] * 6)]
    table = spark.createDataFrame(rows, "id long, url string, t string, html string, digest int").selectExpr("*", "timestamp(t) as at")
    warc.write_archives(table.repartition(5), f"{scratch}/w", "id", "url", "at", "html")
    got = sorted(warc.capture_index(spark, f"{scratch}/w").collect(), key=lambda r: (r.part, r.place))
    assert len(got) == len(rows)
    order = [(r.url_key, r.captured, r.capture_id) for r in got]
    assert order == sorted(order)
    last = {body: i for i, _, _, body, _ in rows}
    for r in got:
        body = rows[r.capture_id][3] or ""
        kept = last[body] if len(body.encode()) >= 1000 else r.capture_id
        assert (r.payload_bytes, r.payload_digest) == (len(body.encode()), hashlib.sha1(body.encode()).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if kept == r.capture_id else ("revisit", kept))


def test_captures_without_an_id(spark, scratch):
    rows = spark.createDataFrame([(None, "http://a.org/", "x" * 2000), (None, "http://a.org/", "x" * 2000), (3, "http://a.org/", "x" * 2000)], "id long, url string, html string")
    warc.write_archives(rows.withColumn("at", F.lit(None).cast("timestamp")), f"{scratch}/ids", "id", "url", "at", "html")
    found = [(r.capture_id, r.record_type, r.refers_to) for r in warc.capture_index(spark, f"{scratch}/ids").collect()]
    assert sorted(found, key=str) == [(-1, "revisit", 3), (-1, "revisit", 3), (3, "response", None)]


def test_no_captures(spark, scratch):
    empty = spark.createDataFrame([], "id long, url string, at timestamp, html string")
    warc.write_archives(empty, f"{scratch}/none", "id", "url", "at", "html")
    assert warc.capture_index(spark, f"{scratch}/none").collect() == []


def test_phrases_equal_a_plain_search():
    templates, rng = license_scan.compile_templates(), random.Random(8)
    vocabulary = ["MIT", "License", "apache", "general", "public", "the", "other", "Permission is hereby granted, free of", "license."]
    for n in [0, 1, 2, *[50] * 200]:
        text = " ".join(rng.choice(vocabulary) for _ in range(n))
        words = [w.decode() for w in words_of(text)]
        expected = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        assert [(p["word"], p["label"]) for p in license_scan.scan(text, templates)["places"]] == sorted(expected)


def test_notices_are_found_whole_and_interrupted(spark):
    words = NOTICES["bsd"].split()
    reworded = " ".join(["intro", *words[:30], "a", "change", *words[32:]])
    rows = [(0, NOTICES["mit"]), (1, reworded), (2, None), (3, ""), (4, "the above copyright notice " * 50_000), (5, " ".join(words[:12]))]
    table = spark.createDataFrame(rows, "n_words int, text string")
    got = {r.n_words: r.l for r in table.select("n_words", license_scan.licenses("text", license_scan.compile_templates()).alias("l")).collect()}
    assert [(s.label, s.share) for s in got[0].notices] == [("mit", 1.0)]
    assert [s.label for s in got[1].notices] == ["bsd"] and 0.9 < got[1].notices[0].share < 1 and got[1].notices[0].begin == 1
    assert all(got[i].notices == [] for i in (2, 3, 4, 5)) and got[2].n_words == 0


def test_every_place_of_a_notice(spark):
    """A notice twice, another one between, and one whose wording holds that of others."""
    templates, size = license_scan.compile_templates(), {label: len(words_of(text)) for label, text in NOTICES.items()}
    text = " ".join(["a b", NOTICES["mit"], NOTICES["mit"], "c", NOTICES["isc"], "d", NOTICES["mit"]])
    found = license_scan.scan(text, templates)["notices"]
    begins = [2, 2 + size["mit"], 3 + 2 * size["mit"], 4 + 2 * size["mit"] + size["isc"]]
    assert [(n["label"], n["begin"], n["end"]) for n in found] == [(x, b, b + size[x]) for x, b in zip(["mit", "mit", "isc", "mit"], begins)]
    for label, notice in NOTICES.items():
        assert [(n["label"], n["share"]) for n in license_scan.scan(notice, templates)["notices"]] == [(label, 1.0)]


def test_no_texts(spark):
    empty = spark.createDataFrame([], "text string")
    assert empty.select(license_scan.licenses("text", license_scan.compile_templates())).collect() == []
