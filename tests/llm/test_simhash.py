"""Fingerprints against their definition, and components against a comparison of all pairs."""

import random

import pytest
import xxhash

from sylva.llm import simhash
from sylva.llm.components import connected_components


def components_of(links, nodes):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 150)] + [(7, 7), (200, 201), (201, 200), (149, 300)]
    got = connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()
    expected = components_of(links, {n for link in links for n in link})
    assert {r.node: r.component for r in got} == expected and len(got) == len(expected)
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_fingerprint_follows_its_definition():
    rng = random.Random(1)
    for n in (0, 1, 2, 3, 4, 50):
        words = [rng.choice(["The", "é", "x!", "fox"]) for _ in range(n)]
        lowered = [w.lower() for w in words]
        shingles = [" ".join(lowered[i : i + 3]) for i in range(max(1, n - 2))] if n else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint_of(" \t".join(words)) == expected
    assert simhash.fingerprint_of(None) == 0


@pytest.mark.parametrize("run", [1 << 16, 40])
def test_links_connect_what_all_pairs_connect(spark, run):
    """With short runs, common block values are spread over many of them."""
    rng = random.Random(run)
    codes = {0, (1 << 64) - 1, 7, 15}
    for _ in range(40):
        code = rng.getrandbits(64)
        for _ in range(rng.choice([1, 3, 30])):
            codes.add(code)
            for _ in range(rng.randint(1, 5)):
                code ^= 1 << rng.randrange(64)
    codes |= {(5 << 48) | rng.getrandbits(12) for _ in range(300)}
    codes = sorted(codes)
    links = [(i, j) for i in range(len(codes)) for j in range(i) if (codes[i] ^ codes[j]).bit_count() <= 3]
    table = spark.createDataFrame([(c - (1 << 64) if c >> 63 else c, i) for i, c in enumerate(codes)], "fingerprint long, node long")
    got = {r.node: r.component for r in connected_components(simhash.near_links(table.repartition(5), run_size=run)).collect()}
    assert {i: got.get(i, i) for i in range(len(codes))} == components_of(links, range(len(codes)))


def test_documents_with_copies_nulls_and_other_columns(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(9, text, 1), (4, text.upper(), 1), (5, text + " end", 1), (2, None, 1), (3, "", 1), (7, "quite another text", 1)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")).collect()
    assert {r.doc_id: r.component_id for r in got} == {9: 4, 4: 4, 5: 4, 2: 2, 3: 2, 7: 7}
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
