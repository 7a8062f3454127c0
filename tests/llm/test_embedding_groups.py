"""Links between vectors against a comparison of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sylva.llm import embedding_groups, jobs


def all_pairs(rows, cosine=0.98):
    usable = {i: np.array(v, float) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)}
    label = {i: x for i, _, x in rows}
    links = {i: set() for i, _, _ in rows}
    for i, a in usable.items():
        for j, b in usable.items():
            if i != j and label[i] == label[j] and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= cosine:
                links[i].add(j)
    smallest = {i: i for i in links}
    for _ in links:
        for i, others in links.items():
            smallest[i] = min([smallest[i], *(smallest[j] for j in others)])
    return {i: (len(x), smallest[i]) for i, x in links.items()}


@pytest.mark.parametrize("block", [2048, 9])
def test_links_and_groups(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_groups, "BLOCK", block)
    rng, rows = np.random.default_rng(5), []
    for group in range(30):
        base = rng.standard_normal(24)
        for _ in range([1, 2, 40][group % 3]):
            rows.append((base + rng.standard_normal(24) * 0.06).tolist())
    rows += [rows[3]] * 5 + [[2 * x for x in rows[3]], [0.0] * 24, None, [], [float("nan")] * 24, [1.0] * 23 + [float("inf")], [None] * 24, [1.0, 2.0]]
    rows = [(i, v, None if i % 50 == 7 else i % 2) for i, v in enumerate(rows)]
    got = embedding_groups.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("copies", F.lit(1)))
    got, expected = {r.vec_id: (r.n_links, r.component_id) for r in got.collect()}, all_pairs(rows)
    assert got.keys() == expected.keys()
    assert sum(n for n, _ in got.values()) >= 0.97 * sum(n for n, _ in expected.values())
    assert all(got[i][0] <= expected[i][0] for i in got)
    assert np.mean([got[i][1] == expected[i][1] for i in got]) > 0.98


def test_vectors_of_several_lengths(spark):
    """Each length links within itself only, and exact copies always do."""
    rng, rows = np.random.default_rng(8), []
    for size in (20, 20, 20, 12, 31, 90):
        for _ in range(12):
            base = rng.standard_normal(size)
            rows += [base.tolist(), base.tolist(), (base + rng.standard_normal(size) * 0.03).tolist()]
    rows += [[1.0] * 12, [1.0] * 20, [1.0, -1.0] * 10]
    rows = [(i, v, 1) for i, v in enumerate(rows)]
    got = embedding_groups.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    got, expected = {r.vec_id: (r.n_links, r.component_id) for r in got.collect()}, all_pairs(rows)
    assert np.mean([got[i] == expected[i] for i in expected]) > 0.97
    assert all(1 <= got[i][0] <= expected[i][0] for i in range(len(rows) - 3) if i % 3 < 2)


def test_recall_on_stored_vectors(spark, data_dir_of):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir_of('sf0.01')}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    expected = all_pairs(rows)
    got = {r.vec_id: r.n_links for r in jobs.embedding_duplicates(spark, data_dir_of("sf0.01")).collect()}
    assert 0.95 * sum(n for n, _ in expected.values()) <= sum(got.values()) <= sum(n for n, _ in expected.values())


def test_no_vectors(spark):
    for rows in ([], [(1, None, 3)], [(1, [0.0], 3)]):
        table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
        assert [tuple(r) for r in embedding_groups.near_duplicate_vectors(table).collect()] == [(i, 0, i) for i, _, _ in rows]
