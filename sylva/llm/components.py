"""Connected components of a link table of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.session import cut_lineage


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Within one task: each position's smallest position in its component, after linking ``a`` and ``b``."""
    while (differ := labels[a] != labels[b]).any():
        a, b = a[differ], b[differ]
        np.minimum.at(labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b]))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (a, b).

    Two steps alternate until nothing changes: larger neighbours move to a node's smallest
    neighbour, then smaller ones do. Every round about halves the depth. The minima are stored
    before the join that uses them, so that a node with very many links can be split over tasks.
    Nulls and links from a node to itself are ignored; nodes without links are not returned.
    """

    def minima(pairs: DataFrame) -> DataFrame:
        return cut_lineage(pairs.groupBy("a").agg(F.min("b").alias("m")))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    a, b = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    pairs = cut_lineage(links.filter("a != b").select(a, b).distinct())
    before, now = None, state(pairs)
    while now != before:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.filter("b > a").join(minima(both), "a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        larger = cut_lineage(larger.distinct())
        joined = larger.join(minima(larger), "a")
        moved = joined.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("p"))
        pairs = cut_lineage(moved.select("p.*").filter("a != b").distinct())
        before, now = now, state(pairs)
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
