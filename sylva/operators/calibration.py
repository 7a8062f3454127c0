"""The rising curve that fits labels best (isotonic regression), for groups of any size.

The curve is constant over pools of neighbouring scores.  Scores are dealt by ranges, so that a large group spans many
tasks, and each range pools its own scores first; pools never come apart again when ranges are put together.  What is left of
a group has rising shares of positives.  Of n rows there can be no more than about n^(2/3) such pools, as their
counts are whole numbers with different ratios; these meet in one task for each group.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva.operators.ordering import join_groups
from sylva.session import cut_lineage


def pool(sizes: Sequence[int], positives: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each entry of an ordered run: the first entry of its pool, and the pool's share of positives.

    A pool takes in the one before it as long as its share isn't higher.  Shares are compared as whole numbers.
    """
    pools: list[tuple[int, int, int]] = []
    for at, (n, hits) in enumerate(zip(sizes, positives)):
        start = at
        while pools and pools[-1][2] * n >= hits * pools[-1][1]:
            start, more, more_hits = pools.pop()
            n, hits = n + more, hits + more_hits
        pools.append((start, n, hits))
    starts = np.array([p[0] for p in pools], np.int64)
    lengths = np.diff(np.append(starts, len(sizes)))
    return starts.repeat(lengths), np.array([hits / n for _, n, hits in pools]).repeat(lengths)


def rising_fit(counts: DataFrame, keys: Sequence[str], score: str = "score", n: str = "n", positives: str = "positives") -> DataFrame:
    """Add ``calibrated`` to one row per group and distinct score: least squares among all functions that never fall."""
    keys = list(keys)

    def local(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(score)
        first, _ = pool(rows.column(n).to_pylist(), rows.column(positives).to_pylist())
        return rows.append_column("_first", rows.column(score).take(pa.array(first)))

    def whole(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("_first")
        _, share = pool(rows.column("_n").to_pylist(), rows.column("_positives").to_pylist())
        return rows.select([*keys, "_first"]).append_column("calibrated", pa.array(share, pa.float64()))

    dealt = counts.repartitionByRange(*keys, score).withColumn("_range", F.spark_partition_id())
    first = T.StructField("_first", counts.schema[score].dataType)
    pooled = cut_lineage(dealt.groupBy(*keys, "_range").applyInArrow(local, T.StructType([*dealt.schema, first])))
    pools = pooled.groupBy(*keys, "_first").agg(F.sum(n).alias("_n"), F.sum(positives).alias("_positives"))
    shares = pools.groupBy(*keys).applyInArrow(whole, T.StructType([*(counts.schema[k] for k in keys), first, T.StructField("calibrated", T.DoubleType())]))
    return join_groups(pooled, shares, [*keys, "_first"]).select(*counts.columns, "calibrated")
