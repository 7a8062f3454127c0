"""Exact running sums, ranks and percentiles within groups, without one task per group.

A window ``partitionBy(group).orderBy(key)`` sends each whole group to one
task, which fails when one group holds a large share of a big table.  Here the
rows are dealt by ranges of (group, key) instead, so that a large group spans
many ranges:

1. the rows are stored once with the number of their range;
2. the totals of each (group, range) become offsets by a window over that much
   smaller table, which has at most one row per group and one per range;
3. the running sum inside each (group, range) is a window over one range only,
   and the offset is added.

The result equals a single ordered pass.  The number of ranges is that of
shuffle partitions, so it is set where the size of all other tasks is set.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sylva.session import cut_lineage


def join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` in which NULL equals NULL, as it does in a grouping; ``left`` names the keys."""
    renamed = right.select([F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys), F.lit(True))
    return left.join(renamed, same).drop(*(f"_r_{k}" for k in keys))


def running_totals(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], values: Sequence[str], ranges: int | None = None) -> DataFrame:
    """Add ``<v>_cum`` (inclusive running sum in ascending ``order_cols`` within ``keys``) and
    ``<v>_total`` (group total) for each column ``v`` in ``values``.

    ``order_cols`` must identify a row within its group (add an id as the last
    column), otherwise rows with equal keys are summed in an arbitrary order.
    ``ranges`` fixes the number of ranges; by default Spark chooses it.
    """
    group = [*keys, "_range"]
    dealt = df.repartitionByRange(*([ranges] if ranges else []), *keys, *order_cols)
    stored = cut_lineage(dealt.withColumn("_range", F.spark_partition_id()))

    totals = stored.groupBy(*group).agg(*[F.sum(v).alias(f"_bt_{v}") for v in values])
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group,
        *[F.coalesce(F.sum(f"_bt_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in values],
        *[F.sum(f"_bt_{v}").over(Window.partitionBy(*keys)).alias(f"{v}_total") for v in values],
    )
    inside = Window.partitionBy(*group).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = stored.select("*", *[F.sum(v).over(inside).alias(f"_in_{v}") for v in values])
    return join_groups(summed, offsets, group).select(
        *df.columns,
        *[f"{v}_total" for v in values],
        *[(F.col(f"_off_{v}") + F.col(f"_in_{v}")).alias(f"{v}_cum") for v in values],
    )


def ranks(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], name: str = "position", ranges: int | None = None) -> DataFrame:
    """0-based position of each row in ascending ``order_cols`` within ``keys`` (plus ``_group_n``, the group's rows)."""
    out = running_totals(df.withColumn("_one", F.lit(1).cast("bigint")), keys, order_cols, ["_one"], ranges)
    return out.withColumn(name, F.col("_one_cum") - 1).withColumnRenamed("_one_total", "_group_n").drop("_one", "_one_cum")


def interpolated_percentiles(df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None, steps: int = 20) -> DataFrame:
    """(keys..., q, percentile): the q/steps percentiles (q = 1..steps-1), linearly interpolated.

    The percentile at q sits at position q(N-1)/steps of the N sorted values
    (weights count as repeats).  Values are first collapsed into a histogram;
    running counts tell each distinct value which positions it covers, and only
    the values at the positions needed are kept.
    """
    keys = list(keys)
    w = F.lit(1).cast("bigint") if weight is None else F.col(weight).cast("bigint")
    hist = df.groupBy(*keys, value).agg(F.sum(w).alias("_c"))
    run = running_totals(hist, keys, [value], ["_c"])
    n = F.col("_c_total")
    first = F.col("_c_cum") - F.col("_c")
    last = F.col("_c_cum") - 1

    def lo(q):
        return F.floor(q * (n - 1) / F.lit(steps))

    def hi(q):
        return lo(q) + F.when(F.pmod(q * (n - 1), F.lit(steps)) > 0, F.lit(1)).otherwise(F.lit(0))

    qs = F.filter(
        F.sequence(F.lit(1).cast("bigint"), F.lit(steps - 1).cast("bigint")),
        lambda q: lo(q).between(first, last) | hi(q).between(first, last),
    )
    hits = run.select(*keys, value, "_c_total", "_c_cum", "_c", F.explode(qs).alias("q"))
    q = F.col("q")
    per_q = hits.groupBy(*keys, "q").agg(
        F.max(F.when(lo(q).between(first, last), F.col(value))).alias("_vlo"),
        F.max(F.when(hi(q).between(first, last), F.col(value))).alias("_vhi"),
        F.first("_c_total").alias("_n"),
    )
    frac = F.pmod(q * (F.col("_n") - 1), F.lit(steps)).cast("double") / F.lit(float(steps))
    between = F.col("_vlo") + frac * (F.col("_vhi") - F.col("_vlo"))
    return per_q.select(*keys, "q", F.when(F.col("_vlo") == F.col("_vhi"), F.col("_vlo")).otherwise(between).alias("percentile"))
