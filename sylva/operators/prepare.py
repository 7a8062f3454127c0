"""Preparing examples: seeded splits, shuffles, minibatches, bootstrap weights and scaling.

Every draw is a hash of the example id (:mod:`sylva.functions.hashing`), so a
split or a shuffle is the same whatever the partitioning, and the exact
variants rank ids with bucketed running counts instead of one global window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva.functions.hashing import TWO_POW_32, hash_numbers, hash_uniform, poisson_one_weight, poisson_one_weights
from sylva.functions.numeric import is_finite
from sylva.functions.vectors import scaled_element
from sylva.operators.ordering import ranks

DEFAULT_SEED = 5
#: Draws of an exact bootstrap that a task counts together, about, and those that a task makes.
DRAWS_AT_ONCE, DRAWS_OF_TASK = 1 << 21, 1 << 25


def holdout_flag(id_col: Column, fraction: float, seed=DEFAULT_SEED) -> Column:
    """True for holdout rows: u(seed, 'split', id) < fraction."""
    return hash_uniform(seed, "split", id_col) < F.lit(float(fraction))


def holdout_split(df: DataFrame, id_col: str = "id", fraction: float = 0.25, seed=DEFAULT_SEED) -> DataFrame:
    """Add ``u`` and ``split`` ('holdout' when u < fraction, else 'train'); no shuffle."""
    u = hash_uniform(seed, "split", F.col(id_col))
    return df.withColumn("u", u).withColumn(
        "split", F.when(F.col("u") < F.lit(float(fraction)), F.lit("holdout")).otherwise(F.lit("train"))
    )


def holdout_split_exact(df: DataFrame, id_col: str = "id", fraction: float = 0.25, seed=DEFAULT_SEED) -> DataFrame:
    """Exactly ceil(fraction * n) holdout rows: the first by (u, id), with their 0-based ``rank``."""
    d = df.withColumn("_u", hash_uniform(seed, "split", F.col(id_col)))
    r = ranks(d, [], ["_u", id_col], name="rank")
    cut = F.ceil(F.lit(float(fraction)) * F.col("_group_n"))
    return r.withColumn("split", F.when(F.col("rank") < cut, F.lit("holdout")).otherwise(F.lit("train"))).drop("_u", "_group_n")


def shuffle_positions(df: DataFrame, id_col: str = "id", seed=DEFAULT_SEED, epoch: int = 0, keys: Sequence[str] = ()) -> DataFrame:
    """0-based ``position`` of each row in the seeded order (u(seed, 'shuffle', epoch, id), id)."""
    d = df.withColumn("_u", hash_uniform(seed, "shuffle", F.lit(int(epoch)), F.col(id_col)))
    r = ranks(d, list(keys), ["_u", id_col], name="position")
    return r.drop("_u", "_group_n")


def minibatches(df: DataFrame, batch_size: int, id_col: str = "id", seed=DEFAULT_SEED, epoch: int = 0, **kw) -> DataFrame:
    """Consecutive batches of ``batch_size`` rows in the shuffled order; the short last batch is kept."""
    out = shuffle_positions(df, id_col, seed, epoch, **kw)
    return out.withColumn("batch_id", F.floor(F.col("position") / F.lit(int(batch_size))).cast("bigint"))


def bootstrap_weights(df: DataFrame, n_trees: int, id_col: str = "id", seed=DEFAULT_SEED, keep_zero: bool = False) -> DataFrame:
    """Poisson(1) weight per (tree, row) by inverse CDF of u(seed, 'boot', tree, id).

    Each tree sees about n draws with replacement; the expansion is a
    generator in the scan stage.  Rows with weight 0 are dropped unless
    ``keep_zero``.
    """
    # all draws of a row as one array, so that the comparisons and the filter do not hash again
    out = df.select("*", F.posexplode(bootstrap_weight_array(n_trees, id_col, seed)).alias("tree_id", "weight"))
    out = out.withColumn("weight", F.col("weight").cast("int"))
    return out if keep_zero else out.filter(F.col("weight") > 0)


def bootstrap_weight_array(n_trees: int, id_col: str = "id", seed=DEFAULT_SEED) -> Column:
    """The row's weights of :func:`bootstrap_weights` in all trees, zeros included."""
    trees = F.sequence(F.lit(0), F.lit(int(n_trees) - 1))
    # the draws first: the weight compares its draw several times
    draws = F.transform(trees, lambda tree: hash_uniform(seed, "boot", tree, F.col(id_col)))
    return F.transform(draws, lambda u: poisson_one_weight(u).cast("tinyint"))


def bootstrap_weigher(n_trees: int, id_col: str = "id", seed=DEFAULT_SEED) -> tuple[Column, Callable[[pa.Array], np.ndarray]]:
    """A column of keys, and a function from keys to the weights of :func:`bootstrap_weight_array` (row x tree).

    For tasks that read many rows at once; there a draw takes a small part of the time that the column expression needs.
    """
    key = F.coalesce(F.concat(F.lit(":"), F.col(id_col).cast("string")), F.lit(""))
    starts = [f"{seed}:boot:{tree}" for tree in range(int(n_trees))]
    return key, lambda keys: np.stack([poisson_one_weights(numbers) for numbers in hash_numbers(starts, keys)], axis=1)


def bootstrap_weights_exact(df: DataFrame, n_trees: int, id_col: str = "id", seed=DEFAULT_SEED) -> DataFrame:
    """Exactly n draws per tree: draw i of tree t picks rank floor(u(seed, 'boot', t, i) * n).

    Rows are ranked by id and dealt by ranges of ranks.  The draws are generated by ``range`` on the executors and go to
    the range they pick from, where one task counts them for all trees, so each draw moves once and no list of
    draws passes through the driver.
    """
    spark = df.sparkSession
    ranked = ranks(df.select(id_col), [], [id_col], name="_rank")
    n_rows = ranked.agg(F.max("_group_n")).first()[0] or 0
    if n_rows == 0:
        return ranked.limit(0).select(F.lit(0).alias("tree_id"), F.col(id_col), F.lit(0).alias("weight"))
    tasks = max(1, spark.sparkContext.defaultParallelism)
    size = max(1, min(DRAWS_AT_ONCE // int(n_trees), -(-n_rows // (4 * tasks))))
    draws = spark.range(0, int(n_trees) * int(n_rows), numPartitions=max(tasks, int(n_trees) * int(n_rows) // DRAWS_OF_TASK))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The draws by the range that they pick from, each as a number for its tree and rank."""
        held: list[np.ndarray] = []

        def told() -> pa.RecordBatch:
            trees, found = np.concatenate(held, axis=1)
            of = found // size
            order = np.argsort(of, kind="stable")
            cells = (trees * size + found % size).astype(np.int32)[order]
            parts, starts = np.unique(of[order], return_index=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), pa.array([c.tobytes() for c in np.split(cells, starts[1:])], pa.binary())], ["part", "cells"])

        for batch in batches:
            trees, draw = np.divmod(batch.column("id").to_numpy(), n_rows)
            # the draws of hash_uniform, whose first 32 bits are the number
            digests = b"".join([hashlib.md5(f"{seed}:boot:{t}:{i}".encode()).digest() for t, i in zip(trees.tolist(), draw.tolist())])
            u = np.frombuffer(digests, ">u4")[::4] / TWO_POW_32
            held.append(np.stack([trees, np.floor(u * n_rows).astype(np.int64)]))
            if sum(h.shape[1] for h in held) >= DRAWS_AT_ONCE:
                yield told()
        if held:
            yield told()

    picked = draws.mapInArrow(pick, "part int, cells binary")

    def count(drawn: pa.Table, rows: pa.Table) -> pa.Table:
        times = np.zeros(int(n_trees) * size, np.int32)
        for cells in drawn.column("cells"):
            np.add.at(times, np.frombuffer(cells.as_buffer(), np.int32), 1)
        cells = np.flatnonzero(times)
        tree, at = np.divmod(cells, size)
        ids = rows.sort_by("_rank").column(id_col).take(pa.array(at))
        return pa.table([pa.array(tree.astype(np.int32)), ids, pa.array(times[cells])], ["tree_id", id_col, "weight"])

    kind = T.StructType([T.StructField("tree_id", T.IntegerType()), df.schema[id_col], T.StructField("weight", T.IntegerType())])
    part = F.expr(f"cast(_rank div {size} as int)").alias("part")
    return picked.groupBy("part").cogroup(ranked.select(part, id_col, "_rank").groupBy("part")).applyInArrow(count, kind)


def feature_stats(df: DataFrame, width: int, features: str = "features", keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., feature, n, mean, sd): per position, the count of finite values, their mean and population deviation.

    Positions are exploded inside the scan stage and aggregated partially on
    the map side, so the shuffle carries one small row per (task, group,
    position); non-finite elements are skipped.
    """
    rows = df.select(*keys, F.posexplode(F.col(features)).alias("feature", "x"))
    fx = F.when(is_finite(F.col("x")), F.col("x"))
    out = rows.groupBy(*keys, "feature").agg(F.count(fx).alias("n"), F.avg(fx).alias("mean"), F.stddev_pop(fx).alias("sd"))
    return out.filter(F.col("feature") < width).withColumn("feature", F.col("feature").cast("int"))


def collect_stats(df: DataFrame, width: int, features: str = "features") -> tuple[list, list]:
    """Means and deviations of every position as Python lists (2 x width numbers; None where undefined)."""
    rows = feature_stats(df, width, features).collect()
    means, sds = [None] * width, [None] * width
    for r in rows:
        means[r["feature"]] = r["mean"]
        sds[r["feature"]] = r["sd"]
    return means, sds


def stats_arrays(df: DataFrame, width: int, features: str = "features", keys: Sequence[str] = ()) -> DataFrame:
    """Per group: ``_means`` and ``_sds`` arrays ordered by position (width entries per group)."""
    st = feature_stats(df, width, features, keys)
    packed = st.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("feature", "mean", "sd"))).alias("_st"))
    return packed.select(*keys, F.col("_st.mean").alias("_means"), F.col("_st.sd").alias("_sds"))


def standardize_with(df: DataFrame, means: Sequence, sds: Sequence, features: str = "features", out: str | None = None,
                     finite_input: bool = False, width: int | None = None) -> DataFrame:
    """Scale each position by supplied statistics (scalars or per position); undefined results become 0.

    ``width`` is needed only when both statistics are scalars.

    The statistics are constants in the projection, so there is no join and
    no shuffle.  With ``finite_input`` (validated rows) a position with zero
    or missing deviation is the constant 0 and the others are plain
    arithmetic, which keeps the projection small.
    """
    if width is None:
        width = len(means) if isinstance(means, (list, tuple)) else len(sds)
    m = list(means) if isinstance(means, (list, tuple)) else [means] * width
    s = list(sds) if isinstance(sds, (list, tuple)) else [sds] * width
    cols = []
    for j in range(width):
        x = F.col(features).getItem(j)
        if finite_input:
            ok = s[j] is not None and m[j] is not None and s[j] != 0 and s[j] == s[j]
            cols.append((x - F.lit(float(m[j]))) / F.lit(float(s[j])) if ok else F.lit(0.0))
            continue
        mj = F.lit(None).cast("double") if m[j] is None else F.lit(float(m[j]))
        sj = F.lit(None).cast("double") if s[j] is None else F.lit(float(s[j]))
        cols.append(scaled_element(x, mj, sj))
    return df.withColumn(out or features, F.array(*cols))


def standardize(df: DataFrame, width: int, features: str = "features", out: str | None = None) -> DataFrame:
    """Scale by the table's own statistics (finite values only, population deviation)."""
    means, sds = collect_stats(df, width, features)
    return standardize_with(df, means, sds, features, out)


def standardize_by_group(df: DataFrame, stats: DataFrame, keys: Sequence[str], width: int, features: str = "features", out: str | None = None) -> DataFrame:
    """Scale each row by its group's statistics (from :func:`stats_arrays`), joined on the group keys."""
    joined = df.join(stats, list(keys))
    cols = [scaled_element(F.col(features).getItem(j), F.col("_means").getItem(j), F.col("_sds").getItem(j)) for j in range(width)]
    return joined.withColumn(out or features, F.array(*cols)).drop("_means", "_sds")
