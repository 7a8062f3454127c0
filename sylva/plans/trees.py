"""Tree jobs on digits and loans: thresholds, root splits, stored-tree scoring and level-wise fits."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.numeric import binary_entropy, is_finite
from sylva.operators import metrics as M
from sylva.operators import prepare as P
from sylva.operators import trees as TR
from sylva.operators.descent import store_blocks
from sylva.operators.forests import grow, grow_exact, tree_cuts
from sylva.plans import sqltext as sql
from sylva.session import cut_lineage, new_work_dir
from sylva.sources import digits as D
from sylva.sources.loans import LOAN_FEATURES, finite_feature_loans
from sylva.sources.tables import read_table

WIDTH = D.N_PIXELS


def _valid(spark, data_dir, require_digit=True):
    return D.valid_scans(read_table(spark, data_dir, "digit_scans"), require_digit=require_digit)


def _with_copies(spark, data_dir, require_digit=False):
    return D.usable_scans(read_table(spark, data_dir, "digit_scans"), require_digit=require_digit)


def _digit_rows(spark, data_dir, target=0):
    """Valid distinct scans as (id, x, y) with y = 1 for the target class."""
    return _valid(spark, data_dir).select(
        F.col("scan_id").alias("id"), F.col("pixels").alias("x"), (F.col("digit") == F.lit(target)).cast("double").alias("y")
    )


# ---------------------------------------------------------------- thresholds

def split_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pixel: the distinct interpolated percentiles 5%, 10%, ..., 95% over valid scans."""
    return TR.split_candidates(_digit_rows(spark, data_dir), [], "x")


def percentile_sql(source: str, keys: list[str]) -> str:
    """Distinct interpolated percentiles k/20 of ``x`` (weighted by ``w``) per ``keys`` + feature, as SQL."""
    k = ", ".join(keys + ["feature"])
    on = " AND ".join(f"cum.{c} = q.{c}" for c in keys + ["feature"])
    return f"""(
WITH h AS (SELECT {k}, x, sum(w) AS c FROM {source} GROUP BY {k}, x),
cum AS (SELECT {k}, x, c, sum(c) OVER (PARTITION BY {k} ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cc,
               sum(c) OVER (PARTITION BY {k}) AS n FROM h),
q AS (SELECT {k}, qq, (qq * (n - 1)) // 20 AS lo, (qq * (n - 1)) % 20 AS fr FROM (SELECT DISTINCT {k}, n FROM cum), range(1, 20) r(qq)),
v AS (SELECT q.*,
        (SELECT x FROM cum WHERE {on} AND q.lo BETWEEN cc - c AND cc - 1) AS vlo,
        (SELECT x FROM cum WHERE {on} AND q.lo + CASE WHEN q.fr > 0 THEN 1 ELSE 0 END BETWEEN cc - c AND cc - 1) AS vhi
      FROM q),
t AS (SELECT DISTINCT {k}, vlo + (fr / 20.0) * (vhi - vlo) AS threshold FROM v)
SELECT {k}, CAST(row_number() OVER (PARTITION BY {k} ORDER BY threshold) AS INTEGER) AS k, threshold FROM t
)"""


_EXPLODED = f"""{sql.VALID_SCANS},
e AS (SELECT scan_id, digit, CAST(f AS INTEGER) AS feature, x, 1 AS w FROM (SELECT scan_id, digit, unnest(range(64)) AS f, unnest(pixels) AS x FROM valid))"""

SPLIT_CANDIDATES_SQL = f"""
WITH {_EXPLODED}
SELECT * FROM {percentile_sql('e', [])}
"""


def split_candidates_approx(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Per pixel: approximate 5%-step percentiles (rank error within 1% of n), for very large inputs."""
    return TR.split_candidates(_digit_rows(spark, data_dir), [], "x", approx=True, accuracy=accuracy)


def weighted_split_candidates(spark: SparkSession, data_dir: str, seed: int = 5, n_trees: int = 3) -> DataFrame:
    """Per bootstrap tree and pixel: percentiles where each scan counts as often as it was drawn."""
    rows = P.bootstrap_weights(_digit_rows(spark, data_dir), n_trees, "id", seed)
    return TR.split_candidates(rows, ["tree_id"], "x", weight="weight").select("tree_id", "feature", "k", "threshold")


def _weighted_sql() -> str:
    from sylva.functions.hashing import poisson_one_weight_sql

    w = poisson_one_weight_sql(sql.u("5", "boot", "t", "scan_id"))
    return f"""
WITH {sql.VALID_SCANS},
b AS (SELECT CAST(t AS INTEGER) AS tree_id, scan_id, pixels, {w} AS w FROM valid, range(3) r(t)),
e AS (SELECT tree_id, CAST(f AS INTEGER) AS feature, x, w FROM (SELECT tree_id, w, unnest(range(64)) AS f, unnest(pixels) AS x FROM b WHERE w > 0))
SELECT * FROM {percentile_sql('e', ['tree_id'])}
"""


WEIGHTED_SPLIT_CANDIDATES_SQL = _weighted_sql()


# ---------------------------------------------------------------- root splits

def _root_candidates(rows: DataFrame, key: str, thresholds: DataFrame) -> DataFrame:
    """All two-sided candidates at the root of each ``key`` group (rows: key, x, y)."""
    binned = TR.bin_rows(rows.withColumn("w", F.lit(1).cast("bigint")), thresholds, key, WIDTH)
    level = cut_lineage(binned.select(key, F.lit("r").alias("path"), "bins", "w", "y"))
    nodes = TR.summarize_nodes(level, key, "logloss")
    return TR.score_candidates(level, nodes, thresholds, key, "logloss")


def split_scores(spark: SparkSession, data_dir: str, target: int = 0) -> DataFrame:
    """At the root, the loss of every two-sided candidate split for y = 1 when the class is ``target``."""
    rows = cut_lineage(_digit_rows(spark, data_dir, target).withColumn("_t", F.lit(0)))
    thr = cut_lineage(TR.split_candidates(rows, ["_t"], "x"))
    cands = _root_candidates(rows, "_t", thr)
    return cands.select("feature", "threshold", F.col("n_left").cast("bigint"), F.col("n_right").cast("bigint"), "loss")


def _h_sql(m: str) -> str:
    return f"(CASE WHEN {m} <= 0 OR {m} >= 1 THEN 0.0 ELSE {sql.entropy(m)} END)"


_ROOT_SCORES = f"""
thr AS (SELECT * FROM {percentile_sql('e', [])}),
sc AS (
  SELECT tg, t.feature, t.threshold,
         count(*) FILTER (WHERE e.x < t.threshold) AS n_left, count(*) FILTER (WHERE e.x >= t.threshold) AS n_right,
         sum(CASE WHEN e.digit = tg THEN 1.0 ELSE 0.0 END) FILTER (WHERE e.x < t.threshold) AS s_left,
         sum(CASE WHEN e.digit = tg THEN 1.0 ELSE 0.0 END) FILTER (WHERE e.x >= t.threshold) AS s_right
  FROM thr t JOIN e ON e.feature = t.feature, TARGETS
  GROUP BY tg, t.feature, t.threshold
),
ls AS (
  SELECT tg, feature, threshold, n_left, n_right,
         (n_left * {_h_sql('s_left / n_left')} + n_right * {_h_sql('s_right / n_right')}) / (n_left + n_right) AS loss
  FROM sc WHERE n_left > 0 AND n_right > 0
)"""

SPLIT_SCORES_SQL = f"""
WITH {_EXPLODED},
{_ROOT_SCORES.replace('TARGETS', '(SELECT 0 AS tg)')}
SELECT feature, threshold, n_left, n_right, loss FROM ls
"""


def best_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target 0-9: the best root split, kept only when strictly better than no split.

    The thresholds do not depend on the target, so every scan is binned once
    and only then expanded to the ten targets.
    """
    scans = _valid(spark, data_dir).select(F.col("scan_id").alias("id"), F.col("pixels").alias("x"), "digit", F.lit(0).alias("_t"))
    scans = cut_lineage(scans)
    thr0 = cut_lineage(TR.split_candidates(scans, ["_t"], "x"))
    binned = cut_lineage(TR.bin_rows(scans, thr0, "_t", WIDTH).select("bins", "digit"))
    targets = F.explode(F.sequence(F.lit(0), F.lit(9))).alias("target")
    level = binned.select("bins", "digit", targets).select(
        "target", F.lit("r").alias("path"), "bins", F.lit(1).cast("bigint").alias("w"),
        (F.col("digit") == F.col("target")).cast("double").alias("y"))
    thr = thr0.select("feature", "k", "threshold", targets)
    nodes = TR.summarize_nodes(level, "target", "logloss")
    cands = TR.score_candidates(level, nodes, thr, "target", "logloss")
    best = TR.best_splits(cands, "target")
    return best.join(nodes.select("target", F.col("loss").alias("node_loss")), "target").select(
        F.col("target").cast("int"), "feature", "threshold", F.col("split_loss").alias("loss"), (F.col("node_loss") - F.col("split_loss")).alias("gain")
    )


BEST_SPLIT_SQL = f"""
WITH {_EXPLODED},
{_ROOT_SCORES.replace('TARGETS', 'range(10) tt(tg)')},
root AS (SELECT tg, {_h_sql('avg(CASE WHEN digit = tg THEN 1.0 ELSE 0.0 END)')} AS rl FROM valid, range(10) tt(tg) GROUP BY tg),
ranked AS (
  SELECT ls.*, root.rl, row_number() OVER (PARTITION BY ls.tg ORDER BY round_even(loss / rl, 10), feature, threshold) AS rn
  FROM ls JOIN root ON ls.tg = root.tg WHERE root.rl > 0 AND round_even(loss / rl, 10) < 1
)
SELECT CAST(tg AS INTEGER) AS target, feature, threshold, loss, rl - loss AS gain FROM ranked WHERE rn = 1
"""


# ---------------------------------------------------------------- stored trees

def _stored_nodes(spark, data_dir, forest_id, tree_id=None) -> DataFrame:
    nodes = read_table(spark, data_dir, "forest_nodes").filter(F.col("forest_id") == forest_id)
    if tree_id is not None:
        nodes = nodes.filter(F.col("tree_id") == tree_id)
    return nodes


def route_rows(spark: SparkSession, data_dir: str, forest_id: int = 31) -> DataFrame:
    """Per valid scan and tree: the deepest existing node on the scan's path, and its depth."""
    routed = TR.route_rows(_with_copies(spark, data_dir), _stored_nodes(spark, data_dir, forest_id), copies=True)
    return routed.select("tree_id", "scan_id", "path", (F.length("path") - 1).alias("depth"))


def _walk_sql(forest: str, tree_filter: str = "TRUE", require_digit: bool = False) -> str:
    valid = sql.VALID_SCANS if require_digit else sql.VALID_PIXEL_SCANS
    return f"""WITH RECURSIVE {valid},
nd AS (SELECT * FROM forest_nodes WHERE forest_id = {forest} AND {tree_filter}),
walk(scan_id, tree_id, path) AS (
  SELECT v.scan_id, r.tree_id, 'r' FROM valid v, (SELECT tree_id FROM nd WHERE path = 'r') r
  UNION ALL
  SELECT w.scan_id, w.tree_id, c.path
  FROM walk w JOIN valid v ON v.scan_id = w.scan_id
       JOIN nd p ON p.tree_id = w.tree_id AND p.path = w.path
       JOIN nd c ON c.tree_id = w.tree_id
                AND c.path = w.path || CASE WHEN v.pixels[p.feature + 1] >= p.threshold THEN '1' ELSE '0' END
  WHERE p.feature IS NOT NULL
),
fin AS (SELECT scan_id, tree_id, arg_max(path, length(path)) AS path FROM walk GROUP BY scan_id, tree_id),
pred AS (SELECT fin.*, nd.mean AS prediction FROM fin JOIN nd ON nd.tree_id = fin.tree_id AND nd.path = fin.path)"""


ROUTE_ROWS_SQL = _walk_sql("31") + """
SELECT tree_id, scan_id, path, CAST(length(path) - 1 AS INTEGER) AS depth FROM fin
"""


def tree_predict(spark: SparkSession, data_dir: str, forest_id: int = 21, tree_id: int = 0) -> DataFrame:
    """Prediction of one stored tree for each valid scan: the mean of the deepest node on its path."""
    routed = TR.route_rows(_with_copies(spark, data_dir), _stored_nodes(spark, data_dir, forest_id, tree_id), copies=True)
    return routed.select("scan_id", "path", "prediction")


TREE_PREDICT_SQL = _walk_sql("21", "tree_id = 0") + """
SELECT scan_id, path, prediction FROM pred
"""


def forest_member_predictions(spark: SparkSession, data_dir: str, forest_id: int = 31) -> DataFrame:
    """Every stored tree's prediction for every valid scan."""
    routed = TR.route_rows(_with_copies(spark, data_dir), _stored_nodes(spark, data_dir, forest_id), copies=True)
    return routed.select("scan_id", "tree_id", "prediction")


FOREST_MEMBER_PREDICTIONS_SQL = _walk_sql("31") + """
SELECT scan_id, tree_id, prediction FROM pred
"""


def forest_predict(spark: SparkSession, data_dir: str, forest_id: int = 31) -> DataFrame:
    """Unweighted mean of the stored forest's tree predictions per valid scan."""
    return TR.forest_mean(_with_copies(spark, data_dir), _stored_nodes(spark, data_dir, forest_id), copies=True).select("scan_id", "prediction")


FOREST_PREDICT_SQL = _walk_sql("31") + """
SELECT scan_id, avg(prediction) AS prediction FROM pred GROUP BY scan_id
"""


def score_with_forest(spark: SparkSession, data_dir: str, forest_id: int = 31) -> DataFrame:
    """Forest score of every valid scan with the number of trees averaged."""
    return TR.forest_mean(_with_copies(spark, data_dir), _stored_nodes(spark, data_dir, forest_id), copies=True)


SCORE_WITH_FOREST_SQL = _walk_sql("31") + """
SELECT scan_id, avg(prediction) AS prediction, CAST(count(*) AS INTEGER) AS n_trees FROM pred GROUP BY scan_id
"""


def node_summary(spark: SparkSession, data_dir: str, forest_id: int = 21, target: int = 0) -> DataFrame:
    """For each node of a stored tree: the valid scans reaching it, their mean label and its entropy."""
    scans = _with_copies(spark, data_dir, require_digit=True)
    routed = TR.route_rows(scans, _stored_nodes(spark, data_dir, forest_id), keep=("scan_id", "digit"), copies=True)
    prefixes = F.transform(F.sequence(F.lit(1), F.length("path")), lambda i: F.substring(F.col("path"), 1, i))
    visits = routed.select("tree_id", F.explode(prefixes).alias("path"), (F.col("digit") == F.lit(target)).cast("double").alias("y"))
    out = visits.groupBy("tree_id", "path").agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean"))
    return out.withColumn("loss", binary_entropy(F.col("mean")))


NODE_SUMMARY_SQL = _walk_sql("21", require_digit=True) + f"""
SELECT w.tree_id, w.path, count(*) AS n, avg(CASE WHEN v.digit = 0 THEN 1.0 ELSE 0.0 END) AS mean,
       {_h_sql('avg(CASE WHEN v.digit = 0 THEN 1.0 ELSE 0.0 END)')} AS loss
FROM walk w JOIN valid v ON v.scan_id = w.scan_id GROUP BY w.tree_id, w.path
"""


def feature_subsets(spark: SparkSession, data_dir: str, seed: int = 5, k: int = 12) -> DataFrame:
    """For every stored node: the k features a node would draw, seeded by forest, tree and path."""
    nodes = read_table(spark, data_dir, "forest_nodes").select("forest_id", "tree_id", "path").distinct()
    nodes = nodes.withColumn("_tree", F.concat_ws("-", F.col("forest_id").cast("string"), F.col("tree_id").cast("string")))
    sub = TR.node_feature_subsets(nodes, "_tree", WIDTH, k, seed, F.col("_tree"))
    keys = nodes.select("_tree", "forest_id", "tree_id").distinct()
    return sub.join(keys, "_tree").select("forest_id", "tree_id", "path", F.col("feature").cast("int"))


FEATURE_SUBSETS_SQL = f"""
SELECT forest_id, tree_id, path, CAST(f AS INTEGER) AS feature FROM (
  SELECT forest_id, tree_id, path, f,
         row_number() OVER (PARTITION BY forest_id, tree_id, path ORDER BY {sql.u('5', 'feat', "CAST(forest_id AS VARCHAR) || '-' || CAST(tree_id AS VARCHAR)", 'path', 'f')}, f) AS rn
  FROM (SELECT DISTINCT forest_id, tree_id, path FROM forest_nodes), range(64) r(f)
) WHERE rn <= 12
"""


# ---------------------------------------------------------------- fits

NODE_COLUMNS = ["path", "depth", "n", "mean", "loss", "feature", "threshold", "split_loss"]
#: Deepest trees that are grown level by level throughout; what is deeper ends in tasks that hold whole nodes.
LEVELS = 12


def fit_single_tree(rows: DataFrame, params: TR.TreeParams, width: int) -> DataFrame:
    """Grow one tree on (id, x, y) rows with thresholds from all of them; the node table."""
    if params.max_depth is not None and params.max_depth <= LEVELS:
        rows, center = rows.select("x", "y", F.array(F.lit(1).cast("tinyint")).alias("w")), 0.0
        if params.loss == "l2":
            rows = cut_lineage(rows)
            center = rows.agg(F.avg("y")).first()[0] or 0.0
        blocks = store_blocks(rows, width, weights="w")
        # under log loss the labels are classes: 1 or not
        classes = None if params.loss == "l2" else [1.0]
        return grow(blocks, width, tree_cuts(blocks, width, 1), params, classes, center).frame(rows.sparkSession).select(*NODE_COLUMNS)
    rows = cut_lineage(rows.withColumn("_t", F.lit(0)))
    thr = cut_lineage(TR.split_candidates(rows, ["_t"], "x"))
    return TR.grow_trees(rows, thr, params, width, "_t").select(*NODE_COLUMNS)


def fit_probability_tree(spark: SparkSession, data_dir: str, target: int = 0, max_depth: int | None = 6,
                         min_samples_split: int = 20, min_samples_leaf: int = 10) -> DataFrame:
    """Greedy log-loss tree on valid scans (y = 1 for the target class), grown level by level."""
    params = TR.TreeParams("logloss", max_depth, min_samples_split, min_samples_leaf)
    return fit_single_tree(_digit_rows(spark, data_dir, target), params, WIDTH)


def fit_regression_tree(spark: SparkSession, data_dir: str, max_depth: int | None = 4, min_samples_split: int = 20,
                        min_samples_leaf: int = 10) -> DataFrame:
    """Greedy squared-loss tree for the recovered amount of loans with five finite features."""
    loans = finite_feature_loans(read_table(spark, data_dir, "loan_records"))
    rows = loans.select(F.col("record_id").alias("id"), F.col("features").alias("x"), F.col("recovered").alias("y"))
    params = TR.TreeParams("l2", max_depth, min_samples_split, min_samples_leaf)
    return fit_single_tree(rows, params, len(LOAN_FEATURES))


def train_digit_tree(spark: SparkSession, data_dir: str, target: int = 0, seed: int = 5, holdout: float = 0.25,
                     max_depth: int | None = 6, out_dir: str | None = None) -> DataFrame:
    """Clean scans, withhold a holdout, grow a log-loss tree, evaluate it, write the nodes and the report."""
    out = out_dir or new_work_dir(spark, "train_digit_tree")
    rows = P.holdout_split(_digit_rows(spark, data_dir, target), "id", holdout, seed)
    rows = cut_lineage(rows)
    nodes = fit_single_tree(rows.filter(F.col("split") == "train").select("id", "x", "y"), TR.TreeParams("logloss", max_depth), WIDTH)
    nodes.write.parquet(os.path.join(out, "nodes"))
    stored = spark.read.parquet(os.path.join(out, "nodes"))
    scored = TR.route_rows(rows.filter(F.col("split") == "holdout"), stored.withColumn("tree_id", F.lit(0)), "x", keep=("id", "y"))
    report = M.binary_report(scored.withColumnRenamed("y", "label"), [], prob="prediction")
    report.select("n", "log_loss", "roc_auc").write.parquet(os.path.join(out, "holdout_report"))
    return stored.select(*NODE_COLUMNS)


def bootstrap_blocks(rows: DataFrame, width: int, n_trees: int, seed: int) -> DataFrame:
    """Stored blocks of (id, x, y), each example once with its Poisson draws for every tree."""
    key, weigh = P.bootstrap_weigher(n_trees, "id", seed)
    return store_blocks(rows, width, weights=key, weigh=weigh)


def fit_forest(spark: SparkSession, data_dir: str, target: int = 0, n_trees: int = 50, max_depth: int = 4,
               min_samples_split: int = 20, min_samples_leaf: int = 10, max_features: int | None = 12, seed: int = 5) -> DataFrame:
    """Independent log-loss trees on Poisson bootstrap weights, each with its own thresholds, grown together."""
    blocks = bootstrap_blocks(_digit_rows(spark, data_dir, target), WIDTH, n_trees, seed)
    params = TR.TreeParams("logloss", max_depth, min_samples_split, min_samples_leaf, max_features, seed)
    return grow(blocks, WIDTH, tree_cuts(blocks, WIDTH, n_trees), params, [1.0]).frame(spark).select("tree_id", *NODE_COLUMNS)


def _class_report(scored: DataFrame, keys: list[str]) -> DataFrame:
    """The binary report per class of (digit, scores), where ``scores`` has an entry for each class."""
    each = scored.select(*[k for k in keys if k != "target"], "digit", F.posexplode("scores").alias("target", "score"))
    return M.binary_report(each.withColumn("label", (F.col("digit") == F.col("target")).cast("double")), keys)


def _digits_by_split(spark: SparkSession, data_dir: str, seed: int, holdout: float) -> DataFrame:
    """Stored (id, x, digit, split) of the valid scans."""
    scans = _valid(spark, data_dir).select(F.col("scan_id").alias("id"), F.col("pixels").alias("x"), F.col("digit").cast("double").alias("digit"))
    return cut_lineage(P.holdout_split(scans, "id", holdout, seed).drop("u"))


def forest_holdout_report(spark: SparkSession, data_dir: str, n_trees: int = 50, max_depth: int = 4, max_features: int | None = 12, seed: int = 5,
                          holdout: float = 0.25) -> DataFrame:
    """Per digit: how a forest that tells it from the others does on withheld scans.

    The forests of all digits grow together and share the draws and thresholds of equally numbered trees.
    """
    scans = _digits_by_split(spark, data_dir, seed, holdout)
    blocks = bootstrap_blocks(scans.filter("split = 'train'").withColumnRenamed("digit", "y"), WIDTH, n_trees, seed)
    params = TR.TreeParams("logloss", max_depth, 20, 10, max_features, seed)
    forest = grow(blocks, WIDTH, tree_cuts(blocks, WIDTH, n_trees), params, range(D.N_CLASSES))
    scored = scans.filter("split = 'holdout'").select("digit", F.posexplode(forest.prediction("x")).alias("number", "score"))
    report = M.numbered_report(scored.withColumn("label", F.col("digit") == F.col("number")))
    return report.select(F.col("number").alias("target"), "n", "base_rate", "log_loss", "norm_ll", "roc_auc")


def compare_tree_sources(spark: SparkSession, data_dir: str, max_depth: int = 6, seed: int = 5, holdout: float = 0.25) -> DataFrame:
    """Per digit: this library's tree ('own') and a conventional entropy tree ('library') on the same withheld scans.

    The first splits at percentiles of all training scans, the second midway between neighbouring values of the node.
    """
    scans = _digits_by_split(spark, data_dir, seed, holdout)
    train = scans.filter("split = 'train'").withColumn("w", F.array(F.lit(1).cast("tinyint")))
    blocks, params = store_blocks(train, WIDTH, "x", "digit", weights="w"), TR.TreeParams("logloss", max_depth)
    trees = {"own": grow(blocks, WIDTH, tree_cuts(blocks, WIDTH, 1), params, range(D.N_CLASSES)),
             "library": grow_exact(blocks, WIDTH, params, range(D.N_CLASSES))}
    told = F.array(*[F.struct(F.lit(name).alias("source"), tree.prediction("x").alias("scores")) for name, tree in trees.items()])
    scored = cut_lineage(scans.filter("split = 'holdout'").select("digit", F.inline(told)))
    return _class_report(scored, ["target", "source"]).select("target", "source", "n", "log_loss", "norm_ll", "roc_auc")


def fit_regression_forest(spark: SparkSession, data_dir: str, n_trees: int = 50, max_depth: int = 4, seed: int = 5, out_dir: str | None = None) -> DataFrame:
    """The recovered amount of every valid loan, as the mean of bagged squared-loss trees; the node table is written."""
    loans = finite_feature_loans(read_table(spark, data_dir, "loan_records")).filter(is_finite(F.col("recovered")))
    rows = cut_lineage(loans.select(F.col("record_id").alias("id"), F.col("features").alias("x"), F.col("recovered").alias("y")))
    width, center = len(LOAN_FEATURES), rows.agg(F.avg("y")).first()[0] or 0.0
    blocks = bootstrap_blocks(rows, width, n_trees, seed)
    forest = grow(blocks, width, tree_cuts(blocks, width, n_trees), TR.TreeParams("l2", max_depth, seed=seed), center=center)
    nodes = forest.frame(spark).select("tree_id", *NODE_COLUMNS)
    nodes.write.parquet(os.path.join(out_dir or new_work_dir(spark, "fit_regression_forest"), "nodes"))
    return rows.select(F.col("id").alias("record_id"), forest.prediction("x")[0].alias("prediction"))


def train_digit_forest(spark: SparkSession, data_dir: str, target: int = 0, out_dir: str | None = None, **kw) -> DataFrame:
    """Clean scans, one-vs-rest labels, bootstrap samples, level-wise growth of many trees; the node table written."""
    out = out_dir or new_work_dir(spark, "train_digit_forest")
    fit_forest(spark, data_dir, target, **kw).write.parquet(os.path.join(out, "nodes"))
    return spark.read.parquet(os.path.join(out, "nodes"))
