"""Declared schemas of the input tables.  Reading with a declared schema means a
file with a drifted type fails loudly instead of changing the meaning of a job."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


DIGIT_SCANS = _schema(
    ("scan_id", LongType()),
    ("writer_id", LongType()),
    ("pixels", ArrayType(DoubleType(), True)),
    ("digit", IntegerType()),
    ("scanned_at", TimestampNTZType()),
    ("device", StringType()),
)

SCORED_ROWS = _schema(
    ("score_id", LongType()),
    ("scan_id", LongType()),
    ("model", StringType()),
    ("source", StringType()),
    ("target", IntegerType()),
    ("label", DoubleType()),
    ("score", DoubleType()),
    ("scored_at", TimestampNTZType()),
)

LOAN_RECORDS = _schema(
    ("record_id", LongType()),
    ("branch", StringType()),
    ("income", DoubleType()),
    ("debt_ratio", DoubleType()),
    ("age", IntegerType()),
    ("term_months", IntegerType()),
    ("open_lines", IntegerType()),
    ("defaulted", DoubleType()),
    ("recovered", DoubleType()),
    ("recorded_at", TimestampNTZType()),
    ("comment", StringType()),
)

EXPERIMENT_RESULTS = _schema(
    ("row_id", LongType()),
    ("model", StringType()),
    ("norm_ll", DoubleType()),
    ("pred_time", DoubleType()),
    ("roc_auc", DoubleType()),
    ("source", StringType()),
    ("target", IntegerType()),
    ("train_norm_ll", DoubleType()),
    ("train_roc_auc", DoubleType()),
    ("train_time", DoubleType()),
)

FIT_SETTINGS = _schema(
    ("setting_id", LongType()),
    ("model", StringType()),
    ("source", StringType()),
    ("loss", StringType()),
    ("learning_rate", DoubleType()),
    ("minibatch", IntegerType()),
    ("l1", DoubleType()),
    ("l2", DoubleType()),
    ("n_epochs", IntegerType()),
    ("holdout_proportion", DoubleType()),
    ("normalize_data", BooleanType()),
    ("max_depth", IntegerType()),
    ("min_samples_split", IntegerType()),
    ("min_samples_leaf", IntegerType()),
    ("max_features", IntegerType()),
    ("num_trees", IntegerType()),
)

LINEAR_MODELS = _schema(
    ("model_id", LongType()),
    ("target", IntegerType()),
    ("loss", StringType()),
    ("feature", IntegerType()),
    ("weight", DoubleType()),
    ("mean", DoubleType()),
    ("sd", DoubleType()),
)

FOREST_NODES = _schema(
    ("forest_id", LongType()),
    ("tree_id", IntegerType()),
    ("path", StringType()),
    ("depth", IntegerType()),
    ("n", LongType()),
    ("mean", DoubleType()),
    ("loss", DoubleType()),
    ("feature", IntegerType()),
    ("threshold", DoubleType()),
    ("split_loss", DoubleType()),
)

DOCUMENTS = _schema(
    ("doc_id", LongType()),
    ("text", StringType()),
    ("lang", StringType()),
    ("source", StringType()),
    ("n_chars", LongType()),
)

LABELS = _schema(
    ("doc_id", LongType()),
    ("quality", IntegerType()),
    ("toxic", IntegerType()),
)

# The results table in the column order the experiment writes, plus the run number.
RESULTS_CSV = _schema(
    ("model", StringType()),
    ("norm_ll", DoubleType()),
    ("pred_time", DoubleType()),
    ("roc_auc", DoubleType()),
    ("source", StringType()),
    ("target", IntegerType()),
    ("train_norm_ll", DoubleType()),
    ("train_roc_auc", DoubleType()),
    ("train_time", DoubleType()),
    ("run", LongType()),
)

TABLES = {
    "digit_scans": DIGIT_SCANS,
    "scored_rows": SCORED_ROWS,
    "loan_records": LOAN_RECORDS,
    "experiment_results": EXPERIMENT_RESULTS,
    "fit_settings": FIT_SETTINGS,
    "linear_models": LINEAR_MODELS,
    "forest_nodes": FOREST_NODES,
    "documents": DOCUMENTS,
    "labels": LABELS,
}
