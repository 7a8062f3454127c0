"""sylva: supervised learning on large tables, written as Spark DataFrame jobs.

The package prepares labelled tables (validation, one-vs-rest labels, seeded
splits, scaling, shuffles, minibatches, bootstrap weights), fits linear and
logistic models by gradient descent, grows decision trees and forests level by
level, scores tables with stored models, and evaluates predictions (log loss,
normalized log loss, ROC curves and AUC) and model-comparison experiments.

Every random choice comes from a hash of a row key, so results do not depend on
partitioning, task retries or the number of executors.
"""

__version__ = "0.1.0"
