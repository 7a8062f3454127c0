"""Gradient boosting: shallow trees, each fitted to what the sum of the earlier ones leaves unexplained.

The examples are stored in blocks together with their margins so far.  A round's tree grows like any other
(:func:`sylva.operators.forests.grow`); its predictions are added while the blocks are read, and the new margins are stored
only every few rounds, so that neither the writes nor the trees to evaluate in a pass grow with the rounds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.functions.numeric import DEFAULT_TRIM
from sylva.operators.descent import predictions, store_blocks, sum_over_blocks, unpacked
from sylva.operators.forests import Forest, grow, tree_cuts
from sylva.operators.trees import TreeParams
from sylva.session import cut_lineage

#: Rounds after which the margins are stored.
STORE_EVERY = 10
_BLOCK = ["x", "y", "part", "weights"]


def _add_trees(blocks: DataFrame, trees: Sequence[Forest]) -> DataFrame:
    """The blocks with the trees' predictions in ``margin`` and the error that remains in ``y``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []  # given after the last block, as by store_blocks
        for batch in batches:
            for x, part, weights, truth, margin in zip(*(batch.column(c) for c in ("x", "part", "weights", "truth", "margin"))):
                label = np.frombuffer(truth.as_py())
                values = unpacked(x.as_py()).reshape(len(label), -1)
                total = np.frombuffer(margin.as_py()) + sum(tree.predict(values)[:, 0] for tree in trees)
                left = label - predictions(total[:, None], np.ones((1, 1)), np.zeros(1), "logloss")[:, 0]
                told = [x.as_py(), left.tobytes(), part.as_py(), weights.as_py(), truth.as_py(), total.tobytes()]
                done.append(pa.RecordBatch.from_arrays([pa.array([t], pa.binary()) for t in told], [*_BLOCK, "truth", "margin"]))
        yield from done

    return blocks.mapInArrow(run, ", ".join(f"{c} binary" for c in [*_BLOCK, "truth", "margin"]))


def _log_losses(x: np.ndarray, left: np.ndarray, part: np.ndarray, _: np.ndarray) -> np.ndarray:
    """Examples and summed clipped log loss of each part; an error is 1 - p for positives and -p for the others."""
    right = np.clip(1 - np.abs(left), DEFAULT_TRIM, 1 - DEFAULT_TRIM)
    return np.stack([np.bincount(part, minlength=2), np.bincount(part, -np.log(right), 2)])


def boost(rows: DataFrame, width: int, params: TreeParams, rounds: int) -> tuple[list[Forest], list[tuple[float | None, float | None]]]:
    """The trees fitted to (x, y, part) rows of part 0, and after each the log loss of parts 0 and 1 (None without rows).

    ``y`` is 0 or 1.  Thresholds are percentiles of the rows of part 0, found once.  Without such rows there is no tree.
    """
    drawn = rows.withColumn("w", F.array((F.col("part") == 0).cast("tinyint")))
    blocks = store_blocks(drawn, width, part="part", weights="w")
    cuts = tree_cuts(blocks, width, 1)
    stored = blocks.withColumn("truth", F.col("y")).withColumn("margin", F.expr(r"cast(repeat('\0', octet_length(y)) as binary)"))
    trees, history, new = [], [], []
    if not any(map(len, cuts[0])):
        return trees, history
    now = _add_trees(stored, [])
    for number in range(rounds):
        new.append(grow(now.select(*_BLOCK), width, cuts, params))
        now = _add_trees(stored, list(new))
        if number % STORE_EVERY == STORE_EVERY - 1:
            trees, new, stored = trees + new, [], cut_lineage(now)
            now = stored
        n, total = sum_over_blocks(now.select(*_BLOCK), _log_losses, (2, 2))
        history.append(tuple(float(t / k) if k else None for k, t in zip(n, total)))
    return trees + new, history
