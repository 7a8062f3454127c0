"""Toxic documents by multiple-instance learning over their sentences.

Only documents carry labels, but a document is toxic because some sentence is. Every sentence gets a
logistic score, and a document's score is their noisy-or: one minus the chance that no sentence is
toxic. Training maximizes the likelihood of the document labels through that rule, so the weights
settle on the sentences that explain them, and those sentences can be named afterwards.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.llm.text import words_of

#: Labelled documents of each class that a model is fitted on, and features it keeps.
SAMPLE, FEATURES = 3000, 4096
CACHE = 1 << 19
_SENTENCE = re.compile(r"[^.!?\n]+")


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence's log-odds: ``bias`` plus the weights of its distinct words' features."""

    bias: float
    weights: dict[bytes, float]


def features_of(word: bytes) -> list[bytes]:
    """The word itself and its beginnings, which inflected forms share."""
    return [b"=" + word, *(word[:n] for n in range(4, min(7, len(word) + 1)))]


def sample_of_each(labelled: DataFrame, label: str, key: str, size: int) -> DataFrame:
    """About ``size`` rows of each label value at most, chosen by a hash of ``key``."""
    counts = {r[0]: r[1] for r in labelled.filter(F.col(label).isNotNull()).groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == value, min(1.0, size / n)).otherwise(share)
    return labelled.filter(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < share * (1 << 30))


def fit(texts: list[str | None], labels: np.ndarray, features: int = FEATURES, steps: int = 300, decay: float = 1e-4) -> ToxicityModel:
    """Fit on a sample of documents with labels 0 and 1, held in memory; classes weigh the same.

    With one class only, every document gets a score near that class.
    """
    labels = np.asarray(labels, float)
    if len(labels) == 0 or labels.min() == labels.max():
        return ToxicityModel(30.0 if len(labels) and labels[0] else -30.0, {})
    seen = [Counter(), Counter()]
    for text, label in zip(texts, labels):
        seen[int(label)].update({f for w in set(words_of(text)) for f in features_of(w)})
    n = np.bincount(labels.astype(int), minlength=2)

    def tells(f: bytes) -> float:
        """How far the feature's share of toxic documents lies from its share of others, in deviations."""
        a, b = seen[1][f] / n[1], seen[0][f] / n[0]
        p = (seen[1][f] + seen[0][f] + 1) / (n.sum() + 2)
        return abs(a - b) / math.sqrt(p * (1 - p))

    common = [f for f in seen[0] | seen[1] if seen[0][f] + seen[1][f] >= 5]
    names = sorted(common, key=lambda f: (-tells(f), f))[:features]
    place = {f: i for i, f in enumerate(names)}

    row, column, doc = [], [], []
    for d, text in enumerate(texts):
        for sentence in _SENTENCE.findall(text or "") or [""]:
            found = [place[f] for w in set(words_of(sentence)) for f in features_of(w) if f in place]
            row += [len(doc)] * len(found)
            column += found
            doc.append(d)
    row, column, doc = (np.asarray(x, np.int64) for x in (row, column, doc))
    importance = (len(labels) / (2 * n))[labels.astype(int)] / len(labels)

    theta = np.zeros(len(names) + 1)
    theta[-1] = -5.0
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = theta[-1] + np.bincount(row, theta[column], len(doc))
        none = -np.bincount(doc, np.logaddexp(0, z), len(labels))  # log chance that no sentence is toxic
        pull = np.where(labels == 1, 1 / np.expm1(np.maximum(-none, 1e-9)), -1.0) * importance
        by_sentence = pull[doc] / (1 + np.exp(-np.maximum(z, -700)))
        gradient = np.append(np.bincount(column, by_sentence[row], len(names)), by_sentence.sum())
        gradient[:-1] -= decay * theta[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        theta += 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(float(theta[-1]), {f: float(w) for f, w in zip(names, theta) if w})


class _WordWeights(dict):
    """Summed feature weights by word, computed when first asked for and kept while there is room."""

    def __init__(self, weights: dict[bytes, float]):
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        if len(self) >= CACHE:
            self.clear()
        self[word] = total = sum(self.weights.get(f, 0.0) for f in features_of(word))
        return total


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """A struct of the document's ``score`` (0 to 1) and its ``offending`` sentences.

    These are the sentences that alone score a half or more, as ``start`` and ``end`` (characters) and
    ``score``. Texts without words, null included, have one sentence without features.
    """

    @F.arrow_udf("score double, offending array<struct<start:int,end:int,score:double>>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weight = _WordWeights(model.weights)
        kind = pa.struct([("score", pa.float64()), ("offending", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))])

        def judge(text: str) -> dict:
            none, offending = 0.0, []
            for sentence in _SENTENCE.finditer(text):
                z = model.bias + sum(map(weight.__getitem__, set(words_of(sentence[0]))))
                none -= z if z > 30 else math.log1p(math.exp(z))
                if z >= 0:
                    offending.append({"start": sentence.start(), "end": sentence.end(), "score": 1 / (1 + math.exp(-min(z, 700)))})
            none = none or -math.log1p(math.exp(model.bias))
            return {"score": -math.expm1(none), "offending": offending}

        for batch in batches:
            yield pa.array((judge(x.as_py() or "") for x in batch), kind)

    return of.asNondeterministic()(text)
