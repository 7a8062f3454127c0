"""Language of every word, and so of every text, by a linear-chain conditional random field.

A word speaks for a language by its beginning and end, its letter n-grams and whether it is among the
frequent words of each language; learned transitions say how rarely the language changes between
neighbours. The forward-backward recursion turns both into the chance of each language at each word.

Labels exist for whole texts only, so training chains are built from pieces of texts, half of them
with a piece in another language behind the first, as in code-switched text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Labelled texts of each language that a model is fitted on.
SAMPLE = 600
#: Bits of a feature slot, words per training piece, and the longest chain; longer texts are several chains.
SLOT_BITS, PIECE, CHAIN = 16, 20, 256
#: Most pieces of a text that a model is fitted on, and letters in a word; longer runs, as in scripts without spaces, are several words.
PIECES, LETTERS = 3, 40
#: Numbers held at once while fitting.
HELD = 1 << 24
LEXICON = 500
CACHE = 1 << 18
#: Words handled at once.
WORDS = 1 << 19
_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters, long ones in parts."""
    words = _WORD.findall(text.lower()) if text else []
    if any(len(w) > LETTERS for w in words):
        words = [w[i : i + LETTERS] for w in words for i in range(0, len(w), LETTERS)]
    return words if any(c.isalpha() for w in words for c in w) else []


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    emission: np.ndarray = field(repr=False)  #: feature slot x language
    transition: np.ndarray = field(repr=False)  #: from x to, as log weights
    lexicon: dict[str, list[int]] = field(repr=False)  #: frequent word -> numbers of the languages that have it

    def features(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All feature slots of ``words`` and, for each, the place of its word.

        N-grams of one to four letters run over the word with a mark at both ends, so those that hold
        a mark are its affixes.
        """
        marked = [f"^{w}$" for w in words]
        letters = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32)
        of = np.repeat(np.arange(len(words)), np.fromiter(map(len, marked), np.int64, len(words)))
        owners, slots, value = [], [], np.zeros(len(letters), np.uint32)
        for n in range(1, 5):
            value = value[: len(letters) - n + 1] * np.uint32(1000003) ^ letters[n - 1 :]
            inside = of[n - 1 :] == of[: len(of) - n + 1]
            owners.append(of[: len(inside)][inside])
            slots.append(((value ^ value >> np.uint32(15)) * np.uint32(2654435761) >> np.uint32(32 - SLOT_BITS))[inside])
        listed = np.array([(i, k) for i, w in enumerate(words) for k in self.lexicon.get(w, ())], np.int64).reshape(-1, 2)
        owners.append(listed[:, 0])
        slots.append((1 << SLOT_BITS) + listed[:, 1])
        return np.concatenate(owners), np.concatenate(slots).astype(np.int64)


def _by_word(weights: np.ndarray, owner: np.ndarray, slot: np.ndarray, words: int) -> np.ndarray:
    """Summed weights of each word's features, word x language."""
    return np.stack([np.bincount(owner, w[slot], words) for w in weights.T.copy()], axis=1)


def _marginals(scores: np.ndarray, transition: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward weights, each step scaled, of chains sorted by falling length.

    ``scores`` holds exp(emission) as step x chain x language. The chance of a language at a word is in
    proportion to the product of both.
    """
    forward, backward = np.ones_like(scores), np.ones_like(scores)
    alive = [int(np.searchsorted(-lengths, -t)) for t in range(len(scores) + 1)]  # chains longer than t
    for t in range(len(scores)):
        n = alive[t]
        step = scores[t, :n] * (forward[t - 1, :n] @ transition if t else 1.0)
        forward[t, :n] = step / step.sum(axis=1, keepdims=True)
    for t in range(len(scores) - 2, -1, -1):
        n = alive[t + 1]
        step = (scores[t + 1, :n] * backward[t + 1, :n]) @ transition.T
        backward[t, :n] = step / step.sum(axis=1, keepdims=True)
    return forward, backward


def fit(texts: list[str | None], languages: list[str], steps: int = 60, decay: float = 1e-5, pieces_of_each: int = PIECES) -> LanguageModel:
    """Fit on a sample of texts with their languages, held in memory: on at most ``pieces_of_each`` pieces of each text.

    Shorter texts are repeated to the length of a piece. Texts without letters are skipped.
    """
    rng = np.random.default_rng(7)
    known = sorted(set(languages))
    pieces, truth, counts = [], [], [Counter() for _ in known]
    for text, language in zip(texts, languages):
        words, k = words_of(text), known.index(language)
        if not words:
            continue
        counts[k].update(words)
        starts = range(0, max(1, len(words) - PIECE + 1), PIECE)
        for start in rng.permutation(len(starts))[:pieces_of_each]:
            piece = words[starts[start] : starts[start] + PIECE]
            pieces.append((piece * PIECE)[:PIECE])
            truth.append(k)
    lexicon: dict[str, list[int]] = {}
    for k, count in enumerate(counts):
        for word, _ in count.most_common(LEXICON):
            lexicon.setdefault(word, []).append(k)
    size = len(known)
    slots = (1 << SLOT_BITS) + size
    model = LanguageModel(known, np.zeros((slots, size)), np.zeros((size, size)), lexicon)
    if not pieces:
        return model

    order = rng.permutation(len(pieces))
    partner = np.where(rng.random(len(order)) < 0.5, order, np.arange(len(order)))  # itself, or any other piece
    chains = [pieces[i] + pieces[j] for i, j in enumerate(partner)]
    label = np.array([[truth[i]] * PIECE + [truth[j]] * PIECE for i, j in enumerate(partner)]).T
    vocabulary = {w: i for i, w in enumerate({w for c in chains for w in c})}
    owner, slot = model.features(list(vocabulary))
    word = np.array([[vocabulary[w] for w in c] for c in chains]).T
    portions = np.array_split(np.arange(len(chains)), -(-word.size * size * size // HELD))
    theta = [model.emission, model.transition]
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in theta]
    for step in range(1, steps + 1):
        by_word = _by_word(theta[0], owner, slot, len(vocabulary))
        likely, jump = np.exp(by_word - by_word.max(axis=1, keepdims=True)), np.exp(theta[1])
        of_word, of_pair = np.zeros((len(vocabulary), size)), np.zeros((size, size))
        for some in portions:
            scores, here, right = likely[word[:, some]], word[:, some].ravel(), np.eye(size)[label[:, some]]
            forward, backward = _marginals(scores, jump, np.full(len(some), 2 * PIECE))
            chance = forward * backward
            chance /= chance.sum(axis=2, keepdims=True)
            pairs = forward[:-1, :, :, None] * jump * (scores * backward)[1:, :, None, :]
            pairs /= pairs.sum(axis=(2, 3), keepdims=True)
            missed = right - chance
            of_word += np.stack([np.bincount(here, missed[:, :, k].ravel(), len(vocabulary)) for k in range(size)], axis=1)
            of_pair += np.einsum("tca,tcb->ab", right[:-1], right[1:]) - pairs.sum(axis=(0, 1))
        gradients = [
            np.stack([np.bincount(slot, of_word[owner, k], slots) for k in range(size)], axis=1) / word.size - decay * theta[0],
            of_pair / word.size - decay * theta[1],
        ]
        for x, g, m in zip(theta, gradients, moments):
            m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.99 * m[1] + 0.01 * g**2
            x += 0.1 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-9)
    return model


class _WordScores:
    """exp(emission) by word, computed when first asked for and kept while there is room."""

    def __init__(self, model: LanguageModel):
        self.model, self.place, self.table = model, {}, np.empty((1 << 12, len(model.languages)))

    def __call__(self, words: list[str]) -> np.ndarray:
        new = set(words) - self.place.keys()
        if len(self.place) + len(new) > CACHE:
            self.place, new = {}, set(words)
        if new:
            begin, end = len(self.place), len(self.place) + len(new)
            if end > len(self.table):
                self.table = np.concatenate([self.table, np.empty((end, self.table.shape[1]))])
            score = _by_word(self.model.emission, *self.model.features(list(new)), len(new))
            self.table[begin:end] = np.exp(np.maximum(score - score.max(axis=1, keepdims=True), -30))
            self.place.update(zip(new, range(begin, end)))
        return self.table[np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))]


def _shares(texts: list[list[str]], scores: _WordScores, transition: np.ndarray) -> np.ndarray:
    """For each text, the mean chance of each language over its words."""
    sizes = np.array([len(w) for w in texts])
    flat = scores([w for words in texts for w in words])
    begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    chains = np.array([(d, b + s, min(CHAIN, n - s)) for d, (b, n) in enumerate(zip(begins, sizes)) for s in range(0, n, CHAIN)])
    doc, begin, length = chains[np.argsort(-chains[:, 2], kind="stable")].T
    step = np.arange(length[0])[:, None]
    there = step < length
    padded = np.where(there[:, :, None], flat[np.minimum(begin + step, len(flat) - 1)], 1.0)
    forward, backward = _marginals(padded, transition, length)
    chance = forward * backward
    chance = (chance / chance.sum(axis=2, keepdims=True) * there[:, :, None]).sum(axis=0)
    return np.stack([np.bincount(doc, c, len(texts)) for c in chance.T], axis=1) / sizes[:, None]


def language(text: Column | str, model: LanguageModel) -> Column:
    """A struct of the ``language`` that holds most of the text and its ``score``, its share of the words.

    Null texts and texts without letters are ``und`` with score 0.
    """

    @F.arrow_udf("language string, score double")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scores, jump = _WordScores(model), np.exp(model.transition)
        for batch in batches:
            found: list[tuple[str, float]] = [(UNDETERMINED, 0.0)] * len(batch)
            held: dict[int, list[str]] = {}

            def settle() -> None:
                if held:
                    share = _shares(list(held.values()), scores, jump)
                    for i, best, s in zip(held, share.argmax(axis=1), share.max(axis=1)):
                        found[i] = (model.languages[best], min(1.0, float(s)))
                    held.clear()

            waiting = 0
            for i, x in enumerate(batch):
                if model.languages and (words := words_of(x.as_py())):
                    held[i], waiting = words, waiting + len(words)
                if waiting >= WORDS:
                    settle()
                    waiting = 0
            settle()
            yield pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["language", "score"])

    return of.asNondeterministic()(text)
