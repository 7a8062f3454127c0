"""Spelling variants of words, found with k-d trees over letter counts.

One edit changes the letter counts of a word little: an added or missing letter changes one of them by one, a
replaced letter one up and one down. So the words one edit away lie in a small box around a word's counts, and a tree
whose planes ask "does the word have letter x at least once (or twice)?" rules out most others: a search
crosses at most one plane towards fewer letters and at most one towards more. Every length of words has a tree of its
own, which is searched by words of that length and by words longer by one. What is found is verified letter by letter.

The upper planes are laid by a sample of the words and deal all words to cells; a word visits the cells that its box
reaches. A task searches one cell with a tree of its own. It hands on the number of near words and the most
frequent one for each word, not the pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.session import cut_lineage

#: Words that the upper planes are laid by, words in a cell, in a leaf of its tree, and pairs compared at once.
SAMPLE, CELL, LEAF, PAIRS = 1 << 18, 1 << 14, 64, 1 << 20
#: Letters are told apart by their code point modulo this, and counted up to two.
LETTERS = 32
#: Different words that a task counts before it hands them on.
HELD = 1 << 19


def letter_runs(text: str | None, least: int = 1) -> list[str]:
    """Whole runs of at least ``least`` Latin letters, with A-Z lower-cased; none for null."""
    return re.findall(f"[a-zÀ-ÿ]{{{least},}}", text.encode().lower().decode()) if text else []


def count_words(texts: DataFrame, column: str, least_letters: int) -> DataFrame:
    """``word`` and ``n`` for all letter runs of at least ``least_letters``; tasks count what they read before it is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def settle() -> pa.RecordBatch:
            found = pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
            held.clear()
            return found

        for batch in batches:
            for text in batch.column(0):
                held.update(letter_runs(text.as_py(), least_letters))
                if len(held) > HELD:
                    yield settle()
        yield settle()

    return texts.select(column).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letters_of(words: list[str]) -> np.ndarray:
    """Code points of words of one length, word x place."""
    return np.array([w.encode("utf-32-le") for w in words]).view(np.uint32).reshape(len(words), -1)


def count_codes(letters: np.ndarray) -> np.ndarray:
    """64 bits for each word: which letters it has at least once, and which at least twice."""
    cells = np.arange(len(letters))[:, None] * LETTERS + letters % LETTERS
    counts = np.bincount(cells.ravel(), minlength=len(letters) * LETTERS).reshape(-1, LETTERS)
    return np.packbits(np.hstack([counts >= 1, counts >= 2]), axis=1, bitorder="little").view(np.uint64).ravel()


def codes_of(words: list[str]) -> np.ndarray:
    """:func:`count_codes` of words of any lengths."""
    lengths, codes = np.fromiter(map(len, words), np.int64, len(words)), np.empty(len(words), np.uint64)
    for length in np.unique(lengths):
        of = np.flatnonzero(lengths == length)
        codes[of] = count_codes(letters_of([words[i] for i in of]))
    return codes


def _has(codes: np.ndarray, plane: int) -> np.ndarray:
    return codes >> np.uint64(plane) & np.uint64(1) == 1


def grow(codes: np.ndarray, leaf: float) -> tuple | np.ndarray:
    """A tree of (plane, words without the letter, words with it); a leaf is an array of places in ``codes``."""
    having = np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")

    def part(members: np.ndarray) -> tuple | np.ndarray:
        if len(members) <= leaf:
            return members
        share = having[members].mean(axis=0)
        plane = int(np.abs(share - 0.5).argmin())
        if share[plane] in (0, 1):
            return members
        there = having[members, plane] == 1
        return plane, part(members[~there]), part(members[there])

    return part(np.arange(len(codes)))


def reach(tree: tuple, codes: np.ndarray, fewer: int, more: int) -> Iterator[tuple[object, np.ndarray]]:
    """Each leaf with the places of the ``codes`` whose words may have a near one there.

    A near word lacks at most ``fewer`` of a word's letters and has at most ``more`` others.
    """
    waiting = [(tree, np.arange(len(codes)), np.full(len(codes), fewer), np.full(len(codes), more))]
    while waiting:
        node, at, lose, gain = waiting.pop()
        if not len(at):
            continue
        if not isinstance(node, tuple):
            yield node, at
            continue
        plane, without, having = node
        there = _has(codes[at], plane)
        stay, cross = lose - there, gain - ~there
        waiting.append((without, at[stay >= 0], stay[stay >= 0], gain[stay >= 0]))
        waiting.append((having, at[cross >= 0], lose[cross >= 0], cross[cross >= 0]))


def one_edit_apart(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether each row of ``words`` is one edit from the same row of ``others``, which are as long or longer by one."""
    if words.shape[1] == others.shape[1]:
        return (words != others).sum(axis=1) == 1
    start = np.logical_and.accumulate(words == others[:, :-1], axis=1).sum(axis=1)
    end = np.logical_and.accumulate((words == others[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return start + end >= words.shape[1]


def near_pairs(words: np.ndarray, askers: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (in ``words``, in ``askers``) of the words that are one edit apart."""
    codes, asking = count_codes(words), count_codes(askers)
    more = int(words.shape[1] == askers.shape[1])
    for leaf, at in reach(grow(codes, LEAF), asking, 1, more):
        for start in range(0, len(leaf), LEAF):
            here = leaf[start : start + LEAF]
            for begin in range(0, len(at), PAIRS // LEAF):
                some = at[begin : begin + PAIRS // LEAF]
                found, asked = codes[here][:, None], asking[some]
                x, y = np.nonzero(np.bitwise_count(asked ^ found) <= 1 + more)
                near = one_edit_apart(words[here[x]], askers[some[y]])
                yield here[x[near]], some[y[near]]


def _summary(cell: pa.Table) -> pa.Table:
    """For every word with near ones in a cell, their number and the most frequent of them."""
    words, counts, home = np.array(cell.column("word").to_pylist(), object), cell.column("n").to_numpy(), cell.column("home").to_numpy()
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    inside = np.flatnonzero(home)
    found = [np.empty((2, 0), np.int64)]
    if len(inside):
        letters, length = letters_of(words[inside].tolist()), sizes[inside[0]]
        for longer in (0, 1):
            asking = np.flatnonzero(~home & (sizes == length + longer))
            if len(asking):
                for x, y in near_pairs(letters, letters_of(words[asking].tolist())):
                    found.append(np.stack([asking[y], inside[x]]))
                    if longer:  # words do not visit the cells of longer ones
                        found.append(np.stack([inside[x], asking[y]]))
    word, near = np.concatenate(found, axis=1)
    rank = np.empty(len(words), np.int64)
    rank[np.argsort(words)] = np.arange(len(words))
    order = np.lexsort((rank[near], -counts[near], word))
    word, near = word[order], near[order]
    each, first, n_near = np.unique(word, return_index=True, return_counts=True)
    best = near[first]
    columns = [pa.array(words[each], pa.string()), pa.array(n_near), pa.array(counts[best]), pa.array(words[best], pa.string())]
    return pa.table(columns, ["word", "n_near", "form_n", "form"])


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near``, ``form`` and ``form_n`` for the ``words`` (word, n; each once) that have others one edit away.

    ``form`` is the near word with the largest ``n``, the first in code-point order on a tie.
    """

    @F.arrow_udf("long")
    def code(batch: pa.Array) -> pa.Array:
        return pa.array(codes_of(batch.to_pylist()).view(np.int64))

    sizes = {r.size: r.n for r in words.groupBy(F.length("word").alias("size")).agg(F.count("*").alias("n")).collect()}
    total = sum(sizes.values())
    share = min(1.0, SAMPLE / max(1, total))
    chosen = words.filter(F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < share * (1 << 30))
    sample = chosen.select(F.length("word").alias("size"), code("word").alias("code")).toArrow()
    sample_sizes, codes = sample.column("size").to_numpy(), sample.column("code").to_numpy().view(np.uint64)
    trees: dict[int, object] = {}

    def numbered(node: object, numbers: Iterator[int]) -> object:
        """Leaves as (number, blocks): words with equal counts share a leaf, however many they are."""
        if isinstance(node, tuple):
            return node[0], numbered(node[1], numbers), numbered(node[2], numbers)
        return np.array([next(numbers), max(1, round(len(node) / share / CELL / 2))])

    for size in sizes:
        trees[size] = numbered(grow(codes[sample_sizes == size], CELL * share), iter(range(1 << 40)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = np.array(batch.column(0).to_pylist(), object), batch.column(1).to_numpy()
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            for length in np.unique(lengths):
                of = np.flatnonzero(lengths == length)
                letters = letters_of(words[of].tolist())
                codes, block = count_codes(letters), letters.astype(np.int64) @ np.arange(1, length + 1)
                # at home among words of its length, and asking there and among those shorter by one
                for home, size, fewer, more in ((True, length, 0, 0), (False, length, 1, 1), (False, length - 1, 1, 0)):
                    for (cell, blocks), at in reach(trees[size], codes, fewer, more) if size in trees else ():
                        own, rows = block[at] % blocks, of[at]
                        for other in range(blocks):
                            pair = (own, np.full(len(rows), other)) if home else (np.full(len(rows), other), own)
                            columns = [np.full(len(rows), size), np.full(len(rows), cell), *pair, counts[rows], np.full(len(rows), home)]
                            yield pa.RecordBatch.from_arrays([pa.array(words[rows], pa.string()), *map(pa.array, columns)], names)

    names = ["word", "size", "cell", "i", "j", "n", "home"]
    keys = ["size", "cell", "i", "j"]
    dealt = words.select("word", "n").mapInArrow(deal, "word string, size long, cell long, i long, j long, n long, home boolean")
    # an explicit number: the work is in the comparing, so small partitions must not be merged by their bytes
    spread = dealt.repartition(max(words.sparkSession.sparkContext.defaultParallelism, 2 * total // CELL), *keys)
    found = spread.groupBy(*keys).applyInArrow(_summary, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", (-F.col("best.n")).alias("form_n"))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for every word with a ``form``: the last word reached from form to form.

    A form is always more frequent than its word, so there are no circles. Every step doubles the distance covered.
    """
    now = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = cut_lineage(now.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")))
        now = moved.drop("_moved")
        if moved.filter("_moved").isEmpty():
            return now


def spelling_variants(texts: DataFrame, text: str = "text", least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Per word of all ``texts`` its count ``n``, the number of words one edit away, its ``form`` and its ``root``.

    Words are runs of Latin letters with A-Z lower-cased, of at least ``least_letters`` letters and ``least_count``
    places. The form is the most frequent near word if it is at least ``ratio`` (2 or more) times as frequent, else
    null; the root is the last form reached from the word, or the word itself. Null and empty texts have no words.
    """
    words = cut_lineage(count_words(texts, text, least_letters).filter(F.col("n") >= least_count))
    judged = words.join(near_words(words), "word", "left")
    judged = judged.withColumn("has_form", F.coalesce(F.col("form_n") >= ratio * F.col("n"), F.lit(False)))
    form = [F.when(F.col("has_form"), F.col(c)).alias(c) for c in ("form", "form_n")]
    judged = cut_lineage(judged.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *form))
    found = judged.join(roots(judged.filter("form is not null")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
