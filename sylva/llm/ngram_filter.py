"""Language-model scores of texts from n-gram counts in a log-frequency Bloom filter.

A count ``c`` is stored as its level, one plus the whole part of its base-2 logarithm: the filter holds
the pairs (n-gram, 1) to (n-gram, level). To read a count, the pairs are probed in turn until one is
missing, and the mean count of that level stands for it. The filter grows with the n-grams, at eight
bits or more for a pair, so none is left out. It is made in shards of a few megabytes. All of it goes to every worker while
it is small; of a larger one, the most frequent n-grams do, which are most of what the texts hold. The others
are sent to the shards that know them, and only their levels come back. Of an n-gram's hash, the lowest bits name its shard and the
upper 32 are its key there, so one n-gram in some thousands is taken for another one.

A word's probability mixes its share of all tokens with its share of what followed the word before it.
Words that the filter lacks share the weight of the words seen once (Good-Turing), as one unknown
word does. Words are runs between ASCII white space with A-Z lower-cased; an end token closes
every text. Null texts have the end token only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sylva.llm.text import spaced_tokens_of
from sylva.operators.descent import packed as packed_numbers, unpacked as unpacked_numbers
from sylva.session import new_work_dir

END = xxh64_intdigest(b"")
#: A shard takes at most ``1 << SHARD_TOKENS`` tokens of training, on average. Probes for each pair.
SHARD_TOKENS, PROBES = 20, 4
#: Most shards that go to every worker; of more, as much of the most frequent n-grams as takes the room of these.
SHARED = 1 << 5
LEVELS = 64
_BIT = 1 << np.arange(8, dtype=np.uint8)
#: Words whose exact counts go to every worker.
FREQUENT = 1 << 18
#: Weight of the word before, and tokens handled at once.
CONTEXT, TOKENS = 0.1, 1 << 20
#: Level of an n-gram that must be asked for.
ASK = 255


def hashed_tokens(text: str | None) -> np.ndarray:
    words = spaced_tokens_of(text)
    return np.append(np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)), np.uint64(END))


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit mix in which every input bit reaches every output bit."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def pair_keys(tokens: np.ndarray) -> np.ndarray:
    """A key for each token with the one before it; a text's first token follows an end."""
    before = np.concatenate([[np.uint64(END)], tokens[:-1]])
    return mixed(before * np.uint64(3) + mixed(tokens))


def level_of(n: np.ndarray) -> np.ndarray:
    return np.frexp(n)[1]


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return keys & np.uint64(shards - 1)


def _value(keys: np.ndarray, level: int) -> np.ndarray:
    """A hash of keys (the upper half of one) and a level, which tells their places in the filter."""
    return mixed(keys + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64)))


def _place(value: np.ndarray, probe: int, size: np.ndarray | np.uint64) -> np.ndarray:
    """The one of ``size`` bits that a probe looks at."""
    return value + np.uint64(probe) * (value >> np.uint64(32) | np.uint64(1)) & size - np.uint64(1)


def packed(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The bytes of a shard that holds ``keys``."""
    size = np.uint64(1 << max(64, 8 * int(levels.sum()) - 1).bit_length())
    bits = np.zeros(size, bool)
    for level in range(1, levels.max(initial=0) + 1):
        value = _value(keys[levels >= level], level)
        for probe in range(PROBES):
            bits[_place(value, probe, size)] = True
    return np.packbits(bits, bitorder="little")


def stored_levels(keys: np.ndarray, bits: np.ndarray, start: np.ndarray | int = 0, size: np.ndarray | None = None, most: int = LEVELS - 1) -> np.ndarray:
    """The level of each key in ``bits``, 0 where it is missing; ``start`` and ``size`` tell the bits of its shard if there are several.

    Levels above ``most`` are told as ``most``.
    """
    level, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
    start, size = (np.broadcast_to(np.asarray(x, np.uint64), len(keys)) for x in (start, 8 * len(bits) if size is None else size))
    several = start.any()
    for step in range(1, most + 1):
        value = _value(keys[left], step)
        for probe in range(PROBES):
            at = _place(value, probe, size[left])
            if several:
                at += start[left]
            there = np.flatnonzero(bits[at >> np.uint64(3)] & _BIT[at & np.uint64(7)])
            left, value = left[there], value[there]
        if not len(left):
            break
        level[left] = step
    return level


def _upper(keys: np.ndarray) -> np.ndarray:
    return keys >> np.uint64(32)


def _blobs(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The bytes of ``values``, cut before each of ``starts``."""
    offsets = pa.py_buffer((np.append(starts, len(values)) * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets, pa.py_buffer(np.ascontiguousarray(values))])


def _for_shards(size: int, keys: np.ndarray, n: np.ndarray, shards: int) -> pa.RecordBatch:
    """Counted n-grams as one row for each shard."""
    shard = _shard(keys, shards).astype(np.int32)
    order = np.argsort(shard, kind="stable")
    found, starts = np.unique(shard[order], return_index=True)
    columns = [pa.array(found), pa.array(np.full(len(found), size, np.int32)), _blobs(_upper(keys[order]).astype(np.uint32), starts), _blobs(n[order].astype(np.int64), starts)]
    return pa.RecordBatch.from_arrays(columns, ["shard", "size", "keys", "n"])


def _count(texts: DataFrame, column: str, keys: Callable[[np.ndarray], np.ndarray], tell: Callable[[np.ndarray, np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """``tell(keys, counts)`` for some texts at a time."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for text in batch.column(0):
                held.append(keys(hashed_tokens(text.as_py())))
                if len(held) % 256 == 0 and sum(map(len, held)) >= 4 * TOKENS:
                    yield tell(*np.unique(np.concatenate(held), return_counts=True))
                    held.clear()
        if held:
            yield tell(*np.unique(np.concatenate(held), return_counts=True))

    return texts.select(column).mapInArrow(count, schema)


@dataclass
class NgramModel:
    counts: DataFrame | None = field(repr=False)  #: exact counts of single tokens: ngram, n
    tokens: int
    types: int
    filter: Broadcast = field(repr=False)  #: what every worker has of the shards: their bytes, and the first bit, size and least level of each
    shards: DataFrame | None = field(repr=False)  #: shard, bits; None if every worker has them whole
    n_shards: int
    frequent: Broadcast = field(repr=False)  #: sorted hashes of the most frequent tokens, and their counts
    means: np.ndarray = field(repr=False)  #: size of n-gram x level -> mean count
    total: float  #: weight of all tokens, and of the words seen once again for unknown ones
    unknown: float  #: probability of each word that the filter lacks


def train(texts: DataFrame, column: str) -> NgramModel:
    """Count the n-grams of all ``texts`` and pack them into a filter."""
    spark = texts.sparkSession
    as_rows = lambda keys, n: pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["ngram", "n"])
    path = new_work_dir(spark, "words")
    _count(texts, column, lambda tokens: tokens, as_rows, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n")).write.parquet(path)
    counts = spark.read.schema("ngram long, n long").parquet(path)
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("types"), F.count_if(F.col("n") == 1).alias("once")).first()
    shards = 1 << (size.tokens >> SHARD_TOKENS).bit_length()

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield _for_shards(1, batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy(), shards)

    def pack(group: pa.Table) -> pa.Table:
        keys, levels, seen = [], [], np.zeros((2, 3, LEVELS), np.int64)
        for size in (1, 2):
            of = group.filter(pa.compute.equal(group.column("size"), size))
            read = lambda name, kind: np.frombuffer(b"".join(of.column(name).to_pylist()), kind)
            key, at = np.unique(read("keys", np.uint32), return_inverse=True)
            n = np.bincount(at, read("n", np.int64), len(key))
            keys.append(key.astype(np.uint64))
            levels.append(level_of(n))
            for k, weight in enumerate((None, n)):
                seen[k, size] = np.bincount(levels[-1], weight, LEVELS)
        keys, levels = np.concatenate(keys), np.concatenate(levels)
        bits, least, often = packed(keys, levels), 0, None
        if shards > SHARED:
            # the bits that n-grams from each level up would need, as a number of levels
            needed = np.bincount(levels, levels, LEVELS + 1)[::-1].cumsum()[::-1]
            least = int(np.argmax(needed <= (SHARED << SHARD_TOKENS) // shards))
            often = packed(keys[levels >= least], levels[levels >= least]).tobytes()
        columns = {"bits": pa.array([bits.tobytes()], pa.binary()), "often": pa.array([often], pa.binary()), "least": pa.array([least], pa.int32())}
        return pa.table({"shard": group.column("shard")[:1], **columns, "seen": pa.array([seen.ravel().tolist()], pa.list_(pa.int64()))})

    schema = "shard int, size int, keys binary, n binary"
    pairs = _count(texts, column, pair_keys, lambda keys, n: _for_shards(2, keys, n, shards), schema)
    parts = pairs.unionByName(counts.mapInArrow(words, schema))
    path = new_work_dir(spark, "filter")
    schema = "shard int, bits binary, often binary, least int, seen array<long>"
    parts.groupBy("shard").applyInArrow(pack, schema).write.parquet(path)
    stored = spark.read.schema(schema).parquet(path)
    seen = np.zeros(2 * 3 * LEVELS)
    for r in stored.select(F.posexplode("seen").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).collect():
        seen[r["at"]] = r["n"]
    types, totals = seen.reshape(2, 3, LEVELS)

    held, least = [packed(np.empty(0, np.uint64), np.empty(0, np.int64))] * shards, np.zeros(shards, np.int64)
    for r in stored.select("shard", F.col("bits" if shards <= SHARED else "often").alias("held"), "least").collect():
        held[r.shard], least[r.shard] = np.frombuffer(r.held, np.uint8), r.least
    sizes = np.array([8 * len(h) for h in held], np.uint64)
    shared = spark.sparkContext.broadcast((np.concatenate(held), np.cumsum(sizes) - sizes, sizes, least))

    top = counts.orderBy(F.desc("n"), "ngram").limit(FREQUENT).toArrow()
    hashes, n = top.column("ngram").to_numpy().view(np.uint64), top.column("n").to_numpy()
    order = np.argsort(hashes)
    whole_weight = size.tokens + size.once + 1
    # the filter errs upwards at times, also to a level that no n-gram of the size has
    means = np.where(types > 0, totals / np.maximum(types, 1), 1.5 * 2.0 ** np.arange(-1, LEVELS - 1))
    means[:, 0] = 0
    frequent = spark.sparkContext.broadcast((hashes[order], n[order]))
    return NgramModel(counts, size.tokens, size.types, shared, stored if least.any() else None, shards, frequent, means, float(whole_weight), float((size.once + 1) / whole_weight))


def _log_chances(levels: np.ndarray, model: NgramModel) -> np.ndarray:
    """Of each token, given its level, that of the token before and that of their pair."""
    level, before, pair = levels
    single, before = np.where(level > 0, model.means[1][level] / model.total, model.unknown), model.means[1][before]
    together = np.minimum(model.means[2][pair] / np.maximum(before, 1), 1)
    return np.log10(np.where(before > 0, CONTEXT * together + (1 - CONTEXT) * single, single))


def _coded(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, and the place of each key among them."""
    coded = pa.array(keys).dictionary_encode()
    return coded.dictionary.to_numpy(), coded.indices.to_numpy()


@dataclass
class _Batch:
    """The tokens of some texts."""

    texts: list[str | None]
    model: NgramModel = field(repr=False)

    def __post_init__(self):
        by_text = [hashed_tokens(x) for x in self.texts]
        self.sizes = np.array([len(x) for x in by_text])
        self.tokens = np.concatenate(by_text)
        self.distinct, self.at = _coded(self.tokens)
        frequent, counts = self.model.frequent.value
        place = np.minimum(np.searchsorted(frequent, self.distinct), max(0, len(frequent) - 1))
        self.exact = np.where(frequent[place] == self.distinct, counts[place], 0) if len(frequent) else np.zeros(len(self.distinct), np.int64)

    def counts(self) -> dict[str, pa.Array]:
        """What :func:`score` needs for the base score; rarer words are left to a join."""
        text, exact = np.repeat(np.arange(len(self.texts)), self.sizes), self.exact[self.at]
        rare, times = np.unique((text * len(self.distinct) + self.at)[exact == 0], return_counts=True)
        ends = np.searchsorted(rare // len(self.distinct), np.arange(len(self.texts) + 1)).astype(np.int32)
        return {
            "n_tokens": pa.array(self.sizes),
            "n_known": pa.array(np.bincount(text[exact > 0], minlength=len(self.texts))),
            "base": pa.array(np.bincount(text, np.log10(exact + 1.0), len(self.texts))),
            "rare": pa.ListArray.from_arrays(ends, self.distinct[rare % len(self.distinct)].view(np.int64)),
            "times": pa.ListArray.from_arrays(ends, times.astype(np.int32)),
        }

    def _read(self, keys: np.ndarray, known: bool) -> np.ndarray:
        """Levels by what every worker has of the filter, or ASK; without ``known`` only ASK is sure to be right."""
        bits, starts, sizes, least = self.model.filter.value
        # frequent n-grams need the most probes
        keys, at = _coded(keys) if known else (keys, slice(None))
        shard = _shard(keys, len(starts))
        level = stored_levels(_upper(keys), bits, starts[shard], sizes[shard], LEVELS - 1 if known else int(least.max()))
        return np.where(level < least[shard], ASK, level).astype(np.uint8)[at]

    def levels(self, known: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Three levels of each token, its own, that of the token before and that of their pair, and what to ask for if they are ASK."""
        level, rare = level_of(self.exact).astype(np.uint8), self.exact == 0
        level[rare] = self._read(self.distinct[rare], known)
        level, pairs = level[self.at], pair_keys(self.tokens)
        # every text ends with the token that precedes the next one's first
        return np.stack([level, np.roll(level, 1), self._read(pairs, known)]), np.stack([self.tokens, np.roll(self.tokens, 1), pairs])

    def scores(self, levels: np.ndarray, known: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Each text's score by its ``known`` tokens."""
        chances, levels = np.zeros(len(self.tokens)), levels[:, known]
        shape = (int(levels.max(initial=0)) + 1,) * 3
        every = _log_chances(np.indices(shape).reshape(3, -1), self.model)
        chances[known] = every[np.ravel_multi_index(tuple(levels), shape)]
        return np.add.reduceat(chances, np.cumsum(self.sizes) - self.sizes)


def _portions(batches: Iterator[pa.RecordBatch], model: NgramModel) -> Iterator[tuple[pa.Array, _Batch]]:
    """Rows and tokens of about ``TOKENS`` tokens at a time, the same ones whenever the table is read."""
    for batch in batches:
        start = chars = 0
        values = batch.column(1).to_pylist()
        for end, value in enumerate(values, 1):
            chars += len(value or "")
            if chars >= 5 * TOKENS or end == len(values):
                yield batch.column(0)[start:end], _Batch(values[start:end], model)
                start, chars = end, 0


def _scores_by_shards(rows: DataFrame, model: NgramModel) -> DataFrame:
    """``n_scored`` (row number) and ``score`` by a filter of which the workers have only the most frequent n-grams.

    Some texts at a time, each shard is sent the keys of all that it is asked for, and answers with a level for each, in order.
    What stays behind are the score of the tokens whose levels the worker has, the known levels of the others, and the
    shard of each question, which tells the order of the answers.
    """
    n_shards, in_worker = model.n_shards, replace(model, counts=None, shards=None)
    kind = np.min_scalar_type(n_shards - 1)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, batch in _portions(batches, in_worker):
            levels, keys = batch.levels(known=False)
            keys = keys[levels == ASK]
            shard = _shard(keys, n_shards).astype(kind)
            order = np.argsort(shard, kind="stable")
            found, starts = np.unique(shard[order], return_index=True)
            number = np.full(len(found), row[0].as_py()["n"])
            yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(found.astype(np.int32)), _blobs(_upper(keys[order]).astype(np.uint32), starts)], ["batch", "shard", "keys"])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, batch in _portions(batches, in_worker):
            levels, keys = batch.levels()
            keys, is_open = keys[levels == ASK], (levels == ASK).any(axis=0)
            numbers, n_open = np.array([r["n"] for r in row.to_pylist()]), np.add.reduceat(is_open, np.cumsum(batch.sizes) - batch.sizes, dtype=np.int64)
            blobs = (numbers, batch.scores(levels, ~is_open), n_open, levels[:, is_open], _shard(keys, n_shards).astype(kind))
            yield pa.RecordBatch.from_arrays([pa.array(numbers[:1]), *[pa.array([packed_numbers(b)], pa.binary()) for b in blobs]], ["batch", "rows", "scores", "open", "levels", "order"])

    def answer(shard: pa.Table, asked: pa.Table) -> pa.Table:
        keys = [np.frombuffer(x.as_py(), np.uint32) for x in asked.column("keys")]
        levels = np.zeros(sum(map(len, keys)), np.uint8)
        if len(shard) and keys:
            levels = stored_levels(np.concatenate(keys).astype(np.uint64), np.frombuffer(shard.column("bits")[0].as_py(), np.uint8)).astype(np.uint8)
        parts = _blobs(levels, np.cumsum([0, *map(len, keys)])[:-1]) if keys else pa.array([], pa.binary())
        return pa.table({"batch": asked.column("batch"), "shard": asked.column("shard"), "levels": parts})

    def settle(kept: pa.Table, answers: pa.Table) -> pa.Table:
        kinds = {"rows": np.int64, "scores": float, "open": np.int64, "levels": np.uint8, "order": kind}
        numbers, scores, n_open, levels, shard = (unpacked_numbers(kept.column(name)[0].as_py(), of) for name, of in kinds.items())
        told = np.empty(len(shard), np.uint8)
        told[np.argsort(shard, kind="stable")] = np.frombuffer(b"".join(answers.sort_by("shard").column("levels").to_pylist()), np.uint8)
        levels = levels.copy()
        levels[levels == ASK] = told
        text = np.repeat(np.arange(len(numbers)), n_open)
        return pa.table({"n_scored": numbers, "score": scores + np.bincount(text, _log_chances(levels.reshape(3, -1), in_worker), len(numbers))})

    asked = rows.mapInArrow(ask, "batch long, shard int, keys binary")
    answers = model.shards.select("shard", "bits").groupBy("shard").cogroup(asked.groupBy("shard")).applyInArrow(answer, "batch long, shard int, levels binary")
    kept = rows.mapInArrow(keep, "batch long, rows binary, scores binary, open binary, levels binary, order binary")
    return kept.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(settle, "n_scored long, score double")


def score(texts: DataFrame, text_id: str, text: str, model: NgramModel) -> DataFrame:
    """Per row of ``texts`` its id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    The scores are log10 probabilities: ``score`` by the filter, ``base_score`` by exact counts of single
    tokens with one added to each. Frequent tokens find their exact counts in the worker, others by a join.
    ``texts`` is read more than once and must give its rows in the same order, as a stored table does.
    """
    spark, in_worker, whole = texts.sparkSession, replace(model, counts=None, shards=None), model.shards is None

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, batch in _portions(batches, in_worker):
            scores = pa.array(batch.scores(batch.levels()[0])) if whole else pa.nulls(len(row), pa.float64())
            yield pa.RecordBatch.from_pydict({"row": row, **batch.counts(), "score": scores})

    path = new_work_dir(spark, "scores")
    rows = texts.select(F.struct(F.monotonically_increasing_id().alias("n"), F.col(text_id).alias("id")).alias("row"), F.col(text).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    rows.mapInArrow(judge, f"row {kind}, n_tokens long, n_known long, base double, rare array<long>, times array<int>, score double").write.parquet(path)
    judged = spark.read.parquet(path)
    rare = judged.select(F.col("row.n").alias("n_row"), F.explode(F.arrays_zip("rare", "times")).alias("t")).select("n_row", F.col("t.rare").alias("ngram"), "t.times")
    exact = rare.join(model.counts, "ngram").groupBy("n_row").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("logs"))
    known = F.col("n_known") + F.coalesce("more", F.lit(0))
    base = F.col("base") + F.coalesce("logs", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(model.tokens + model.types + 1))
    if model.shards:
        judged = judged.drop("score").join(_scores_by_shards(rows, model), F.col("row.n") == F.col("n_scored"))
    return judged.join(exact, F.col("row.n") == F.col("n_row"), "left").select(F.col("row.id").alias(text_id), "n_tokens", known.alias("n_known"), base.alias("base_score"), "score")
