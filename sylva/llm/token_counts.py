"""Token counts of texts under a byte-level BPE tokenizer, by two lookups on the map side.

A text is cut before every white space run that follows a word; the tokenizer never merges across
such a cut, so a text's count is the sum over its pre-tokens. The first tier is a broadcast table
with the token counts of the most frequent pre-tokens of the collection, found from bounded
summaries of every partition. The second tier is a cache in each Python worker, filled by running
the tokenizer on what the table lacks. Texts and their pre-tokens stay where they were read.

The table and the cache only save work: any content gives the same counts. Null text counts as
empty. Special strings of the tokenizer inside a text are taken as the library takes them by
default; such texts are encoded whole.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sylva.llm.text import WHITE_SPACE

_PRE_TOKEN = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")

FREQUENT = 1 << 16
SUMMARY = 1 << 14
SUMMARY_MEMORY = 1 << 19
CACHE = 1 << 19
#: Longer pre-tokens are encoded each time, so that neither tier holds long strings.
LONGEST_KEPT = 64


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


@lru_cache(maxsize=2)
def _special_strings(definition: str) -> re.Pattern | None:
    """Matches a special string; an error for tokenizers whose merges may cross a cut."""
    parsed = json.loads(definition)
    before = parsed.get("pre_tokenizer") or {}
    if parsed.get("normalizer") or before.get("type") != "ByteLevel" or not before.get("use_regex", True) or before.get("add_prefix_space"):
        raise ValueError("only byte-level tokenizers that split by the standard pattern, without normalizer or added space, are supported")
    strings = [re.escape(t["content"]) for t in parsed.get("added_tokens", [])]
    return re.compile("|".join(strings)) if strings else None


class _Lengths(dict):
    """Token counts by pre-token; a missing one is encoded, and kept while there is room."""

    def __init__(self, frequent: dict[str, int], tokenizer: Tokenizer):
        super().__init__(frequent)
        self.tokenizer, self.frequent = tokenizer, frequent

    def __missing__(self, pre_token: str) -> int:
        n = len(self.tokenizer.encode(pre_token, add_special_tokens=False).ids)
        if len(pre_token) <= LONGEST_KEPT:
            if len(self) >= len(self.frequent) + CACHE:
                self.clear()
                self.update(self.frequent)
            self[pre_token] = n
        return n


_worker_lengths: dict[str, _Lengths] = {}


def _lengths(frequent: Broadcast, tokenizer: Tokenizer, key: str) -> _Lengths:
    """This worker's cache for the table ``key``; it lasts as long as the worker."""
    if key not in _worker_lengths:
        _worker_lengths.clear()
        _worker_lengths[key] = _Lengths(frequent.value, tokenizer)
    return _worker_lengths[key]


def frequent_pre_tokens(texts: DataFrame, column: str, size: int = FREQUENT) -> list[str]:
    """Up to ``size`` pre-tokens that lead the partitions' summaries, the most frequent first.

    A partition is summed up by its ``SUMMARY`` leading pre-tokens, counted in bounded memory.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(_PRE_TOKEN.findall(text.as_py() or ""))
                if len(counts) > SUMMARY_MEMORY:
                    counts = Counter(dict(counts.most_common(SUMMARY)))
        leading = [(p, n) for p, n in counts.most_common(SUMMARY) if len(p) <= LONGEST_KEPT]
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in leading], pa.string()), pa.array([n for _, n in leading], pa.int64())], ["pre_token", "n"])

    leading = texts.select(column).mapInArrow(summarize, "pre_token string, n long")
    rows = leading.groupBy("pre_token").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "pre_token").limit(size)
    return [r.pre_token for r in rows.collect()]


def token_counts(texts: DataFrame, column: str, definition: str) -> Column:
    """An expression for the number of tokens of ``column`` in ``texts``.

    ``definition`` is the tokenizer's JSON. The table of frequent pre-tokens is made at once.
    """
    special = _special_strings(definition)
    leading = frequent_pre_tokens(texts, column)
    counts = _tokenizer(definition).encode_batch(leading, add_special_tokens=False)
    table = texts.sparkSession.sparkContext.broadcast({p: len(c.ids) for p, c in zip(leading, counts, strict=True)})
    key = uuid.uuid4().hex

    @F.arrow_udf("long")
    def count(batch: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(definition)
        length = _lengths(table, tokenizer, key).__getitem__

        def of(text: str) -> int:
            if special and special.search(text):
                return len(tokenizer.encode(text, add_special_tokens=False).ids)
            return sum(map(length, _PRE_TOKEN.findall(text)))

        return pa.array((of(x.as_py() or "") for x in batch), pa.int64())

    return count(column)
