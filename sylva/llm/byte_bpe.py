"""Byte-level BPE: text to token ids and back to the exact bytes.

The vocabulary is a rank file (one base64 token and its rank per line). Its bytes travel with the
column expression, so executors need no copy of the file.

Texts of any length are encoded in pieces. A piece may end wherever a character other than white
space is followed by white space: no match of the split pattern spans that place, so the ids are
those of the whole text. White space runs too long for the library's pattern engine are one match
by definition (but for the last character before a word) and are merged as such.

Null text counts as empty and gives no ids; null ids decode to no bytes.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from sylva.llm.text import WHITE_SPACE

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE_CHARS = 1 << 16
_CUT = re.compile(r"\S(?=[\t\n\r ])")
_LONG_SPACE = re.compile(f"[{WHITE_SPACE}]{{1000,}}")


@lru_cache(maxsize=2)
def _encodings(rank_file: bytes) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """One encoding that splits by the pattern, one that takes its input as a single match."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
    return tuple(
        tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        for name, pattern in (("split", SPLIT_PATTERN), ("whole", r"(?s:.+)"))
    )


def _pieces(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > PIECE_CHARS and (cut := _CUT.search(text, start + PIECE_CHARS - 1)):
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]


def encode_one(text: str | None, rank_file: bytes) -> np.ndarray:
    """The ids of one text."""
    split, whole = _encodings(rank_file)
    ids: list[int] = []
    for piece in _pieces(text or ""):
        start = 0
        for run in _LONG_SPACE.finditer(piece):
            end = run.end() if run.end() == len(piece) else run.end() - 1
            ids += split.encode_ordinary(piece[start : run.start()])
            ids += whole.encode_ordinary(piece[run.start() : end])
            start = end
        ids += split.encode_ordinary(piece[start:])
    return np.asarray(ids, dtype=np.int32)


def encode(text: Column | str, rank_file: bytes) -> Column:
    """Token ids of ``text`` as an array of ints, special tokens never used."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        found = [encode_one(x.as_py(), rank_file) for x in texts]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([*found, np.empty(0, np.int32)]))

    return ids.asNondeterministic()(text)  # else the optimizer encodes again for every use of the ids


def decode(ids: Column | str, rank_file: bytes) -> Column:
    """The raw bytes that ``ids`` stand for; they may end inside a character."""

    @F.arrow_udf("binary")
    def raw(arrays: pa.Array) -> pa.Array:
        decoder = _encodings(rank_file)[0]
        return pa.array((decoder.decode_bytes(x.as_py() or []) for x in arrays), pa.binary())

    return raw(ids)
