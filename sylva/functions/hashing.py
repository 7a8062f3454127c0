"""Seeded pseudo-random numbers derived from row keys.

A draw is ``u(seed, tag, k1, k2, ...)``: the first eight hex digits of
``md5("seed:tag:k1:k2...")`` read as an unsigned 32-bit integer and divided by
2^32, so ``0 <= u < 1``.  Because it depends only on the key text it gives the
same value on every executor, after any repartitioning and on task retries,
and any SQL engine with ``md5`` can recompute it.  Ties in ``u`` are possible
on large tables, so every ordering by ``u`` also orders by the row id.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = float(2**32)
#: The constants of md5 (RFC 1321): the start of its state, and the number and the rotation of each step.
_STATE = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)
_SINES = [int(abs(math.sin(i + 1)) * 2**32) for i in range(64)]
_TURNS = [7, 12, 17, 22] * 4 + [5, 9, 14, 20] * 4 + [4, 11, 16, 23] * 4 + [6, 10, 15, 21] * 4
#: The longest text that md5 reads as one block of 64 bytes.
_ONE_BLOCK = 55


def _as_col(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.lit(value)
    return F.lit(value)


def hash_uniform(seed, tag: str, *keys) -> Column:
    """``u(seed, tag, keys...)`` as a double in [0, 1).

    ``seed`` may be an int or a Column (an experiment gives each case its own
    seed); ``keys`` are Columns or plain values and are rendered as decimal
    text, so the bigint 42 contributes ``"42"``.
    """
    parts = [_as_col(seed).cast("string"), F.lit(tag)]
    parts += [_as_col(k).cast("string") for k in keys]
    text = F.concat_ws(":", *parts)
    hex8 = F.substring(F.md5(text), 1, 8)
    return F.conv(hex8, 16, 10).cast("bigint").cast("double") / F.lit(TWO_POW_32)


def _md5_of_blocks(words: Sequence[np.ndarray | int], n: int) -> np.ndarray:
    """The first 32 bits of the md5 of ``n`` texts of one block, given as 16 words; a word that all share is a plain number."""
    a, b, c, d = (np.full(n, v, np.uint32) for v in _STATE)
    mixed, low = np.empty(n, np.uint32), np.empty(n, np.uint32)
    for i, (sine, turn) in enumerate(zip(_SINES, _TURNS)):
        if i < 16:
            np.bitwise_xor(c, d, out=mixed)
            mixed &= b
            mixed ^= d
            at = i
        elif i < 32:
            np.bitwise_xor(b, c, out=mixed)
            mixed &= d
            mixed ^= c
            at = (5 * i + 1) % 16
        elif i < 48:
            np.bitwise_xor(b, c, out=mixed)
            mixed ^= d
            at = (3 * i + 5) % 16
        else:
            np.invert(d, out=mixed)
            mixed |= b
            mixed ^= c
            at = 7 * i % 16
        a += mixed
        if isinstance(words[at], int):
            a += np.uint32((words[at] + sine) % 2**32)
        else:
            a += words[at]
            a += np.uint32(sine)
        np.right_shift(a, np.uint32(32 - turn), out=low)
        a <<= np.uint32(turn)
        a |= low
        a += b
        a, b, c, d = d, a, b, c
    a += np.uint32(_STATE[0])
    return a.byteswap()


def hash_numbers(starts: Sequence[str], ends: pa.Array) -> Iterator[np.ndarray]:
    """For each of ``starts``, 2^32 times the draws of the texts that it makes with all ``ends``.

    The same numbers as in :func:`hash_uniform`, worked out for many short texts at once.
    """
    texts, sizes = [e.encode() for e in ends.to_pylist()], pc.binary_length(ends).to_numpy(zero_copy_only=False)
    longest, rows, words, before = int(sizes.max(initial=0)), np.arange(len(texts)), [], -1
    for start in map(str.encode, starts):
        if len(start) + longest > _ONE_BLOCK:
            digests = b"".join(hashlib.md5(start + text).digest()[:4] for text in texts)
            yield np.frombuffer(digests, ">u4").astype(np.uint32)
            continue
        if len(start) != before:
            before, blocks = len(start), np.zeros((len(texts), 64), np.uint8)
            blocks[:, before : before + longest] = np.array(texts, f"S{max(1, longest)}").view(np.uint8).reshape(len(texts), max(1, longest))[:, :longest]
            blocks[rows, before + sizes] = 0x80
            blocks.view("<u8")[:, 7] = 8 * (before + sizes)
            columns = np.ascontiguousarray(blocks.view("<u4").T).astype(np.uint32, copy=False)
            words = [int(c[0]) if len(c) and (c == c[0]).all() else c for c in columns]
        head = np.frombuffer(start.ljust(-(-len(start) // 4) * 4, b"\0"), "<u4").tolist()
        yield _md5_of_blocks([w | (head[i] if isinstance(w, int) else np.uint32(head[i])) if i < len(head) else w for i, w in enumerate(words)], len(texts))


def _poisson_one_cdf(tolerance: float = 1e-16) -> list[float]:
    """Cumulative probabilities P(Poisson(1) <= k) for k = 0, 1, ... .

    The list stops once the remaining tail is below ``tolerance``; the largest
    u is 1 - 2^-32, far below the last entry.
    """
    out = []
    term = math.exp(-1.0)
    total = 0.0
    k = 0
    while True:
        total += term
        out.append(total)
        k += 1
        term = term / k
        if 1.0 - total < tolerance or term < tolerance:
            break
    return out


POISSON_ONE_CDF: list[float] = _poisson_one_cdf()


def poisson_one_weight(u: Column) -> Column:
    """Smallest k >= 0 with P(Poisson(1) <= k) > u: an inverse-CDF Poisson(1) draw."""
    expr = None
    for k, c in enumerate(POISSON_ONE_CDF):
        cond = u < F.lit(c)
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
    return expr.otherwise(F.lit(len(POISSON_ONE_CDF))).cast("int")


def poisson_one_weights(numbers: np.ndarray) -> np.ndarray:
    """The weights of :func:`poisson_one_weight` for draws given as :func:`hash_numbers` tells them."""
    return np.searchsorted(POISSON_ONE_CDF, numbers / TWO_POW_32, "right").astype(np.int8)


def poisson_one_weight_sql(u_sql: str) -> str:
    """The same inverse CDF as a portable SQL CASE expression over ``u_sql``."""
    arms = " ".join(f"WHEN {u_sql} < {double_literal_sql(c)} THEN {k}" for k, c in enumerate(POISSON_ONE_CDF))
    return f"(CASE {arms} ELSE {len(POISSON_ONE_CDF)} END)"


def double_literal_sql(value: float) -> str:
    """A SQL literal that parses as exactly this double (scientific notation, not DECIMAL)."""
    text = repr(float(value))
    return text if "e" in text else text + "e0"


def hash_uniform_sql(seed_sql: str, tag: str, *key_sqls: str) -> str:
    """``u`` written in DuckDB SQL, for reference queries."""
    parts = " || ':' || ".join([f"CAST({seed_sql} AS VARCHAR)", f"'{tag}'"] + [f"CAST({k} AS VARCHAR)" for k in key_sqls])
    return f"(CAST(('0x' || substr(md5({parts}), 1, 8)) AS BIGINT) / 4294967296.0e0)"
