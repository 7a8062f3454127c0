"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints within ``distance`` bits agree on one of ``distance + 1`` disjoint blocks of bits. So
the index has one table per block, which holds every distinct fingerprint rotated so that the block
leads. A table is sorted by Gray rank, where neighbours differ in few bits, and cut into runs of
bounded size. Over a run stands a tree: a node holds the bits that all fingerprints below share.
A search compares pairs of nodes from the top and drops a pair, with everything below it, once
the shared bits differ in the leading block or in more than ``distance`` places.

A block value can be so common that its fingerprints fill many runs. The parts of the runs
that hold such a value are then compared pair by pair, each pair in a task of its own choosing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sylva.llm.components import connected_components, merge_labels
from sylva.llm.text import spaced_tokens_of
from sylva.session import cut_lineage

BITS = 64
SEED = 42
#: Most fingerprints in a run, children of a tree node, and node pairs compared at once.
RUN, FANOUT, PAIRS = 1 << 16, 8, 1 << 18


def fingerprint_of(text: str | None, shingle: int = 3) -> int:
    """The unsigned fingerprint: a bit is set if it is set in over half of the shingles' hashes."""
    words = spaced_tokens_of(text)
    if not words:
        return 0
    count, ones = max(1, len(words) - shingle + 1), np.zeros(BITS, np.int64)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else iter([b" ".join(words)])
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    for start in range(0, count, RUN):
        part = np.fromiter(hashes, "<u8", min(RUN, count - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """:func:`fingerprint_of` as a signed long."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.fromiter((fingerprint_of(x.as_py(), shingle) for x in texts), np.uint64, len(texts)).view(np.int64))

    return of.asNondeterministic()(text)


def _gray_rank(code: Column) -> Column:
    """Place of an unsigned code in the reflected Gray sequence, shifted into signed order."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-(1 << 63)))


def _tree(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels of (pattern, mask of the bits shared below), single codes first."""
    levels = [(codes, np.full(len(codes), ~np.uint64(0)))]
    while len(levels[-1][0]) > FANOUT:
        pattern, mask = levels[-1]
        starts = np.arange(0, len(pattern), FANOUT)
        first = np.repeat(pattern[starts], FANOUT)[: len(pattern)]
        shared = np.bitwise_and.reduceat(mask, starts) & ~np.bitwise_or.reduceat(pattern ^ first, starts)
        levels.append((pattern[starts] & shared, shared))
    return levels


def linked_positions(codes: np.ndarray, distance: int, width: int) -> np.ndarray:
    """For Gray-sorted ``codes``, the smallest position linked to each, directly or through others.

    Codes link if their first ``width`` bits are equal and at most ``distance`` bits differ.
    """
    levels, labels = _tree(codes), np.arange(len(codes))
    i, j = np.triu_indices(len(levels[-1][0]))
    stack = [(len(levels) - 1, i, j)]
    while stack:
        level, i, j = stack.pop()
        pattern, mask = levels[level]
        differ = (pattern[i] ^ pattern[j]) & mask[i] & mask[j]
        near = (np.bitwise_count(differ) <= distance) & (differ >> np.uint64(BITS - width) == 0)
        i, j = i[near], j[near]
        if not level:
            labels = merge_labels(labels, i, j)
            continue
        # a pair of nodes whose fingerprints are all in one component has nothing to add
        starts = np.arange(0, len(codes), FANOUT**level)
        low, high = np.minimum.reduceat(labels, starts), np.maximum.reduceat(labels, starts)
        still = (low[i] != high[i]) | (low[j] != high[j]) | (low[i] != low[j])
        i, j = i[still], j[still]
        step = PAIRS // FANOUT**2
        below = len(levels[level - 1][0])
        for start in range(0, len(i), step):
            x = (i[start : start + step, None, None] * FANOUT + np.arange(FANOUT)[:, None]) + np.zeros(FANOUT, np.int64)
            y = (j[start : start + step, None, None] * FANOUT + np.arange(FANOUT)) + np.zeros((FANOUT, 1), np.int64)
            there = (x <= y) & (y < below)
            stack.append((level - 1, x[there], y[there]))
    return labels


def _gray_order(codes: np.ndarray) -> np.ndarray:
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return np.argsort(rank, kind="stable")


def _links(codes: np.ndarray, nodes: np.ndarray, distance: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    labels = linked_positions(codes, distance, width)
    moved = labels != np.arange(len(labels))
    return nodes[moved], nodes[labels[moved]]


RUN_SCHEMA = "a long, b long, block int, value long, run long, first boolean, codes binary, nodes binary"


def near_links(fingerprints: DataFrame, distance: int = 3, run_size: int = RUN) -> DataFrame:
    """Links (a, b) between nodes of a table of distinct ``fingerprint`` and ``node`` (long).

    They connect exactly the fingerprints that are connected by steps of at most ``distance`` bits,
    by fewer links than there are pairs.
    """
    blocks = distance + 1
    width = BITS // blocks
    code = F.col("fingerprint")
    tables = [F.struct(F.lit(t).alias("block"), F.shiftleft(code, t * width).bitwiseOR(F.shiftrightunsigned(code, BITS - t * width) if t else F.lit(0)).alias("code")) for t in range(blocks)]
    index = fingerprints.select("node", F.explode(F.array(*tables)).alias("t")).select("t.block", "t.code", "node")
    index = index.withColumn("rank", _gray_rank(F.col("code"))).repartitionByRange("block", "rank").sortWithinPartitions("block", "rank")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for batch in batches:
            columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(3)]
            held.append((columns[0], columns[1].view(np.uint64), columns[2]))
            while sum(len(x[0]) for x in held) >= run_size:
                block, codes, nodes = map(np.concatenate, zip(*held))
                end = min(run_size, np.searchsorted(block, block[0], "right"))
                yield int(block[0]), codes[:end], nodes[:end]
                held = [(block[end:], codes[end:], nodes[end:])]
        block, codes, nodes = map(np.concatenate, zip(*held)) if held else [np.empty(0, np.int64)] * 3
        for value in np.unique(block):
            yield int(value), codes[block == value], nodes[block == value]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links within each run, and what the run holds of its first and last block value."""
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("block", pa.int32()), ("value", pa.int64()), ("run", pa.int64()), ("first", pa.bool_()), ("codes", pa.binary()), ("nodes", pa.binary())])
        for block, codes, nodes in runs(batches):
            a, b = _links(codes, nodes, distance, width)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), *(pa.nulls(len(a), f.type) for f in list(schema)[2:])], schema=schema)
            values = codes >> np.uint64(BITS - width)
            edges = [dict(block=block, value=int(values[k]), run=int(nodes[0]), first=k == 0, codes=codes[values == values[k]].tobytes(), nodes=nodes[values == values[k]].tobytes()) for k in (0, -1)]
            yield pa.RecordBatch.from_pylist(edges, schema=schema)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links between two runs that share a block value."""
        for batch in batches:
            for r in batch.to_pylist():
                codes = np.frombuffer(r["codes"] + r["other_codes"], np.uint64)
                nodes = np.frombuffer(r["nodes"] + r["other_nodes"], np.int64)
                order = _gray_order(codes)
                a, b = _links(codes[order], nodes[order], distance, width)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    found = cut_lineage(index.select("block", "code", "node").mapInArrow(search, RUN_SCHEMA))
    parts = found.filter("codes is not null").select("block", "value", "run", "first", "codes", "nodes")
    others = parts.filter("first").select("block", "value", *(F.col(c).alias(f"other_{c}") for c in ("run", "codes", "nodes")))
    shared = parts.filter("not first").join(others, ["block", "value"]).filter("run != other_run").repartition("run", "other_run")
    return found.filter("codes is null").select("a", "b").unionByName(shared.select("codes", "nodes", "other_codes", "other_nodes").mapInArrow(across, "a long, b long"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """Per document its ``fingerprint`` (signed long) and ``component_id``.

    The component is the smallest id reachable over fingerprints that differ in at most
    ``distance`` bits. Null and empty texts have fingerprint zero and link like any other. Ids are
    whole numbers; rows without one take the component of their fingerprint. Other columns are ignored.
    """
    marked = cut_lineage(docs.select(F.col(doc_id).cast("long").alias("doc"), fingerprint(text, shingle).alias("fingerprint")))
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc").alias("node")))
    joined = connected_components(near_links(distinct.filter("node is not null"), distance))
    groups = cut_lineage(distinct.join(joined, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return marked.join(groups, "fingerprint").select(F.col("doc").alias(doc_id), "fingerprint", "component_id")
