"""Rows met by many stored models: both are dealt to blocks, and each pair of blocks meets in one task, where the rows stream by."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def number_of_parts(df: DataFrame) -> int:
    """Shares of the rows that :func:`meet` deals: as many as there are shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _without_copies(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order of their first column, the first of each value; nulls are all kept."""
    last = None
    for piece in pieces:
        key = piece.column(0)
        new = pc.fill_null(pc.not_equal(key, pa.concat_arrays([pa.array([last], key.type), key[:-1]])), True)
        last = key[-1].as_py()
        yield piece.filter(new)


def meet(rows: DataFrame, models: DataFrame, model_key: str, blocks: int, tell: Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
         schema: T.StructType | str, copies: bool = False, part: Column | None = None, order: Sequence[str] = ()) -> DataFrame:
    """What ``tell(models, pieces)`` yields for each share of the rows and block of models; every row meets every model once.

    The models are dealt by ``model_key`` to ``blocks`` blocks, and the rows by their first column, or by the number ``part``
    (from 0, below :func:`number_of_parts`).  A task holds one block of models and gets the rows piece by piece, in the given
    ``order``, so its memory does not grow with them.  With ``copies``, rows that are equal in their first column are
    copies, of which one is kept; an ``order`` must then leave them side by side.  Shares without rows or models tell nothing.
    """
    parts = number_of_parts(rows)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    share = F.pmod(F.xxhash64(rows.columns[0]), F.lit(parts)) if part is None else part
    empty = lambda df: F.lit(None).cast(df.schema)
    order = [*order] or ([rows.columns[0]] if copies else [])
    dealt = rows.select(share.cast("int").alias("part"), F.lit(1).alias("kind"), empty(models).alias("model"), F.struct(*rows.columns).alias("row"))
    dealt = dealt.select("part", every(blocks).alias("block"), "kind", "model", "row")
    shared = models.select(every(parts).alias("part"), F.pmod(F.xxhash64(model_key), F.lit(blocks)).cast("int").alias("block"), F.lit(0).alias("kind"),
                           F.struct(*models.columns).alias("model"), empty(rows).alias("row"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            if len(batch):
                keys = np.stack([batch.column(c).to_numpy() for c in ("part", "block", "kind")], axis=1)
                edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(batch)]
                for start, end in zip(edges, edges[1:]):
                    side = batch.column("row" if keys[start, 2] else "model")
                    yield tuple(keys[start].tolist()), pa.RecordBatch.from_struct_array(side.slice(start, end - start))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, met in groupby(pieces(batches), lambda piece: piece[0][:2]):
            held = []
            for (*_, kind), piece in met:
                if kind:
                    if held:
                        of = chain([piece], (more for _, more in met))
                        yield from tell(pa.Table.from_batches(held).combine_chunks(), _without_copies(of) if copies else of)
                    break
                held.append(piece)

    together = dealt.unionByName(shared).repartition("part", "block")
    return together.sortWithinPartitions("part", "block", "kind", *[f"row.{c}" for c in order]).mapInArrow(run, schema)
