"""Words of documents that stand inside passages of a benchmark, by winnowing.

A window is ``WINDOW`` consecutive words of a benchmark item; a shorter item is one window. Of the
k-grams in a window the one with the least hash is its fingerprint, and every document keeps the
least k-gram hash of each of its own windows. Equal windows have equal fingerprints, so joining
the two sets misses no shared window. Each hit is then extended over the window around it and
counts only if all words agree.

The whole search is DataFrame expressions. A bit table of the benchmark's fingerprints, of bounded
size, goes into the scan of the documents, so only fingerprints that can match leave it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.llm.text import word_array
from sylva.session import cut_lineage

WINDOW = 13
#: Low bits of a fingerprint hold its place, which also settles ties; the others hold the hash.
PLACE_BITS = 28
TABLE_BITS = 1 << 19


def _fingerprints(words: Column, length: int) -> Column:
    """The least k-gram hash of every window of ``length`` words, with its place from 1, each once."""
    gram = (length + 1) // 2
    grams = length - gram + 1
    last = F.size(words) - length + 1
    hashes = F.transform(
        F.sequence(F.lit(1), F.size(words) - gram + 1),
        lambda i: F.shiftleft(F.xxhash64(F.slice(words, i, gram)), PLACE_BITS).bitwiseOR(i.cast("long")),
    )
    least = lambda h: F.array_distinct(F.transform(F.sequence(F.lit(1), last), lambda i: F.array_min(F.slice(h, i, grams))))
    # the one-element array binds the hashes to a name, so that they are computed once
    return F.when(last >= 1, F.flatten(F.transform(F.array(hashes), least))).otherwise(F.array().cast("array<long>"))


def _hash(fingerprint: Column) -> Column:
    return F.shiftright(fingerprint, PLACE_BITS)


def _place(fingerprint: Column) -> Column:
    return fingerprint.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")


def benchmark_windows(items: DataFrame, item_id: str, text: str) -> DataFrame:
    """Every distinct window: its length, words, fingerprint hash and place, and the items that have it."""
    worded = items.select(F.col(item_id).cast("string").alias("item"), word_array(text).alias("words")).filter(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW))
    windows = worded.withColumn("length", length).select(
        "item", "length", F.explode(F.transform(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1), lambda i: F.slice("words", i, F.col("length")))).alias("window")
    )
    windows = windows.groupBy("length", "window").agg(F.collect_set("item").alias("items"))
    found = reduce(lambda other, n: F.when(F.col("length") == n, _fingerprints(F.col("window"), n)[0]).otherwise(other), range(1, WINDOW + 1), F.lit(None))
    return windows.withColumn("fingerprint", found).select("length", "window", "items", _hash(F.col("fingerprint")).alias("hash"), _place(F.col("fingerprint")).alias("place"))


def _bit_table(windows: DataFrame) -> Column:
    """A constant array of longs with a bit set for every fingerprint hash; never over ``TABLE_BITS``."""
    bit = F.pmod("hash", F.lit(TABLE_BITS))
    filled = windows.groupBy(F.shiftright(bit, 6).alias("slot")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(hash, {TABLE_BITS}) % 64 as int))")).alias("bits"))
    slots = {r.slot: r.bits for r in filled.collect()}
    return F.split(F.lit(",".join(str(slots.get(i, 0)) for i in range(TABLE_BITS // 64))), ",").cast("array<long>")


def overlaps(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside any window's occurrence) and ``items`` (sorted ids).

    Null texts have no words. Items without an id mark words but are not listed. Rows that share a
    document id, null included, share their hits. Other columns are ignored.
    """
    windows = cut_lineage(benchmark_windows(items, item_id, text))
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())  # 13 at most
    table = _bit_table(windows)

    def candidates(length: int) -> Column:
        """Fingerprints that the benchmark may have, each with the words that its windows can cover."""
        before = lambda f: F.least(_place(f) - 1, F.lit(length // 2))
        bit = lambda f: F.pmod(_hash(f), F.lit(TABLE_BITS))
        known = F.filter(_fingerprints(F.col("words"), length), lambda f: F.getbit(F.get(table, F.shiftright(bit(f), 6).cast("int")), (bit(f) % 64).cast("int")) == 1)
        return F.transform(known, lambda f: F.struct(
            F.lit(length).alias("length"), _hash(f).alias("hash"), _place(f).alias("at"), before(f).alias("before"),
            F.slice("words", _place(f) - before(f), before(f) + length).alias("around"),
        ))

    worded = docs.select(F.col(doc_id).alias("doc"), word_array(text).alias("words"))
    found = F.concat(*map(candidates, lengths)) if lengths else F.lit(None).cast("array<struct<length:int,hash:long,at:int,before:int,around:array<string>>>")
    scanned = cut_lineage(worded.select("doc", F.size("words").cast("long").alias("n_words"), found.alias("found")))

    hits = scanned.select("doc", F.explode("found").alias("f")).select("doc", "f.*").join(windows, ["length", "hash"])
    offset = F.col("place") - 1
    hits = hits.filter((offset <= F.col("before")) & (F.slice("around", F.col("before") - offset + 1, F.col("length")) == F.col("window")))
    spans = hits.groupBy("doc").agg(
        F.sort_array(F.collect_set(F.struct((F.col("at") - offset).alias("start"), "length"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, s: F.struct(
            (done.n + F.greatest(F.lit(0), s.start + s.length - F.greatest(done.end, s.start))).alias("n"),
            F.greatest(done.end, s.start + s.length).alias("end"),
        ),
        lambda done: done.n.cast("long"),
    )
    spans = spans.select(F.col("doc").alias("hit_doc"), covered.alias("n_hit"), "items")
    return scanned.join(spans, F.col("doc").eqNullSafe(F.col("hit_doc")), "left").select(
        F.col("doc").alias(doc_id),
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def contaminated(n_hit: Column | str = "n_hit", n_words: Column | str = "n_words") -> Column:
    """Whether at least a twentieth of a document's words, and one at least, come from the benchmark."""
    n_hit, n_words = (F.col(c) if isinstance(c, str) else c for c in (n_hit, n_words))
    return (n_hit > 0) & (20 * n_hit >= n_words)
