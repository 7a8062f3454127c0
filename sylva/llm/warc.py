"""Web captures as WARC archives, and one ordered index over all of them.

Archives are written by Spark as plain text files of WARC/1.1 records. A payload that was captured more
than once is stored with one capture; the others are revisits that refer to it.

Reading gives one index run per archive, sorted by URL key and time. Sampled keys cut the whole
order into ranges, every run is cut at the same keys, and each range merges its pieces of all runs in
a loser tree. Ranges in order make up the global index, in which the captures of a URL form its history.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.session import cut_lineage, new_work_dir

#: Payloads below this size are always stored again.
REVISIT_BYTES = 1000
ARCHIVE_BYTES = 16 << 20
#: Captures in a range of the index, and sampled keys for each range.
RANGE, SAMPLES = 100_000, 16
EOL = "\r\n"

ENTRY = "url_key string, captured string, capture_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, archive string, offset long, length long"
KEY = ("url_key", "captured", "capture_id")


def write_archives(captures: DataFrame, folder: str, capture_id: str, url: str, captured: str, payload: str) -> None:
    """Write one record per row of ``captures`` to new files in ``folder``.

    ``captured`` is a timestamp. Null payloads are empty. Of equal payloads of ``REVISIT_BYTES`` or more
    the capture with the largest id holds the payload. Ids are unique whole numbers from 0; a
    null one is written as -1.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = captures.select(
        F.coalesce(F.col(capture_id).cast("long"), F.lit(-1)).alias("id"),
        F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\x00-\x20]", "%20").alias("url"),
        F.date_format(F.coalesce(F.col(captured), F.lit("1970-01-01").cast("timestamp")), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured"),
        body.alias("body"),
        F.sha1(F.encode(body, "UTF-8")).alias("digest"),
        F.octet_length(body).alias("bytes"),
    )
    summary = rows.select("id", "digest", "bytes")
    mean = summary.agg(F.avg("bytes")).first()[0] or 0
    kept = summary.filter(F.col("bytes") >= REVISIT_BYTES).groupBy("digest").agg(F.max("id").alias("kept"), F.count("*").alias("n")).filter("n > 1")
    # a written table has a known size: where it is small, the payloads need no shuffle
    path = new_work_dir(captures.sparkSession, "repeated")
    kept.select("digest", "kept").coalesce(64).write.parquet(path)
    rows = rows.join(captures.sparkSession.read.parquet(path), "digest", "left")

    revisit = F.col("kept").isNotNull() & (F.col("kept") != F.col("id"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(EOL))
    record_id = lambda c: F.concat(F.lit("<urn:capture:"), F.col(c).cast("string"), F.lit(">"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{EOL}Content-Type: text/html; charset=utf-8{EOL}"), line("Content-Length", F.col("bytes").cast("string")), F.lit(EOL))
    block = F.when(revisit, http).otherwise(F.concat(http, "body"))
    record = F.concat(
        F.lit(f"WARC/1.1{EOL}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_id("id")),
        line("WARC-Date", F.col("captured")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", record_id("kept")), line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit(EOL),
        block,
    )
    records = max(1, int(ARCHIVE_BYTES // (mean + 600)))
    rows.select(record.alias("value")).write.option("lineSep", EOL * 2).option("maxRecordsPerFile", records).text(folder)


def url_key(url: str) -> str:
    """The URL with its host reversed, so that sites and their parts sort together."""
    try:
        parts = urlsplit(url.lower())
        host = re.sub(r"^www\d*\.", "", parts.hostname or "")
    except ValueError:
        return url.lower()
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def read_records(content: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Offset, length, headers and block of every record of an archive."""
    start = 0
    while start < len(content):
        head = content.index(b"\r\n\r\n", start)
        lines = content[start:head].decode().split(EOL)
        headers = dict(x.split(": ", 1) for x in lines[1:])
        end = head + 4 + int(headers["Content-Length"])
        if not lines[0].startswith("WARC/") or content[end : end + 4] != b"\r\n\r\n":
            raise ValueError(f"no WARC record at byte {start}")
        yield start, end + 4 - start, headers, content[head + 4 : end]
        start = end + 4


def _entry(archive: str, offset: int, length: int, headers: dict[str, str], block: bytes) -> dict:
    http, _, payload = block.partition(b"\r\n\r\n")
    stored = headers["WARC-Type"] != "revisit"
    number = lambda name: int(headers[name].rsplit(":", 1)[1].rstrip(">")) if name in headers else None
    return {
        "url_key": url_key(headers["WARC-Target-URI"]),
        "captured": headers["WARC-Date"],
        "capture_id": number("WARC-Record-ID"),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "payload_digest": hashlib.sha1(payload).hexdigest() if stored else headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": len(payload) if stored else int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "refers_to": number("WARC-Refers-To"),
        "archive": archive,
        "offset": offset,
        "length": length,
    }


def merge_runs(runs: list[list[dict]], key=lambda e: tuple(e[k] for k in KEY)) -> Iterator[dict]:
    """All entries of sorted ``runs`` in order.

    Every inner node of the tree keeps the loser of its match, so the next entry needs one comparison for
    each level above the run that gave the last one.
    """
    runs = [r for r in runs if r]
    heads = [(0, key(r[0])) for r in runs]  # finished runs get a 1 in front and lose to all
    places, size = [0] * len(runs), len(runs)
    losers = [-1] * max(1, size)
    for run in range(size):
        node, winner = (run + size) // 2, run
        while node and losers[node] >= 0:
            if heads[losers[node]] < heads[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[node] = winner
    while size and not heads[winner := losers[0]][0]:
        yield runs[winner][places[winner]]
        places[winner] += 1
        more = places[winner] < len(runs[winner])
        heads[winner] = (0, key(runs[winner][places[winner]])) if more else (1,)
        node = (winner + size) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[0] = winner


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of all archives in ``folder``: a row per record, ordered by ``part`` and ``place``.

    Digests and sizes are taken from the payloads read back; those of revisits from their headers.
    """

    def index_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                entries = [_entry(path.as_py(), *record) for record in read_records(content.as_py())]
                entries.sort(key=lambda e: tuple(e[k] for k in KEY))
                yield pa.RecordBatch.from_pylist([{"entries": entries}], schema)

    fields = [(name, pa.int64() if kind == "long" else pa.string()) for name, kind in (x.split() for x in ENTRY.split(", "))]
    schema = pa.schema([("entries", pa.list_(pa.struct(fields)))])
    nested = f"entries array<struct<{ENTRY.replace(' ', ':').replace(',:', ',')}>>"
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    runs = cut_lineage(archives.select("path", "content").mapInArrow(index_run, nested))

    total = runs.agg(F.sum(F.size("entries"))).first()[0] or 0
    ranges = -(-total // RANGE)
    chosen = F.pmod(F.xxhash64("capture_id"), F.lit(max(1, total // max(1, ranges * SAMPLES)))) == 0
    keys = sorted(tuple(r) for r in runs.select(F.inline("entries")).filter(chosen).select(*KEY).collect()) if ranges > 1 else []
    bounds = [keys[len(keys) * i // ranges] for i in range(1, ranges)] if keys else []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each run in pieces, one for each range that it has entries in."""
        pieces = pa.schema([("part", pa.int32()), *schema])
        for batch in batches:
            for run in batch.column(0):
                entries, start = run.as_py(), 0
                order = [tuple(e[k] for k in KEY) for e in entries]
                for part, end in enumerate([*(bisect_left(order, b) for b in bounds), len(entries)]):
                    if end > start:
                        yield pa.RecordBatch.from_pylist([{"part": part, "entries": entries[start:end]}], pieces)
                    start = max(start, end)

    def merge(pieces: pa.Table) -> pa.Table:
        part = pieces.column("part")[0].as_py()
        merged = [{"part": part, "place": i, **e} for i, e in enumerate(merge_runs(pieces.column("entries").to_pylist()))]
        return pa.Table.from_pylist(merged, pa.schema([("part", pa.int32()), ("place", pa.int64()), *fields]))

    return runs.mapInArrow(cut, f"part int, {nested}").groupBy("part").applyInArrow(merge, f"part int, place long, {ENTRY}")
