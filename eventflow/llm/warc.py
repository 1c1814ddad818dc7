"""Web archives with a two-level capture index.

Pages are written as WARC records, each compressed by itself, so a record can be read alone. A
payload that another page already has is not stored again: its record refers to that page.

The index lists every record under its URL with the host reversed, which puts a site's pages
side by side. The sorted lines are compressed in blocks, and a sparse directory keeps each
block's first key. A look-up searches the directory, opens one block, and then reads just the
bytes of the records it wants.
"""

from __future__ import annotations

import hashlib
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.storage import open_file, saved, write_file
from eventflow.llm.words import pieces
from eventflow.workspace import new_run_dir

MIN_SHARED_BYTES = 100  # smaller payloads are always stored
BLOCK_LINES = 1000
TASK_BYTES = 32 << 20  # of compressed records that one task reads
_LEVEL = 3  # of compression
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None) -> str:
    """The URL with its host reversed (``org,example)/a?b``), in lower case up to the path.
    White space and control characters are percent-encoded; a null URL has an empty key."""
    url = _one_line(url or "")
    try:
        parts = urlsplit(url)
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url
    if not host:
        return url
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{f':{port}' if port else ''}){parts.path or '/'}{query}"


def _one_line(text: str) -> str:
    return "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in text)


def _record(page_id, url: str | None, payload: bytes, digest: str, refers_to, at: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": at,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if url:
        headers["WARC-Target-URI"] = _one_line(url)
    if revisit:
        headers |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    pack = zlib.compressobj(_LEVEL, wbits=31)
    return pack.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + pack.flush()


def read_record(data: bytes) -> dict:
    """One compressed record as ``page_id``, ``url``, the full payload's size and digest,
    ``record_type``, ``refers_to`` and, for a response, ``payload``."""
    head, _, rest = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(n) if (n := fields.get(name, "")[len("<urn:page:") : -1]) else None
    record = {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To")}
    if record["record_type"] == "response":
        return record | {"payload": payload, "payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest()}
    size = next(line.split(": ")[1] for line in http.decode().split("\r\n") if line.startswith("Content-Length"))
    return record | {"payload": None, "payload_bytes": int(size), "payload_digest": fields["WARC-Payload-Digest"].split(":")[1]}


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to WARC files in ``folder``; returns
    where each record lies: ``key``, ``page_id``, ``path``, ``at`` and ``size``.

    Among pages with equal payloads of at least ``MIN_SHARED_BYTES``, the one with the smallest
    id is stored and the others refer to it; rows that repeat its id are stored too. A null
    payload is empty. Pages without an id refer to others but are never referred to."""
    at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    shared = pages.where(F.octet_length("html") >= MIN_SHARED_BYTES).groupBy("digest").agg(F.count("*").alias("n"), F.min("page_id").alias("head"))
    shared = saved(shared.where("n > 1 and head is not null").select("digest", "head"), "shared-payloads")
    refers = F.when(F.col("page_id").isNull() | (F.col("page_id") > F.col("head")), F.col("head"))
    marked = pages.join(shared, "digest", "left").select("page_id", "url", "html", "digest", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
        keys, page_ids, sizes = [], [], []

        def records():
            for batch in pieces(batches, "html"):
                for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    record = _record(page_id, url, html.encode(), digest, refers_to, at)
                    keys.append(url_key(url))
                    page_ids.append(page_id)
                    sizes.append(len(record))
                    yield record

        write_file(path, records())
        ends = np.cumsum(sizes, dtype=np.int64)
        columns = [pa.array(keys, pa.string()), pa.array(page_ids, pa.int64()), pa.array([path] * len(keys), pa.string())]
        columns += [pa.array(ends - np.array(sizes, np.int64)), pa.array(sizes, pa.int64())]
        yield from pa.Table.from_arrays(columns, ["key", "page_id", "path", "at", "size"]).to_batches(10000)

    return saved(marked.mapInArrow(write, "key string, page_id long, path string, at long, size long"), "records")


def write_index(records: DataFrame, folder: str) -> DataFrame:
    """Sort the records by key into compressed blocks; returns the index files with their
    first and last key. A file ends with its directory and the directory's size."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/index-{TaskContext.get().partitionId():06d}.cdx"
        directory, ends = [], []

        def blocks():
            at, waiting = 0, []

            def packed(lines: list[str]) -> bytes:
                nonlocal at
                block = zlib.compress("\n".join(lines).encode(), _LEVEL)
                first, last = lines[0].split("\t")[0], lines[-1].split("\t")[0]
                ends[:] = [ends[0] if ends else first, last]
                directory.append(f"{first}\t{at}\t{len(block)}")
                at += len(block)
                return block

            for batch in batches:
                waiting += ["\t".join(map(str, row)) for row in zip(*(batch[c].to_pylist() for c in ("key", "path", "at", "size")))]
                while len(waiting) >= BLOCK_LINES:
                    yield packed(waiting[:BLOCK_LINES])
                    del waiting[:BLOCK_LINES]
            if waiting:
                yield packed(waiting)
            listed = zlib.compress("\n".join(directory).encode(), _LEVEL)
            yield listed + len(listed).to_bytes(8, "little")

        write_file(path, blocks())
        if ends:
            yield pa.RecordBatch.from_pydict({"path": [path], "first": [ends[0]], "last": [ends[1]]})

    dealt = records.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return saved(dealt.mapInArrow(write, "path string, first string, last string"), "index")


def _find(path: str, keys: list[str]) -> Iterator[tuple[str, int, int]]:
    """Where the records of ``keys`` (sorted) lie, by one index file."""
    with open_file(path) as index:
        yield from _search(index, keys)


def _search(index, keys: list[str]) -> Iterator[tuple[str, int, int]]:
    size = index.size()
    listed = int.from_bytes(index.read_at(8, size - 8), "little")
    directory = [line.split("\t") for line in zlib.decompress(index.read_at(listed, size - 8 - listed)).decode().split("\n")]
    firsts, opened, lines, starts = [d[0] for d in directory], -1, [], []
    for key in keys:
        # Captures of one URL may fill several blocks, and begin in the one before.
        block = max(bisect_left(firsts, key) - 1, 0)
        while block < len(firsts) and firsts[block] <= key:
            if block != opened:
                data = index.read_at(int(directory[block][2]), int(directory[block][1]))
                lines = [line.split("\t") for line in zlib.decompress(data).decode().split("\n")]
                starts, opened = [line[0] for line in lines], block
            i = bisect_left(starts, key)
            while i < len(starts) and starts[i] == key:
                yield lines[i][1], int(lines[i][2]), int(lines[i][3])
                i += 1
            block += 1


def look_up(index: DataFrame, urls: DataFrame) -> DataFrame:
    """All captures of the distinct ``url`` values, read from the archives through the index.

    Each index file is searched by one task for the keys that fall into its range. The places
    found are then dealt out in the order in which they lie in the archives, so that a task
    reads few archives, one after the other."""
    files = sorted((r["first"], r["last"], r["path"]) for r in index.collect())  # one for each task that wrote
    firsts = [f[0] for f in files]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key in map(url_key, batch["url"].to_pylist()):
                # Files of a single key may begin with it, so go back to the first that can hold it.
                i = max(bisect_left(firsts, key) - 1, 0)
                while i < len(files) and files[i][0] <= key:
                    if key <= files[i][1]:
                        rows.append((files[i][2], key))
                    i += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)] or [pa.array([], pa.string())] * 2, ["path", "key"])

    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    schema = pa.schema(zip(names, [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for path in batch["path"].unique().to_pylist():
                places = list(_find(path, table.filter(pc.equal(table["path"], path))["key"].to_pylist()))
                columns = [pa.array(c, t) for c, t in zip(zip(*places), (pa.string(), pa.int64(), pa.int64()))]
                if columns:
                    yield pa.RecordBatch.from_arrays(columns, ["archive", "at", "size"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, archive = None, None
        for batch in batches:
            rows = []
            for wanted, at, size in zip(*(c.to_pylist() for c in batch.columns)):
                if wanted != path:
                    if archive:
                        archive.close()
                    path, archive = wanted, open_file(wanted)
                record = read_record(archive.read_at(size, at))
                rows.append({n: record[n] for n in names})
            yield from pa.Table.from_pylist(rows, schema).to_batches()

    keys = urls.select("url").distinct().mapInArrow(assign, "path string, key string").distinct()
    dealt = keys.repartitionByRange(max(len(files), 1), "path").sortWithinPartitions("path", "key")
    places = saved(dealt.mapInArrow(find, "archive string, at long, size long"), "places")
    tasks = max(len(files), places.agg(F.ceil(F.coalesce(F.sum("size"), F.lit(0)) / TASK_BYTES)).first()[0])
    in_order = places.repartitionByRange(max(tasks, 1), "archive", "at").sortWithinPartitions("archive", "at")
    return in_order.mapInArrow(read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then look every URL up in the archive."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    target = new_run_dir(spark, "archive")
    index = write_index(write_archive(pages, target), target)
    return look_up(index, pages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
