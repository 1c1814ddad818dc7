"""Token ids on disk, packed with a patched frame of reference.

A file holds blocks of 1,024 ids. Each block keeps its smallest id and the distances from it,
packed at the width that fits nine in ten of them; the others lose their upper bits there and
stand complete in the block's exception list. Behind the blocks follow their start positions,
so any range of ids can be read alone, and the documents' ids and lengths.

    magic | blocks | block starts | document ids | document lengths | counts | magic

Numbers are little-endian. Files hold documents in ascending order of id, a file's documents
all before the next one's.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.storage import open_file, saved, write_file
from eventflow.llm.word_encoder import encoder
from eventflow.llm.words import pieces
from eventflow.workspace import new_run_dir

BLOCK = 1024
FIT_SHARE = 0.9  # of a block's ids fit the packed width
MAGIC = b"PFORIDS1"
_HEAD = np.dtype([("least", "<u4"), ("width", "u1"), ("exceptions", "<u2")])
_PATCH = np.dtype([("at", "<u2"), ("value", "<u4")])
_READ_BLOCKS = 2048
_NULL_ID = np.iinfo(np.int64).min  # stands for a missing document id in a file


def _bits(values: np.ndarray) -> np.ndarray:
    """Bits needed for each value."""
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def pack_blocks(ids: np.ndarray) -> list[bytes]:
    """Whole blocks of ids as bytes; the last one may be short and is filled up with its
    last id."""
    if not len(ids):
        return []
    ids = np.r_[ids, np.full(-len(ids) % BLOCK, ids[-1], np.uint32)].reshape(-1, BLOCK)
    least = ids.min(axis=1)
    above = ids - least[:, None]
    rank = int(BLOCK * FIT_SHARE)
    widths = _bits(np.partition(above, rank, axis=1)[:, rank])
    blocks: list[bytes] = [b""] * len(ids)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        w, values = int(width), above[rows]
        lanes = (values & np.uint32((1 << w) - 1)).reshape(-1, 64).T.astype(np.uint64)
        packed = np.zeros((max(w, 1), lanes.shape[1]), np.uint64)
        for k in range(64 if w else 0):
            word, shift = divmod(k * w, 64)
            packed[word] |= lanes[k] << np.uint64(shift)
            if shift + w > 64:
                packed[word + 1] |= lanes[k] >> np.uint64(64 - shift)
        body = packed[:w].T.reshape(len(rows), -1).astype("<u8")
        outside = values >> np.uint32(w) > 0 if w < 32 else np.zeros(values.shape, bool)
        owner, at = np.nonzero(outside)
        patches = np.empty(len(at), _PATCH)
        patches["at"], patches["value"] = at, values[outside]
        cuts = np.searchsorted(owner, np.arange(len(rows) + 1))
        heads = np.empty(len(rows), _HEAD)
        heads["least"], heads["width"], heads["exceptions"] = least[rows], width, np.diff(cuts)
        for i, row in enumerate(rows.tolist()):
            blocks[row] = heads[i].tobytes() + body[i].tobytes() + patches[cuts[i] : cuts[i + 1]].tobytes()
    return blocks


def unpack_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """Ids of the blocks that start at these positions of ``data``."""
    heads = np.frombuffer(b"".join(data[s : s + _HEAD.itemsize] for s in starts.tolist()), _HEAD)
    ids = np.empty((len(starts), BLOCK), np.uint32)
    for width in np.unique(heads["width"]):
        rows = np.flatnonzero(heads["width"] == width)
        w, size = int(width), int(width) * BLOCK // 8
        bodies = b"".join(data[s : s + size] for s in (starts[rows] + _HEAD.itemsize).tolist())
        packed = np.ascontiguousarray(np.frombuffer(bodies, "<u8").reshape(-1, w).T) if w else None
        lanes = np.zeros((64, len(rows) * BLOCK // 64), np.uint64)
        for k in range(64 if w else 0):
            word, shift = divmod(k * w, 64)
            lanes[k] = packed[word] >> np.uint64(shift)
            if shift + w > 64:
                lanes[k] |= packed[word + 1] << np.uint64(64 - shift)
        ids[rows] = (lanes & np.uint64((1 << w) - 1)).T.reshape(len(rows), BLOCK)
        for row in rows[heads["exceptions"][rows] > 0].tolist():
            patches = np.frombuffer(data, _PATCH, int(heads["exceptions"][row]), int(starts[row]) + _HEAD.itemsize + size)
            ids[row, patches["at"]] = patches["value"]
    return (ids + heads["least"][:, None]).ravel()


class TokenFile:
    """A packed file, read by ranges of ids."""

    def __init__(self, path: str):
        self.file = open_file(path)
        size, tail = self.file.size(), 24 + len(MAGIC)
        counts = self.file.read_at(tail, size - tail)
        if counts[24:] != MAGIC:
            raise ValueError(f"{path} is not a complete token file")
        blocks, docs, self.n_ids = (int(n) for n in np.frombuffer(counts[:24], "<i8"))
        index = np.frombuffer(self.file.read_at(8 * (blocks + 1 + 2 * docs), size - tail - 8 * (blocks + 1 + 2 * docs)), "<i8")
        self.starts, self.doc_ids, self.lengths = np.split(index, [blocks + 1, blocks + 1 + docs])

    def read(self, first: int, last: int) -> np.ndarray:
        """Ids ``first`` up to but without ``last``."""
        a, b = first // BLOCK, -(-last // BLOCK)
        if b <= a:
            return np.zeros(0, np.uint32)
        data = self.file.read_at(int(self.starts[b] - self.starts[a]), int(self.starts[a]))
        return unpack_blocks(data, self.starts[a:b] - self.starts[a])[first - a * BLOCK : last - a * BLOCK]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) and write them to packed files in ``folder`` in
    ascending order of id. Returns one row for each file: ``file``, its place in the order,
    ``path`` and ``n_tokens``.

    A null id comes before all others, a null text is empty, and rows with equal ids follow
    one another in the order of their texts."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        number = TaskContext.get().partitionId()
        starts, doc_ids, lengths, n_ids = [len(MAGIC)], [], [], 0

        def chunks():
            nonlocal n_ids
            yield MAGIC
            rest = np.zeros(0, np.uint32)
            for batch in pieces(batches):
                ids, n = words.encode(batch["text"], end_id)
                doc_ids.append(np.asarray(batch["doc_id"].fill_null(_NULL_ID), np.int64))
                lengths.append(n)
                n_ids += len(ids)
                ids = np.r_[rest, ids]
                whole = len(ids) - len(ids) % BLOCK
                rest = ids[whole:]
                yield from placed(pack_blocks(ids[:whole]))
            yield from placed(pack_blocks(rest))
            yield np.array(starts, "<i8").tobytes()
            yield from (np.concatenate([np.zeros(0, np.int64), *x]).astype("<i8").tobytes() for x in (doc_ids, lengths))
            yield np.array([len(starts) - 1, sum(map(len, doc_ids)), n_ids], "<i8").tobytes() + MAGIC

        def placed(blocks: list[bytes]):
            for block in blocks:
                starts.append(starts[-1] + len(block))
            yield b"".join(blocks)

        path = f"{folder}/ids-{number:06d}.pfor"
        write_file(path, chunks())
        yield pa.RecordBatch.from_pydict({"file": [number], "path": [path], "n_tokens": [n_ids]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(write, "file long, path string, n_tokens long")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids before it in all files),
    ``n_tokens`` and ``ids_crc32`` over its ids as little-endian 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                file = TokenFile(path)
                stops = np.cumsum(file.lengths)
                sums, doc = np.zeros(len(stops), np.int64), 0
                for first in range(0, file.n_ids, _READ_BLOCKS * BLOCK):
                    last = min(first + _READ_BLOCKS * BLOCK, file.n_ids)
                    data, at = memoryview(file.read(first, last).astype("<u4").tobytes()), first
                    while at < last:
                        upto = min(int(stops[doc]), last)
                        sums[doc] = zlib.crc32(data[4 * (at - first) : 4 * (upto - first)], int(sums[doc]))
                        at, doc = upto, doc + (upto == stops[doc])
                ids = pa.array(file.doc_ids, mask=file.doc_ids == _NULL_ID)
                columns = [ids, pa.array(start + stops - file.lengths), pa.array(file.lengths), pa.array(sums)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).select("path", "start")
    dealt = placed.repartitionByRange(max(files.count(), 1), "path")
    return dealt.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def pack_and_read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into packed token files and read every document back from them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(docs, new_run_dir(spark, "token-files"), tokenizer, end_id=1)
    return read_token_files(saved(files, "token-files"))
