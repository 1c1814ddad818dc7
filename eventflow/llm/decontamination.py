"""Finding benchmark passages in documents with a prefix-filtered set join.

A benchmark item is cut into windows of ten words; a window counts as a set of four-word
shingles. A document that holds the whole window holds all its shingles, so it is enough to
look for the rarest one (the necessary prefix of a set that must be contained in full). Each
place found is then checked against the window: it must fit into the document at that offset,
and all its words must be equal.

The scan passes over the text twice, once to count how often each benchmark shingle occurs and
once to find the rarest ones. Both times a fixed-size bitmap of shingle hashes, sent to every
task, screens the text; what passes is joined, so the benchmark may have any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.storage import free_name, saved
from eventflow.llm.words import ALPHANUMERIC, Counts, Words, find_words, mixed, pieces, word_hashes

WINDOW_WORDS = 10
SHINGLE_WORDS = 4
BITMAP_BITS = 24  # 2 MB, whatever the size of the benchmark


def _shingles(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and the index of their first word."""
    n = max(len(hashes) - size + 1, 0)
    owner = np.repeat(np.arange(len(words.counts)), words.counts)
    at = np.flatnonzero(owner[:n] == owner[size - 1 :])
    joined = hashes[:n]
    for k in range(1, size):
        joined = mixed(joined * np.uint64(0x9E3779B97F4A7C15) + hashes[k : n + k])
    return joined[at].view(np.int64), at


def _text(words: Words, a: int, b: int) -> str:
    return b" ".join(words.data[s:e].tobytes() for s, e in zip(words.start[a:b], words.end[a:b])).decode()


def item_windows(items: DataFrame, window_words: int = WINDOW_WORDS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Every window of every item: ``(item_id, width, words, shingle, size, offset)``, one row
    for each shingle of the window. An item of fewer words than a window is one window; an
    item without words has none."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = find_words(batch["text"], ALPHANUMERIC)
            hashes, rows = word_hashes(words), []
            known = {size: dict(zip(*(x.tolist() for x in _shingles(words, hashes, size)[::-1]))) for size in range(1, shingle_words + 1)}
            for item, first, n in zip(batch["item_id"].to_pylist(), words.first.tolist(), words.counts.tolist()):
                width = min(n, window_words)
                size = min(width, shingle_words)
                for a in range(first, first + n - width + 1) if n else ():
                    text = _text(words, a, a + width)
                    rows += [(item, width, text, known[size][a + k], size, k) for k in range(width - size + 1)]
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    names = ["item_id", "width", "words", "shingle", "size", "offset"]
    kinds = [pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int32(), pa.int32()]
    plain = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    return plain.mapInArrow(cut, "item_id long, width int, words string, shingle long, size int, offset int")


class _Screen:
    """Which shingle hashes may belong to a set: never wrong about a member."""

    def __init__(self, shingles: DataFrame):
        slot = F.shiftrightunsigned("shingle", 64 - BITMAP_BITS).cast("int").alias("slot")
        marked = np.zeros(1 << BITMAP_BITS, bool)
        marked[np.asarray(shingles.select(slot).distinct().toArrow()["slot"], np.int64)] = True
        self.sizes = [r["size"] for r in shingles.select("size").distinct().collect()]
        self.bits = shingles.sparkSession.sparkContext.broadcast(np.packbits(marked))

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Hashes that pass and the index of each one's first word."""
        bits, hashes, found = self.bits.value, word_hashes(words), []
        for size in self.sizes:
            shingles, at = _shingles(words, hashes, size)
            slot = shingles.view(np.uint64) >> np.uint64(64 - BITMAP_BITS)
            passed = (bits[slot >> np.uint64(3)] << (slot & np.uint64(7)).astype(np.uint8)) & 128 > 0
            found.append((shingles[passed], at[passed]))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _rarest(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Each window with the one of its shingles that is rarest in ``docs``."""
    screen = _Screen(windows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counts()
        for batch in pieces(batches):
            counts.add(screen.find(find_words(batch["text"], ALPHANUMERIC))[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in counts.totals()], ["shingle", "n"])

    seen = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    first = F.min_by(F.struct("shingle", "size", "offset"), F.struct(F.coalesce("n", F.lit(0)), "shingle", "offset"))
    rare = windows.join(seen, "shingle", "left").groupBy("words", "width").agg(
        first.alias("rare"), F.collect_set("item_id").alias("items")
    )
    return saved(rare.select("words", "width", "items", "rare.*"), "windows")


def find_windows(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Benchmark windows in ``docs``: each row without its ``text``, with its number of words
    (``n_words``), the number of them inside a window found (``n_hit``), and the sorted ids of
    the items these come from (``item_ids``). They replace columns of those names.

    Null and empty texts have no words. An item without an id hits words but isn't listed.
    """
    docs = docs.drop("n_words", "n_hit", "item_ids")
    windows = saved(item_windows(items, window_words, shingle_words), "shingles")
    rare = _rarest(docs, windows)
    screen = _Screen(rare)
    place = pa.struct([("shingle", pa.int64()), ("at", pa.int32()), ("before", pa.int32()), ("around", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = find_words(batch["text"], ALPHANUMERIC)
            shingles, at = screen.find(words)
            order = np.argsort(at, kind="stable")
            shingles, at = shingles[order], at[order]
            owner = np.searchsorted(words.first, at, side="right") - 1
            first, last = words.first[owner], words.first[owner + 1]
            a, b = np.maximum(first, at - window_words), np.minimum(last, at + window_words)
            around = [_text(words, x, y) for x, y in zip(a.tolist(), b.tolist())]
            found = pa.StructArray.from_arrays(
                [pa.array(shingles), pa.array(at - first, pa.int32()), pa.array(at - a, pa.int32()), pa.array(around, pa.string())],
                fields=list(place),
            )
            offsets = pa.array(np.searchsorted(at, words.first), pa.int32())
            keep = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in keep), pa.array(words.counts), pa.ListArray.from_arrays(offsets, found)],
                [*keep, "n_words", places_column],
            )

    row, places_column = free_name(docs, "row_number"), free_name(docs, "places")
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    schema = (
        numbered.drop("text")
        .withColumn("n_words", F.lit(0).cast("long"))
        .withColumn(places_column, F.lit(None).cast("array<struct<shingle:long,at:int,before:int,around:string>>"))
        .schema
    )
    scanned = saved(numbered.mapInArrow(scan, schema), "scanned")

    start = F.col("before") - F.col("offset")
    found = (
        scanned.select(row, F.inline(places_column))
        .join(rare, "shingle")
        .withColumn("near", F.split("around", " "))
        .where((start >= 0) & (start + F.col("width") <= F.size("near")))
        .where(F.array_join(F.slice("near", start + 1, F.col("width")), " ") == F.col("words"))
        .select(row, (F.col("at") - F.col("offset")).alias("start"), "width", "items")
    )
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).alias("reach"), F.lit(0).cast("long").alias("n")),
        lambda done, s: F.struct(
            F.greatest(done["reach"], s["end"]).alias("reach"),
            (done["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], done["reach"]))).alias("n"),
        ),
        lambda done: done["n"],
    )
    hits = (
        found.groupBy(row)
        .agg(
            F.collect_set(F.struct("start", (F.col("start") + F.col("width")).alias("end"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"),
        )
        .select(row, covered.alias("n_hit"), "item_ids")
    )
    return (
        scanned.drop(places_column)
        .join(hits, row, "left")
        .drop(row)
        .withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("long")))
        .withColumn("item_ids", F.coalesce("item_ids", F.array().cast("array<long>")))
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark window. Texts decide: equal texts share
    their fate, whatever their ids."""
    key, size = F.xxhash64("text"), F.octet_length("text")
    hit = find_windows(docs.select("text", key.alias("key"), size.alias("size")), items).where("n_hit > 0")
    names = {c: free_name(docs, c) for c in ("key", "size")}
    hit = saved(hit.select(*(F.col(c).alias(n) for c, n in names.items())).distinct(), "contaminated")
    marked = docs.withColumns({names["key"]: key, names["size"]: size})
    return marked.join(hit, list(names.values()), "left_anti").select(*docs.columns)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how much of it stands in the benchmark, and which items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_windows(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    names = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
