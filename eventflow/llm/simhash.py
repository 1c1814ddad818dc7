"""Near-duplicate documents by SimHash, found with multi-index hashing.

A fingerprint has 64 bits. Two fingerprints at most four bits apart differ in at most two bits
of one of their 32-bit halves, and then a third half lies at most one bit from both. So every
fingerprint is listed under the 33 values within one bit of each of its halves, and only
fingerprints under a common value are compared in full. Where very many share a value, they are
first dealt out by segments of their other half.

Equal fingerprints are merged first: a group of copies of any size is one fingerprint here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.components import components
from eventflow.llm.storage import free_name, saved
from eventflow.llm.words import SPACED, Words, find_words, mixed, pieces

SHINGLE_WORDS = 4
MAX_BITS = 4
CROWDED = 1 << 13  # fingerprints under one value, from which on they are dealt out anew
_ONE_BIT = np.r_[np.uint64(0), np.uint64(1) << np.arange(32, dtype=np.uint64)]


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 (seed 42) of every text's shingles, words joined by one space, and each text's
    number of shingles. A text of fewer words is one shingle."""
    spaces = words.end < np.r_[words.start[1:], 0]  # a separator follows, then another word
    spaces[words.first[1:][words.counts > 0] - 1] = False
    kept = np.zeros(len(words.data) + 1, np.int8)
    kept[words.start] = 1
    np.subtract.at(kept, words.end, 1)
    kept = np.cumsum(kept[:-1], dtype=np.int8).astype(bool)
    data = words.data.copy()
    at = words.end[spaces]
    data[at], kept[at] = 32, True
    place = np.r_[0, np.cumsum(kept)]
    text = data[kept].tobytes()

    counts = np.where(words.counts > 0, np.maximum(words.counts - size + 1, 1), 0)
    shingle = np.arange(counts.sum()) + np.repeat(words.first[:-1] - np.r_[0, np.cumsum(counts)[:-1]], counts)
    last = np.minimum(shingle + size, np.repeat(words.first[1:], counts)) - 1
    starts, ends = place[words.start[shingle]].tolist(), place[words.end[last]].tolist()
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(text[a:b], 42) for a, b in zip(starts, ends)), np.uint64, len(starts)), counts


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each text the 64-bit value whose bits are those set in over half its hashes."""
    result = np.zeros(len(counts), np.uint64)
    filled = np.flatnonzero(counts)
    if not len(filled):
        return result
    first = np.r_[0, np.cumsum(counts[filled])[:-1]]
    # Four 16-bit counters share a word, so no run may be longer than they can count.
    cuts = np.union1d(first, np.arange(0, len(hashes), 65535))
    owner = np.searchsorted(first, cuts, side="right") - 1
    runs = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    for shift in range(16):
        four = np.add.reduceat((hashes >> np.uint64(shift)) & np.uint64(0x0001000100010001), cuts)
        for lane in range(4):
            ones = np.add.reduceat(((four >> np.uint64(16 * lane)) & np.uint64(0xFFFF)).astype(np.int64), runs)
            result[filled] |= (2 * ones > counts[filled]).astype(np.uint64) << np.uint64(16 * lane + shift)
    return result


def with_fingerprints(docs: DataFrame, name: str, shingle_words: int = SHINGLE_WORDS, text: str = "text") -> DataFrame:
    """``docs`` with its SimHash as a long column ``name``. Words are what lies between white
    space, after lower-casing A-Z; a text without words, empty or null, has fingerprint 0."""
    schema = docs.withColumn(name, F.lit(0).cast("long")).schema

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            found = majority_bits(*shingle_hashes(find_words(batch[text], SPACED), shingle_words))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found.view(np.int64))], [*batch.schema.names, name])

    return docs.mapInArrow(add, schema)


def _ball(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List each fingerprint under the values within one bit of either half. The key is the
    value, with bit 32 set for the upper half."""
    for batch in batches:
        for a in range(0, batch.num_rows, 1 << 15):
            prints = np.asarray(batch["fp"].slice(a, 1 << 15)).view(np.uint64)
            low = (prints & np.uint64(0xFFFFFFFF))[:, None] ^ _ONE_BIT
            high = ((prints >> np.uint64(32))[:, None] ^ _ONE_BIT) | np.uint64(1 << 32)
            keys = np.concatenate([low, high], axis=1).ravel().view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.repeat(prints, 66).view(np.int64))], ["key", "fp"])


def links_among(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect exactly what all pairs at most ``max_bits`` apart would connect.

    Each fingerprint reached is compared with those not reached yet, so near copies cost
    about one comparison each rather than one for each pair."""
    a, b = [], []
    left = prints
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count(left ^ one) <= max_bits
            if near.any():
                found = left[near]
                a.append(np.full(len(found), one))
                b.append(found)
                reached.extend(found)
                left = left[~near]
    return (np.concatenate(a), np.concatenate(b)) if a else (prints[:0], prints[:0])


def _segments(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Fingerprints of crowded buckets listed anew, under segments of the half that their key
    doesn't cover. There is one segment more than bits may differ, so two close fingerprints
    agree in one."""
    other = np.where(keys >> 32 & 1, prints & np.uint64(0xFFFFFFFF), prints >> np.uint64(32)).astype(np.int64)
    cuts = np.linspace(0, 32, max_bits + 2).astype(np.int64)
    # A segment has up to 32 bits and a key 33, so the new key is a hash of both.
    listed = [mixed(keys.view(np.uint64)) ^ ((other >> a) & ((1 << (b - a)) - 1) | (i + 1) << 32).view(np.uint64) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    listed = mixed(np.concatenate(listed))
    again = pa.array(np.tile(prints, max_bits + 1).view(np.int64))
    return pa.RecordBatch.from_arrays([pa.array(listed.view(np.int64)), again, again], ["key", "a", "b"])


def _verified(max_bits: int, crowded: int | None):
    """Compare the fingerprints of each key, which come sorted by it. Gives links without a
    key; fingerprints of keys with over ``crowded`` of them come out under new keys instead."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest_k, rest_f, split = np.zeros(0, np.int64), np.zeros(0, np.uint64), None

        def linked(keys, prints):
            first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
            size = np.diff(np.r_[first, len(keys)])
            two = first[size == 2]
            near = np.bitwise_count(prints[two] ^ prints[two + 1]) <= max_bits
            a, b = [prints[two[near]]], [prints[two[near] + 1]]
            for at, n in zip(first[size > 2], size[size > 2]):
                if crowded and n > crowded:
                    yield _segments(keys[at : at + n], prints[at : at + n], max_bits)
                    continue
                x, y = links_among(prints[at : at + n], max_bits)
                a.append(x)
                b.append(y)
            pairs = np.unique(np.stack([np.concatenate(a).view(np.int64), np.concatenate(b).view(np.int64)]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.nulls(len(pairs[0]), pa.int64()), pa.array(pairs[0]), pa.array(pairs[1])], ["key", "a", "b"])

        for batch in batches:
            keys = np.r_[rest_k, np.asarray(batch["key"])]
            prints = np.r_[rest_f, np.asarray(batch["fp"]).view(np.uint64)]
            more = np.searchsorted(keys, split, side="right") if split is not None else 0
            if more:
                yield _segments(keys[:more], prints[:more], max_bits)
                keys, prints = keys[more:], prints[more:]
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last key may go on
            yield from linked(keys[:whole], prints[:whole])
            rest_k, rest_f = keys[whole:], prints[whole:]
            if crowded and len(rest_k) > crowded:
                yield _segments(rest_k, rest_f, max_bits)
                split, rest_k, rest_f = rest_k[0], rest_k[:0], rest_f[:0]
        yield from linked(rest_k, rest_f)

    return link


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` between the distinct fingerprints in column ``fp`` that connect those
    at most ``max_bits`` (up to 5) apart."""
    if not 0 <= max_bits <= 5:
        raise ValueError("two halves with balls of one bit find fingerprints up to 5 bits apart")

    def compared(listed: DataFrame, crowded: int | None) -> DataFrame:
        dealt = listed.repartition("key").sortWithinPartitions("key")
        return dealt.mapInArrow(_verified(max_bits, crowded), "key long, a long, b long")

    found = saved(compared(prints.mapInArrow(_ball, "key long, fp long"), CROWDED), "simhash-links")
    again = compared(found.where("key is not null").select("key", F.col("a").alias("fp")), None)
    return found.where("key is null").unionByName(again).select("a", "b")


def near_duplicate_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(id, fp)`` rows -> ``(fp, group)`` for each distinct fingerprint: ``group`` is the
    smallest ``id`` reachable over links. Null ids count only if a group has no other."""
    heads = saved(prints.groupBy("fp").agg(F.min("id").alias("head")), "simhash-heads")
    labels = components(fingerprint_links(heads.select("fp"), max_bits))
    placed = heads.join(labels, heads["fp"] == labels["id"], "left").select(
        heads["fp"], "head", F.coalesce("component", heads["fp"]).alias("component")
    )
    placed = saved(placed, "simhash-labels")
    groups = placed.groupBy("component").agg(F.min("head").alias("group"))
    return placed.join(groups, "component").select("fp", "group")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest ``doc_id``
    (any one of several with equal ids, repeated rows included). Columns are unchanged; a null
    text counts as empty."""
    fp, row = free_name(docs, "fingerprint"), free_name(docs, "row_number")
    marked = saved(with_fingerprints(docs, fp, shingle_words).withColumn(row, F.monotonically_increasing_id()), "simhash-docs")
    order = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("doc_id"), F.col(row).alias("row"))
    groups = near_duplicate_groups(marked.select(order.alias("id"), F.col(fp).alias("fp")), max_bits)
    kept = groups.select(F.col("group.row").alias(row)).distinct()
    return marked.join(kept, row, "left_semi").select(*docs.columns)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest document id in its near-duplicate group."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    prints = saved(with_fingerprints(docs, "fp").select(F.col("doc_id").alias("id"), "fp"), "simhash")
    return prints.join(near_duplicate_groups(prints), "fp").select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        F.col("group").alias("component_id"),
    )
