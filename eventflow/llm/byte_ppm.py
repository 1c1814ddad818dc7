"""Scoring texts with a byte language model: prediction by partial matching.

The model is a trie of byte contexts of up to five bytes. It predicts the next byte from the
longest context known; what that context never saw escapes to the next shorter one, where the
bytes already ruled out are excluded. Escape probabilities follow method D: each distinct
successor gives up half a count to the escape.

Training counts every byte of every training text, and the trie keeps every context. It grows
with the texts, so it is a table, one row for each context and successor. Tasks hold the scores
of the most frequent entries; the few other bytes of a text are scored by joins with the table.
The same goes for the word unigram model with add-one smoothing that gives a baseline.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.storage import free_name, saved
from eventflow.llm.words import LOWER, SPACED, Counts, Words, find_words, pieces, text_bytes, word_hashes

DEPTH = 5  # bytes of context
MAX_FREQUENT_BYTES = 1 << 20  # bytes in context sent to every task; up to 36 MB
MAX_FREQUENT_WORDS = 1 << 18  # sent to every task; 4 MB
MAX_HELD_COUNTS = 1 << 20  # by a task that counts; 32 MB while they are merged
END = 255  # ends every text; UTF-8 never uses it
_SYMBOLS = 229  # byte values a text can hold after lower-casing, and the end
_CODES = np.where(np.arange(256) == 0, 254, LOWER).astype(np.uint8)  # 0 marks a missing byte
_END_WORD = -(1 << 63)  # the key of the end token; those of words are negative too


def _stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, each followed by its end, and where each starts."""
    data, offsets = text_bytes(texts)
    ends = offsets[1:] + np.arange(len(offsets) - 1)
    stream = np.full(len(data) + len(ends), END, np.uint8)
    inside = np.ones(len(stream), bool)
    inside[ends] = False
    stream[inside] = _CODES[data]
    return stream, np.r_[0, ends[:-1] + 1] if len(ends) else ends


def _grams(stream: np.ndarray) -> np.ndarray:
    """Each byte with the ``DEPTH`` before it as one number, the latest byte lowest. Context
    goes back to the end of the text before, never further; what is missing is 0."""
    padded = np.r_[np.full(DEPTH, END, np.uint8), stream]
    grams, open_ = stream.astype(np.int64), np.ones(len(stream), bool)
    for back in range(1, DEPTH + 1):
        byte = padded[DEPTH - back : len(padded) - back]
        grams |= np.where(open_, byte, 0).astype(np.int64) << (8 * back)
        open_ &= byte != END
    return grams


def _word_keys(words: Words) -> np.ndarray:
    """Hashes of 63 bits under a sign, so that they differ from bytes in context."""
    return (word_hashes(words) | np.uint64(1 << 63)).view(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and of bytes in context. They come out whenever many are held, so a key
    may have several."""
    counts = Counts()

    def released() -> Iterator[pa.RecordBatch]:
        keys, n = counts.totals()
        for a in range(0, len(keys), 1 << 16):
            yield pa.RecordBatch.from_arrays([pa.array(keys[a : a + (1 << 16)]), pa.array(n[a : a + (1 << 16)])], ["key", "n"])

    for batch in pieces(batches):
        counts.add(_grams(_stream(batch["text"])[0]))
        counts.add(_word_keys(find_words(batch["text"], SPACED)))
        counts.add(np.full(batch.num_rows, _END_WORD))
        if len(counts) > MAX_HELD_COUNTS:
            yield from released()
            counts = Counts()
    yield from released()


def frequency_floor(counts: DataFrame, most: int) -> int:
    """A count that at most ``most`` keys reach, from a histogram of counts with steps of
    about a tenth."""
    step = F.floor(F.log2("n") * 8).cast("int")
    rows = counts.groupBy(step.alias("step")).agg(F.count("*").alias("keys"), F.min("n").alias("floor")).collect()
    floor, total = None, 0
    for r in sorted(rows, key=lambda r: -r["step"]):
        total += r["keys"]
        if total > most:
            return floor if floor is not None else r["floor"] * 2
        floor = r["floor"]
    return floor or 1


class Scores:
    """Scores by key in two hash tables. Keys come in ascending order of weight: where several
    want one slot, the last has it, and the others try the second table. Any that fail there
    too are left out."""

    def __init__(self, keys: np.ndarray, scores: np.ndarray):
        self.tables = []
        for factor in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F):
            # Up to twice as many slots as there are keys, and few keys are left for the second.
            bits = max(len(keys).bit_length(), 1)
            slots = self._slots(keys, factor, bits)
            held, values = np.full(1 << bits, -1, np.int64), np.zeros(1 << bits, np.float32)
            held[slots], values[slots] = keys, scores
            self.tables.append((factor, bits, held, values))
            left = held[slots] != keys
            keys, scores = keys[left], scores[left]

    @staticmethod
    def _slots(keys: np.ndarray, factor: int, bits: int) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(factor) >> np.uint64(64 - bits)).view(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score of each key, 0 if missing, and the positions of those missing."""
        found, missing = np.zeros(len(keys), np.float32), np.arange(len(keys))
        for factor, bits, held, values in self.tables:
            slots = self._slots(keys[missing], factor, bits)
            hit = held[slots] == keys[missing]
            found[missing[hit]] = values[slots[hit]]
            missing = missing[~hit]
        return found, missing


def _contexts(key: Column) -> Column:
    """The contexts of a byte, for each length that its text has: ``size``, ``context`` (its
    bytes, latest lowest, under a leading 1), ``shorter`` (the same without the first byte)."""
    context = lambda k: F.shiftright(key, 8).bitwiseAND((1 << (8 * k)) - 1).bitwiseOR(F.lit(1 << (8 * k)))
    each = []
    for k in range(DEPTH + 1):
        shorter = context(k - 1) if k else F.lit(None).cast("long")
        whole = F.shiftright(key, 8 * k).bitwiseAND(255) != 0 if k else F.lit(True)
        each.append(F.when(whole, F.struct(F.lit(k).alias("size"), context(k).alias("context"), shorter.alias("shorter"))))
    return F.array_compact(F.array(*each))


@dataclass
class Model:
    """``grams``: each byte with its longest context as ``key``, its count ``n`` and log10
    ``score``. ``successors``: counts ``n`` of ``byte`` after every ``context``. ``contexts``:
    for each context the count of all successors (``total``), how many differ (``kinds``), and
    how often those follow the next shorter context (``above``). ``words``: ``key``, ``n``."""

    grams: DataFrame
    successors: DataFrame
    contexts: DataFrame
    words: DataFrame
    tokens: int
    vocabulary: int


def train(texts: DataFrame) -> Model:
    """Count all bytes and words of column ``text``."""
    counted = texts.select("text").mapInArrow(_count, "key long, n long")
    counts = saved(counted.groupBy("key").agg(F.sum("n").alias("n")), "language-model")
    words = counts.where("key < 0")
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    grams = counts.where("key >= 0")
    same = Window.partitionBy(F.shiftright("key", 8))
    scored = grams.withColumn("score", F.log10((F.col("n") - 0.5) / F.sum("n").over(same)))

    each = grams.select(F.explode(_contexts(F.col("key"))).alias("c"), F.col("key").bitwiseAND(255).alias("byte"), "n")
    successors = saved(each.groupBy("c.context", "c.shorter", "byte").agg(F.sum("n").alias("n")), "language-model")
    above = successors.select(F.col("context").alias("shorter"), "byte", F.col("n").alias("n_above"))
    contexts = successors.join(above, ["shorter", "byte"], "left").groupBy("context")
    contexts = contexts.agg(F.sum("n").alias("total"), F.count("*").alias("kinds"), F.coalesce(F.sum("n_above"), F.lit(0)).alias("above"))
    return Model(saved(scored, "language-model"), successors.drop("shorter"), saved(contexts, "language-model"), words, *totals)


def predict(keys: DataFrame, model: Model) -> DataFrame:
    """``key`` and ``score`` of distinct bytes in context that training never saw together.

    From the longest context to the shortest, each either knows the byte or escapes. Since a
    shorter context has all successors of a longer one, the excluded bytes are always those of
    the context just left, and two sums state them."""
    tried = keys.select("key", F.explode(_contexts(F.col("key"))).alias("c"), F.col("key").bitwiseAND(255).alias("byte"))
    tried = tried.select("key", "byte", "c.size", "c.context").join(model.contexts, "context").join(model.successors, ["context", "byte"], "left")
    steps = F.sort_array(F.collect_list(F.struct("size", "n", "total", "kinds", "above")), asc=False)
    known = keys.select("key").join(tried.groupBy("key").agg(steps.alias("steps")), "key", "left")

    def step(done: Column, at: Column) -> Column:
        chances = at["kinds"] - done["kinds"]
        total = at["total"] - done["above"]
        share = F.when(at["n"].isNotNull(), (at["n"] - 0.5) / total).when(chances > 0, chances / 2 / total).otherwise(1.0)
        following = F.struct(
            (done["score"] + F.log10(share)).alias("score"),
            at["kinds"].alias("kinds"),
            at["above"].alias("above"),
            at["n"].isNotNull().alias("found"),
        )
        return F.when(done["found"], done).otherwise(following)

    start = F.struct(F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("kinds"), F.lit(0).cast("long").alias("above"), F.lit(False).alias("found"))
    # A byte that no context knows is any of those never seen.
    unseen = lambda done: F.log10(F.greatest(_SYMBOLS - done["kinds"], F.lit(1)))
    ended = lambda done: F.when(done["found"], done["score"]).otherwise(done["score"] - unseen(done))
    return known.select("key", F.aggregate(F.coalesce("steps", F.array().cast(known.schema["steps"].dataType)), start, step, ended).alias("score"))


def _lists(first: np.ndarray, missing: np.ndarray, keys: np.ndarray) -> pa.Array:
    """``keys[missing]`` as one list for each text; ``first`` has where the texts start."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(missing, first).astype(np.int32)), pa.array(keys[missing]))


def _sums(scored: DataFrame, row: str, column: str, values: DataFrame, name: str) -> DataFrame:
    """For each row a struct ``name``: how many keys listed in ``column`` have a value (``n``),
    and the values' ``total``."""
    found = scored.select(row, F.explode(column).alias("key")).join(values.select("key", "value"), "key").groupBy(row)
    return found.agg(F.struct(F.count("*").alias("n"), F.sum("value").alias("total")).alias(name))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` without ``text``, with ``n_tokens`` (words and one end), ``n_known`` (those
    seen in training), ``base_score`` (unigram) and ``score`` (this model), both log10
    probabilities of the whole text. They replace columns of those names. A null text is
    empty: just an end."""
    docs = docs.drop("n_tokens", "n_known", "base_score", "score")
    word_values = model.words.select("key", F.log10(F.col("n") + 1).alias("value"), "n")

    def most_frequent(values: DataFrame, most: int) -> Scores:
        kept = values.where(F.col("n") >= frequency_floor(values, most)).orderBy("n", "key").toArrow()
        return Scores(kept["key"].to_numpy(), kept["value"].to_numpy())

    gram_values = model.grams.select("key", F.col("score").alias("value"), "n")
    shared = docs.sparkSession.sparkContext.broadcast(
        (most_frequent(word_values, MAX_FREQUENT_WORDS), most_frequent(gram_values, MAX_FREQUENT_BYTES))
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_scores, gram_scores = shared.value
        for batch in pieces(batches):
            found = find_words(batch["text"], SPACED)
            # Each text's words, then its end.
            first = found.first + np.arange(len(found.first))
            tokens = np.full(first[-1], _END_WORD, np.int64)
            tokens[np.arange(len(found.start)) + np.repeat(np.arange(batch.num_rows), found.counts)] = _word_keys(found)
            word_logs, rare_words = word_scores.find(tokens)
            stream, starts = _stream(batch["text"])
            keys = _grams(stream)
            byte_logs, rare_bytes = gram_scores.find(keys)
            keep = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch[n] for n in keep),
                    pa.array(np.diff(first)),
                    pa.array(np.diff(first) - np.diff(np.searchsorted(rare_words, first))),
                    pa.array(np.add.reduceat(word_logs, first[:-1], dtype=np.float64)),
                    pa.array(np.add.reduceat(byte_logs, starts, dtype=np.float64)),
                    _lists(first, rare_words, tokens),
                    _lists(np.r_[starts, len(stream)], rare_bytes, keys),
                ],
                [*keep, *added],
            )

    row, logs, words, grams = (free_name(docs, c) for c in ("row_number", "logs", "rare_words", "rare_grams"))
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    added = {"n_tokens": "long", "n_known": "long", logs: "double", "score": "double", words: "array<long>", grams: "array<long>"}
    schema = numbered.drop("text").withColumns({c: F.lit(None).cast(t) for c, t in added.items()}).schema
    scored = saved(numbered.mapInArrow(scan, schema), "scored")

    asked = scored.select(F.explode(grams).alias("key")).distinct().join(gram_values, "key", "left")
    asked = saved(asked.select("key", "value"), "rare-bytes")
    novel = predict(asked.where("value is null"), model).withColumnRenamed("score", "value")
    rare_bytes = saved(asked.where("value is not null").unionByName(novel), "rare-bytes")
    share = F.lit(float(np.log10(model.tokens + model.vocabulary + 1)))
    more_words, more_bytes = free_name(docs, "more_words"), free_name(docs, "more_bytes")
    or_zero = lambda c: F.coalesce(c, F.lit(0))
    return (
        scored.join(_sums(scored, row, words, word_values, more_words), row, "left")
        .join(_sums(scored, row, grams, rare_bytes, more_bytes), row, "left")
        .withColumn("n_known", F.col("n_known") + or_zero(f"{more_words}.n"))
        .withColumn("base_score", F.col(logs) + or_zero(f"{more_words}.total") - F.col("n_tokens") * share)
        .withColumn("score", F.col("score") + or_zero(f"{more_bytes}.total"))
        .drop(row, logs, words, grams, more_words, more_bytes)
    )


def held_out_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored by a model of the six sevenths whose id hashes to another
    remainder than 2, so the held-out seventh shows how the model does on unseen text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    docs = docs.withColumn("held_out", F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2)
    model = train(docs.where("not held_out"))
    return score(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
