"""Word counting, quality rules, fingerprints and language-model scores against brute force."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import xxhash
from pyspark.sql import functions as F

from eventflow.llm import byte_ppm, quality_rules, simhash
from eventflow.llm.components import components
from eventflow.llm.words import SPACED, find_words, word_hashes


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def by_id(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_words_of_a_slice_and_their_hashes(texts):
    for array in (pa.array(texts), pa.array(["x y", *texts, "z"]).slice(1, len(texts))):
        words = find_words(array, SPACED)
        found = [words.data[a:b].tobytes().decode() for a, b in zip(words.start, words.end)]
        assert found == [w for t in texts for w in split(lower(t))]
        assert words.counts.tolist() == [len(split(t)) for t in texts]
        assert len(dict(zip(found, word_hashes(words)))) == len(set(word_hashes(words).tolist()))


@pytest.mark.parametrize("hashes", [None, 1, 3])
def test_quality_counts(docs, monkeypatch, hashes):
    """The same if windows share a few hashes."""
    if hashes:
        full = F.xxhash64
        monkeypatch.setattr(F, "xxhash64", lambda *words: F.pmod(full(*words), F.lit(hashes)) * (1 << 40))
        docs = docs.where("length(text) < 3000 or text is null")

    def counts(text):
        words = split(text)
        lines = [line for line in (text or "").split("\n") if split(line)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len({*lines}), len(repeated), failed

    measured = quality_rules.measure(docs, "q")
    assert measured.columns == [*docs.columns, "q"]
    assert by_id(measured, "doc_id", "q.*") == sorted(((r.doc_id, *counts(r.text)) for r in docs.collect()), key=repr)


def test_host_verdicts(spark):
    good, bad = " ".join(f"w{i}" for i in range(60)), "short"
    rows = [(i, good if i % 10 else bad, "fine") for i in range(100)] + [(i, bad if i % 50 else good, "poor") for i in range(100, 300)]
    rows += [(300, bad, "new"), (301, good, "new"), (302, good, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in quality_rules.drop_low_quality(docs).collect()}
    assert kept == {i for i in range(100) if i % 10} | {301, 302}
    assert quality_rules.drop_low_quality(docs.limit(0)).count() == 0


def fingerprint(text):
    words = split(lower(text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(docs):
    found = by_id(simhash.with_fingerprints(docs.select("doc_id", "text"), "fp"), "doc_id", "fp")
    signed = lambda n: n - (1 << 64) if n >> 63 else n
    assert found == sorted(((r.doc_id, signed(fingerprint(r.text))) for r in docs.collect()), key=repr)


@pytest.mark.parametrize("crowded", [1 << 13, 3])
def test_groups_are_those_of_all_close_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    random = np.random.default_rng(3)
    prints = [int(x) for x in random.integers(0, 1 << 62, 30)]
    for _ in range(300):  # chains that drift apart by up to five bits a step
        bits = random.choice(64, random.integers(0, 6), replace=False)
        prints.append(prints[random.integers(len(prints))] ^ sum(1 << int(b) for b in bits))
    group = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    df = spark.createDataFrame(rows, "id long, fp long")
    found = df.join(simhash.near_duplicate_groups(df), "fp")
    assert by_id(found, "id", "group") == sorted(enumerate(group), key=repr)


def test_many_distant_fingerprints_under_one_value():
    """A bucket of 200,000, dealt out anew; every thousandth has a close partner."""
    high = np.random.default_rng(4).choice(1 << 31, 200_000, replace=False).astype(np.int64)
    prints = np.r_[high << 32 | 5, high[::1000] << 32 | 6]
    bucket = [pa.RecordBatch.from_pydict({"key": np.full(len(part), 4), "fp": part}) for part in np.array_split(prints, 21)]
    again = pa.Table.from_batches(simhash._verified(4, 1 << 13)(bucket)).sort_by("key")
    assert len(again.filter(pc.is_valid(again["key"]))) == 5 * len(prints)
    again = again.filter(pc.is_valid(again["key"])).select(["key", "a"]).rename_columns(["key", "fp"])
    links = pa.Table.from_batches(simhash._verified(4, None)(again.to_batches(10_000)))
    a, b = (links[c].to_numpy() for c in "ab")
    assert (np.bitwise_count(a ^ b) <= 4).all()
    partners = {frozenset(pair) for pair in zip(a.tolist(), b.tolist())}
    assert partners >= {frozenset((int(h) << 32 | 5, int(h) << 32 | 6)) for h in high[::1000]}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert {found.get(i, i) for i in range(100, 141)} == {100}
    assert {found.get(i, i) for i in range(200, 260)} == {7}


def test_one_document_of_each_group_stays(docs):
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids))
    assert 0 in ids and 1 not in ids and 2 not in ids  # the texts without words
    assert 5 in ids and 6 not in ids and None in ids


def test_unigram_scores(docs):
    model = byte_ppm.train(docs)
    counts = Counter(w for r in docs.collect() for w in [*split(lower(r.text)), None])
    share = model.tokens + model.vocabulary + 1
    assert (model.tokens, model.vocabulary) == (sum(counts.values()), len(counts))
    for r in byte_ppm.score(docs.select("doc_id", "text", "words"), model).collect():
        (text,) = {d.text for d in docs.collect() if d.doc_id == r.doc_id}
        tokens = [*split(lower(text)), None]
        assert (r.n_tokens, r.n_known) == (len(tokens), len(tokens))
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / share) for t in tokens))


def matching_model(texts):
    """Prediction by partial matching stated plainly: the log10 probability of a text."""
    depth, end = byte_ppm.DEPTH, byte_ppm.END
    after = {}

    def contexts(text):
        data = bytes([end]) + lower(text).encode() + bytes([end])
        for i in range(1, len(data)):
            yield [data[i - k : i] for k in range(min(i, depth) + 1)], data[i]

    for text in texts:
        for known, byte in contexts(text):
            for context in known:
                after.setdefault(context, Counter())[byte] += 1

    def chance(known, byte):
        share, excluded = 1.0, set()
        for context in reversed(known):
            left = {b: n for b, n in after.get(context, {}).items() if b not in excluded}
            if byte in left:
                return share * (left[byte] - 0.5) / sum(left.values())
            if left:
                share *= len(left) / 2 / sum(left.values())
                excluded |= set(left)
        return share / (byte_ppm._SYMBOLS - len(excluded))

    return lambda text: sum(math.log10(chance(*c)) for c in contexts(text))


@pytest.mark.parametrize("shared", [1 << 20, 40])
def test_byte_scores(docs, spark, monkeypatch, shared):
    """The same whether entries are held by the tasks or joined."""
    monkeypatch.setattr(byte_ppm, "MAX_FREQUENT_BYTES", shared)
    monkeypatch.setattr(byte_ppm, "MAX_FREQUENT_WORDS", shared)
    training = docs.where("doc_id % 3 <> 0")
    expected = matching_model([r.text for r in training.collect()])
    scored = byte_ppm.score(docs.select("doc_id", "text", F.col("text").alias("again")), byte_ppm.train(training)).collect()
    assert len(scored) == docs.count()
    for r in scored:
        assert r.score == pytest.approx(expected(r.again), rel=1e-5)


def test_scores_without_training_texts(docs):
    model = byte_ppm.train(docs.limit(0))
    for r in byte_ppm.score(docs.select("doc_id", "text", F.col("text").alias("again")), model).collect():
        size = len((r.again or "").encode()) + 1
        assert r.n_known == 0
        assert r.score == pytest.approx(-size * math.log10(byte_ppm._SYMBOLS))


def test_held_out_texts_cost_less_than_three_bits_a_byte(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang = 'en'").select("doc_id", "text")
    model = byte_ppm.train(docs.where("doc_id % 7 <> 2"))
    held_out = docs.where("doc_id % 7 = 2").withColumn("size", F.octet_length(F.coalesce("text", F.lit(""))) + 1)
    score, size = byte_ppm.score(held_out, model).agg(F.sum("score"), F.sum("size")).first()
    assert -score * math.log2(10) / size < 3
