"""What the report of each job says, against plain statements of it, on small tables of invented
texts and identifiers."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from eventflow.llm import byte_ppm, decontamination, personal_data, quality_rules, sentencepiece_codec, simhash, token_files, warc

PRIVATE = [
    "mail jane.doe@mail.example.org, or a@b or 10.0.0.1 and 300.1.1.1; 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, call +44 (20) 7946-0958 or +1 23",
    "x@y.z@a.b.c +1234567890123456 0.0.0.0007 é 5500005555555559",
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def same(df, expected):
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(expected, key=repr)


@pytest.fixture(scope="module")
def texts_by_id(texts):
    long = " ".join(f"w{i % 700}" for i in range(30_000))
    return dict(enumerate([*texts, *PRIVATE, texts[5], texts[9], long, "9" * 100_000])) | {-3: "negative id"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, texts_by_id):
    at = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(list(texts_by_id.items()), "doc_id long, text string").repartition(3).write.parquet(f"{at}/documents.parquet")
    return at


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    at = str(tmp_path_factory.mktemp("empty"))
    for name, columns in {
        "documents": "doc_id long, text string, lang string, source string, n_chars long",
        "benchmark": "item_id long, text string",
        "pages": "page_id long, url string, html string",
    }.items():
        spark.createDataFrame([], columns).write.parquet(f"{at}/{name}.parquet")
    return at


@pytest.mark.parametrize(
    "report",
    [
        quality_rules.quality_report,
        sentencepiece_codec.encode_documents,
        token_files.pack_and_read_documents,
        personal_data.personal_data_report,
        byte_ppm.held_out_scores,
        decontamination.contamination_report,
        simhash.near_duplicates,
        warc.archive_pages,
    ],
)
def test_empty_tables(spark, empty, report):
    assert report(spark, empty).count() == 0


def test_token_files(spark, folder, texts_by_id):
    from tokenizers import Tokenizer

    tokenizer, start, expected = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), 0, []
    for doc_id, text in sorted(texts_by_id.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    same(token_files.pack_and_read_documents(spark, folder), expected)


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def identifiers(text):
    found = []
    for place, (kind, pattern, right) in enumerate([
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
    ]):
        if len(text) < 50_000:  # these patterns take very long on long runs, which hold none
            found += [(m.start(), place, kind, m.end()) for m in re.finditer(pattern, text) if right(m[0])]
    return sorted(found)


def test_personal_data(spark, folder, texts_by_id):
    expected = []
    for doc_id, text in texts_by_id.items():
        found = identifiers(text or "")
        kinds = Counter(kind for _, _, kind, _ in found)
        expected.append((doc_id, *(kinds[k] for k in ("email", "ip", "card", "phone")), sha(",".join(f"{k}:{a}:{b}" for a, _, k, b in found))))
    assert sum(sum(e[1:5]) for e in expected) >= 8
    same(personal_data.personal_data_report(spark, folder).drop("spans"), expected)


def test_language_model(spark, folder, texts_by_id, monkeypatch):
    monkeypatch.setattr(byte_ppm, "MAX_HELD_COUNTS", 100)
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts_by_id}
    tokens = {i: [*spaced(lower(t or "")), None] for i, t in texts_by_id.items()}
    counts = Counter(t for i, words in tokens.items() if not held_out[i] for t in words)
    total = sum(counts.values())
    found = {r.doc_id: r for r in byte_ppm.held_out_scores(spark, folder).collect()}
    assert {*found} == {*tokens} and any(held_out.values())
    for i, words in tokens.items():
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[i], len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        assert r.score < 0


def test_contamination(spark, folder, texts_by_id):
    items = [(11, texts_by_id[5]), (2, "One, TWO three!"), (3, None), (4, "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11"), (5, "never seen")]
    spark.createDataFrame(items, "item_id long, text string").write.mode("overwrite").parquet(f"{folder}/benchmark.parquet")
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    windows = {}
    for item, text in items:
        found = words(text)
        for i in range(len(found) - min(len(found), 10) + 1) if found else ():
            windows.setdefault(tuple(found[i : i + 10]), set()).add(str(item))
    expected = []
    for doc_id, text in texts_by_id.items():
        found, hit, ids = words(text), set(), set()
        for width in {len(w) for w in windows}:
            for i in range(len(found) - width + 1):
                if owners := windows.get(tuple(found[i : i + width])):
                    hit |= {*range(i, i + width)}
                    ids |= owners
        expected.append((doc_id, len(found), len(hit), len(ids), sha(",".join(sorted(ids))), bool(hit)))
    same(decontamination.contamination_report(spark, folder), expected)


def test_near_duplicates(spark, folder, texts_by_id):
    prints = {}
    for doc_id, text in texts_by_id.items():
        words = spaced(lower(text or ""))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j, q in prints.items() if (p ^ q).bit_count() <= 4) for i, p in prints.items()}
    same(simhash.near_duplicates(spark, folder), [(i, f"{p:016x}", group[i]) for i, p in prints.items()])


def test_archived_pages(spark, folder):
    shared = "<p>" + "é" * 60
    rows = [(5, "http://a.example/1", shared), (2, "http://b.example/", shared), (9, "http://a.example/1", None), (4, None, "tiny"), (6, "?", "tiny")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.mode("overwrite").parquet(f"{folder}/pages.parquet")
    expected = [(i, len((h or "").encode()), sha(h or ""), *(("revisit", 2) if h == shared and i != 2 else ("response", None))) for i, _, h in rows]
    same(warc.archive_pages(spark, folder), expected)
