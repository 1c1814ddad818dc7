"""Token files, SentencePiece ids, archives and chat formats: round trips and brute force."""

import hashlib
import os
import random

import numpy as np
import pytest

from eventflow.llm import chat_format, separator_scan, sentencepiece_codec, token_files, warc
from eventflow.llm.storage import saved, write_file
from eventflow.workspace import new_run_dir

TOKENIZERS = os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("ids", [[], [0], [5] * 3000, list(range(1025)), [1, 2**32 - 1] * 700, [3] * 1000 + [70000] * 40])
def test_packed_blocks_round_trip(ids):
    blocks = token_files.pack_blocks(np.array(ids, np.uint32))
    starts = np.cumsum([0, *map(len, blocks)])[:-1]
    assert not ids or token_files.unpack_blocks(b"".join(blocks), starts)[: len(ids)].tolist() == ids


def test_token_files_hold_what_the_tokenizer_says(spark, docs):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/word_bpe_49k.json"
    files = saved(token_files.write_token_files(docs, new_run_dir(spark, "test"), path, end_id=1), "test")
    tokenizer, expected = Tokenizer.from_file(path), {}
    for r in docs.collect():
        expected[r.doc_id] = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert len(rows) == docs.count()
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.collect()), key=lambda i: -1 if i is None else i)
    assert [r.start for r in rows] == np.cumsum([0, *(len(expected[r.doc_id]) for r in rows)])[:-1].tolist()
    parts = [token_files.TokenFile(f.path) for f in files.orderBy("file").collect()]
    stored = [i for p in parts for i in p.read(0, p.n_ids).tolist()]
    assert stored == [i for r in rows for i in expected[r.doc_id]]


def test_token_counts_across_blocks(spark):
    draw = random.Random(5)
    folder, rows, expected = new_run_dir(spark, "test"), [], set()
    for name, lengths in {"a": [0, 3, 0, 40, 1], "b": [draw.randrange(30) for _ in range(50)], "c": [], "d": [100]}.items():
        ids = [i for n in lengths for i in [1] * n + [9]]
        if name == "b":
            ids, lengths = [*ids, 1, 1], [*lengths, 2]  # no end behind the last document
        path = f"{folder}/{name}"
        rows.append((path, write_file(path, [np.array(ids, "<u2").tobytes()])))
        expected |= {(path, i, n) for i, n in enumerate(lengths)}
    counted = separator_scan.count_tokens(spark.createDataFrame(rows, "path string, n_bytes long"), 9, block_tokens=7)
    assert {tuple(r) for r in counted.select("path", "position", "n_tokens").collect()} == expected


def test_sentencepiece_search_finds_the_most_probable_pieces(texts):
    codec = sentencepiece_codec.Codec(f"{TOKENIZERS}/piece_bpe_32k.model")
    v, draw = codec.vocabulary, random.Random(1)
    v.fits = lambda before, after: True  # as in a model of log probabilities

    def best(text):
        paths = [(0.0, [])]
        for end in range(1, len(text) + 1):
            options = []
            for start in range(max(0, end - v.longest), end):
                score, ids = paths[start]
                if text[start:end] in v.pieces:
                    piece = v.pieces[text[start:end]]
                    options.append((score + piece[0], -start, [*ids, piece[1]]))
                elif start == end - 1:
                    options.append((score + v.unknown, -start, [*ids, *v.spell(text[start:end])]))
            score, _, ids = max(options, key=lambda o: o[:2]) if options else (-float("inf"), 0, [])
            paths.append((score, ids))
        return paths[-1][1]

    for _ in range(100):
        text = "".join(draw.choice(["a", "an", "the", "ing", "▁", "字", "漢", "====", "\n"]) for _ in range(draw.randrange(150)))
        assert [i for run in sentencepiece_codec.search(text, v) for i in run] == best(text)
    for text in texts:
        assert codec.decode(codec.encode(text)) == (text or "")


def test_sentencepiece_ids_are_those_of_the_model(texts):
    codec, draw = sentencepiece_codec.Codec(f"{TOKENIZERS}/piece_bpe_32k.model"), random.Random(2)
    parts = ["a", "an", "the", "ing", " ", "  ", "字", "漢", "====", "\n", "é", "😀", "aaaa", "1", "...", "▁"]
    awkward = ["".join(draw.choice(parts) for _ in range(draw.randrange(150))) for _ in range(1000)]
    for text in [*texts, *awkward, "a" * 200_000, "=-" * 50_000]:
        assert codec.encode(text).tolist() == codec.vocabulary.model.encode(text or "")


def test_sentencepiece_ids_of_documents(docs):
    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    rows, model = sentencepiece_codec.encode(docs, path).collect(), sentencepiece_codec.codec_of(path).vocabulary.model
    assert all(r.restored and r.n_tokens == len(r.ids) for r in rows)
    key = lambda row: (str(row[0]), row[1])
    assert sorted(((r.doc_id, r.ids) for r in rows), key=key) == sorted(((r.doc_id, model.encode(r.text or "")) for r in docs.collect()), key=key)


def test_archive_and_look_up(spark):
    page = "<p>" + "x" * 200
    rows = [(3, "http://www.a.example/x y?q=1", page), (1, "https://b.example:81/", page), (7, None, page), (2, "http://b.example/", "short")]
    rows += [(4, "not a url", "short"), (5, "http://a.example/", None), (None, "http://[bad", page), (1, "https://b.example:81/", page)]
    rows += [(i, "http://same.example/", f"{i}" * 50) for i in range(100, 3000)]  # one URL over several blocks
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = new_run_dir(spark, "test")
    index = warc.write_index(warc.write_archive(pages, folder), folder)
    found = warc.look_up(index, pages)
    expected = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        revisit = html == page and page_id != 1
        expected.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", 1 if revisit else None))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted(map(tuple, found.select(columns).collect()), key=repr) == sorted(expected, key=repr)
    one = warc.look_up(index, spark.createDataFrame([("https://b.example:81/",), ("http://none.example/",)], "url string"))
    assert [r.page_id for r in one.collect()] == [1, 1]
    assert warc.url_key("http://www.A.example/P?q") == "example,a,www)/P?q"


def test_more_archives_than_files_may_be_open(spark, monkeypatch):
    import resource

    rows = [(i, f"http://h{i % 97}.example/{i}", f"page {i}") for i in range(700)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(350)
    folder = new_run_dir(spark, "test")
    index = warc.write_index(warc.write_archive(pages, folder), folder)
    plain = warc.open_file

    def limited(path):  # in the worker that opens it
        resource.setrlimit(resource.RLIMIT_NOFILE, (60, resource.getrlimit(resource.RLIMIT_NOFILE)[1]))
        return plain(path)

    monkeypatch.setattr(warc, "open_file", limited)
    assert sorted(r.page_id for r in warc.look_up(index, pages.coalesce(1)).collect()) == list(range(700))


def test_escapes_are_reversible():
    draw = random.Random(2)
    for _ in range(2000):
        text = "".join(draw.choice(["<", "\\", "|", "</s>", "[INST]", "[", "/", "s>", "<|end|>", "x"]) for _ in range(8))
        assert chat_format.unescape(chat_format.escape(text)) == text
        assert not any(c in chat_format.escape(text) for c in ("<|", "</s>", "[INST]"))


def test_layouts_become_the_same_turns(spark):
    # Invented conversations, one in each layout.
    records = [
        (1, '{"messages":[{"role":"user","content":"hi <|end|>"},{"role":"assistant","content":"yo"}]}'),
        (2, '{"conversations":[{"value":"hi <|end|>","from":"human"},{"from":"gpt","value":"yo"}]}'),
        (3, '{"prompt":"hi <|end|>","completion":"yo"}'),
        (4, '{"output":"yo","instruction":"hi <|end|>"}'),
        (5, '{"system":"s","prompt":null,"completion":"yo"}'),
        (6, None),
        (7, '{"messages":[]}'),
    ]
    df = spark.createDataFrame(records, "conv_id long, record string")
    rows = {r.conv_id: r for r in chat_format.read_formatted(chat_format.format_records(df)).collect()}
    for i in (1, 2, 3, 4):
        assert [tuple(t) for t in rows[i].turns] == [("user", "hi <|end|>"), ("assistant", "yo")] and rows[i].learned == "yo"
    assert [tuple(t) for t in rows[5].turns] == [("system", "s"), ("user", ""), ("assistant", "yo")]
    assert rows[6].turns == [] and rows[7].turns == []
    unknown = spark.createDataFrame([(1, '{"question":"?"}')], df.schema)
    with pytest.raises(Exception, match="no layout has the fields question"):
        chat_format.format_records(unknown).collect()
