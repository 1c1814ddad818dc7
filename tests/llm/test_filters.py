"""Benchmark passages and personal data, with invented texts and identifiers."""

import random
import re

import pytest
from pyspark.sql import functions as F

from eventflow.llm import decontamination, personal_data


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_windows_found(spark, docs):
    docs = docs.withColumn("places", F.lit(1)).withColumn("n_hit", F.lit("mine"))
    items = [(1, " ".join("the of and to in a is that for it as was".split())), (2, "One, TWO three!"), (3, "word"), (4, None), (5, "..."), (2, "x y"), (None, "no id")]
    windows = {}
    for item, text in items:
        found = words(text)
        for i in range(len(found) - min(len(found), 10) + 1) if found else ():
            windows.setdefault(tuple(found[i : i + 10]), set()).add(item)
    expected = []
    for r in docs.collect():
        text, hit, ids = words(r.text), set(), set()
        for window, owners in windows.items():
            for i in range(len(text) - len(window) + 1):
                if tuple(text[i : i + len(window)]) == window:
                    hit |= {*range(i, i + len(window))}
                    ids |= owners - {None}
        expected.append((r.doc_id, len(text), len(hit), sorted(ids)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_windows(docs, benchmark)
    rows = [tuple(r) for r in found.select("doc_id", "n_words", "n_hit", "item_ids").collect()]
    assert sorted(rows, key=repr) == sorted(expected, key=repr)
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(repr(r.doc_id) for r in kept.collect()) == sorted(repr(e[0]) for e in expected if not e[2])
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


@pytest.mark.parametrize(
    "text, found",
    [
        ("a.b@c.example x@y z@q.example.", ["a.b@c.example", "z@q.example"]),
        ("10.0.0.1 256.1.1.1 1.2.3.4.5", ["10.0.0.1", "1.2.3.4"]),
        ("4111 1111 1111 1111 and 4111 1111 1111 1112", ["4111 1111 1111 1111"]),
        ("+44 (20) 7946 0958, +1 23", ["+44 (20) 7946 0958"]),
        ("jane (at) c dot example now", ["jane (at) c dot example"]),
        ("jane at c dot example", ["jane at c dot example"]),
        ("meet me at c.example, dot", []),
        ("jоhn@exаmple.org", ["jоhn@exаmple.org"]),
        ("call plus four four two zero seven nine four six zero nine five eight", ["plus four four two zero seven nine four six zero nine five eight"]),
        ("pay 4111 1111 1111 111 one", ["4111 1111 1111 111 one"]),
        ("four 111 1111 1111 1111", ["four 111 1111 1111 1111"]),
        ("192.168.1.one", ["192.168.1.one"]),
        ("+one(212)5550123", ["+one(212)5550123"]),
        ("тom@example.org", ["тom@example.org", "om@example.org"]),
        ("pay 𝟒111 1111 1111 111𝟏", ["𝟒111 1111 1111 111𝟏"]),
        ("x" * 9 + "1" * 200_000 + ".2.3.4", []),
        ("+1" * 100_000 + " a@b.example", ["a@b.example"]),
        ("", []),
    ],
)
def test_identifiers(text, found):
    plain = personal_data.plain_spans(text)
    spans = sorted(plain + personal_data.disguised_spans(text, plain))
    assert [text[a:b] for a, _, b in spans] == found


def test_no_disguise_is_passed_over(monkeypatch):
    """Texts skipped without a closer look hold nothing that one would find."""
    draw, texts = random.Random(4), []
    # Invented identifiers, with some parts written in another way.
    known = ["4111 1111 1111 1111", "4111-1111-1111-1111", "192.168.1.1", "+1 (212) 555-0123", "+44 20 7946 0958", "jane.one@two.example"]
    spelled = "zero one two three four five six seven eight nine".split()
    for _ in range(20000):
        text, share = draw.choice(known), draw.choice([0.05, 0.2, 1])
        for i, word in enumerate(spelled):
            text = re.sub(str(i), lambda m: f"~{draw.choice([word, word.upper()])}~" if draw.random() < share else m[0], text)
        text = re.sub("~+", lambda m: draw.choice(" -") if len(m[0]) > 1 else "", text)
        text = re.sub(r"(?<=[a-zA-Z])(?=\d)|(?<=\d)(?=[a-zA-Z])", lambda m: draw.choice(" -"), text)
        text = text.replace("@", draw.choice(["@", " at ", "(at)", "< AT >"])).replace(".", draw.choice([".", " dot ", "[.]", "{ Dot }"]))
        texts.append(draw.choice(["", "", "call ", "(", "no:", "x\n"]) + text + draw.choice(["", ".", ") or so"]))
    spans = lambda: [personal_data.disguised_spans(t, personal_data.plain_spans(t)) for t in texts]
    quick = spans()
    monkeypatch.setattr(personal_data, "may_hold_disguise", lambda text: True)
    assert quick == spans()
    assert sum(map(bool, quick)) > len(texts) / 4


def test_redaction(spark):
    rows = [(1, "mail a@b.example or ten", 23), (2, None, None), (3, "clean", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    assert sorted(map(tuple, personal_data.redact(docs).collect())) == [(1, "mail [email] or ten", 19), (2, None, None), (3, "clean", 5)]
