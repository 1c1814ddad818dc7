"""Finding personal data in texts, also where it is disguised.

Plain e-mail addresses, IP addresses, card and phone numbers are found by patterns. Disguised
ones ("jane (at) example dot com", "plus four four ...", letters of other alphabets that look
alike) are first rewritten in plain form by a transducer. It notes which source characters each
rewritten one stands for, so that what the same patterns then find is reported, and removed, at
its place in the original text.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.words import pieces

KINDS = ["email", "ip", "card", "phone"]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# None of these begins inside a run of digits that was tried from its start already.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

# Letters of the Cyrillic and Greek alphabets that look like these Latin ones.
_LOOK_ALIKE = dict(
    zip("АВЕКМНОРСТУХЅІЈавекмнорстухѕіјһԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧονρ", "ABEKMHOPCTYXSIJabekmhopctyxsijhdqwABEZHIKMNOPTYXovp", strict=True)
)


def _restyled() -> dict[str, str]:
    """ASCII characters in another style: bold, double-struck, full-width and so on."""
    forms = ((chr(c), unicodedata.decomposition(chr(c)).split()) for c in range(128, 0x20000))
    return {sign: chr(int(form[1], 16)) for sign, form in forms if len(form) == 2 and form[0] in ("<font>", "<wide>") and int(form[1], 16) < 128}



_PLAIN = (
    _LOOK_ALIKE
    | {chr(c): str(unicodedata.decimal(chr(c))) for c in range(128, 0x20000) if chr(c).isdecimal()}
    | _restyled()
    | dict.fromkeys("​‌‍⁠﻿­", "")  # invisible
)
_DIGITS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}
_DIGIT = "|".join(_DIGITS)
_OPEN, _CLOSE = r"\s{0,3}[\[({<]\s{0,3}", r"\s{0,3}[\])}>]\s{0,3}"
_DOT = rf"{_OPEN}(?:dot|\.){_CLOSE}|\s{{1,3}}dot\s{{1,3}}(?=[a-z0-9])"
# Characters beyond U+FFFF apart, since a class that holds some of them is searched slowly.
_SIGNS = "".join(re.escape(c) for c in _PLAIN if c < "\U00010000")
_FAR_SIGNS = "".join(c for c in _PLAIN if c >= "\U00010000")
_DISGUISE = re.compile(
    rf"(?P<sign>[{_SIGNS}]|[{_FAR_SIGNS}])"
    rf"|(?P<at>{_OPEN}at{_CLOSE}|(?<=[a-z0-9])\s{{1,3}}at\s{{1,3}}(?=[a-z0-9-]{{1,63}}(?:{_DOT})))"
    rf"|(?P<dot>{_DOT})"
    rf"|(?P<plus>\bplus\s{{1,3}}(?=(?:{_DIGIT})\b))"
    rf"|(?P<digit>\b(?:{_DIGIT})\b)",
    re.IGNORECASE,
)
# A text without any of these holds no disguise that could matter; a spelled digit does only
# next to another digit, on either side. They run over lower-cased text with a space before it,
# and begin with few characters, to pass quickly over the rest.
_FOREIGN_HINTS = [re.compile(f"[{_SIGNS}]"), re.compile("[\U00010000-\U0001ffff]")]
_HINTS = [
    re.compile(r"[\[({<]\s{0,3}(?:at|dot|\.)\s{0,3}[\])}>]"),
    re.compile(r"\sdot\s"),
    re.compile(rf"\W(?:{_DIGIT})[\s().-]+(?:[0-9]|(?:{_DIGIT})\b)"),
    re.compile(rf"[0-9][\s().-]+(?:{_DIGIT})\b"),
]

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            yield start, 0, done
        at = text.find("@", max(done, at + 1))


def _luhn(digits: str) -> bool:
    double = "0246813579"
    return (sum(map(int, digits[-1::-2])) + sum(int(double[int(d)]) for d in digits[-2::-2])) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly, in order. Those of one kind don't overlap."""
    spans = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and _luhn(digits):
                spans.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def undisguised(text: str) -> tuple[str, list[int], list[int], list[int]]:
    """``text`` in plain form as runs: where each run starts in the plain text, and the start
    and end of the source characters it stands for. Runs are copies or replacements."""
    out, plain, start, end = [], [], [], []
    size = done = 0

    def add(piece: str, a: int, b: int) -> None:
        nonlocal size
        if piece:
            out.append(piece)
            plain.append(size)
            start.append(a)
            end.append(b)
            size += len(piece)

    for m in _DISGUISE.finditer(text):
        add(text[done : m.start()], done, m.start())
        kind = m.lastgroup
        new = _PLAIN[m[0]] if kind == "sign" and m[0] in _PLAIN else {"at": "@", "dot": ".", "plus": "+"}.get(kind)
        add(_DIGITS.get(m[0].lower(), m[0]) if new is None else new, m.start(), m.end())
        done = m.end()
    add(text[done:], done, len(text))
    return "".join(out), plain, start, end


def may_hold_disguise(text: str) -> bool:
    """False only if the plain form of ``text`` shows no more identifiers than the text."""
    lower = f" {text.lower()}"
    return not text.isascii() and any(hint.search(text) for hint in _FOREIGN_HINTS) or any(hint.search(lower) for hint in _HINTS)


def disguised_spans(text: str, known: list[Span]) -> list[Span]:
    """Identifiers that only the plain form of ``text`` shows, at their source positions."""
    if not may_hold_disguise(text):
        return []
    plain, at, start, end = undisguised(text)
    found = []
    for a, kind, b in plain_spans(plain):
        i, j = bisect_right(at, a) - 1, bisect_right(at, b - 1) - 1
        copied = lambda k: (at[k + 1] if k + 1 < len(at) else len(plain)) - at[k] == end[k] - start[k]
        first = start[i] + (a - at[i] if copied(i) else 0)
        last = start[j] + (b - at[j]) if copied(j) else end[j]
        if not any(k == kind and s <= first and last <= e for s, k, e in known):
            found.append((first, kind, last))
    return found


def find_personal_data(docs: DataFrame, name: str, text: str = "text") -> DataFrame:
    """``docs`` with an array ``name`` of identifiers found: ``start`` and ``end`` in code
    points, ``kind``, and ``plain``, false for disguised ones. Ordered by start, then by kind
    as in ``KINDS``. A null text has none."""
    span = pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64()), ("plain", pa.bool_())])
    schema = docs.withColumn(name, F.lit(None).cast("array<struct<start:long,kind:string,end:long,plain:boolean>>")).schema

    def spans_of(value: str | None) -> list[dict]:
        known = plain_spans(value or "")
        spans = [(*s, True) for s in known] + [(*s, False) for s in disguised_spans(value or "", known)]
        return [{"start": a, "kind": KINDS[k], "end": b, "plain": p} for a, k, b, p in sorted(spans)]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            found = pa.array([spans_of(v) for v in batch[text].to_pylist()], pa.list_(span))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, name])

    return docs.mapInArrow(find, schema)


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every identifier in ``text`` replaced by its kind in brackets, such as
    ``[email]``; where several overlap, one stands for all. ``n_chars``, if there is such a
    column, follows the text. A null text stays null."""
    kinds = docs.schema

    def replaced(value: str | None) -> str | None:
        known = plain_spans(value or "")
        out, done = [], 0
        for a, kind, b in sorted(known + disguised_spans(value or "", known)):
            if a >= done:
                out += [value[done:a], f"[{KINDS[kind]}]"]
            done = max(done, b)
        return value if not out else "".join([*out, value[done:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = pa.array([replaced(v) for v in batch["text"].to_pylist()], pa.string())
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), texts.cast(batch.schema.field(at).type))

    redacted = docs.mapInArrow(run, kinds)
    return redacted.withColumn("n_chars", F.length("text").cast(kinds["n_chars"].dataType)) if "n_chars" in docs.columns else redacted


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how many plain identifiers of each kind it holds, a digest of their
    places, and the places of all identifiers, disguised ones too."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, "spans").drop("text")
    plain = F.filter("spans", lambda s: s["plain"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
