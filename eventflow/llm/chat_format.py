"""Chat records of many layouts as training text with a loss mask.

Sources store conversations differently: lists of messages, prompt and completion, instruction
and output. A record's layout is recognised by a fingerprint of the field paths it has, and a
table of mappings says for each fingerprint which fields hold the turns. The turns are then
written in one template, with spans that mark what a model should learn to say.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.storage import saved
from eventflow.llm.words import pieces

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"

# How control strings of common chat templates begin and go on: <|name|>, <s>, [INST], <<SYS>>.
_CONTROL = r"(\||/?s>|/?INST\]|</?SYS>>)"
_BARE = re.compile(rf"([<\[])(\\*){_CONTROL}")
_ESCAPED = re.compile(rf"([<\[])\\(\\*){_CONTROL}")


def escape(text: str) -> str:
    """Break control strings in ``text`` with a backslash; one that is broken already gets
    one more, so ``unescape`` gives back every text exactly."""
    return _BARE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


@dataclass(frozen=True)
class Layout:
    """Where a layout keeps its turns: either a list (``turns``) whose elements have a role and
    a text field, or single fields, each with its role. ``optional`` fields may be missing."""

    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()
    optional: tuple[str, ...] = ()
    roles: dict[str, str] = field(default_factory=dict, hash=False)

    def fingerprints(self) -> Iterator[int]:
        if self.turns:
            yield fingerprint({f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"})
            return
        needed = {name for name, _ in self.fields} - {*self.optional}
        for n in range(len(self.optional) + 1):
            for more in combinations(self.optional, n):
                yield fingerprint(needed | {*more})

    def read(self, record: dict) -> list[tuple[str, str]]:
        if self.turns:
            return [(self.roles.get(t[self.role], t[self.role]) or "", t[self.text] or "") for t in record[self.turns]]
        return [(role, record[name] or "") for name, role in self.fields if name in record]


LAYOUTS = [
    Layout(turns="messages", role="role", text="content"),
    Layout(turns="conversations", role="from", text="value", roles={"human": "user", "gpt": "assistant"}),
    Layout(fields=(("system", "system"), ("prompt", "user"), ("completion", "assistant")), optional=("system",)),
    Layout(fields=(("system", "system"), ("instruction", "user"), ("output", "assistant")), optional=("system",)),
]


def paths(value, at: str = "") -> set[str]:
    """Paths of all plain values in a record, list elements under a common one."""
    if isinstance(value, dict):
        return set().union(*(paths(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(paths(v, f"{at}[]") for v in value))
    return {at}


def fingerprint(names: set[str]) -> int:
    return xxhash.xxh64_intdigest("\n".join(sorted(names)))


class UnknownLayout(ValueError):
    """A record whose fields no layout describes."""


def format_records(records: DataFrame, layouts: list[Layout] = LAYOUTS, learn: str = "assistant") -> DataFrame:
    """``conv_id`` and JSON ``record`` -> ``conv_id``, ``formatted`` and ``loss``: the spans (in
    code points) of the texts whose role is ``learn``. Null roles and texts are empty, and so
    is what a null record gives. A record of no known layout is an error that names its
    fields."""
    known = {print_: layout for layout in layouts for print_ in layout.fingerprints()}
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def formatted(text: str | None) -> tuple[str, list[dict]]:
        record = json.loads(text) if text is not None else {}
        found = paths(record)
        if not found:  # no fields, or an empty list of turns
            return "", []
        layout = known.get(fingerprint(found))
        if layout is None:
            raise UnknownLayout(f"no layout has the fields {', '.join(sorted(found))}")
        out, loss, size = [], [], 0
        for role, said in layout.read(record):
            head, body = f"{START}{escape(role)}{TEXT}", escape(said)
            size += len(head)
            if role == learn:
                loss.append({"start": size, "end": size + len(body)})
            out += [head, body, END]
            size += len(body) + len(END)
        return "".join(out), loss

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "record"):
            texts, spans = zip(*map(formatted, batch["record"].to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(texts, pa.string()), pa.array(spans, pa.list_(span))], ["conv_id", "formatted", "loss"]
            )

    return records.select("conv_id", "record").mapInArrow(run, "conv_id long, formatted string, loss array<struct<start:long,end:long>>")


def read_formatted(chats: DataFrame) -> DataFrame:
    """``conv_id``, the ``turns`` (role and text) that a formatted text holds, ``learned`` (all
    text under the loss mask, without escapes) and ``formatted_chars``."""
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "formatted"):
            texts = batch["formatted"].to_pylist()
            turns = [[dict(zip(("role", "text"), map(unescape, part.split(TEXT)))) for part in text[len(START) :].split(END + START)] if text else [] for text in texts]
            for found in turns:
                if found:
                    found[-1]["text"] = found[-1]["text"].removesuffix(END)
            learned = ["".join(unescape(text[s["start"] : s["end"]]) for s in spans) for text, spans in zip(texts, batch["loss"].to_pylist())]
            columns = [pa.array(turns, pa.list_(turn)), pa.array(learned, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *columns], ["conv_id", "turns", "learned", "formatted_chars"])

    return chats.mapInArrow(run, "conv_id long, turns array<struct<role:string,text:string>>, learned string, formatted_chars long")


def format_report(records: DataFrame) -> DataFrame:
    """Format the records, read the result back, and state what it holds: turns, a digest of
    them, and the length and digest of what a model learns from."""
    chats = read_formatted(saved(format_records(records), "chats"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
