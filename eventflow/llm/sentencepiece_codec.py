"""SentencePiece ids of whole texts by a streaming Viterbi search, and texts from ids.

The search runs over a text once and keeps only what can still matter: the best path to each
position within reach of the longest piece. As soon as all these paths share a position, the
ids before it are final and leave the window, so memory doesn't grow with the text.

Pieces of a vocabulary never cross from one word into the next, nor often into the marks around
it, so every word's ids are final at its end. A word met before is not searched again.

A model that lists log probabilities (unigram) gives the most probable pieces. One that lists its
pieces in order of merging (BPE) gives those that merging leaves. Of these, two can only stand side
by side if merging their joint text leaves just these two, so the search passes over all other
neighbours, and one path to each position remains. Both are the ids that the model itself gives.

Null and empty texts have no ids; repeated rows are encoded each by itself.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventflow.llm.words import pieces

MAX_KNOWN_WORDS = 1 << 19  # kept in a worker's memory; the table starts afresh beyond
MAX_KNOWN_PAIRS = 1 << 18  # likewise, of neighbouring pieces
SPACE = "▁"
_LETTER, _OTHER = r"[^\W\d_⁰-₉¹²³]", rf"(?!{SPACE})[\W\d_⁰-₉¹²³]"
_UNKNOWN_PENALTY = 10.0  # below the least probable piece
_WINDOW = 64  # positions between two attempts to make ids final


class Vocabulary:
    """The pieces of a model with their log probabilities."""

    def __init__(self, model: str | None = None, proto: bytes | None = None):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model, model_proto=proto)
        size = self.model.get_piece_size()
        self.texts = [self.model.id_to_piece(i) for i in range(size)]
        self.bytes = {int(self.texts[i][1:-1], 16): i for i in range(size) if self.model.is_byte(i)}
        special = [self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i) for i in range(size)]
        scores = {i: self.model.get_score(i) for i in range(size) if not special[i]}
        self.merges = all(s == int(s) for s in scores.values())  # orders of merging are whole numbers
        self.pieces = {self.texts[i]: (s, i) for i, s in scores.items()}
        self.longest = max(map(len, self.pieces), default=1)
        self.fits = lru_cache(MAX_KNOWN_PAIRS)(self.may_follow)
        # Also the beginnings of pieces, so that a search stops where no piece goes on.
        self.prefixes = {text[:n]: (-math.inf, -1) for text in self.pieces for n in range(1, len(text))} | self.pieces
        self.unknown = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        inner = [text.lstrip(SPACE) for text in self.pieces]
        mixed = re.compile(f"{_LETTER}{_OTHER}|{_OTHER}{_LETTER}")
        # What no piece crosses: the start of a word, and often also the marks around it.
        self.parts = rf"{SPACE}*[^{SPACE}]+|{SPACE}+"
        if any(SPACE in text for text in inner):
            self.parts = r"(?s:.+)"
        elif not any(map(mixed.search, inner)):
            self.parts = rf"{SPACE}*(?:{_LETTER}+|(?:{_OTHER})+)|{SPACE}+"
        self.written = [text.replace(SPACE, " ").encode() for text in self.texts]
        for i in range(size):
            if special[i]:
                self.written[i] = b""
        for value, i in self.bytes.items():
            self.written[i] = bytes([value])
        self.written[self.model.unk_id()] = " ⁇ ".encode()

    def merge(self, text: str) -> list[str]:
        """What merging leaves of a short text: neighbours that form a piece become one, the piece
        with the highest score first, and of equal ones the leftmost."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.pieces.get(a + b, (-math.inf,))[0] for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -math.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def may_follow(self, before: int, after: int) -> bool:
        """Whether the piece ``after`` can stand behind ``before`` (-1: behind no piece)."""
        texts = [self.texts[i] for i in (before, after) if i >= 0]
        return not self.merges or self.merge("".join(texts)) == texts

    def spell(self, char: str) -> list[int]:
        """Ids for a character that no piece holds: its bytes, if the model has them."""
        codes = char.encode()
        return [self.bytes[b] for b in codes] if all(b in self.bytes for b in codes) else [self.model.unk_id()]


def search(text: str, vocabulary: Vocabulary) -> Iterator[list[int]]:
    """The most probable pieces of a normalised text that may stand side by side, in runs, each as
    soon as it is final. Of equally probable paths the one with the longer last piece is taken."""
    fits = vocabulary.fits
    go_on, single, unknown = vocabulary.prefixes.get, vocabulary.pieces, vocabulary.unknown
    size, unreached = len(text), -math.inf
    # For each position from ``final`` on: the best path's log probability, and where its last
    # piece starts and which it is.
    score, start, piece, final = [0.0], [0], [-1], 0
    for begin in range(0, size, _WINDOW):
        stop = min(begin + _WINDOW, size)
        more = min(stop + vocabulary.longest, size) + 1 - final - len(score)
        score += [unreached] * more
        start += [0] * more
        piece += [-1] * more
        for at in range(begin, stop):
            so_far, before = score[at - final], piece[at - final]
            for end in range(at + 1, size + 1):
                found = go_on(text[at:end])
                if found is None:
                    break
                total = so_far + found[0]
                if total > score[end - final] and fits(before, found[1]):
                    score[end - final], start[end - final], piece[end - final] = total, at, found[1]
            if text[at] not in single and so_far + unknown > score[at + 1 - final]:
                score[at + 1 - final], start[at + 1 - final], piece[at + 1 - final] = so_far + unknown, at, -1
        # Follow all surviving paths back until they share a position.
        alive = {p for p in range(stop, final + len(score)) if score[p - final] > unreached}
        while len(alive) > 1:
            last = max(alive)
            alive.remove(last)
            alive.add(start[last - final])
        (shared,) = alive
        ids, at = [], shared
        while at > final:
            known, at_ = piece[at - final], start[at - final]
            ids += [known] if known >= 0 else reversed(vocabulary.spell(text[at_:at]))
            at = at_
        if ids:
            yield ids[::-1]
        del score[: shared - final], start[: shared - final], piece[: shared - final]
        final = shared


class Codec(dict):
    """Encodes texts; as a mapping it holds the ids of the words met so far, as bytes."""

    def __init__(self, model: str | None = None, proto: bytes | None = None):
        super().__init__()
        self.vocabulary = Vocabulary(model, proto)
        self.word = re.compile(self.vocabulary.parts)

    def __missing__(self, word: str) -> bytes:
        ids = np.fromiter((i for run in search(word, self.vocabulary) for i in run), np.int32).tobytes()
        if len(word) <= 64:
            if len(self) >= MAX_KNOWN_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of ``text``; none for a null or empty one."""
        words = self.word.findall(self.vocabulary.model.normalize(text or ""))
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The normalised text of ``ids``, without the space the model puts before it."""
        text = b"".join(map(self.vocabulary.written.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if text[:1] == " " else text


@lru_cache(maxsize=1)
def codec_of(model: str) -> Codec:
    """The codec of this worker process; its tasks share the words it knows."""
    return Codec(model)


def encode(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, its ``ids``, their number ``n_tokens``, and ``restored``: whether decoding
    them gives back the text exactly. Null and empty texts have no ids and are restored as
    empty ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(model)
        for batch in pieces(batches):
            texts = batch["text"].to_pylist()
            ids = [codec.encode(text) for text in texts]
            same = [codec.decode(i) == (text or "") for i, text in zip(ids, texts)]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            values = pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32))
            columns = [batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends), values), pa.array(np.diff(ends).astype(np.int64)), pa.array(same)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "n_tokens", "restored"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, n_tokens long, restored boolean")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as SentencePiece ids."""
    return encode(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
