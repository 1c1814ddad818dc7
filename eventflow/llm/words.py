"""Words of whole texts as arrays: positions and 64-bit hashes, without a Python loop.

Texts come as Arrow string arrays, whose bytes lie in one buffer. Both word definitions used
here split at ASCII bytes only, so they work on UTF-8 bytes directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; a longer single text is handled alone.
PIECE_BYTES = 1 << 19

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

# Everything between white space, and runs of digits, letters and non-ASCII characters.
SPACED = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


@dataclass
class Words:
    """Words of several texts. ``first`` has, for each text and one past the last, the index
    of its first word; ``start`` and ``end`` are byte positions in ``data`` (lower-cased)."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end and each text's offset; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    size = int(offsets[-1] - offsets[0])
    data = np.frombuffer(texts.buffers()[2], np.uint8, size, int(offsets[0])) if size else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut between rows into pieces of about ``PIECE_BYTES`` of text."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), np.int64)
        piece = (np.cumsum(sizes) - sizes) // PIECE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), len(sizes)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def find_words(texts: pa.Array, kind: np.ndarray) -> Words:
    """Words of ``kind`` (``SPACED`` or ``ALPHANUMERIC``) after lower-casing A-Z."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    inside = kind[data]
    before = np.empty_like(inside)
    before[:1], before[1:] = False, inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    start = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:], after[:-1] = False, inside[1:]
    ends = offsets[1:]
    after[ends[ends > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, for positions below ``n``."""
    if len(_powers[0]) < n:
        n = max(n, 2 * PIECE_BYTES)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task."""
    up, down = _power_tables(len(words.data) + 1)
    sums = np.zeros(len(words.data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[words.data] * up[: len(words.data)], dtype=np.uint64, out=sums[1:])
    return mixed((sums[words.end] - sums[words.start]) * down[words.start])


class Counts:
    """Counts of 64-bit keys, gathered from many arrays; holds distinct keys only."""

    def __init__(self, pending: int = 1 << 20):
        self.keys, self.n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self._size, self._pending = 0, pending

    def add(self, keys: np.ndarray) -> None:
        keys = np.sort(keys)
        at = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
        found, n = keys[at], np.diff(np.r_[at, len(keys)])
        self._waiting.append((found, n))
        self._size += len(found)
        if self._size > max(self._pending, len(self.keys)):
            self._merge()

    def _merge(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self._waiting)])
        n = np.concatenate([self.n, *(c for _, c in self._waiting)])
        self._waiting, self._size = [], 0
        order = np.argsort(keys, kind="stable")
        keys, n = keys[order], n[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
        self.keys, self.n = keys[first], np.add.reduceat(n, first) if len(first) else n

    def __len__(self) -> int:
        """Keys held, some perhaps more than once."""
        return len(self.keys) + self._size

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        self._merge()
        return self.keys, self.n
