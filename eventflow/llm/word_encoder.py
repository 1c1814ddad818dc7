"""Token ids of many texts from a tokenizer that works word by word.

Natural text repeats its words, so each distinct one is encoded once and its ids are reused.
That needs a tokenizer that drops white space and never joins words across it, such as BPE
with word ends; ``WordEncoder`` refuses others.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_KNOWN_WORDS = 1 << 20  # kept in a worker's memory; the table starts afresh beyond
_MARKS = ".,;:!?"  # end words, and are tokens of their own


class WordEncoder:
    """With ``markers_as_text``, special tokens spelled out in a text, such as ``<|endoftext|>``,
    are encoded like any other characters, so that no text can hold their ids."""

    def __init__(self, path: str, markers_as_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = markers_as_text
        plain = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        if plain(" one\n two") != plain("one") + plain("two"):
            raise ValueError(f"{path} doesn't encode texts word by word")
        self.folds_case = plain("ONE Two") == plain("one two")
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = pc.ascii_lower(pa.array(added, pa.string())).to_pylist()
        suffix = json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix")
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if suffix:
            self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        # Whether marks behind a word can be encoded apart from it.
        self.parts_marks = all(plain(f"one{m}") == plain("one") + plain(m) for m in (*_MARKS, _MARKS))
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Encode words not seen before, those with marks behind them in two parts."""
        stems = [w.rstrip(_MARKS) if self.parts_marks else w for w in words]
        whole = [a and len(s) < len(w) for a, s, w in zip(self._alphabetic(stems), stems, words)]
        parted = [(w, s, w[len(s) :]) for w, s, split in zip(words, stems, whole) if split]
        new = {w for w, split in zip(words, whole) if not split}.union(*((s, marks) for _, s, marks in parted))
        self._encode_words([w for w in new if w not in self.known])
        self.known.update((w, self.known[s] + self.known[marks]) for w, s, marks in parted)

    @staticmethod
    def _alphabetic(words: list[str]) -> list[bool]:
        return pc.utf8_is_alpha(pa.array(words, pa.large_string())).to_pylist()

    def _encode_words(self, words: list[str]) -> None:
        """A word of letters only has a single word end among its tokens, so such words are
        encoded in one text and told apart by those ends; the others one by one."""
        alphabetic = self._alphabetic(words)
        together = [w for w, a in zip(words, alphabetic) if a]
        alone = [w for w, a in zip(words, alphabetic) if not a]
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(together)], add_special_tokens=False)[0].ids, np.uint32)
        ends = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
        if len(ends) == len(together):
            data, begin = ids.tobytes(), 0
            for word, end in zip(together, ends.tolist()):
                self.known[word] = data[begin:end]
                begin = end
        else:
            alone = words
        encoded = self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)
        self.known.update(zip(alone, (np.array(e.ids, np.uint32).tobytes() for e in encoded)))

    def _folded(self, words: pa.Array) -> pa.Array:
        """The words in lower case, if case makes no difference to their ids. It does in added
        tokens, which are matched as they are written, so words that hold one in any case stay."""
        if not self.folds_case:
            return words
        folded = pc.ascii_lower(words)
        for token in self.added:
            folded = pc.if_else(pc.match_substring(folded, token), words, folded)
        return folded

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and each text's number of ids with
        that end. A null text is empty."""
        texts = pc.fill_null(texts, "")
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        words = split.flatten().dictionary_encode()
        distinct = self._folded(words.dictionary).to_pylist()
        if len(self.known) > MAX_KNOWN_WORDS:
            self.known.clear()
        new = list({w for w in distinct if w not in self.known})
        if new:
            self._learn(new)
        parts = [self.known[w] for w in distinct]
        # One more "word", the end id, closes every text.
        flat = np.frombuffer(b"".join([*parts, np.uint32(end_id).tobytes()]), np.uint32)
        size = np.fromiter(map(len, [*parts, b"1234"]), np.int64, len(parts) + 1) // 4
        begin = np.cumsum(size) - size
        counts = np.asarray(pc.list_value_length(split), np.int64)
        closing = np.cumsum(counts + 1) - 1
        order = np.full(int(counts.sum()) + len(counts), len(parts), np.int64)
        inside = np.ones(len(order), bool)
        inside[closing] = False
        order[inside] = np.asarray(words.indices)
        lengths = size[order]
        stop = np.cumsum(lengths)
        ids = flat[np.arange(stop[-1] if len(stop) else 0) + np.repeat(begin[order] - (stop - lengths), lengths)]
        return ids, np.diff(np.r_[0, stop[closing]])


@lru_cache(maxsize=1)
def encoder(path: str, markers_as_text: bool = False) -> WordEncoder:
    """The encoder of this worker process; its tasks share the words it knows."""
    return WordEncoder(path, markers_as_text)
