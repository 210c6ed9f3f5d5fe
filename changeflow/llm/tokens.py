"""Token ids of whole texts, with the ids of known words remembered."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from changeflow.llm.common import text_slices

TOKENIZER_FILE = "byte_bpe_50k.json"
WORDS_KEPT = 1_000_000
LONG_TEXT = 4_000_000
MARKS = ".,;:!?"  # often the only difference between two words


def tokenizer_spec(path: str | None = None) -> str:
    """The tokenizer's definition, read once by the driver and sent with the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
              encoding="utf-8") as f:
        return f.read()


class Encoder:
    """Encodes texts as the tokenizer does, but each distinct word only once.

    A byte-level tokenizer never joins a word with the space after it, so a text
    is the sequence of its space-separated words, and a word's ids do not depend
    on its neighbours. Texts with a space beside other white space or with an
    added token such as ``<|endoftext|>``, and other kinds of tokenizer, are
    encoded whole.
    """

    def __init__(self, spec: str, words_kept: int = WORDS_KEPT):
        self.words_kept = words_kept
        config = json.loads(spec)
        self.tokenizer = Tokenizer.from_str(spec)
        added = config.get("added_tokens") or []
        self.added = [t["content"] for t in added]
        joins_words = any(t["rstrip"] or len(t["content"].split()) > 1 for t in added)
        split = config.get("pre_tokenizer") or {}
        self.by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                        and not split.get("add_prefix_space") and not config.get("normalizer")
                        and not joins_words)
        vocab = self.tokenizer.get_vocab()
        self.opens_word = np.zeros(max(vocab.values()) + 1, bool)
        self.opens_word[[i for t, i in vocab.items() if t.startswith("Ġ")]] = True
        ends = zip(MARKS, self._whole(list(MARKS)))
        self.marks = {m: int(ids[0]) for m, ids in ends if len(ids) == 1}
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.begin = np.zeros(1 << 14, np.int64)  # begin[i]..begin[i + 1]: ids of word i
        self.words = 0

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32)
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _add(self, words: list[str], ids: np.ndarray, first: np.ndarray) -> None:
        """Remembers ``words``, whose ids begin at the places ``first`` of ``ids``."""
        at, n = self.begin[self.words], self.words + len(words)
        while at + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while n + 1 > len(self.begin):
            self.begin = np.concatenate([self.begin, np.zeros_like(self.begin)])
        self.ids[at:at + len(ids)] = ids
        self.begin[self.words:n] = first + at
        self.begin[n] = at + len(ids)
        self.number.update(zip(words, range(self.words, n)))
        self.words = n

    def _ids_of(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the numbered words in a row, and where each word's ids end."""
        length = np.where(word < 0, 0, self.begin[word + 1] - self.begin[word])
        end = np.cumsum(length)
        at = np.arange(length.sum()) + np.repeat(self.begin[word] - end + length, length)
        return self.ids[at], end

    def _learn(self, words: set[str]) -> None:
        unsafe = [w for w in words if not w or w[0].isspace()]
        self.number.update(dict.fromkeys(unsafe, -1))
        ended = [w for w in words if w[-1:] in self.marks and w[:-1].isalpha()]
        plain = words.difference(unsafe, ended)
        plain = list(plain.union({w[:-1] for w in ended}.difference(self.number)))
        for k in range(0, len(plain), 2000):
            some = plain[k:k + 2000]
            ids, = self._whole([" " + " ".join(some)])
            first = np.flatnonzero(self.opens_word[ids])
            if len(first) != len(some):
                each = self._whole([" " + w for w in some])
                ids, first = np.concatenate(each), np.cumsum([0, *map(len, each[:-1])])
            self._add(some, ids, first)
        if ended:  # letters and the mark after them are encoded apart
            stems, end = self._ids_of(np.array([self.number[w[:-1]] for w in ended]))
            marks = np.array([self.marks[w[-1]] for w in ended], np.uint32)
            self._add(ended, np.insert(stems, end, marks),
                      np.append(0, end[:-1]) + np.arange(len(ended)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """One array of ids for each text."""
        if not self.by_word:
            return self._whole(texts)
        if any(len(t) > LONG_TEXT for t in texts):
            return [np.concatenate([x for p in _parts(t) for x in self._encode([p])])
                    for t in texts]
        return self._encode(texts)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        odd = {i for i, t in enumerate(texts) if any(a in t for a in self.added)}
        split = [[""] if i in odd else t.split(" ") for i, t in enumerate(texts)]
        heads = self._whole([p.pop(0) for p in split])
        new = set().union(*split).difference(self.number)
        if len(self.number) + len(new) > self.words_kept:
            self._forget()
            new = set().union(*split)
        self._learn(new)
        sizes = np.array([len(p) for p in split])
        word = np.fromiter(map(self.number.__getitem__, chain.from_iterable(split)), np.int64,
                           sizes.sum())
        odd.update(np.repeat(np.arange(len(texts)), sizes)[word < 0].tolist())
        ids, end = self._ids_of(word)
        cuts = np.concatenate([[0], end])[np.concatenate([[0], np.cumsum(sizes)])]
        return [self._whole([t])[0] if i in odd else np.concatenate([heads[i], ids[cuts[i]:cuts[i + 1]]])
                for i, t in enumerate(texts)]


def _parts(text: str) -> Iterator[str]:
    """``text`` in parts of about LONG_TEXT characters, cut before a lone space between words."""
    at = 0
    while len(text) - at > LONG_TEXT:
        cut = text.find(" ", at + LONG_TEXT)
        while 0 < cut and (text[cut - 1].isspace() or text[cut + 1:cut + 2].isspace()):
            cut = text.find(" ", cut + 1)
        if cut < 0 or cut + 1 >= len(text):
            break
        yield text[at:cut]
        at = cut
    yield text[at:]


@lru_cache(maxsize=2)
def encoder(spec: str, words_kept: int) -> Encoder:
    """One encoder for each Python worker, with the words of its earlier tasks."""
    return Encoder(spec, words_kept)


def encoded(batches: Iterator[pa.RecordBatch], spec: str,
            words_kept: int = WORDS_KEPT) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of the batches with the ids of each row's whole text."""
    for part, texts in text_slices(batches):
        yield part, encoder(spec, words_kept).encode(texts)
