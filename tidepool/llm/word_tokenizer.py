"""Token ids of whole texts, for which each distinct word is encoded once."""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: The id that ends each text.
END_ID = 0
#: Words that a Python worker remembers; it starts anew beyond them.
REMEMBERED = 800_000


class _SpacesMeet(Exception):
    """A text has white space where two spaces may belong together."""


class _Numbers(dict):
    """Numbers of words, given out as words are asked for; number 0 is the end of a text."""

    def __init__(self, new: list[str], size: list[int]):
        self._new, self._size = new, size

    def __missing__(self, word: str) -> int:
        if word in ("", " ") or word[0].isspace() and word[0] not in " \n":
            raise _SpacesMeet
        return self.add(word)

    def add(self, word: str) -> int:
        self._new.append(word)
        self._size[0] += 1
        self[word] = self._size[0]
        return self._size[0]


class WordTokenizer:
    """A byte-level BPE tokenizer that encodes each word once.

    Its pattern never joins characters across a blank that follows or precedes a
    non-blank the way a word does, so texts are cut there; the library encodes the words.
    """

    _cut = re.compile(r"(?<=\S)(?= )|(?= \S)").split

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        #: Bytes that each id stands for; the vocabulary writes every byte as one character.
        self._n_bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self._n_bytes[i] = len(token)
        self._forget()

    def _forget(self) -> None:
        self._new: list[str] = []
        self._n_known = [0]
        #: Words between single blanks and line ends, and the pieces of all other texts.
        self._words, self._pieces = _Numbers(self._new, self._n_known), _Numbers(self._new, self._n_known)
        self._ids = np.array([END_ID], "<u4")
        self._starts, self._sizes = np.zeros(1, np.int64), np.ones(1, np.int64)

    def _numbered(self, text: str) -> list[int]:
        """The numbers of the words of ``text``."""
        if "\0" not in text:
            try:  # a line end between two words is a word of its own
                return list(map(self._words.__getitem__, text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")))
            except _SpacesMeet:
                pass
        known, add = self._pieces.get, self._pieces.add
        return [known(piece) or add(piece) for piece in self._cut(text)]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, each text's followed by END_ID, and how many each text has with it."""
        if self._n_known[0] > REMEMBERED:
            self._forget()
        numbers, n_words = [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            if text:
                numbers += self._numbered(text)
            numbers.append(0)
            n_words[i] = len(numbers)
        if self._new:
            self._learn(self._new)
            self._new.clear()
        numbers = np.array(numbers, np.int64)
        sizes = self._sizes[numbers]
        ends = np.cumsum(sizes)
        places = np.repeat(self._starts[numbers] - ends + sizes, sizes) + np.arange(sizes.sum())
        return self._ids[places], np.diff(ends[n_words - 1], prepend=0)

    def _learn(self, words: list[str]) -> None:
        """Encode new ``words``: in one text those that follow a blank, and the ids' lengths tell where each one ends."""
        inner = np.array([w[:1] == " " and not w[-1].isspace() for w in words])
        joined = [w for w, i in zip(words, inner) if i]
        ids = np.array(self.tokenizer.encode_batch_fast(["".join(joined)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.cumsum(np.fromiter((len(w.encode()) for w in joined), np.int64, len(joined)))
        sizes = np.zeros(len(words), np.int64)
        sizes[inner] = np.diff(np.searchsorted(np.cumsum(self._n_bytes[ids]), ends) + 1, prepend=0)
        others = self.tokenizer.encode_batch_fast([w for w, i in zip(words, inner) if not i], add_special_tokens=False)
        others = [o.ids for o in others]
        sizes[~inner] = list(map(len, others))
        starts = np.zeros(len(words), np.int64)
        starts[inner] = np.cumsum(sizes[inner]) - sizes[inner]
        starts[~inner] = len(ids) + np.cumsum(sizes[~inner]) - sizes[~inner]
        self._starts = np.concatenate([self._starts, starts + len(self._ids)])
        self._sizes = np.concatenate([self._sizes, sizes])
        self._ids = np.concatenate([self._ids, ids, np.array(list(chain.from_iterable(others)), "<u4")])


_TOKENIZERS: dict[str, WordTokenizer] = {}


def ship_tokenizer(spark: SparkSession, path: str) -> str:
    """Send the tokenizer file at ``path`` to all executors; the name returned gives it to :func:`shipped_tokenizer`."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def shipped_tokenizer(name: str) -> WordTokenizer:
    """The tokenizer of a Python worker, built once."""
    if name not in _TOKENIZERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _TOKENIZERS[name] = WordTokenizer(SparkFiles.get(name))
    return _TOKENIZERS[name]
