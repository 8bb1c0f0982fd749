"""Hashes of windows of words, for all windows of a text at once.

The words, joined by single blanks, are read as the digits of one long number to a base
modulo 2**64; any part of it is a difference of two running sums, so windows of any size
cost the same.  Equal windows have equal hashes in every text and on every machine.
"""

from __future__ import annotations

import numpy as np

_random = np.random.Generator(np.random.PCG64(20240607))
#: Two sets of digits give two independent hashes.
_DIGITS = _random.integers(1, 1 << 63, (2, 256), dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class _Powers:
    """Powers of a number modulo 2**64, as many as have been asked for."""

    def __init__(self, base: int):
        self.base, self.known = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.known) < n:
            step = np.uint64(pow(self.base, len(self.known), 1 << 64))
            self.known = np.concatenate([self.known, self.known * step])
        return self.known[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


def mixed(x: np.ndarray) -> np.ndarray:
    """``x`` with every bit depending on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes:
    """The words of a text (bytes without blanks), and the hashes of its windows."""

    def __init__(self, words: list[bytes], digits: int = 0):
        self.n_words = len(words)
        if not words:
            return
        joined = np.frombuffer(b" ".join(words), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        self._ends = np.cumsum(sizes + 1) - 1
        self._starts = self._ends - sizes
        self._sums = np.zeros(len(joined) + 1, np.uint64)
        np.cumsum(_DIGITS[digits][joined] * _UP.upto(len(joined)), out=self._sums[1:])
        self._shift = _DOWN.upto(len(joined))

    def windows(self, size: int) -> np.ndarray:
        """Hash of each ``size`` consecutive words; none where there are fewer words."""
        if self.n_words < size:
            return np.zeros(0, np.uint64)
        starts, ends = self._starts[:self.n_words - size + 1], self._ends[size - 1:]
        return mixed((self._sums[ends] - self._sums[starts]) * self._shift[starts])
