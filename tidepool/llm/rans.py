"""A static range coder for token ids: one frequency table, many interleaved lanes.

A block's ids are dealt out to lanes in turn, and each lane is an asymmetric numeral
system of its own: a 64-bit state that gives off 32-bit words.  All lanes take a step at
once in NumPy.  The states at a block's end are the checkpoint that decoding starts from,
so any block can be read without the others.
"""

from __future__ import annotations

import numpy as np

#: Frequencies add up to 2**SCALE_BITS.
SCALE_BITS = 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)
_MASK = np.uint64((1 << SCALE_BITS) - 1)


def quantise(counts: np.ndarray) -> np.ndarray:
    """Frequencies in proportion to ``counts``, at least 1 where there is a count, with the fixed sum."""
    total, whole = int(counts.sum()), 1 << SCALE_BITS
    if not total:
        return np.zeros(len(counts), np.int64)
    seen = counts > 0
    if seen.sum() > whole:
        raise ValueError(f"more than {whole} different ids")
    freq = np.where(seen, np.maximum(counts * (whole / total), 1).astype(np.int64), 0)
    order = np.argsort(-freq, kind="stable")
    while (rest := whole - int(freq.sum())):
        if rest > 0:
            freq[order[0]] += rest
        else:
            spare = np.minimum(freq[order] - 1, np.maximum(freq[order] // 8, 1)).clip(0)
            take = np.minimum(spare, np.maximum(-rest - (np.cumsum(spare) - spare), 0))
            freq[order] -= take
    return freq


class RangeCoder:
    """Encodes and decodes blocks of ids with the frequencies of :func:`quantise`."""

    def __init__(self, freq: np.ndarray):
        self.freq = freq.astype(np.uint64)
        self.start = (np.cumsum(freq) - freq).astype(np.uint64)
        self.symbols = np.repeat(np.arange(len(freq), dtype=np.int64), freq)

    @staticmethod
    def lanes(n: int) -> int:
        """Lanes of a block of ``n`` ids: enough for fast steps, few enough for small checkpoints."""
        return max(1, min(2048, n // 64))

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The checkpoint and the words of one block."""
        n, lanes = len(ids), self.lanes(len(ids))
        state = np.full(lanes, _LOW, np.uint64)
        words: list[np.ndarray] = []
        for at in range((n - 1) // lanes * lanes, -1, -lanes) if n else ():
            step = ids[at:at + lanes]
            x, f = state[:len(step)], self.freq[step]
            full = x >= (f << np.uint64(63 - SCALE_BITS))
            words.append(x[full].astype("<u4"))
            x = np.where(full, x >> _WORD, x)
            high = x // f
            state[:len(step)] = (high << _SCALE) + (x - high * f) + self.start[step]
        return state.astype("<u8").tobytes(), b"".join(w.tobytes() for w in reversed(words))

    def decode(self, n: int, checkpoint: bytes, words: bytes) -> np.ndarray:
        """The ``n`` ids of a block."""
        state, stream = np.frombuffer(checkpoint, "<u8").copy(), np.frombuffer(words, "<u4").astype(np.uint64)
        ids, lanes, read = np.empty(n, np.int64), len(state), 0
        for at in range(0, n, lanes):
            x = state[:min(lanes, n - at)]
            slot = x & _MASK
            step = self.symbols[slot]
            ids[at:at + len(step)] = step
            x = self.freq[step] * (x >> _SCALE) + slot - self.start[step]
            low = np.flatnonzero(x < _LOW)
            x[low] = (x[low] << _WORD) | stream[read:read + len(low)]
            read += len(low)
            state[:len(step)] = x
        return ids
