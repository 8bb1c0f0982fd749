"""Find stretches of a text that repeat one phrase over and over, and cut them to a single turn.

A run is a stretch of words in which each word equals the one ``period`` words before it,
with no shorter period, at least LEAST_TURNS turns and LEAST_WORDS words long, and as long
as possible.  A run whose period lies between ``p`` and ``2 p`` overlaps itself, one period
on, in at least ``3 p`` words.  So one index of all sequences of ``3 p`` words for each
power of two finds every run: where such a sequence comes again at a distance from ``p``
to ``2 p``, the pair is a seed on the diagonal of that lag, and is extended word by word
as far as the words agree.  A sequence that long comes again no sooner than after the
run's period, hence each occurrence meets only the next one.

For each lag a table keeps how far its last extension reached, and seeds before that place
are not extended again.  Sequences that occur once are dropped from the longer indexes, so
ordinary text costs one or two of them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from tidepool.llm.text_columns import in_parts, with_text_columns

LEAST_TURNS, LEAST_WORDS = 4, 6

_RUN = "struct<start: long, length: long, period: long>"
_FOUND = f"n_words long, runs array<{_RUN}>, strongest_run {_RUN}, collapsed string"


def _longer(names: np.ndarray, shift: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of longer sequences, each made of one and of the one ``shift`` words after it.

    Equal sequences have equal names; those that occur once, or at the end, are named -1.
    Also gives the places of sequences that occur again, and where they do next.
    """
    places = np.flatnonzero((names[:-shift] >= 0) & (names[shift:] >= 0))
    pairs = names[places] * (len(names) + 1) + names[places + shift]
    order = np.argsort(pairs, kind="stable")
    places, again = places[order], np.diff(pairs[order]) == 0
    longer = np.full(len(names), -1, np.int64)
    if not again.any():
        return longer, places[:0], places[:0]
    recurs = np.concatenate([again, [False]]) | np.concatenate([[False], again])
    longer[places[recurs]] = np.cumsum(np.concatenate([[True], ~again]))[recurs]
    return longer, places[:-1][again], places[1:][again]


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many words ``a`` and ``b`` have in common before they first differ."""
    at, size, n = 0, 64, min(len(a), len(b))
    while at < n:
        differ = a[at:min(at + size, n)] != b[at:min(at + size, n)]
        if differ.any():
            return at + int(differ.argmax())
        at, size = at + size, 2 * size
    return n


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``start``, ``length`` and ``period`` of each run in ``words`` (numbers from 0, fewer than there are words), by start, then period."""
    runs, names, size = [], words, 1
    for shift in (1, 1):  # sequences of three words
        if len(words) <= size:
            return []
        names, first, following = _longer(names, shift)
        size += shift
    lag = 1
    while len(first):
        lags = following - first
        fits = (lags >= lag) & (lags < 2 * lag)
        order = np.lexsort((first[fits], lags[fits]))
        places, lags = first[fits][order], lags[fits][order]
        # Of seeds side by side on a diagonal only the first is new.
        new = np.concatenate([[True], (np.diff(places) != 1) | (np.diff(lags) != 0)])[:len(places)]
        covered: dict[int, int] = {}
        for place, period in zip(places[new].tolist(), lags[new].tolist()):
            if place < covered.get(period, 0):
                continue
            end = place + _agreeing(words[place:], words[place + period:])
            start = place - _agreeing(words[:place][::-1], words[:place + period][::-1])
            covered[period] = end
            if end + period - start >= max(LEAST_WORDS, LEAST_TURNS * period):
                runs.append((start, end + period - start, period))
        lag, shift = 2 * lag, size
        if len(words) <= shift:
            break
        names, first, following = _longer(names, shift)
        size += shift
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _describe(texts: list[str | None]) -> Iterator[tuple]:
    for part in in_parts(texts):
        split = [(text or "").encode("utf-8", "replace").split() for text in texts[part]]
        numbers, next_number = [], count()
        for words in split:  # texts share no number, so no run crosses from one to the next
            number = defaultdict(next_number.__next__)
            numbers.extend(map(number.__getitem__, words))
        ends = np.cumsum([len(words) for words in split])
        found: list[list[tuple[int, int, int]]] = [[] for _ in split]
        for start, length, period in runs_of(np.array(numbers, np.int64)):
            i = int(np.searchsorted(ends, start, "right"))
            found[i].append((start - int(ends[i]) + len(split[i]), length, period))
        for words, runs in zip(split, found):
            kept = words
            if runs:
                repeated = np.zeros(len(words), bool)
                for start, length, period in runs:
                    repeated[start + period:start + length] = True
                kept = [w for w, r in zip(words, repeated) if not r]
            named = [dict(zip(("start", "length", "period"), r)) for r in runs]
            strongest = max(named, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None)
            yield len(words), named, strongest, b" ".join(kept).decode("utf-8")


def find_periodic_runs(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``documents`` (text and any other columns) with the runs of each text.

    New columns: ``n_words``, the words between ASCII white space; ``runs`` (start and
    length in words, period), by start, then period; ``strongest_run``, the one with the
    most turns, the first of equal ones; ``collapsed``, the words left when every run keeps
    its first turn only, joined by blanks.  They replace columns of the same names, and
    ``keep`` names the other columns to return.  A null or empty text has no words, no
    runs and an empty ``collapsed``.  Repeated rows are treated alike.
    """
    return with_text_columns(documents, _FOUND, lambda: _describe, keep)
