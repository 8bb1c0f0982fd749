"""Find passages of benchmark questions and answers in a corpus.

Benchmark items are few and known, documents are many, so the items' windows of
ten words go into an Aho-Corasick automaton that every task builds once, and each
document is read once.  Documents never move between executors.  A large benchmark is
searched in parts, one automaton after the other for each batch of documents.

Words are runs of ASCII letters, digits and characters outside ASCII; A-Z are
lower-cased.  An item with fewer words than a window is one window of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.text_columns import with_text_columns
from tidepool.sources.tables import read_table

WINDOW_WORDS = 10
#: Items of about so many characters share an automaton, which takes about 60 bytes for each character of a window.
PART_CHARS = 2_000_000

#: UTF-8 bytes to themselves in lower case, or to a blank where they are not part of a word.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                  for b in range(256))

_FOUND = ("n_words long, n_hit long, items array<string>, "
          "passages array<struct<start: long, end: long>>, copied boolean")


def normalised(text: str | None) -> str:
    """The words of ``text``, each with a blank before it, and one blank at the end; one char per UTF-8 byte."""
    words = (text or "").encode("utf-8", "replace").translate(_TO_WORDS).split()
    return " " + " ".join(w.decode("latin-1") for w in words) + " " if words else ""


def windows(text: str | None, size: int = WINDOW_WORDS) -> set[str]:
    """The windows of a benchmark item, in the form of :func:`normalised`."""
    words = normalised(text).split(" ")[1:-1]
    last = max(len(words) - size, 0)
    return {" " + " ".join(words[i:i + size]) + " " for i in range(last + 1)} if words else set()


def parts_of(items: list[tuple[str | None, str | None]]) -> list[list[tuple[str | None, str | None]]]:
    """``items`` (id, text) in parts of up to PART_CHARS characters; a longer item is a part of its own."""
    parts, chars = [[]], 0
    for item in items:
        n = len(item[1] or "")
        if parts[-1] and chars + n > PART_CHARS:
            parts.append([])
            chars = 0
        parts[-1].append(item)
        chars += n
    return parts


def build_automaton(items: list[tuple[str | None, str | None]], size: int = WINDOW_WORDS) -> ahocorasick.Automaton:
    """An automaton over the windows of ``items`` (id, text); a match gives the window's length and its items' ids.

    Windows of items without an id are found too.
    """
    owners: dict[str, set[str]] = {}
    for item_id, text in items:
        for window in windows(text, size):
            owners.setdefault(window, set()).update(() if item_id is None else (item_id,))
    automaton = ahocorasick.Automaton()
    for window, ids in owners.items():
        automaton.add_word(window, (len(window), sorted(ids)))
    if owners:
        automaton.make_automaton()
    return automaton


def _word_offsets(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word of ``text`` in code points."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    inside = np.frombuffer(raw.tobytes().translate(_TO_WORDS), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
    points = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    return points[edges[::2]], points[edges[1::2]]


def describe(text: str | None, joined: str, found: list[tuple[int, tuple[int, list[str]]]],
             size: int = WINDOW_WORDS) -> tuple[int, int, list[str], list[tuple[int, int]], bool]:
    """Words, words inside benchmark windows, ids of the items found, the passages' offsets in ``text``, and if it's a copy.

    ``joined`` is the normalised text and ``found`` the automata's matches in it.
    """
    if not joined:
        return 0, 0, [], [], False
    n_words = joined.count(" ") - 1
    if not found:
        return n_words, 0, [], [], False
    blanks = np.flatnonzero(np.frombuffer(joined.encode("latin-1"), np.uint8) == 32)
    ends = np.array([end for end, _ in found])
    starts = ends - np.array([length for _, (length, _) in found]) + 1
    begin, past = np.searchsorted(blanks, starts), np.searchsorted(blanks, ends)
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, past, -1)
    hit = np.cumsum(change)[:n_words] > 0
    edges = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
    first, last = _word_offsets(text)
    passages = [(int(first[a]), int(last[b - 1])) for a, b in zip(edges[::2], edges[1::2])]
    copied = bool((past - begin >= size).any())
    for a, b in zip(edges[::2], edges[1::2]):
        if not copied and b - a >= size:  # short items side by side; each counts once
            inside = np.flatnonzero((begin >= a) & (begin < b))
            copied = sum({joined[starts[i]:ends[i]]: int(past[i] - begin[i]) for i in inside}.values()) >= size
    return n_words, int(hit.sum()), sorted({i for _, (_, ids) in found for i in ids}), passages, copied


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS,
                            keep: list[str] | None = None) -> DataFrame:
    """``documents`` with five more columns that tell what they share with ``benchmark`` (item_id, text).

    ``n_words``; ``n_hit``, the words inside any benchmark window; ``items``, the ids
    found, in text order of the ids; ``passages``, where they are in the text (code
    points, end exclusive, touching windows joined); ``copied``, whether that is more than
    chance: a whole window of ``size`` words, or different shorter items side by side that
    have as many words together.  A null or empty text has no
    words and no hits, a benchmark without words finds nothing, and repeated documents
    or items count like any other.  Items without an id count for ``n_hit`` and ``passages``.  The five columns replace others of the same names;
    ``keep`` names the other columns to return.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator()
    parts = documents.sparkSession.sparkContext.broadcast(parts_of([(r[0], r[1]) for r in items]))

    def prepare():
        built = [build_automaton(parts.value[0], size)] if len(parts.value) == 1 else None

        def find(texts: list[str | None]) -> Iterator[tuple]:
            joined = [normalised(text) for text in texts]
            found: list[list] = [[] for _ in texts]
            for automaton in built or (build_automaton(part, size) for part in parts.value):
                if len(automaton):
                    for matches, words in zip(found, joined):
                        matches.extend(automaton.iter(words))
                del automaton  # before the next one is built
            for text, words, matches in zip(texts, joined, found):
                n, hit, ids, passages, copied = describe(text, words, matches, size)
                yield n, hit, ids, [{"start": a, "end": b} for a, b in passages], copied

        return find

    return with_text_columns(documents, _FOUND, prepare, keep)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document occurs in the benchmark: words, words hit, items and a digest of their ids."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(documents, read_table(spark, sf_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
