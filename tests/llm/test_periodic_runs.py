"""Runs of repeated phrases against a search through all starts and periods."""

import numpy as np
from odd_rows import DOCUMENTS, LONG, documents

from tidepool.llm.periodic_runs import find_periodic_runs, runs_of


def all_runs(words):
    """Runs by the definition: every maximal stretch of every period, unless a shorter period fits it too."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_an_exhaustive_search():
    rng = np.random.default_rng(8)
    for i in range(3000):
        phrase = rng.integers(0, rng.integers(1, 5), rng.integers(1, 12))
        words = np.concatenate([rng.integers(0, 3, rng.integers(0, 9)), np.tile(phrase, rng.integers(0, 8)),
                                rng.integers(0, 3, rng.integers(0, 9)), np.repeat(rng.integers(0, 3), rng.integers(0, 9))])
        numbers = np.unique(words, return_inverse=True)[1] if len(words) else words.astype(np.int64)
        assert runs_of(numbers) == all_runs(words.tolist()), words


def test_documents_with_runs(spark):
    # Made-up texts: nested repeats, a repeat cut off within its phrase, and one too short to count.
    nested = ("a a a a a a b " * 5).strip()
    texts = ["x y z " * 4 + "x end", "no no no no no", "no " * 6, nested, "A a " * 8, LONG + " la" * 50_000, *[t for _, t in DOCUMENTS]]
    df = spark.createDataFrame([(i, t, "kept", 7) for i, t in enumerate(texts)], "doc_id long, text string, source string, runs int")
    found = {r.doc_id: r for r in find_periodic_runs(df).collect()}
    assert len(found) == len(texts) and found[0].source == "kept"
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = all_runs(words) if len(words) < 1000 else [tuple(r) for r in found[i].runs]
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert (found[i].n_words, [tuple(r) for r in found[i].runs]) == (len(words), runs)
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert [tuple(found[i].strongest_run) for i in (0, 2, 3)] == [(0, 13, 3), (0, 6, 1), (0, 6, 1)]
    assert found[1].strongest_run is None and tuple(found[5].strongest_run) == (12_000, 50_000, 1)


def test_no_documents(spark):
    assert find_periodic_runs(documents(spark).limit(0)).count() == 0
