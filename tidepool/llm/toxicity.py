"""Score texts for toxicity with a string-kernel support vector machine.

The kernel compares two words by the sequences of three characters that both contain, gaps
allowed but discounted, so an insult stays near itself when characters are inserted, left
out or separated, and when its ending changes.  Words of labelled texts are projected on
the kernel's values at a few landmark words (the Nyström method), and a linear support
vector machine learns which of them speak for a toxic text.  As the kernel is a sum over
sequences, the trained machine is a table with one weight for each sequence, and scoring
takes look-ups instead of comparisons with landmarks.

A text is as toxic as its most toxic words: a logistic function of the highest word
scores, fitted on the same labelled texts, gives a score from 0 to 1.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.text_columns import in_parts, with_text_columns
from tidepool.session import ship_package
from tidepool.sources.tables import read_table

#: The training sample: about this many labelled texts, chosen by a hash of their ids, with all their words.
TRAINING_TEXTS = 3_000
LANDMARKS = 300
#: A sequence of three characters may span this many; every character that it spans costs a factor of DECAY.
SPAN, DECAY = 4, 0.5
#: Characters fall into this many classes: 0 marks a word's beginning and 1 its end, a to z have
#: one each, and all others share the rest.
CLASSES = 64
#: Longer words, such as lines of a script without blanks, are read in pieces of LONGEST letters, one each STEP letters.
LONGEST, STEP = 30, 15
PENALTY = 0.1
#: Words that a Python worker remembers, and characters of the texts that it scores together.
REMEMBERED, SCORED_CHARS = 200_000, 300_000
#: Words whose kernel values are held in full precision together.
BLOCK_WORDS = 10_000

_NOT_LETTERS = re.compile(r"[\W\d_]+")
_SPACED = re.compile(r"(?<!\S)[^\W\d_](?: [^\W\d_]){3,}(?!\S)").findall


def pieces_of(word: str) -> list[str]:
    """The letters of ``word``, in overlapping pieces where there are more than LONGEST."""
    letters = _NOT_LETTERS.sub("", word)
    last = max(len(letters) - LONGEST, 0)
    return [letters[i:i + LONGEST] for i in (*range(0, last, STEP), last)]


def words_of(text: str | None) -> set[str]:
    """Distinct lower-case words, long ones in pieces; letters that stand apart make a word too."""
    if not text:
        return set()
    text = text.lower()
    words = {*text.split(), *(s.replace(" ", "") for s in _SPACED(text))}
    long = {w for w in words if len(w) > LONGEST}
    return words - long | {p for w in long for p in pieces_of(w)} if long else words


@lru_cache(maxsize=None)
def _triples(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the three-character sequences in a word of ``n`` characters, and their discounts, normed."""
    at = [(i, j, k) for i in range(n) for j in range(i + 1, n) for k in range(j + 1, min(n, i + SPAN))]
    places = np.array(at, np.int64).reshape(-1, 3)
    weights = DECAY ** (places[:, 2] - places[:, 0] - 2.0)
    return places, (weights / max(np.sqrt((weights ** 2).sum()), 1e-9)).astype(np.float32)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For the words of each length: their places in ``words``, their sequences' codes and the discounts."""
    letters = [_NOT_LETTERS.sub("", w) for w in words]
    sizes = np.array([len(w) for w in letters])
    for n in np.unique(sizes):
        rows = np.flatnonzero(sizes == n)
        codes = np.frombuffer("".join([letters[r] for r in rows]).encode("utf-32-le", "replace"), "<u4").reshape(len(rows), n)
        marked = np.zeros((len(rows), n + 2), np.int64)
        marked[:, 1:-1] = np.where((codes >= 97) & (codes <= 122), codes - 95, codes % (CLASSES - 28) + 28)
        marked[:, -1] = 1
        places, weights = _triples(n + 2)
        for part in np.array_split(np.arange(len(rows)), 1 + len(rows) // 20_000):
            m = marked[part]
            yield rows[part], (m[:, places[:, 0]] * CLASSES + m[:, places[:, 1]]) * CLASSES + m[:, places[:, 2]], weights


def kernel_rows(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Kernel values of ``words`` (rows) with ``landmarks`` (columns)."""
    known = list(_by_length(landmarks))
    codes = np.unique(np.concatenate([c.ravel() for _, c, _ in known]))
    place = np.full(CLASSES ** 3, len(codes))  # the last row is that of sequences in no landmark
    place[codes] = np.arange(len(codes))
    table = np.zeros((len(codes) + 1, len(landmarks)), np.float32)
    for rows, found, weights in known:
        for row, code in zip(rows, found):
            np.add.at(table[:, row], place[code], weights)
    out = np.zeros((len(words), len(landmarks)), np.float32)
    for rows, found, weights in _by_length(words):
        for part in np.array_split(np.arange(len(rows)), 1 + len(rows) // 200):
            out[rows[part]] = np.einsum("wtl,t->wl", table[place[found[part]]], weights)
    return out


def _blocks(n: int) -> list[slice]:
    return [slice(i, i + BLOCK_WORDS) for i in range(0, n, BLOCK_WORDS)]


def _squared_hinge(x: np.ndarray, toxic: np.ndarray, clean: np.ndarray, penalty: float, steps: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine (the last one is the offset), by Newton steps.

    Row i of ``x`` stands for ``toxic[i]`` examples that should score 1 and ``clean[i]`` that should score -1.
    """
    w = np.zeros(x.shape[1] + 1)
    ridge = penalty * np.eye(len(w))
    ridge[-1, -1] = 1e-6
    for _ in range(steps):
        square, pull = ridge.copy(), np.zeros(len(w))
        for block in _blocks(len(x)):
            rows = np.hstack([x[block], np.ones((len(x[block]), 1))]).astype(np.float32)
            score = rows @ w.astype(np.float32)
            low, high = toxic[block] * (score < 1), clean[block] * (score > -1)
            part = rows * np.sqrt(low + high)[:, None].astype(np.float32)
            square += part.T @ part
            pull += rows.T @ (low - high).astype(np.float32)
        new = np.linalg.solve(square, pull)
        if np.abs(new - w).max() < 1e-4:
            return new
        w = new
    return w


@dataclass
class WordScorer:
    """The trained machine: a weight for each sequence of three character classes, and an offset."""

    table: np.ndarray
    offset: float

    def scores(self, words: list[str]) -> np.ndarray:
        out = np.full(len(words), self.offset, np.float32)
        for rows, codes, weights in _by_length(words):
            out[rows] += self.table[codes] @ weights
        return out


def train_words(words: list[str], toxic: np.ndarray, clean: np.ndarray) -> WordScorer:
    """Train on words and the numbers of toxic and of clean texts that hold them."""
    share = (toxic + 0.1) / (toxic + clean + 1)
    by_share, by_use = np.argsort(-share, kind="stable"), np.argsort(-(toxic + clean), kind="stable")
    chosen = list(dict.fromkeys([*by_share[:LANDMARKS // 2], *by_use[:LANDMARKS // 2]]))
    landmarks = [words[i] for i in chosen]
    values, vectors = np.linalg.eigh(kernel_rows(landmarks, landmarks).astype(float))
    used = values > 1e-4 * values[-1]
    root = vectors[:, used] / np.sqrt(values[used])
    x = np.concatenate([(kernel_rows(words[b], landmarks) @ root.astype(np.float32)).astype(np.float16) for b in _blocks(len(words))])
    w = _squared_hinge(x, toxic, clean, PENALTY)
    table = np.zeros(CLASSES ** 3, np.float32)
    for rows, codes, weights in _by_length(landmarks):
        for row, code in zip(rows, codes):
            np.add.at(table, code, weights * (root @ w[:-1])[row])
    return WordScorer(table, float(w[-1]))


#: What a text's score is made of: its highest word scores.
HIGHEST = 3


def highest_scores(texts: list[str | None], scorer: WordScorer, known: dict[str, float]) -> np.ndarray:
    """The :data:`HIGHEST` best word scores of each text, in order; a missing word counts as the offset."""
    floor = [min(scorer.offset, -1.0)] * HIGHEST
    out = []
    for part in in_parts(texts, SCORED_CHARS):
        sets = [words_of(t) for t in texts[part]]
        if len(known) > REMEMBERED:
            known.clear()
        missing = list({w for s in sets for w in s if w not in known})
        known.update(zip(missing, scorer.scores(missing).tolist()))
        out.extend(sorted([known[w] for w in s] + floor)[:-HIGHEST - 1:-1] for s in sets)
    return np.array(out).reshape(-1, HIGHEST)


@dataclass
class ToxicityModel:
    """A word scorer, and the logistic function that makes a text's score of its highest word scores."""

    scorer: WordScorer
    weights: np.ndarray

    def score(self, texts: list[str | None], known: dict[str, float]) -> np.ndarray:
        best = highest_scores(texts, self.scorer, known)
        return 1 / (1 + np.exp(-np.clip(best @ self.weights[:-1] + self.weights[-1], -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.05, steps: int = 40) -> np.ndarray:
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        h = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        w = w + np.linalg.solve(h, x.T @ (y - p) - penalty * w)
    return w


def train(labelled: DataFrame) -> ToxicityModel:
    """Train on ``labelled`` (doc_id, text, toxic 0 or 1).

    Rows without a label or text teach nothing.  Without labels of both kinds every
    text scores alike: the share of toxic labels, or 0 where there are none.
    """
    ship_package(labelled.sparkSession)
    usable = labelled.where(F.col("toxic").isNotNull() & F.col("text").isNotNull())
    n = usable.count()
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * TRAINING_TEXTS / max(n, 1)) \
        .select("text", F.col("toxic").cast("int").alias("toxic"))
    words = F.array_distinct(F.split(F.lower("text"), r"\s+"))
    last = F.greatest(F.length("word") - LONGEST, F.lit(0))
    starts = F.array_distinct(F.concat(F.sequence(F.lit(0), last, F.lit(STEP)), F.array(last)))
    pieces = F.transform(starts, lambda i: F.substring("word", i + 1, F.lit(LONGEST)))
    counted = sample.select("toxic", F.explode(words).alias("word")) \
        .withColumn("word", F.regexp_replace("word", r"[^\p{L}]+", "")).where(F.length("word") > 1) \
        .select("toxic", F.explode(pieces).alias("word")) \
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")) \
        .toPandas().sort_values("word")
    toxic, clean = counted["toxic"].to_numpy(), counted["clean"].to_numpy()
    if not toxic.sum() or not clean.sum():
        share = float(toxic.sum() > 0)
        return ToxicityModel(WordScorer(np.zeros(CLASSES ** 3, np.float32), 0.0), np.array([0.0] * HIGHEST + [60 * share - 30]))
    scorer = train_words(counted["word"].tolist(), toxic, clean)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, float] = {}
        for batch in batches:
            best = highest_scores(batch["text"].tolist(), scorer, known)
            yield pd.DataFrame({"toxic": batch["toxic"], **{f"s{i}": best[:, i] for i in range(HIGHEST)}})

    fields = ", ".join(f"s{i} double" for i in range(HIGHEST))
    seen = sample.mapInPandas(describe, f"toxic int, {fields}").toPandas()
    return ToxicityModel(scorer, _logistic(seen.iloc[:, 1:].to_numpy(), seen["toxic"].to_numpy()))


def score_texts(documents: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``toxicity``, the score of the whole ``text`` (0 to 1); null and empty texts get one too.

    A column of that name is replaced; ``keep`` names the other columns to return.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def prepare():
        known: dict[str, float] = {}
        return lambda texts: [(float(s),) for s in shared.value.score(texts, known)]

    return with_text_columns(documents, "toxicity double", prepare, keep)


def held_out(doc_id: F.Column | str) -> F.Column:
    """Whether a document is kept from training, to judge the scores by."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of the labelled documents that are not held out; the worst of several labels holds."""
    worst = labels.where(~held_out("doc_id")).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return documents.select("doc_id", "text").join(worst, "doc_id")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each document, by a model that has not seen the held-out ones."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = score_texts(documents, train(labelled_texts(documents, read_table(spark, sf_dir, "labels"))), keep=["doc_id"])
    return scored.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"),
                         F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
