"""Remove passages that earlier documents hold already.

A passage is a window of 50 consecutive words.  To find those that recur without comparing
all windows, each window names one phrase of ten words, the one with the smallest hash;
equal windows name equal phrases, and neighbouring windows mostly share theirs.  Only
windows whose phrase occurs in several documents can recur.

The words of those phrases are compiled to Aho-Corasick automata, one for each shard of the
documents that name them, and the shard's documents are streamed through it, which tells
where every phrase occurs.  The windows around these places are then confirmed by 96-bit
hashes of all their words, and each one that starts in an earlier document too takes its
words out of the later one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.hot_keys import join_counted
from tidepool.llm.text_columns import with_text_columns
from tidepool.llm.word_windows import WordHashes
from tidepool.session import cut_lineage, output_path
from tidepool.sources.tables import read_table

WINDOW_WORDS = 50
PHRASE_WORDS = 10
#: Phrases in one automaton, which takes about 4 kB for each.
SHARD_PHRASES = 20_000

_ROW = ["doc_id", "text_hash"]


def words_of(text: str | None) -> list[bytes]:
    """The words of ``text``, unchanged, between ASCII white space."""
    return (text or "").encode("utf-8", "replace").split()


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def phrase_places(hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all phrases, and for each window the place of the phrase that it names."""
    phrases = hashes.windows(PHRASE_WORDS)
    inside = WINDOW_WORDS - PHRASE_WORDS + 1
    if len(phrases) < inside:
        return phrases, np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(phrases, inside)
    return phrases, views.argmin(axis=1) + np.arange(len(views))


def _summary(text: str | None) -> tuple[int, str, list[int]]:
    """Number and digest of the words, and hashes of the phrases that the windows name."""
    words = words_of(text)
    phrases, named = phrase_places(WordHashes(words))
    return len(words), _digest(words), np.unique(phrases[named]).view(np.int64)


def _wording(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The words of each document's ``wanted`` phrases."""
    for batch in batches:
        out = []
        for text, wanted in zip(batch["text"], batch["wanted"]):
            words = words_of(text)
            phrases = WordHashes(words).windows(PHRASE_WORDS).view(np.int64)
            found, places = np.unique(phrases, return_index=True)
            out += [(int(phrases[p]), b" ".join(words[p:p + PHRASE_WORDS]).decode()) for p in places[np.isin(found, wanted)]]
        yield pd.DataFrame(out, columns=["phrase", "words"]).astype({"phrase": "int64"})


def locate(texts: list[list[bytes]], phrases: set[str]) -> list[np.ndarray]:
    """Where any of the ``phrases`` occurs in each of the texts, by one automaton over all of them."""
    automaton = ahocorasick.Automaton()
    for phrase in phrases:
        automaton.add_word(f" {phrase} ".encode().decode("latin-1"), True)
    automaton.make_automaton()
    found = []
    for words in texts:
        joined = b" " + b" ".join(words) + b" "
        blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
        ends = np.fromiter((end for end, _ in automaton.iter(joined.decode("latin-1"))), np.int64)
        found.append(np.searchsorted(blanks, ends) - PHRASE_WORDS)
    return found


def _recurring_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The windows of each document whose phrase recurs: two hashes, the document and the window's place."""
    def windows(rows: list[tuple], phrases: set[str]) -> pd.DataFrame:
        out = []
        for (doc_id, twin, words), found in zip(rows, locate([r[2] for r in rows], phrases)):
            hashes = WordHashes(words)
            named = phrase_places(hashes)[1]
            starts = np.flatnonzero(np.isin(named, found))
            check = (WordHashes(words, digits=1).windows(WINDOW_WORDS)[starts] >> np.uint64(32)).astype(np.uint32).view(np.int32)
            out.append(pd.DataFrame({"hash": hashes.windows(WINDOW_WORDS)[starts].view(np.int64), "check": check, "doc_id": doc_id,
                                     "twin": twin, "place": starts.astype(np.int32)}))
        return pd.concat(out)

    rows, phrases = [], set()
    for batch in batches:
        for doc_id, twin, text, wanted in zip(batch["doc_id"], batch["twin"], batch["text"], batch["wanted"]):
            rows.append((doc_id, twin, words_of(text)))
            phrases.update(wanted)
            if len(phrases) >= SHARD_PHRASES:
                yield windows(rows, phrases)
                rows, phrases = [], set()
    if rows:
        yield windows(rows, phrases)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder as a compressed table, and read from there."""
    path = output_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_windows(words: list[bytes], places: np.ndarray) -> list[bytes]:
    """``words`` that no window starting at one of ``places`` covers."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, places, 1)
    np.add.at(change, places + WINDOW_WORDS, -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, places in zip(batch["text"], batch["places"]):
            words = words_of(text)
            kept = without_windows(words, places)
            rows.append((_digest(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace")))
        yield pd.DataFrame({"doc_id": batch["doc_id"], **{c: [r[i] for r in rows] for i, c in enumerate(
            ("all_sha256", "n_removed", "kept"))}})


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """What each document (doc_id, text) keeps: ``n_words``, ``n_removed``, ``all_sha256`` and ``kept``.

    ``kept`` has the words left in a changed document, joined by blanks; it is null where
    nothing was removed, and ``all_sha256`` is the digest of all words.  Texts of fewer
    words than a window, empty and null ones stay whole.  Rows that repeat a doc_id, with
    one text or several, do not take words from each other, and rows without one neither
    lose words nor take any.
    """
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    summary = _stored(with_text_columns(rows, "n_words long, all_sha256 string, phrases array<long>",
                                        lambda: lambda texts: map(_summary, texts), keep=_ROW), "phrases-of-texts")
    long_enough = summary.where((F.col("n_words") >= WINDOW_WORDS) & F.col("doc_id").isNotNull())

    # A whole copy of an earlier document loses all its words and names no window that the earlier one lacks.
    firsts = long_enough.groupBy("all_sha256").agg(F.min("doc_id").alias("first"))
    distinct = long_enough.join(firsts.select("all_sha256", F.col("first").alias("doc_id")), ["all_sha256", "doc_id"], "left_semi")

    phrases = distinct.select(*_ROW, F.explode("phrases").alias("phrase"))
    recurring = phrases.groupBy("phrase").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n")) \
        .where("low < high").drop("high")
    named = cut_lineage(join_counted(phrases, cut_lineage(recurring), ["phrase"]))
    # The texts that name a recurring phrase are exchanged once; each phrase is worded by the first document that has it.
    # `twin` tells apart the texts of one doc_id and is 0 where there is only one, as windows are many.
    own = named.groupBy(*_ROW).agg(F.collect_set(F.when(F.col("doc_id") == F.col("low"), F.col("phrase"))).alias("wanted"))
    several = own.groupBy("doc_id").agg((F.min("text_hash") != F.max("text_hash")).alias("several"))
    own = own.join(several, "doc_id").withColumn("twin", F.when(F.col("several"), F.col("text_hash")).otherwise(0)).drop("several")
    naming = _stored(rows.join(own, _ROW), "texts-with-recurring-phrases")
    wording = naming.where(F.size("wanted") > 0).mapInPandas(_wording, "phrase long, words string").distinct()
    counted = named.groupBy("phrase").agg(F.count("*").alias("n")).join(wording, "phrase")
    held = join_counted(named.drop("low"), cut_lineage(counted), ["phrase"]).groupBy(*_ROW).agg(F.collect_set("words").alias("wanted"))
    # Equal windows meet in one exchange; one that an earlier document has too takes its words out of all later ones.
    windows = naming.drop("wanted").join(held, _ROW) \
        .mapInPandas(_recurring_windows, "hash long, check int, doc_id long, twin long, place int")
    first = F.min("doc_id").over(Window.partitionBy("hash", "check"))
    later = windows.withColumn("first", first).where(F.col("doc_id") > F.col("first")) \
        .groupBy("doc_id", "twin").agg(F.collect_set("place").alias("places"))
    changed = naming.select("doc_id", "twin", "text").join(later, ["doc_id", "twin"]) \
        .mapInPandas(_cut, "doc_id long, all_sha256 string, n_removed long, kept string") \
        .dropDuplicates(["doc_id", "all_sha256"])

    copied = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    return summary.select("doc_id", "n_words", "all_sha256").join(firsts, "all_sha256", "left") \
        .join(changed, ["doc_id", "all_sha256"], "left").select(
            "doc_id", "n_words", "all_sha256",
            F.when(copied, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
            F.when(copied, F.lit("")).otherwise(F.col("kept")).alias("kept"))


def passage_removals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document stand in passages of earlier ones, and a digest of the rest."""
    kept = remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.coalesce(F.sha2(F.col("kept").cast("binary"), 256), "all_sha256").alias("kept_sha256"))
