"""Find near-duplicate texts with HyperMinHash sketches.

A text is the set of its shingles (a few consecutive words).  Its sketch keeps, for each
of many hash functions, the smallest hash of the set, compressed to the number of its
leading zeros and ten more bits.  Texts whose sketches agree in one of the bands are
candidates for each other.

Texts with equal sets become one before that.  Candidates are gathered to clusters, and
the texts of a cluster meet in blocks of bounded size.  There the agreement of two
sketches, corrected for registers that agree by chance, tells apart what is surely
different, and all others are confirmed on their whole sets.  In a block no pair is
compared that other links already join, so a large group of copies costs little more
than its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components
from tidepool.llm.text_columns import with_text_columns
from tidepool.llm.word_windows import WordHashes, mixed
from tidepool.session import cut_lineage
from tidepool.sources.tables import read_table

SHINGLE_WORDS = 5
#: Texts are linked when 100 * shared shingles >= PERCENT * all shingles.
PERCENT = 80
#: Registers of a sketch, and how often a pair at the limit may agree in no band.
REGISTERS, MISSED = 360, 3e-5
MANTISSA_BITS = 10
#: Sketches further below the limit than this (six standard deviations) are not compared in full.
MARGIN = 0.12
#: Shingles of the texts in a block.
BLOCK_SHINGLES = 2_000_000

_FACTORS = (np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 31, REGISTERS, dtype=np.uint32) << np.uint32(1)) | np.uint32(1)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a text with fewer words is one shingle, one without words has none."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    return np.unique(WordHashes(words).windows(min(size, len(words)))) if words else np.zeros(0, np.uint64)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The registers of a set that is not empty."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for part in np.array_split(short, 1 + len(short) // 2048):
        np.minimum(least, (part[:, None] * _FACTORS).min(axis=0), out=least)
    fraction, bits = np.frexp(least.astype(np.float64) + 1)
    return ((33 - bits) << MANTISSA_BITS | ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int64)).astype(np.uint16)


_PLACES = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, REGISTERS, dtype=np.uint64) | np.uint64(1)


def rows_of_band(percent: int) -> int:
    """The most registers in a band with which bands find all but :data:`MISSED` of the pairs at the limit."""
    return max(r for r in range(1, 20) if r == 1 or (1 - (percent / 100) ** r) ** (REGISTERS // r) <= MISSED)


def band_keys(registers: np.ndarray, rows: int) -> np.ndarray:
    """One key for each band of a sketch."""
    used = REGISTERS // rows * rows
    sums = ((registers[:used].astype(np.uint64) + np.uint64(1)) * _PLACES[:used]).reshape(-1, rows).sum(axis=1)
    return mixed(sums).view(np.int64)


def _estimate(registers: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarity of one sketch to others, without the registers that agree by chance."""
    chance = 2.0 ** -MANTISSA_BITS
    return ((others == registers).mean(axis=1) - chance) / (1 - chance)


def links_among(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all texts which any links among ``sets`` join."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sets = [ids[i] for i in order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    sketches = np.array([sketch(s) for s in sets])
    group = np.arange(len(ids))
    links = []
    for i in range(len(ids) - 1):
        last = np.searchsorted(sizes, sizes[i] * 100 / percent, "right")
        others = np.arange(i + 1, last)[group[i + 1:last] != group[i]]
        for at in range(0, len(others), 4096):
            near = others[at:at + 4096]
            for j in near[_estimate(sketches[i], sketches[near]) >= percent / 100 - MARGIN]:
                if group[i] == group[j]:
                    continue
                places = np.searchsorted(sets[j], sets[i])
                shared = int((sets[j][np.minimum(places, sizes[j] - 1)] == sets[i]).sum())
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    links.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
    return links


def _sketched(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_a`` and ``set_b`` (equal for equal sets) and ``bands``."""
    rows = rows_of_band(percent)

    def describe(text: str | None) -> tuple:
        s = shingles(text, size)
        return (len(s), s.sum(dtype=np.uint64).astype(np.int64), mixed(s ^ np.uint64(99)).sum(dtype=np.uint64).astype(np.int64),
                band_keys(sketch(s), rows) if len(s) else [])

    return with_text_columns(documents, "n_shingles long, set_a long, set_b long, bands array<long>",
                             lambda: lambda texts: map(describe, texts), keep=["doc_id"])


def _confirmed_links(documents: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) among the ``members`` (doc_id, cluster, n_shingles) of each cluster."""
    n_blocks = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != F.col("block"))))
    placed = members.join(n_blocks, "cluster").withColumn("block", block).withColumn("other", other) \
        .select("doc_id", "cluster", (F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")).alias("meeting"))
    meetings = documents.select("doc_id", "text").join(placed, "doc_id") \
        .repartition("cluster", "meeting").sortWithinPartitions("cluster", "meeting")

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, ids, sets = None, [], []
        for batch in batches:
            found = []
            for doc_id, text, *key in zip(batch["doc_id"], batch["text"], batch["cluster"], batch["meeting"]):
                if key != at:
                    found += links_among(ids, sets, percent)
                    at, ids, sets = key, [], []
                ids.append(doc_id)
                sets.append(shingles(text, size))
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
        yield pd.DataFrame(links_among(ids, sets, percent), columns=["a", "b"], dtype="int64")

    return meetings.mapInPandas(confirm, "a long, b long")


def near_duplicate_groups(documents: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The group of each document (doc_id, text): ``component_id``, its smallest doc_id, and ``n_shingles``.

    Texts that are linked directly or through others share a group.  A null or empty text,
    or one without words, is linked with nothing.  Rows that repeat a doc_id count as one
    document, with the text of the largest set; rows without a doc_id are groups of their own,
    without a component_id.
    """
    known = documents.where(F.col("doc_id").isNotNull())
    sketches = cut_lineage(_sketched(known, size, percent))
    firsts = sketches.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first"))

    distinct = sketches.join(firsts.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
    banded = distinct.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("_last")).where("a < _last")
    candidates = banded.join(shared.select("band", "a"), "band").select("a", F.col("doc_id").alias("b"))
    clusters = connected_components(candidates)
    members = cut_lineage(clusters.withColumnRenamed("node", "doc_id").withColumnRenamed("component", "cluster")
                          .join(distinct.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")), "doc_id"))
    groups = connected_components(_confirmed_links(known, members, size, percent))

    grouped = firsts.join(groups.withColumnRenamed("node", "first"), "first", "left") \
        .select("set_a", "set_b", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    return sketches.select("doc_id", "n_shingles", "set_a", "set_b").join(grouped, ["set_a", "set_b", "n_shingles"], "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of each document, by three-word shingles of which 85 % are shared, and whether it is kept."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"), size=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
