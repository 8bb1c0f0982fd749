"""Write a corpus as files of token ids in document order, and read them back.

The ids are compressed with a range coder (:mod:`tidepool.llm.rans`) whose frequency
table is counted over the whole corpus.  A file is a Parquet table of blocks: whole
documents in ascending doc_id order, their lengths, the block's checkpoint, its words and
a checksum.  Blocks are encoded and decoded independently of each other.

One exchange puts the documents in order; everything after it works block by block.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.rans import RangeCoder, quantise
from tidepool.llm.text_columns import in_parts
from tidepool.llm.word_tokenizer import ship_tokenizer, shipped_tokenizer
from tidepool.session import output_path, ship_package
from tidepool.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
#: A block is closed at the end of the document that takes it past this many ids.
BLOCK_IDS = 1 << 19

_BLOCKS = "part int, block int, doc_ids array<long>, lengths array<int>, n_tokens long, "


def _tokenised_blocks(documents: DataFrame, tokenizer_path: str, n_parts: int) -> DataFrame:
    """Blocks of ids, not yet compressed; ``part`` and ``block`` number them in doc_id order."""
    name = ship_tokenizer(documents.sparkSession, tokenizer_path)

    def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = shipped_tokenizer(name)
        doc_ids, texts, held, block, part = [], [], 0, 0, 0

        def packed() -> pd.DataFrame:
            ids = np.concatenate(texts)
            low, high = (ids & 255).astype(np.uint8), (ids >> 8).astype("<u2")
            planes = low.tobytes() + (high & 255).astype(np.uint8).tobytes() + (high >> 8).astype(np.uint8).tobytes()
            return pd.DataFrame({"part": [part], "block": [block], "doc_ids": [doc_ids],
                                 "lengths": [[len(t) for t in texts]], "n_tokens": [len(ids)], "ids": [planes]})

        for batch in batches:
            of_batch = batch["text"].tolist()
            for some in in_parts(of_batch):
                ids, lengths = tokenizer.encode(of_batch[some])
                rows = batch.iloc[some]
                for part, doc_id, of_text in zip(rows["part"], rows["doc_id"], np.split(ids, np.cumsum(lengths)[:-1])):
                    doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                    texts.append(of_text)
                    held += len(of_text)
                    if held >= BLOCK_IDS:
                        yield packed()
                        doc_ids, texts, held, block = [], [], 0, block + 1
        if texts:
            yield packed()

    ordered = (documents.select("doc_id", "text").repartitionByRange(n_parts, "doc_id")
               .sortWithinPartitions("doc_id").select(F.spark_partition_id().alias("part"), "doc_id", "text"))
    return ordered.mapInPandas(tokenise, _BLOCKS + "ids binary")


def _unplaned(planes: bytes, n: int) -> np.ndarray:
    """The ids of a block whose three low bytes were written apart."""
    low, mid, high = np.frombuffer(planes, np.uint8).reshape(3, n).astype(np.int64)
    return low | mid << 8 | high << 16


def _count_ids(blocks: DataFrame) -> np.ndarray:
    """How often each id occurs in all blocks."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for planes, n in zip(batch["ids"], batch["n_tokens"]):
                found = np.bincount(_unplaned(planes, n), minlength=len(total))
                found[:len(total)] += total
                total = found
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"id": seen, "n": total[seen]})

    rows = blocks.select("ids", "n_tokens").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n")).collect()
    counts = np.zeros(max([r[0] for r in rows], default=0) + 1, np.int64)
    for token, n in rows:
        counts[token] = n
    return counts


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, n_parts: int | None = None) -> None:
    """Write the ids of ``documents`` (doc_id, text) to the folder ``path`` in ascending doc_id order.

    Each document ends with id 0; one with a null or empty text has that id alone.
    Repeated doc_ids stay next to each other, null ones come first, and no documents
    give files without blocks.  ``path/blocks`` has the blocks and ``path/frequencies``
    the table they are coded with.
    """
    spark = documents.sparkSession
    ship_package(spark)
    n_parts = n_parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = output_path(spark, "token-ids")
    _tokenised_blocks(documents, tokenizer_path, n_parts).write.option("compression", "zstd").parquet(staged)
    blocks = spark.read.parquet(staged)
    freq = quantise(_count_ids(blocks))

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = RangeCoder(freq)
        for batch in batches:
            coded = []
            for planes, n in zip(batch.pop("ids"), batch["n_tokens"]):
                ids = _unplaned(planes, n)
                coded.append((*coder.encode(ids), zlib.crc32(ids.astype("<u4").tobytes())))
            yield batch.assign(**{c: [x[i] for x in coded] for i, c in enumerate(("checkpoint", "words", "crc32"))})

    spark.createDataFrame([(i, int(f)) for i, f in enumerate(freq) if f], "id long, frequency long") \
        .coalesce(1).write.parquet(f"{path}/frequencies")
    blocks.mapInPandas(compress, _BLOCKS + "checkpoint binary, words binary, crc32 long").write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, columns: str, describe) -> DataFrame:
    """One row per document in the files at ``path``: doc_id, ``start`` (ids before it), n_tokens and ``columns``.

    ``describe`` derives the columns (a schema) from the document's ids, an integer array.
    A block whose ids do not have its checksum raises an error.
    """
    ship_package(spark)
    table = spark.read.parquet(f"{path}/frequencies").collect()
    freq = np.zeros(max([r[0] for r in table], default=0) + 1, np.int64)
    for token, f in table:
        freq[token] = f
    blocks = spark.read.parquet(f"{path}/blocks")
    names = [c.split()[0] for c in columns.split(", ")]

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = RangeCoder(freq)
        for batch in batches:
            for b in batch.itertuples():
                ids = coder.decode(b.n_tokens, b.checkpoint, b.words)
                if zlib.crc32(ids.astype("<u4").tobytes()) != b.crc32:
                    raise ValueError(f"block {b.block} of part {b.part} is damaged")
                ends = np.cumsum(b.lengths)
                rows = [describe(ids[end - n:end]) for n, end in zip(b.lengths, ends)]
                yield pd.DataFrame({"part": b.part, "block": b.block, "doc_id": pd.array(b.doc_ids, "Int64"),
                                    "start": ends - b.lengths, "n_tokens": b.lengths,
                                    **{c: [r[i] for r in rows] for i, c in enumerate(names)}})

    rows = blocks.mapInPandas(
        expand, f"part int, block int, doc_id long, start long, n_tokens long, {columns}")
    sizes = blocks.select("part", "block", "n_tokens")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n")) \
        .select("part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("_part"))
    offsets = sizes.join(parts, "part").select(
        "part", "block",
        (F.col("_part") + F.coalesce(F.sum("n_tokens").over(before.partitionBy("part").orderBy("block")), F.lit(0))).alias("_before"))
    return rows.join(offsets, ["part", "block"]).select(
        "doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", *names)


def token_file_index(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the corpus as token files and list what they hold: each document's start, length and checksum."""
    path = output_path(spark, "token-files")
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_files(read_table(spark, sf_dir, "documents"), path, tokenizer_path)
    return read_token_files(spark, path, "ids_crc32 long", lambda ids: (zlib.crc32(ids.astype("<u4").tobytes()),))
