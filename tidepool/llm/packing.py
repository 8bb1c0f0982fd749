"""Pack documents into training sequences of one length, similar documents next to each other.

A document becomes a vector of hashed token counts, which a few random directions project
to a point in a small cube.  A Hilbert curve runs through all cells of the cube and leaves
none for a distant one, so documents near each other on the curve are similar.  The rows
are sorted by their place on the curve and cut into sequences in that order, across
documents, so only the end of each task's share of the curve is no full sequence.  It is
cut into sequences whose lengths are powers of two, and nothing needs padding.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.text_columns import in_parts, with_text_columns
from tidepool.llm.word_tokenizer import ship_tokenizer, shipped_tokenizer
from tidepool.session import output_path
from tidepool.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
#: Counts are hashed to 2**HASH_BITS places, and the cube has 2**CELL_BITS cells on each side.
HASH_BITS, DIMENSIONS, CELL_BITS = 12, 4, 15
#: Tokens that are cut into sequences together.
BLOCK_TOKENS = 1 << 20

_DIRECTIONS = np.random.Generator(np.random.PCG64(12)).normal(size=(1 << HASH_BITS, DIMENSIONS))


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each cell (a row of coordinates below ``2**bits``)."""
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, -1, -1):  # turn each smaller cube the way the curve enters it
        below = (1 << bit) - 1
        for axis in x:
            inside = axis >> bit & 1 == 1
            swapped = np.where(inside, 0, (x[0] ^ axis) & below)
            axis ^= swapped
            x[0] ^= np.where(inside, below, swapped)
    for before, axis in zip(x, x[1:]):  # neighbours on the curve differ in one coordinate
        axis ^= before
    flipped = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flipped ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    x ^= flipped
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | axis >> bit & 1
    return place


def cells_of(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The cell of each text (a row), for the token ``ids`` of all texts; none is without tokens."""
    hashed = ids.astype(np.uint32) * np.uint32(0x9E3779B1) >> np.uint32(32 - HASH_BITS)
    places = np.sort(np.repeat(np.arange(len(lengths)), lengths) << HASH_BITS | hashed)
    first = np.flatnonzero(np.diff(places, prepend=-1))
    weights = np.log1p(np.diff(first, append=len(places)))
    texts = np.flatnonzero(np.diff(places[first] >> HASH_BITS, prepend=-1))
    points = np.add.reduceat(_DIRECTIONS[places[first] & (1 << HASH_BITS) - 1] * weights[:, None], texts)
    points /= np.sqrt(np.add.reduceat(weights ** 2, texts))[:, None]
    return ((1 << CELL_BITS) / (1 + np.exp(-1.7 * points))).astype(np.int64)  # about equally many in each slice


def _placed(name: str) -> Callable[[list[str | None]], Iterator[tuple]]:
    tokenizer = shipped_tokenizer(name)
    stored = np.dtype("<u2" if tokenizer.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def place(texts: list[str | None]) -> Iterator[tuple]:
        for part in in_parts(texts):
            ids, lengths = tokenizer.encode(texts[part])
            packed, ends = ids.astype(stored).tobytes(), np.cumsum(lengths) * stored.itemsize
            for at, n, end in zip(hilbert_places(cells_of(ids, lengths), CELL_BITS).tolist(), lengths.tolist(), ends.tolist()):
                yield at, n, packed[end - n * stored.itemsize:end]

    return place


def cut(held: list[tuple], ends: np.ndarray) -> tuple[dict[str, list], list[tuple]]:
    """Cut documents (id, tokens before, tokens in all, ids) at the ``ends`` of sequences; gives the pieces and what is left."""
    ids, doc_ends = np.concatenate([d[3] for d in held]), np.cumsum([len(d[3]) for d in held])
    stops = np.union1d(doc_ends[doc_ends < ends[-1]], ends)
    starts = np.concatenate([[0], stops[:-1]])
    docs, sequences = np.searchsorted(doc_ends, starts, "right"), np.searchsorted(ends, starts, "right")
    before = np.array([d[1] for d in held]) - doc_ends + [len(d[3]) for d in held]
    pieces = {"doc_id": [held[d][0] for d in docs], "start": before[docs] + starts, "length": stops - starts,
              "ids": [ids[a:b].tobytes() for a, b in zip(starts, stops)], "doc_tokens": [held[d][2] for d in docs],
              "sequence_id": sequences, "offset": starts - np.concatenate([[0], ends])[sequences]}
    left = [(doc_id, total - min(len(own), end - ends[-1]), total, own[-(end - ends[-1]):])
            for (doc_id, _, total, own), end in zip(held, doc_ends) if end > ends[-1]]
    return pieces, left


def pack_documents(documents: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces into which ``documents`` (doc_id, text) are cut to fill sequences of ``length`` tokens, a power of two.

    Each document is tokenised whole and ends with id 0; a null or empty text has that id
    alone.  Gives ``doc_id``, ``start`` (the document's tokens before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens`` (in all),
    ``sequence_id`` and ``offset`` (tokens before the piece in its sequence).  Shorter
    sequences have a power of two tokens.  Rows that repeat a doc_id are documents of their
    own, rows without one too, and no documents give no sequences.
    """
    name = ship_tokenizer(documents.sparkSession, tokenizer_path)
    id_type = documents.schema["doc_id"].dataType.simpleString()
    staged = output_path(documents.sparkSession, "curve-places")
    with_text_columns(documents, "place long, n_tokens long, ids binary", lambda: _placed(name), keep=["doc_id"]) \
        .withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(staged)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held, first = [], 0, 0

        def filled(ends: np.ndarray) -> pa.RecordBatch:
            nonlocal held, n_held, first
            pieces, held = cut(held, ends)
            pieces["sequence_id"] = pieces["sequence_id"] + first
            n_held, first = n_held - int(ends[-1]), first + len(ends)
            types = [id_column.type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(pieces.values(), types)], names=list(pieces))

        for batch in batches:
            id_column = batch.column("doc_id")
            first = first or batch.column("part")[0].as_py() << 40
            for doc_id, n, ids in zip(id_column.to_pylist(), batch.column("n_tokens").to_pylist(), batch.column("ids").to_pylist()):
                held.append((doc_id, 0, n, np.frombuffer(ids, f"<u{len(ids) // n}").astype("<u4")))
                n_held += n
                if n_held >= max(BLOCK_TOKENS, length):
                    yield filled(np.arange(length, n_held + 1, length))
        if n_held:
            full = n_held // length * length
            last = [1 << bit for bit in range(length.bit_length() - 1, -1, -1) if n_held - full >> bit & 1]
            yield filled(np.cumsum([length] * (full // length) + last))

    along = documents.sparkSession.read.parquet(staged).repartitionByRange("place", "row").sortWithinPartitions("place", "row")
    return along.select("doc_id", "n_tokens", "ids", F.spark_partition_id().cast("long").alias("part")).mapInArrow(
        pack, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the sequences, with a checksum of its ids."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    packed = pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_path)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
