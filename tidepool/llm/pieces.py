"""Encode texts with a SentencePiece BPE model, one look at each prefix, and decode them.

The encoding of any text ends in one certain token, and two tokens may stand side by
side just when merging them as one text leaves them apart.  So the last token of each
prefix follows from those of shorter prefixes: an Aho-Corasick automaton over the pieces
names the tokens that end at a position, and the one that may follow the last token of
the prefix before it is the right one.  Reading those last tokens from the end of the
text backwards gives the ids, in time linear in the text's length.

No piece holds a blank after another character, so a text falls into words that are
encoded alone; each Python worker keeps the ids of the words that it saw last.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable
from itertools import chain

import ahocorasick
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tidepool.llm.text_columns import with_text_columns
from tidepool.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
BLANK = "▁"
#: Words and token pairs that a Python worker remembers; it starts anew beyond them.
REMEMBERED = 600_000


class PieceEncoder:
    """Ids of a SentencePiece BPE model with byte fallback and no other normalisation than that of blanks."""

    def __init__(self, model: bytes):
        self.processor = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = [i for i in range(sp.get_piece_size()) if sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i)]
        self.pieces = [sp.id_to_piece(i) for i in range(sp.get_piece_size())]
        self.ids = {p: i for i, p in enumerate(self.pieces)}
        for i in special:
            del self.ids[self.pieces[i]]
        self.scores = {p: sp.get_score(i) for p, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        if any(re.search(f"[^{BLANK}]{BLANK}", p) for p in self.ids):
            raise ValueError("a piece goes on past a blank: words can't be encoded alone")
        lines = "" if any("\n" in p for p in self.ids) else "\n"
        self._words = re.compile(f"{BLANK}*[^{BLANK}{lines}]+|{BLANK}+|\n+").findall
        self._pairs: dict[tuple[int, int], bool] = {}
        self._known: dict[str, tuple[int, ...]] = {}

    def merged(self, text: str) -> list[str]:
        """``text`` after all merges: the best score first, the leftmost of equals."""
        parts = list(text)
        score = self.scores.get
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                s = score(parts[i] + parts[i + 1])
                if s is not None and (best is None or s > best):
                    best, at = s, i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _may_follow(self, last: int, token: int) -> bool:
        """Whether ``token`` stays whole after ``last`` (-1: at a start or after a character without a piece)."""
        known = self._pairs.get((last, token))
        if known is None:
            expected = [self.pieces[token]] if last < 0 else [self.pieces[last], self.pieces[token]]
            known = self.merged("".join(expected)) == expected
            if len(self._pairs) >= REMEMBERED:
                self._pairs.clear()
            self._pairs[last, token] = known
        return known

    def encode_word(self, word: str) -> list[int]:
        """Ids of a text that is encoded alone."""
        last = [-1] * (len(word) + 1)
        length = [1] * (len(word) + 1)
        done = 0
        for end, (size, token) in self.automaton.iter(word):
            end += 1
            if done != end and self._may_follow(last[end - size], token):
                last[end], length[end], done = token, size, end
        ids: list[int] = []
        end = len(word)
        while end:
            if last[end] >= 0:
                ids.append(last[end])
            else:
                ids += [3 + b for b in reversed(word[end - 1].encode("utf-8", "replace"))]
            end -= length[end]
        return ids[::-1]

    def encode(self, text: str | None) -> list[int]:
        """Ids of ``text`` without begin or end ids; none for a null or empty text."""
        if not text:
            return []
        known = self._known
        words = self._words(BLANK + text.replace(" ", BLANK))
        try:
            return list(chain.from_iterable([known[w] for w in words]))
        except KeyError:
            pass
        if len(known) >= REMEMBERED:
            known.clear()
        ids: list[int] = []
        for word in words:
            found = known.get(word)
            if found is None:
                found = tuple(self.encode_word(word))
                if len(word) <= 40:
                    known[word] = found
            ids += found
        return ids

    def decode(self, ids: list[int]) -> str:
        return self.processor.decode(ids)


_ENCODERS: dict[str, PieceEncoder] = {}


def _encoder(name: str) -> PieceEncoder:
    """This worker's encoder of the model file that Spark sent under ``name``."""
    if name not in _ENCODERS:
        with open(SparkFiles.get(name), "rb") as f:
            _ENCODERS[name] = PieceEncoder(f.read())
    return _ENCODERS[name]


def with_pieces(documents: DataFrame, model_path: str, columns: str,
                describe: Callable[[PieceEncoder, str | None], tuple], keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``columns`` (a schema) that ``describe`` derives from an encoder and each text.

    Documents stay where they are; a null or empty text has no ids.  New columns
    replace others of the same names; ``keep`` names the other columns to return.
    """
    documents.sparkSession.sparkContext.addFile(model_path)
    model = os.path.basename(model_path)

    def prepare():
        encoder = _encoder(model)
        return lambda texts: [describe(encoder, text) for text in texts]

    return with_text_columns(documents, columns, prepare, keep)


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """``documents`` with ``piece_ids`` (array<int>) and ``decoded``, the text that those ids give back."""
    return with_pieces(documents, model_path, "piece_ids array<int>, decoded string",
                       lambda encoder, text: (ids := encoder.encode(text), encoder.decode(ids)))


def _digests(encoder: PieceEncoder, text: str | None) -> tuple[int, str, str]:
    ids = encoder.encode(text)
    return (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            hashlib.sha256(encoder.decode(ids).encode()).hexdigest())


def piece_digests(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Number of SentencePiece ids of each document, and digests of the ids and of the text that they decode to."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return with_pieces(documents, model_path, "n_tokens long, ids_sha256 string, decoded_sha256 string",
                       _digests, keep=["doc_id"])
