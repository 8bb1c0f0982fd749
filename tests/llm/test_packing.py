"""Packed sequences hold every token once, and neighbours on the curve are alike."""

import os
from collections import defaultdict

import numpy as np
import pytest
from odd_rows import DOCUMENTS, documents
from tokenizers import Tokenizer

from tidepool.llm import packing
from tidepool.sources.tables import read_table


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2), (4, 1)])
def test_curve_visits_all_cells_side_by_side(dimensions, bits):
    cells = np.stack(np.unravel_index(np.arange(1 << dimensions * bits), (1 << bits,) * dimensions), axis=1)
    places = packing.hilbert_places(cells, bits)
    assert sorted(places) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("length, block", [(8, 50), (1024, 1 << 20)])
def test_pieces_put_together_are_the_documents(spark, tokenizer_path, monkeypatch, length, block):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", block)
    plain = Tokenizer.from_file(tokenizer_path)
    expected = defaultdict(list)
    for doc_id, text in [*DOCUMENTS, (None, "no id")]:
        expected[doc_id].append(plain.encode(text or "", add_special_tokens=False).ids + [0])
    df = documents(spark, extra=True).unionByName(spark.createDataFrame([(None, "no id", "kept", 1)], "doc_id long, text string, n_hit string, toxicity int"))
    pieces = packing.pack_documents(df, tokenizer_path, length).toPandas()
    sequences = pieces.groupby("sequence_id")
    for _, s in sequences:
        s = s.sort_values("offset")
        assert (s["offset"] == s["length"].cumsum() - s["length"]).all() and (s["length"] > 0).all()
    sizes = sequences["length"].sum()
    assert sizes.isin([1 << i for i in range(length.bit_length())]).all() and (sizes < length).sum() < 8 * length.bit_length()
    for doc_id, rows in expected.items():
        own = pieces[pieces["doc_id"].isna() if doc_id is None else pieces["doc_id"] == doc_id].sort_values(["start", "length"])
        assert own["length"].sum() == sum(map(len, rows)) and set(own["doc_tokens"]) == set(map(len, rows))
        for start, ids in zip(own["start"], own["ids"]):
            ids = np.frombuffer(ids, "<u4").tolist()
            assert any(r[start:start + len(ids)] == ids for r in rows)
        if len(rows) == 1:
            assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == rows[0]
    assert packing.pack_documents(df.limit(0), tokenizer_path).count() == 0


def test_neighbours_share_their_language(spark, sf01, tokenizer_path):
    docs = read_table(spark, sf01, "documents").select("doc_id", "text", "lang").where("length(text) > 200")
    packed = packing.pack_documents(docs.select("doc_id", "text"), tokenizer_path).join(docs.select("doc_id", "lang"), "doc_id")
    order = packed.where("start = 0").orderBy("sequence_id", "offset").toPandas()["lang"]
    by_chance = (order.value_counts(normalize=True) ** 2).sum()
    assert (order == order.shift()).mean() > by_chance + 0.5 * (1 - by_chance)
