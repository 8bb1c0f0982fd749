"""Each corpus job against a plain restatement of its result, on small made-up rows and on real tables."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from odd_rows import DOCUMENTS, documents
from pyspark.sql import functions as F

from tidepool.llm import (balanced_shards, benchmark_passages, fingerprints, near_duplicates, personal_data,
                          pieces, rans, repeated_passages, token_files, toxicity)
from tidepool.llm.components import connected_components
from tidepool.sources.tables import read_table

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, sf01):
    return dict(read_table(spark, sf01, "documents").select("doc_id", "text").orderBy("doc_id").collect())


def near_groups(rows, size, percent):
    """Set sizes and smallest reachable ids by comparing every pair that shares a shingle."""
    sets = {}
    for i, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(len(words) - size + 1, 1))} if words else set()
    parent, holders = {i: i for i in sets}, defaultdict(list)

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, own in sets.items():
        common = Counter(j for s in own for j in holders[s])
        for s in own:
            holders[s].append(i)
        for j, n in common.items():
            if 100 * n >= percent * (len(own) + len(sets[j]) - n):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_duplicate_groups(spark, texts, size, percent):
    for df, rows in ((documents(spark), DOCUMENTS), (spark.createDataFrame(list(texts.items()), "doc_id long, text string"), texts.items())):
        found = near_duplicates.near_duplicate_groups(df, size, percent).collect()
        assert len(found) == len(rows)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == near_groups(rows, size, percent)


def test_blocks_of_a_cluster_join_all_its_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 300)
    rows = [(i, " ".join(f"w{k}" for k in range(i, i + 100))) for i in range(60)]  # each is near its neighbours only
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85)
    assert {r.component_id for r in found.collect()} == {0}


def test_connected_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 55), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 50 for i in (50, 55, 60)}


def without_repeats(rows):
    """Words, removed words and a digest of the rest for each row, by comparing all windows."""
    split = [(i, WORD.findall(text or "")) for i, text in rows]
    starts = defaultdict(set)
    for i, words in split:
        for k in range(len(words) - 49):
            starts[tuple(words[k:k + 50])].add(i)
    out = []
    for i, words in split:
        gone = {p for k in range(len(words) - 49) if min(starts[tuple(words[k:k + 50])]) < i for p in range(k, k + 50)}
        out.append((i, len(words), len(gone), sha(" ".join(w for k, w in enumerate(words) if k not in gone))))
    return sorted(out)


def passages_removed(df):
    found = repeated_passages.remove_repeated_passages(df).collect()
    return sorted((r.doc_id, r.n_words, r.n_removed, r.all_sha256 if r.kept is None else sha(r.kept)) for r in found)


def test_repeated_passages(spark, texts):
    assert passages_removed(documents(spark)) == without_repeats(DOCUMENTS)
    assert passages_removed(spark.createDataFrame(list(texts.items()), "doc_id long, text string")) == without_repeats(texts.items())


def test_repeated_passages_of_rows_that_share_an_id(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(90)) for x in "abc")
    rows = [(5, a), (5, f"x {b}"), (5, f"x {b}"), (7, c), (7, f"{b} {a}"), (7, f"y {a} y"), (8, f"{a[:300]} z {c}")]
    assert passages_removed(spark.createDataFrame(rows, "doc_id long, text string")) == without_repeats(rows)


def test_automata_find_the_passages(spark, monkeypatch):
    shared = " ".join(f"s{i}" for i in range(60))
    df = spark.createDataFrame([(1, f"a {shared} b"), (2, f"c d {shared}")], "doc_id long, text string")
    assert [r[2] for r in passages_removed(df)] == [0, 60]
    assert [p.tolist() for p in repeated_passages.locate([f"a {shared} b".encode().split(), b"s1 s2".split()], {shared[:len(" ".join(shared.split()[:10]))]})] == [[1], []]


def test_benchmark_passages(spark):
    item = " ".join(f"q{i}" for i in range(12))
    docs = [(1, f"X, {item.upper()}! y"), (2, " ".join(item.split()[:9])), (3, "yes; no"), (4, None), (5, f"é {item} {item}"), (6, "yes no")]
    items = [("a", item), ("b", "Yes no"), ("c", None), ("d", "..."), ("e", item)]
    df = spark.createDataFrame([(*d, "old") for d in docs], "doc_id long, text string, n_hit string")
    found = benchmark_passages.find_benchmark_passages(df, spark.createDataFrame(items, "item_id string, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r.items) for r in found.collect()}
    assert got == {1: (14, 12, ["a", "e"]), 2: (9, 0, []), 3: (2, 2, ["b"]), 4: (0, 0, []), 5: (25, 24, ["a", "e"]), 6: (2, 2, ["b"])}
    passages = {r.doc_id: [docs[r.doc_id - 1][1][p.start:p.end] for p in r.passages] for r in found.collect()}
    assert passages[1] == [item.upper()] and passages[5] == [f"{item} {item}"] and passages[4] == []


def test_benchmark_in_parts_and_without_ids(spark, monkeypatch):
    monkeypatch.setattr(benchmark_passages, "PART_CHARS", 40)
    a, b, c = (" ".join(f"{x}{i}" for i in range(11)) for x in "abc")
    docs = spark.createDataFrame([(1, f"{a} {b} x"), (2, f"x {c}"), (3, "x"), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([("a", a), (None, c), ("b", b), ("ab", f"{a} {b}")], "item_id string, text string")
    found = benchmark_passages.find_benchmark_passages(docs, items).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], len(r.passages)) for r in found} == {
        1: (23, 22, ["a", "ab", "b"], 1), 2: (12, 11, [], 1), 3: (1, 0, [], 0), 4: (0, 0, [], 0)}


def test_short_benchmark_items_alone_drop_no_document(spark, tmp_path):
    import corpus_pipeline
    item = " ".join(f"q{i}" for i in range(12))
    items = [("a", item), ("b", "yes"), ("c", "what is the capital of France"), ("d", "the capital is Paris"), (None, item + " z")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = [(1, "Oh yes, " * 9), (2, "yes " * 12), (3, f"x {item}"), (4, "What is the capital of France? The capital is Paris."),
            (5, "what is the capital of France"), (6, None)]
    kept = corpus_pipeline.drop_benchmark_copies(spark, spark.createDataFrame(docs, "doc_id long, text string"), str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == {1, 2, 5, 6}


@pytest.mark.parametrize("parts, range_rows, far", [(1, 3, 20), (4, 1, 10 ** 15), (128, 2000, -10 ** 15)])
def test_fingerprints_and_edited_texts(spark, monkeypatch, parts, range_rows, far):
    monkeypatch.setattr(fingerprints, "PARTS", parts)
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", range_rows)
    rows = [*dict(DOCUMENTS).items(), (far, "far away from all others")]
    found = {r.doc_id: r for r in fingerprints.fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    rows.sort()
    for (i, text), (j, following) in zip(rows, rows[1:] + rows[:1]):
        text, following = text or "", following or ""
        quarter = len(text) // 4
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == sha(text[:len(text) - quarter] + following[:quarter])
        assert found[i].next_fingerprint == found[j].fingerprint
    assert found[1].fingerprint == found[2].fingerprint != found[9].fingerprint
    assert found[4].fingerprint == found[5].fingerprint


def test_near_documents_are_counted_among_all(spark):
    base = np.random.default_rng(8).integers(0, 2 ** 62, 30).tolist()
    rows = [(i, base[i % 30] ^ (i % 7)) for i in range(300)] + [(None, base[0])]
    found = fingerprints.count_near(spark.createDataFrame(rows, "doc_id long, fingerprint long")).collect()
    assert len(found) == len(rows)
    for r in found:
        near = sum((r.fingerprint ^ other).bit_count() <= 3 for _, other in rows) - 1
        assert r.n_near == (near if r.doc_id is not None and r.doc_id % 50 == 0 else None)


def test_near_fingerprints_match_all_pairs(spark):
    base = np.random.default_rng(5).integers(-2 ** 62, 2 ** 62, 40).tolist()
    values = base + [b ^ (1 << k) ^ (1 << (k * 7 % 64 or 1)) for k, b in enumerate(base[:20])] + [base[0] ^ 0b1111]
    values = [v - (1 << 64) if v >= 1 << 63 else v for v in values]
    df = spark.createDataFrame([(v,) for v in values + base[:3]] + [(None,)], "fingerprint long")
    found = {(r.query, r.fingerprint) for r in fingerprints.near_fingerprints(df, df).collect()}
    assert found == {(a, b) for a in values for b in values if 0 < ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3}


FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def accepted(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        total = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_formed_personal_data(spark):
    rng = np.random.default_rng(2)
    # Invented scraps of addresses and numbers in random order.
    scraps = ["1", "25", "4", "@", ".", "a", "-", " ", "+", "(", ")", "_", "é", "😀", "255", "x.y", "4111 1111", "411111111111 1111", "\n"]
    rows = DOCUMENTS[:13] + [(20 + i, "".join(rng.choice(scraps, rng.integers(0, 40)))) for i in range(1500)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r[0]: r[1] for r in found.select("doc_id", personal_data.listed(F.concat(*personal_data.KINDS))).collect()}
    for i, text in rows:
        spans = sorted((m.start(), k, m.end()) for k, (kind, form) in enumerate(FORMS.items())
                       for m in re.finditer(form, text or "") if accepted(kind, m[0]))
        assert got[i] == ",".join(f"{list(FORMS)[k]}:{a}:{b}" for a, k, b in spans)


def test_credentials_and_masking(spark):
    rows = [(i, f"the password={i:04}ab12cd34ef56 was seen") for i in range(60)] + [(100, "plain words only"), (101, None)]  # invented credentials
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    masked = found.select("doc_id", personal_data.masked(F.col("text"), F.concat(*personal_data.KINDS, "credential")).alias("t"))
    got = dict(masked.collect())
    assert got[7] == "the password=[credential] was seen" and got[100] == "plain words only" and got[101] is None


def test_pieces_equal_the_library(spark, texts):
    import os
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    with open(path, "rb") as f:
        encoder = pieces.PieceEncoder(f.read())
    rng = np.random.default_rng(3)
    letters = list(" " * 9 + "ab the\n\té漢▁\0<s>0x1ſ①😀　")
    samples = list(texts.values())[:200] + ["".join(rng.choice(letters, rng.integers(0, 60))) for _ in range(3000)]
    assert [encoder.encode(t) for t in samples] == encoder.processor.encode(samples)
    got = {r.doc_id: r for r in pieces.encode_documents(documents(spark, extra=True), path).collect()}
    assert got[4].piece_ids == [] and got[10].decoded == dict(DOCUMENTS)[10] and got[1].n_hit == "kept"


@pytest.mark.parametrize("n", [0, 1, 63, 64, 5000, 200_000])
def test_range_coder_round_trip(n):
    ids = np.random.default_rng(n).zipf(1.3, n) % 50_000
    coder = rans.RangeCoder(rans.quantise(np.bincount(ids, minlength=10)))
    assert (coder.decode(n, *coder.encode(ids)) == ids).all()


def test_token_files_round_trip(spark, tmp_path, monkeypatch):
    import os

    from tokenizers import Tokenizer
    monkeypatch.setattr(token_files, "BLOCK_IDS", 50)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    plain = Tokenizer.from_file(tokenizer_path)
    rows = [*dict(DOCUMENTS).items(), (30, "two  blanks \n and\n\n lines "), (31, "<|endoftext|> a\0b"), (32, " x")]
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path), tokenizer_path)
    read = token_files.read_token_files(spark, str(tmp_path), "ids array<int>", lambda ids: (ids.astype(np.int32),))
    start = 0
    for r in read.orderBy("doc_id").collect():
        ids = plain.encode(dict(rows)[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens, r.ids) == (start, len(ids), ids)
        start += len(ids)


def test_shards_are_equal_and_gapless(spark):
    rows = [(i, 10 + i % 50, "hot" if i % 3 == 0 else f"g{i // 7}") for i in range(6000)]
    found = balanced_shards.shard_by_size(spark.createDataFrame(rows, "id long, size long, g string"), "size", "g", "id", 8).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 6000 and len(sizes) == 8 and sizes.max() - sizes.min() < 130
    assert all(sorted(s) == list(range(len(s))) for _, s in found.groupby("shard")["slot"])
    assert (found[found.g != "hot"].groupby("g")["shard"].nunique() > 1).sum() <= 7
    assert balanced_shards.shard_by_size(spark.createDataFrame([], "id long, size long, g string"), "size", "g", "id").count() == 0


def test_toxicity_finds_held_out_and_altered_insults(spark, data_root):
    # The smallest tables hold out six toxic texts in four languages, too few to judge by.
    docs, labels = (read_table(spark, f"{data_root}/sf0.1", t) for t in ("documents", "labels"))
    model = toxicity.train(toxicity.labelled_texts(docs, labels))
    scored = toxicity.score_texts(docs, model).join(labels, "doc_id").where(toxicity.held_out("doc_id")).toPandas()
    toxic, clean = scored[scored.toxic == 1].toxicity, scored[scored.toxic == 0].toxicity
    assert np.mean([t > c for t in toxic for c in clean]) > 0.9 and (clean < 0.5).mean() > 0.97
    altered = model.score(["you i.d.i.o.t there", "you i d i o t there", "you idiot there"], {})
    assert (altered > model.score(["you are there"], {})).all()
    empty = toxicity.score_texts(documents(spark, extra=True), model).collect()
    assert len(empty) == len(DOCUMENTS) and all(0 <= r.toxicity <= 1 for r in empty)


def test_toxicity_reads_long_words_to_their_end(spark):
    # Made-up texts: an insult stands behind many letters without a blank.
    rows = [(i, "you idiot" if i % 2 else f"you {w}", i % 2) for i, w in enumerate("friend reader there today garden window".split() * 20)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    front = "-".join(["garden", "window", "reader", "today", "friend", "there"])
    insulted, clean = model.score([f"{front}-idiot-idiot", f"{front}-today-today"], {})
    assert insulted > clean
    word = "".join(chr(0x4E00 + i) for i in range(100))
    assert all(any(word[i:i + 15] in p for p in toxicity.words_of(word)) for i in range(86))


def test_toxicity_without_labels(spark):
    model = toxicity.train(spark.createDataFrame([], "doc_id long, text string, toxic int"))
    assert model.score(["anything", None], {}).tolist() == pytest.approx([0, 0], abs=1e-6)


def page(i, host):
    return (f"<html><head><title>t</title><script>var a='</p>'</script></head><body><div>Site of {host}</div><nav><a>Home</a></nav>"
            f"<h2>Story {i}</h2><div>Caf&eacute; &amp; bar\n {i}<br>open</div><div class='cookie-notice'>Cookies?</div><div>Call us</div>")


def test_pipeline_keeps_clean_documents_and_columns(spark, sf01):
    import corpus_pipeline
    docs = read_table(spark, sf01, "documents").withColumn("n_hit", F.lit("kept"))
    benchmark = read_table(spark, sf01, "benchmark").first().text
    docs = docs.unionByName(spark.createDataFrame([(10 ** 6, benchmark, "en", "s", 1, "kept")], docs.schema))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf01)
        assert kept.columns == docs.columns, name
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        if name == "benchmark passages":
            assert 10 ** 6 not in ids and len(ids) > 900
