"""SimHash fingerprints of texts, and the search for near ones.

Each word votes on 64 bits with its hash, weighted by its length, as long words are rarer
and say more about a text.  Similar texts get fingerprints that differ in few bits.

The search splits fingerprints into blocks of bits.  Of ``radius + 2`` blocks, two at
least are equal in fingerprints that differ in up to ``radius`` bits, so one table for each
pair of blocks, keyed by their bits, finds all of them.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.session import cut_lineage
from tidepool.sources.tables import read_table

RADIUS = 3
#: Search for what is near every 50th document.
QUERY_STEP = 50
#: Documents that are put in order together, about, and the parts with equally many documents that are cut into such ranges.
RANGE_ROWS, PARTS = 2000, 128

#: The lowest bit of each half of a long.
_HALVES = 0x0000000100000001


def fingerprint_of_terms(terms: DataFrame, keys: list[str], term: str = "term") -> DataFrame:
    """One row for each of ``keys``, with the ``fingerprint`` (a long) of its terms.

    Two bits' votes share a long, 32 bits apart, which holds 130 million terms.  The same
    terms in any order give the same fingerprint; a bit without a majority is 0.
    """
    size = F.least(F.length(term), F.lit(16))
    weighed = terms.select(*keys, F.xxhash64(term).alias("_h"), F.ceil(size * size / 16 + F.lit(0.01)).cast("long").alias("_w"))
    votes = weighed.groupBy(*keys).agg(
        F.sum("_w").alias("_all"),
        *[F.sum(F.shiftright("_h", i).bitwiseAND(F.lit(_HALVES)) * F.col("_w")).alias(f"_v{i}") for i in range(32)])
    bits = F.lit(0).cast("long")
    for i in range(32):
        low, high = F.col(f"_v{i}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f"_v{i}", 32)
        bits = (bits.bitwiseOR(F.when(2 * low > F.col("_all"), F.lit(1 << i)).otherwise(F.lit(0)))
                .bitwiseOR(F.when(2 * high > F.col("_all"), F.shiftleft(F.lit(1).cast("long"), i + 32)).otherwise(F.lit(0))))
    return votes.select(*keys, bits.alias("fingerprint"))


def words(text: Column) -> Column:
    return F.split(F.lower(text), r"\s+")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints: 1 for equal texts, about 0.5 for unrelated ones."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64.0


def near_fingerprints(queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs (``query``, ``fingerprint``, ``distance``) of different values up to ``radius`` bits apart.

    Both tables have a column ``fingerprint``; nulls match nothing and repeated values count once.
    """
    n = radius + 2
    edges = [64 * i // n for i in range(n + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(masks, 2))]

    def tables(df: DataFrame, name: str) -> DataFrame:
        keys = [F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
                for i, m in enumerate(signed)]
        return df.select("fingerprint").dropna().distinct() \
            .select(F.col("fingerprint").alias(name), F.explode(F.array(*keys)).alias("_k")).select(name, "_k.*")

    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint")))
    return tables(queries, "query").join(tables(fingerprints, "fingerprint"), ["table", "key"]) \
        .select("query", "fingerprint", distance.alias("distance")) \
        .where(F.col("distance").between(1, radius)).distinct()


def with_next_text(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text) in ranges of ids, each with the ``next_text`` in ascending order of doc_id.

    After the last document comes the first.  Ranges are sorted apart; each gets the
    first document of the range behind it as one more row, where ``borrowed`` is true.
    Null ids come first; documents with one id are ordered by their texts' hashes.
    """
    shares = [i / PARTS for i in range(PARTS + 1)]
    edges, n = documents.agg(F.percentile_approx("doc_id", shares, 10_000), F.count("*")).first()
    edges = sorted(set(edges or [0]))
    per_part = 1 + n // (PARTS * RANGE_ROWS)
    part = F.size(F.filter(F.array(*map(F.lit, edges)), lambda e: e <= F.col("doc_id")))  # 0 and the last are open to one side
    start, end = (F.element_at(F.array(*map(F.lit, side)), part + 1) for side in ([edges[0]] + edges, edges + [edges[-1] + 1]))
    step = F.least(F.floor((F.col("doc_id") - start) * per_part / (end - start + 1)), F.lit(per_part - 1))
    ordered = documents.select(
        F.when(F.col("doc_id").isNull(), -1).otherwise(part * per_part + F.greatest(step, F.lit(0))).cast("long").alias("range"),
        "doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("_tie", F.xxhash64("text"))
    everything = Window.partitionBy(F.lit(0)).orderBy("range")
    firsts = ordered.groupBy("range").agg(F.min(F.struct("doc_id", "_tie")).alias("_first")) \
        .withColumn("_to", F.coalesce(F.lag("range").over(everything), F.max("range").over(
            everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))) \
        .select("range", "_to", F.col("_first.doc_id").alias("_id"), F.col("_first._tie").alias("_tie"))
    borrowed = ordered.join(F.broadcast(firsts), ["range", "_tie"]).where(F.col("doc_id").eqNullSafe(F.col("_id"))) \
        .dropDuplicates(["range"]).select(F.col("_to").alias("range"), "doc_id", "text", "_tie", F.lit(True).alias("borrowed"))
    in_range = Window.partitionBy("range").orderBy("borrowed", "doc_id", "_tie")
    return ordered.withColumn("borrowed", F.lit(False)).unionByName(borrowed).select(
        "range", "borrowed", "doc_id", "text", F.row_number().over(in_range).alias("place"),
        F.lead("text").over(in_range).alias("next_text"))


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprints of ``documents`` (doc_id, text) and of edited copies, which show how well they find near texts.

    In the edited copy the beginning of the next document replaces a text's last quarter.
    Gives ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint`` and ``next_fingerprint``.
    A null text counts as empty, and all empty texts have one fingerprint.
    """
    n_chars = F.char_length("text").cast("long")
    quarter = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars.cast("int") - quarter),
                      F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), quarter))
    row = ["range", "borrowed", "place", "doc_id"]
    bodies = with_next_text(documents).select(*row, F.explode(F.array(
        F.struct(F.col("text").alias("body"), n_chars.alias("n_chars"), F.lit(None).cast("string").alias("sha256")),
        F.struct(edited.alias("body"), F.lit(None).cast("long").alias("n_chars"), F.sha2(edited.cast("binary"), 256).alias("sha256")),
    )).alias("b"))
    terms = bodies.select(*row, "b.n_chars", "b.sha256", F.explode(words(F.col("b.body"))).alias("term"))
    prints = fingerprint_of_terms(terms, [*row, "n_chars", "sha256"])
    own = F.col("sha256").isNull()
    in_range = Window.partitionBy("range").orderBy("place")
    return prints.groupBy(*row).agg(
        F.max("n_chars").alias("n_chars"), F.max("sha256").alias("edited_sha256"),
        F.max(F.when(own, F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(~own, F.col("fingerprint"))).alias("edited_fingerprint")) \
        .withColumn("next_fingerprint", F.lead("fingerprint").over(in_range)).where(~F.col("borrowed")) \
        .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint")


def count_near(prints: DataFrame, step: int = QUERY_STEP, radius: int = RADIUS) -> DataFrame:
    """``prints`` (doc_id, fingerprint and other columns) with ``n_near`` for each doc_id that ``step`` divides.

    It is the number of other rows, of all, whose fingerprint differs in up to ``radius``
    bits; null for all other rows.
    """
    counts = prints.groupBy("fingerprint").agg(F.count("*").alias("n_equal"))
    asked = prints.where(F.col("doc_id") % step == 0).select("fingerprint").distinct()
    near = near_fingerprints(asked, counts, radius).join(counts, "fingerprint").groupBy("query").agg(F.sum("n_equal").alias("n_other"))
    found = asked.join(counts, "fingerprint").join(near.withColumnRenamed("query", "fingerprint"), "fingerprint", "left") \
        .select("fingerprint", (F.col("n_equal") - 1 + F.coalesce("n_other", F.lit(0))).alias("n_near"))
    chosen = F.coalesce(F.col("doc_id") % step == 0, F.lit(False))
    return prints.where(chosen).join(found, "fingerprint").unionByName(prints.where(~chosen), allowMissingColumns=True)


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of each document, its likeness to an edited copy and to the next document, and how many are near every 50th."""
    prints = count_near(cut_lineage(fingerprint_documents(read_table(spark, sf_dir, "documents").select("doc_id", "text"))))
    as_text = lambda c: F.lower(F.lpad(F.hex(c), 16, "0"))
    return prints.select(
        "doc_id", "n_chars", "edited_sha256", as_text("fingerprint").alias("fingerprint"),
        as_text("edited_fingerprint").alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"), "n_near")
