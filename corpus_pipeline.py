"""Clean a corpus for training a language model, stage by stage.

Each stage takes the documents that the one before it kept (doc_id, text and any other
columns) and returns them with the same columns; the last one returns token ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.benchmark_passages import find_benchmark_passages
from tidepool.llm.near_duplicates import near_duplicate_groups
from tidepool.llm.personal_data import CREDENTIAL, KINDS, find_personal_data, masked
from tidepool.llm.pieces import MODEL_FILE, with_pieces
from tidepool.llm.toxicity import labelled_texts, score_texts, train
from tidepool.session import output_path
from tidepool.sources.tables import read_table


def _aside(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``work`` makes of ``docs``, while columns other than doc_id and text have names that clash with none."""
    names = {c: c if c in ("doc_id", "text") else f"_column_{i}" for i, c in enumerate(docs.columns)}
    done = work(docs.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()]))
    return done.select(*[F.col(n).alias(c) for c, n in names.items()])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half, by a model of the labelled ones among them."""
    model = train(labelled_texts(docs, read_table(spark, sf_dir, "labels")))
    return _aside(docs, lambda d: score_texts(d, model).where(F.col("toxicity") < 0.5))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates; documents without an id stay."""
    groups = near_duplicate_groups(docs)
    others = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that copy no passage of the benchmark.

    Ten words in a row are a copy.  A shorter item, such as "yes", is one only beside other
    items that make up ten words with it, as any text may hold it by chance.
    """
    return _aside(docs, lambda d: find_benchmark_passages(d, read_table(spark, sf_dir, "benchmark")).where("NOT copied"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the name of its kind in the place of each piece of personal data."""
    def mask(d: DataFrame) -> DataFrame:
        return find_personal_data(d).withColumn("text", masked(F.col("text"), F.concat(*KINDS, CREDENTIAL)))

    done = _aside(docs, mask)
    return done.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else done


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``piece_ids``, ``n_tokens``, and whether the ids decode to the text (``restored``)."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return with_pieces(docs, model, "piece_ids array<int>, n_tokens long, restored boolean",
                       lambda encoder, text: (ids := encoder.encode(text), len(ids), encoder.decode(ids) == (text or "")),
                       keep=["doc_id"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_copies),
    ("personal data", mask_personal_data),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each one's result is written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = output_path(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
