"""Seeded, partitioning-independent splits and samples.

Rows are ordered by a seeded md5 hash of their key (ties by the key), and
positions come from the range-split running count, so the same seed gives
the same split on any cluster layout and in any SQL engine.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.columns import seeded_hash
from tidepool.operators.ordering import global_position


def holdout_split(df: DataFrame, key: str, fraction: float = 0.2, seed: int = 42, name: str = "split") -> DataFrame:
    """Adds ``split``: the first ceil(fraction n) rows by seeded hash are 'test', the rest 'train'."""
    hashed = df.withColumn("_h", seeded_hash(seed, key))
    pos = global_position(hashed, [], ["_h", key], name="_pos")
    n = df.count()
    n_test = math.ceil(fraction * n)
    return pos.withColumn(name, F.when(F.col("_pos") <= n_test, "test").otherwise("train")).drop("_h", "_pos")


def train_and_test(data: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The training and the held-out rows of split ``data``, each in no more partitions than the cluster has cores.

    A fit reads its rows hundreds of times, and each time every partition sends statistics as large as the model.
    """
    cores = data.sparkSession.sparkContext.defaultParallelism
    return tuple(data.where(F.col("split") == part).coalesce(cores) for part in ("train", "test"))
