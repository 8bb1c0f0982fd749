"""Wide feature rows to the long (key, feature, value) layout and back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_long(wide: DataFrame, keys: Sequence[str] | str, features: Sequence[str] | None = None) -> DataFrame:
    """One row per key and feature name, value cast to double.

    A single ``unpivot`` (Expand) — no shuffle; the row count grows by the
    number of features, which is the layout's point.  A ``~2`` that keeps apart
    columns which differ only in case is not part of the feature's name.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    features = list(features) if features is not None else [c for c in wide.columns if c not in keys]
    cast = wide.select(*keys, *[F.col(f"`{f}`").cast("double").alias(f) for f in features])
    long = cast.unpivot(keys, features, "feature", "value")
    if any("~" in f for f in features):
        long = long.withColumn("feature", F.regexp_replace("feature", "~[0-9]+$", ""))
    return long


def feature_order_frame(spark, features: Sequence[str]) -> DataFrame:
    """A small (position, feature) table recording an ordered feature list."""
    return spark.createDataFrame([(i + 1, f) for i, f in enumerate(features)], "position int, feature string")
