"""Joins in which a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one in so many rows is hot; there can't be more hot keys than that.
HOT_SHARE = 10_000


def join_counted(rows: DataFrame, keyed: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` joined to the row of ``keyed`` with the same ``keys``, whose column ``n`` counts the rows that have them.

    The rows of hot keys stay where they are and are joined to a copy of the hot part of
    ``keyed``, which has at most HOT_SHARE rows; all others are exchanged by their keys.
    """
    hot = F.col("n") * HOT_SHARE > (keyed.agg(F.sum("n")).first()[0] or 0)
    few, others = F.broadcast(keyed.where(hot).drop("n")), keyed.where(~hot).drop("n")
    return rows.join(few, keys).unionByName(rows.join(few.select(*keys), keys, "left_anti").join(others, keys))
