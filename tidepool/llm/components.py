"""Connected components of a graph in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for each node of an edge (``a``, ``b``).

    Each round hangs all larger neighbours of a node on its smallest one, then all smaller
    ones, until every edge leads to the smallest node of its component; that takes about
    as many rounds as the number of nodes has digits.  No neighbourhood is ever gathered.
    Edges from a node to itself and edges with nulls connect nothing.
    """
    def fingerprint(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    links = cut_lineage(edges.where(F.col("a") != F.col("b"))
                        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = fingerprint(links)
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = both.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        nearest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(nearest, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = cut_lineage(smaller.unionByName(nearest.withColumnRenamed("m", "v")).distinct())
        after = fingerprint(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
