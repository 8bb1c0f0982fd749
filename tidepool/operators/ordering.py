"""Order-dependent computations without a single-task window.

A window with no partition key, or with a partition key that one group
dominates, runs in one task.  The helpers here split each group into ranges
of the leading order column (range edges from ``percentile_approx``), total
each range, take running totals over that small table, and finish with a
window partitioned by (group, range).  Work is spread over many tasks even
when a single group holds most of the rows.  A range that holds one single
value of the leading column (a value shared by many rows) is split again by
the next order column, so a dominant value is spread out as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_GROUP = "_grp_all"


def _order_exprs(order_cols: Sequence[str], descending: Sequence[bool]) -> list[Column]:
    return [F.col(c).desc() if d else F.col(c).asc() for c, d in zip(order_cols, descending)]


def _split_single_value_ranges(ranged: DataFrame, by: list[str], order_cols: Sequence[str],
                               descending: Sequence[bool], fractions: list[float]) -> DataFrame:
    """Add ``_sub``: within a range holding a single leading value, a sub-range of the
    second order column (0 elsewhere, or when there is no numeric second column)."""
    from pyspark.sql.types import NumericType
    if len(order_cols) < 2 or not isinstance(ranged.schema[order_cols[1]].dataType, NumericType):
        return ranged.withColumn("_sub", F.lit(0))
    lead, second, second_desc = order_cols[0], order_cols[1], descending[1]
    lvl2 = ranged.groupBy(*by, "_rng").agg(
        (F.min(lead) == F.max(lead)).alias("_single"),
        F.percentile_approx(F.col(second).cast("double"), fractions, 10_000).alias("_edges2"))
    key = F.col(second).cast("double")
    if second_desc:
        sub = F.size(F.filter(F.col("_edges2"), lambda e: e > key))
    else:
        sub = F.size(F.filter(F.col("_edges2"), lambda e: e < key))
    return ranged.join(lvl2, by + ["_rng"], "left") \
        .withColumn("_sub", F.when(F.coalesce(F.col("_single"), F.lit(False)), sub).otherwise(F.lit(0)).cast("int")) \
        .drop("_single", "_edges2")


def running_sums(
    df: DataFrame,
    by: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
    descending: Sequence[bool] | bool = False,
    n_ranges: int = 64,
    prefix: str = "cum_",
    func: str = "sum",
) -> DataFrame:
    """Add ``{prefix}{c}``: the sum (or ``func="max"``: maximum) of ``c`` over
    rows of the same ``by`` group at or before the row in the order given by
    ``order_cols``.

    The order must be total within a group (end it with a unique column).
    The leading order column must be numeric; rows equal in it share a range.
    """
    if isinstance(descending, bool):
        descending = [descending] * len(order_cols)
    by = list(by)
    work = df
    if not by:
        work = work.withColumn(_GROUP, F.lit(0))
        by = [_GROUP]
    lead, lead_desc = order_cols[0], descending[0]
    fractions = [i / n_ranges for i in range(1, n_ranges)]
    edges = work.groupBy(*by).agg(
        F.percentile_approx(F.col(lead).cast("double"), fractions, 10_000).alias("_edges")
    )
    key = F.col(lead).cast("double")
    if lead_desc:
        rng = F.size(F.filter(F.col("_edges"), lambda e: e > key))
    else:
        rng = F.size(F.filter(F.col("_edges"), lambda e: e < key))
    ranged = work.join(edges, by, "left").withColumn("_rng", rng.cast("int")).drop("_edges")
    ranged = _split_single_value_ranges(ranged, by, order_cols, descending, fractions)

    agg = F.sum if func == "sum" else F.max
    totals = ranged.groupBy(*by, "_rng", "_sub").agg(*[agg(c).alias(f"_t_{c}") for c in sum_cols])
    before = Window.partitionBy(*by).orderBy("_rng", "_sub").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "_rng", "_sub", *[agg(f"_t_{c}").over(before).alias(f"_o_{c}") for c in sum_cols],
    )
    within = (Window.partitionBy(*by, "_rng", "_sub")
              .orderBy(*_order_exprs(order_cols, descending))
              .rowsBetween(Window.unboundedPreceding, 0))
    out = ranged.join(offsets, by + ["_rng", "_sub"], "left")

    def combine(c):
        inner = agg(c).over(within)
        if func == "sum":
            return F.coalesce(F.col(f"_o_{c}"), F.lit(0)) + inner
        return F.greatest(F.col(f"_o_{c}"), inner)

    out = out.select(
        *[F.col(c) for c in ranged.columns if c not in ("_rng", "_sub")],
        *[combine(c).alias(f"{prefix}{c}") for c in sum_cols],
    )
    if _GROUP in out.columns:
        out = out.drop(_GROUP)
    return out


def global_position(
    df: DataFrame,
    by: Sequence[str],
    order_cols: Sequence[str],
    descending: Sequence[bool] | bool = False,
    name: str = "position",
    n_ranges: int = 64,
) -> DataFrame:
    """1-based position of each row in a total order within its ``by`` group."""
    out = running_sums(df.withColumn("_one", F.lit(1)), by, order_cols, ["_one"], descending,
                       n_ranges, prefix="_pos")
    return out.withColumnRenamed("_pos_one", name).drop("_one")


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str | None = None,
    salt_col: str | None = None,
    salts: int = 16,
) -> DataFrame:
    """The first ``k`` rows of each ``keys`` group under ``order`` (a total order).

    Two stages keep a dominant group from landing in one task: each group is
    first cut into ``salts`` slices by a hash of ``salt_col`` and trimmed to k
    rows per slice, then at most ``salts * k`` rows per group are ranked.
    """
    keys = list(keys)
    work = df
    if salt_col is not None and salts > 1:
        work = work.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salts)))
        w1 = Window.partitionBy(*keys, "_salt").orderBy(*order)
        work = work.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1", "_salt")
    w2 = Window.partitionBy(*keys).orderBy(*order)
    out = work.withColumn("_rank", F.row_number().over(w2)).where(F.col("_rank") <= k)
    if rank_name:
        return out.withColumnRenamed("_rank", rank_name)
    return out.drop("_rank")
