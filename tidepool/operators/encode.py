"""Encoders: flags and indicator columns in one projection each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.columns import col

MAX_LEVELS = 10_000


def indicator(c: str | Column, level) -> Column:
    """1 when the value equals ``level`` exactly, else 0 (null gives 0)."""
    return F.coalesce(col(c) == F.lit(level), F.lit(False)).cast("int")


def one_hot_fixed(values: Column, levels: Sequence, prefix: str, sep: str = "_") -> list[Column]:
    """Indicator columns ``{prefix}{sep}{level}`` for declared levels, in order.

    Unknown or null values give all zeros.  Returned as expressions so a caller
    builds the whole encoded row in one ``select``.
    """
    return [indicator(values, lv).alias(f"{prefix}{sep}{lv}") for lv in levels]


def learned_levels(df: DataFrame, c: str | Column, name_expr: Column | None = None,
                   max_levels: int = MAX_LEVELS) -> list[str]:
    """Distinct non-null values of a column (optionally renamed), sorted by code point.

    The result is a bounded vocabulary; more than ``max_levels`` distinct
    values is treated as a wrong input (a free-text column, say) and raises.
    """
    expr = name_expr if name_expr is not None else col(c)
    rows = (df.select(expr.alias("_lv")).where(F.col("_lv").isNotNull()).distinct()
              .limit(max_levels + 1).collect())
    if len(rows) > max_levels:
        raise ValueError(f"more than {max_levels} levels in {c}; not a categorical column")
    return sorted(str(r["_lv"]) for r in rows)


def learned_levels_many(df: DataFrame, names: dict[str, Column], max_levels: int = MAX_LEVELS) -> dict[str, list[str]]:
    """Levels of several columns in one pass: (column, level) pairs, distinct, bounded."""
    pairs = F.array(*[F.struct(F.lit(k).alias("c"), v.cast("string").alias("lv")) for k, v in names.items()])
    rows = (df.select(F.inline(pairs)).where(F.col("lv").isNotNull()).distinct()
              .limit(max_levels * len(names) + 1).collect())
    out: dict[str, list[str]] = {k: [] for k in names}
    for r in rows:
        out[r["c"]].append(r["lv"])
    for k, v in out.items():
        if len(v) > max_levels:
            raise ValueError(f"more than {max_levels} levels in {k}; not a categorical column")
        v.sort()
    return out


def level_tags(levels: Sequence[str]) -> list[tuple[str, str]]:
    """Each level with a suffix for its column: ``~2``, ``~3`` ... where only case tells it from an earlier level.

    Column names ignore case; :func:`tidepool.operators.reshape.to_long` takes the suffix off again.
    """
    seen: dict[str, int] = {}
    out = []
    for lv in levels:
        seen[lv.lower()] = n = seen.get(lv.lower(), 0) + 1
        out.append((lv, "" if n == 1 else f"~{n}"))
    return out
