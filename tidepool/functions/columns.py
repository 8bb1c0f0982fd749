"""Small column expressions: flags, cleaning, safe division, seeded hashes, names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_yes(c: str | Column) -> Column:
    """True when the value, trimmed and ignoring case, is ``yes``; null counts as no."""
    return F.coalesce(F.lower(F.trim(col(c))) == F.lit("yes"), F.lit(False))


def yes_flag(c: str | Column) -> Column:
    """1 for yes (trimmed, any case), else 0; null gives 0."""
    return is_yes(c).cast("int")


def not_baseline_flag(c: str | Column, baseline: str) -> Column:
    """0 when the value equals ``baseline``, else 1; null gives 1."""
    return F.when(col(c) == F.lit(baseline), F.lit(0)).otherwise(F.lit(1))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null so aggregates skip it (doubles only)."""
    x = col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x.cast("double"))


def clean_double(c: str | Column) -> Column:
    """Cast to double and turn NaN into null."""
    return nan_to_null(col(c).cast("double"))


def safe_div(a: str | Column, b: str | Column) -> Column:
    """a / b as double; a zero or null divisor gives null (never inf)."""
    num = col(a).cast("double")
    den = col(b).cast("double")
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(num / den)


def zero_div(a: str | Column, b: str | Column) -> Column:
    """a / b as double; an empty (zero) denominator gives 0."""
    num = col(a).cast("double")
    den = col(b).cast("double")
    return F.when(den.isNull() | (den == 0), F.lit(0.0)).otherwise(num / den)


def seeded_hash(seed: int | str, key: str | Column) -> Column:
    """First 8 hex digits of md5('{seed}:{key}') read as an unsigned integer.

    Reproducible across engines and independent of partitioning, so splits,
    samples and draws made with it do not change when the data is re-laid out.
    """
    text = F.concat(F.lit(f"{seed}:"), col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def level_name(c: str | Column) -> Column:
    """A categorical value as a column-name part: non ASCII letters/digits become ``_``."""
    return F.regexp_replace(col(c), "[^A-Za-z0-9]", "_")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))
