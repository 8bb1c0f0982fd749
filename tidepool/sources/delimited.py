"""Typed tables from delimited text files with a header line.

A quote inside a quoted text is doubled; backslashes stand for themselves.  An
empty field is null and an empty quoted text is an empty string.  Files may be
compressed.  A text may hold line breaks, so a file is read by one task: split
large tables into many files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.sources.files import write_parquet

TEXT_FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False, "nullValue": ""}
# What the reader puts for an empty quoted text, to keep it apart from null.
EMPTY_TEXT = "\0"


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """The file or folder at ``path`` with the declared columns; another header or a malformed value is an error."""
    rows = spark.read.schema(schema).options(**TEXT_FORMAT, sep=sep, emptyValue=EMPTY_TEXT, multiLine=True,
                                             enforceSchema=False, mode="FAILFAST").csv(path)
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({c: F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)) for c in texts})


def profile_columns(df: DataFrame, name: str) -> DataFrame:
    """One row per column: rows, non-null values, and the sum of its numbers or the characters of its texts."""
    stats = []
    for field in df.schema.fields:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            total = F.coalesce(F.sum(F.length(value)).cast("double"), F.lit(0.0))
        elif isinstance(field.dataType, T.NumericType):
            number = value.cast("double")
            total = F.coalesce(F.sum(F.when(~F.isnan(number), number)), F.lit(0.0))
        else:
            total = F.lit(None).cast("double")
        stats.append(F.struct(F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"),
                              F.count(F.lit(1)).alias("records"), F.count(value).alias("filled"), total.alias("total")))
    return df.agg(F.array(*stats).alias("columns")).select(F.inline("columns"))


def import_tables(spark: SparkSession, files: dict[str, tuple[str, str]], schemas: dict[str, T.StructType],
                  target: str) -> DataFrame:
    """Load each table's (path, separator) into Parquet below ``target`` and profile what was loaded."""
    profiles = []
    for name, (path, sep) in files.items():
        stored = write_parquet(read_delimited(spark, path, schemas[name], sep), f"{target.rstrip('/')}/{name}.parquet")
        profiles.append(profile_columns(spark.read.schema(schemas[name]).parquet(stored), name))
    return reduce(DataFrame.unionByName, profiles)
