"""Add columns that Python derives from each row's text, and leave everything else as it is."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidepool.session import ship_package

#: Texts of about so many characters are worked on together.
PART_CHARS = 1_000_000


def with_text_columns(documents: DataFrame, columns: str,
                      prepare: Callable[[], Callable[[list[str | None]], Iterable[tuple]]],
                      keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``columns`` (a schema), which replace others of the same names.

    ``prepare`` runs once in each task and gives the function that turns a batch of texts
    into rows of the new columns.  ``keep`` names the old columns to return; all by default.
    Rows stay in their partitions, in batches of whole texts.
    """
    ship_package(documents.sparkSession)
    new = StructType.fromDDL(columns)
    keep = [c for c in (documents.columns if keep is None else keep) if c not in new.names]
    types = to_arrow_schema(new)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        describe = prepare()
        for batch in batches:
            rows = list(describe(batch.column("text").to_pylist()))
            added = [pa.array([r[i] for r in rows], f.type) for i, f in enumerate(types)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *added], names=[*keep, *types.names])

    schema = StructType([documents.schema[c] for c in keep] + new.fields)
    return documents.select(*dict.fromkeys([*keep, "text"])).mapInArrow(add, schema)


def in_parts(texts: list[str | None], chars: int = PART_CHARS) -> Iterator[slice]:
    """Slices of ``texts`` with about ``chars`` characters each; a longer text is a part of its own."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= chars:
            yield slice(start, i + 1)
            start, held = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
