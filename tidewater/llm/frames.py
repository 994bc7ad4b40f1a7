"""Add columns computed in Python, batch by batch, to a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType


def add_columns(
    df: DataFrame, ddl: str, compute: Callable[[pa.RecordBatch], dict[str, pa.Array]], drop: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of ``ddl``, which ``compute`` works out for each Arrow batch.

    Columns of ``df`` stay, except those in ``drop`` and those an added one replaces.
    Dropping a text that is no longer needed saves sending it back from Python.
    """
    added = StructType.fromDDL(ddl)
    gone = {name.lower() for name in (*added.names, *drop)}
    kept = [c for c in df.columns if c.lower() not in gone]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = compute(batch)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *(columns[name] for name in added.names)], [*kept, *added.names]
            )

    return df.mapInArrow(run, StructType([*(df.schema[c] for c in kept), *added]))


def with_row_key(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``__id`` and ``__text``, which name a row by its id and a hash of its text.

    Rows that share both are repeats of one row. Nulls are values like others, so compare the
    columns with :func:`same_row`.
    """
    return docs.withColumns({"__id": F.col(doc_id), "__text": F.xxhash64(F.col(text))})


def same_row(left: DataFrame, right: DataFrame) -> Column:
    return left["__id"].eqNullSafe(right["__id"]) & (left["__text"] == right["__text"])
