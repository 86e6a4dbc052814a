"""Helpers shared by the corpus operators: Arrow batches in Python tasks and stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from leadlens.session import scratch_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps start from the files, so a lost executor costs a re-read, not a recomputation.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """``df`` (a stored table of short columns), to be broadcast if it has at most ``most_rows`` rows."""
    return F.broadcast(df) if df.count() <= most_rows else df


def map_columns(df: DataFrame, fn: Callable[..., Iterator[tuple]], schema: str, rows: int = 256) -> DataFrame:
    """Run ``fn(*columns)`` on ``rows`` rows at a time; it yields result rows as tuples in schema order.

    Columns arrive as Python lists. Only one such slice and its results are held at once, which
    bounds the memory of a Python worker whatever the size of Spark's batches.
    """
    arrow = to_arrow_schema(StructType(_parse_datatype_string(schema).fields))

    def run(batches):
        for columns in _slices(batches, rows):
            found = list(fn(*columns))
            if found:
                yield _batch(found, arrow)

    return df.mapInArrow(run, schema)


def map_arrays(df: DataFrame, fn: Callable[..., Iterator[tuple]], schema: str, rows: int = 256) -> DataFrame:
    """Like :func:`map_columns`, but ``fn`` yields tuples of equally long column arrays."""
    arrow = to_arrow_schema(StructType(_parse_datatype_string(schema).fields))

    def run(batches):
        for columns in _slices(batches, rows):
            for arrays in fn(*columns):
                yield pa.RecordBatch.from_arrays([pa.array(a, t) for a, t in zip(arrays, arrow.types)], schema=arrow)

    return df.mapInArrow(run, schema)


def _slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[list[list]]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield [_listed(c) for c in batch.slice(at, rows).columns]


def _listed(column: pa.Array) -> list:
    """``column.to_pylist()``, several times faster for lists of numbers."""
    if not pa.types.is_list(column.type) or not pa.types.is_integer(column.type.value_type) or column.flatten().null_count:
        return column.to_pylist()
    values, out, at = column.flatten().to_numpy(), [], 0
    for n in pc.list_value_length(column).to_pylist():
        out.append(None if n is None else values[at : at + n].tolist())
        at += n or 0
    return out


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
