"""Comparison of a Spark result with an expected pandas frame, row order ignored unless asked."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(value):
    if value is None:
        return None
    if isinstance(value, (list, tuple)) or type(value).__name__ == "ndarray":
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        # DuckDB hands dates to pandas as midnight timestamps.
        return dt.datetime(value.year, value.month, value.day)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    return value


def rows_of(frame: pd.DataFrame, columns: list) -> list:
    frame = frame[columns].astype(object).where(frame[columns].notna(), None)
    return [tuple(_norm(v) for v in row) for row in frame.itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False) -> None:
    columns = list(actual.columns)
    assert sorted(columns) == sorted(expected.columns), (columns, list(expected.columns))
    a, e = rows_of(actual, columns), rows_of(expected, columns)
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    assert len(a) == len(e), (len(a), len(e))
    for got, want in zip(a, e):
        assert got == want, (columns, got, want)
