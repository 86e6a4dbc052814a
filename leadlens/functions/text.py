"""Text helpers that follow Python's notion of white space rather than Spark's space-only trim."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"^\s+|\s+$"


def strip(col: Column) -> Column:
    """Remove leading and trailing white space (tabs and line breaks included)."""
    return F.regexp_replace(col.cast("string"), _EDGE_SPACE, "")


def is_blank(col: Column) -> Column:
    """True when the value is null or only white space."""
    return col.isNull() | (strip(col) == "")
