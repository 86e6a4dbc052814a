"""Flags exported as text (``true``, ``True``, ``FALSE``, ``1``, nulls) parsed to booleans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlens.functions.text import strip


def exact_true(col: Column) -> Column:
    """True only when the lower-cased, untrimmed text is ``true``; anything else is false."""
    return F.lower(col.cast("string")).eqNullSafe(F.lit("true"))


def trimmed_true(col: Column) -> Column:
    """As :func:`exact_true`, after removing surrounding white space (used for consent)."""
    return F.lower(strip(col)).eqNullSafe(F.lit("true"))
