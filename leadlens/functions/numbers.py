"""Counters exported as text: ``1234``, ``1234.0``, ``12 345``, ``n/a``, blanks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlens.functions.text import strip

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def is_decimal_text(col: Column) -> Column:
    """True when the text, ignoring surrounding white space, is a plain decimal number."""
    return F.coalesce(strip(col).rlike(_DECIMAL), F.lit(False))


def decimal_or_zero(col: Column) -> Column:
    """The number written in the text, or 0 for junk, grouped digits and nulls."""
    return F.when(is_decimal_text(col), strip(col).cast("double")).otherwise(F.lit(0.0))
