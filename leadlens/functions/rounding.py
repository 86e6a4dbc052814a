"""Rounding that matches half-to-even rounding of ``x * 10^d`` and clipping to a score range."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, digits: int) -> Column:
    """Round ``x * 10^digits`` to the nearest integer, ties to even, and scale back."""
    scale = float(10**digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def clip(col: Column, low: float = 0.0, high: float = 100.0) -> Column:
    """Limit a value to ``[low, high]``."""
    return F.least(F.greatest(col, F.lit(low)), F.lit(high))


def mean_of_hundredths(hundredths_sum: Column, count: Column, digits: int) -> Column:
    """Mean of two-decimal values given the exact sum of their hundredths, rounded half-to-even.

    Summing integer hundredths keeps the total exact, so the order in which partitions are
    combined cannot move a tie. Null when ``count`` is 0.
    """
    scale = float(10**digits)
    return F.when(
        count > 0, F.rint(hundredths_sum.cast("double") * F.lit(scale) / (count.cast("double") * F.lit(100.0))) / F.lit(scale)
    )


def rounded_rate(part: Column, whole: Column, digits: int = 1) -> Column:
    """``100 * part / whole`` rounded half-to-even to ``digits`` decimals; null when whole is 0."""
    scale = float(10**digits)
    return F.when(whole != 0, F.rint(part * F.lit(100.0 * scale) / whole) / F.lit(scale))


def whole_percent(part: Column, whole: Column) -> Column:
    """``floor(100 * part / whole + 0.5)`` as a long; 0 when whole is 0."""
    return F.when(whole > 0, F.floor(part * F.lit(100.0) / whole + F.lit(0.5))).otherwise(F.lit(0)).cast("long")


def hundredths(col: Column) -> Column:
    """A two-decimal score as an exact integer count of hundredths."""
    return F.rint(col * F.lit(100.0)).cast("long")
