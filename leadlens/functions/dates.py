"""Clock arithmetic and lenient parsing of birth dates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlens.functions.text import strip

MICROS_PER_DAY = 86_400_000_000


def ts_literal(moment: datetime) -> Column:
    """A ``timestamp_ntz`` literal for a naive clock value."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, floored (one hour ahead of ``end`` is -1).

    Computed on integer microseconds so that no rounding can move a day boundary.
    """
    micros = F.timestamp_diff("MICROSECOND", start.cast("timestamp_ntz"), end.cast("timestamp_ntz"))
    day = F.lit(MICROS_PER_DAY)
    return ((micros - F.pmod(micros, day)) / day).cast("long")


def days_since(ts: Column, as_of) -> Column:
    """Whole days elapsed from ``ts`` to ``as_of`` (a clock value or a timestamp column);
    negative for future times; null for null."""
    clock = ts_literal(as_of) if isinstance(as_of, datetime) else as_of
    return days_between(ts, clock)


# Accepted birth-date spellings: YYYY-MM-DD, DD/MM/YYYY, and ISO date-times with an offset.
_ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
_FR_DATE = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$"
_ISO_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})$"


def parse_birth_date(col: Column) -> Column:
    """The calendar date written in a birth-date text, at 00:00, or null when unparseable.

    Date-times with an offset keep the calendar date as written. Impossible dates such as
    ``0000-00-00`` or ``2006-02-30`` and free text are unparseable.
    """
    text = strip(col)
    iso = F.regexp_extract(text, _ISO_DATE, 0) != ""
    fr = F.regexp_extract(text, _FR_DATE, 0) != ""
    iso_dt = F.regexp_extract(text, _ISO_DATETIME, 0) != ""
    ymd = (
        F.when(iso | iso_dt, F.substring(text, 1, 10))
        .when(
            fr,
            F.concat_ws(
                "-",
                F.regexp_extract(text, _FR_DATE, 3),
                F.regexp_extract(text, _FR_DATE, 2),
                F.regexp_extract(text, _FR_DATE, 1),
            ),
        )
    )
    return F.try_to_timestamp(ymd, F.lit("yyyy-MM-dd")).cast("timestamp_ntz")


def week_start(ts: Column) -> Column:
    """The Monday of the Monday-to-Sunday week holding ``ts``, as a date."""
    return F.to_date(F.date_trunc("week", ts.cast("timestamp_ntz")))


def week_label(monday: Column) -> Column:
    """``YYYY-MM-DD/YYYY-MM-DD`` from a Monday to its Sunday."""
    return F.concat_ws(
        "/", F.date_format(monday, "yyyy-MM-dd"), F.date_format(F.date_add(monday, 6), "yyyy-MM-dd")
    )
