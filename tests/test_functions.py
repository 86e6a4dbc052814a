"""Column rules on small hand-made rows, odd spellings included."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from leadlens.functions.dates import days_since, parse_birth_date, week_label, week_start
from leadlens.functions.flags import exact_true, trimmed_true
from leadlens.functions.keys import normalize_key
from leadlens.functions.numbers import decimal_or_zero
from leadlens.functions.rounding import round_half_even, rounded_rate, whole_percent


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def test_person_key_rule(spark):
    raw = ["20123456", "20123456.0", " 20123456 ", "\t20123456.0\n", "", "  ", "nan", "None", None, "12.0.0", "7.00", "NaN"]
    got = [r[0] for r in one_column(spark, raw).select(normalize_key(F.col("x"))).collect()]
    assert got == ["20123456", "20123456", "20123456", "20123456", None, None, None, None, None, "12.0", "7.00", "NaN"]


def test_flags(spark):
    raw = ["true", "True", "TRUE", " true", "true ", "1", "yes", "false", None, ""]
    rows = one_column(spark, raw).select(exact_true(F.col("x")), trimmed_true(F.col("x"))).collect()
    assert [r[0] for r in rows] == [True, True, True, False, False, False, False, False, False, False]
    assert [r[1] for r in rows] == [True, True, True, True, True, False, False, False, False, False]


def test_decimal_text(spark):
    raw = ["1234", "1234.0", " 56 ", "12 345", "n/a", "", None, "-3", ".5", "1e3"]
    got = [r[0] for r in one_column(spark, raw).select(decimal_or_zero(F.col("x"))).collect()]
    assert got == [1234.0, 1234.0, 56.0, 0.0, 0.0, 0.0, 0.0, -3.0, 0.5, 0.0]


def test_birth_dates(spark):
    raw = ["2001-03-04", "04/03/2001", "2001-03-04T00:00:00+02:00", "0000-00-00", "inconnue", "", None, "2001-02-30"]
    got = [r[0] for r in one_column(spark, raw).select(parse_birth_date(F.col("x"))).collect()]
    d = datetime(2001, 3, 4)
    assert got[:3] == [d, d, d]
    assert got[3:] == [None] * 5


def test_days_since_floors(spark):
    as_of = datetime(2026, 7, 1)
    ts = [datetime(2026, 6, 30, 0, 0, 1), datetime(2026, 6, 30, 0, 0, 0), datetime(2026, 7, 1, 12), None]
    got = [r[0] for r in one_column(spark, ts, "timestamp_ntz").select(days_since(F.col("x"), as_of)).collect()]
    assert got == [0, 1, -1, None]


def test_weeks(spark):
    ts = [datetime(2024, 1, 7, 23, 59), datetime(2024, 1, 1, 0, 0), datetime(2024, 1, 8)]
    rows = one_column(spark, ts, "timestamp_ntz").select(week_label(week_start(F.col("x")))).collect()
    assert [r[0] for r in rows] == ["2024-01-01/2024-01-07", "2024-01-01/2024-01-07", "2024-01-08/2024-01-14"]


def test_rounding(spark):
    df = spark.createDataFrame([(0.25, 1, 8), (0.35, 1, 2), (2.5, 0, 0), (-0.25, 5, 3)], "x double, part long, whole long")
    rows = df.select(
        round_half_even(F.col("x"), 1), rounded_rate(F.col("part"), F.col("whole")), whole_percent(F.col("part"), F.col("whole"))
    ).collect()
    assert [r[0] for r in rows] == [0.2, 0.4, 2.5, -0.2]
    halves = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (-2.5,)], "x double").select(round_half_even(F.col("x"), 0))
    assert [r[0] for r in halves.collect()] == [0.0, 2.0, 2.0, -2.0]
    assert [r[1] for r in rows] == [12.5, 50.0, None, 166.7]
    assert [r[2] for r in rows] == [13, 50, 0, 167]
