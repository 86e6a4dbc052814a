"""The distributed exact percentile rank against a brute-force rank of the same rows."""

from __future__ import annotations

import random

import pytest

from leadlens.operators.ranking import percentile_class


def brute_classes(rows, c_pct=55, b_pct=85):
    """Sort by (score, key), rank 1..n, cut: C if 100(r-1) <= 55(n-1), B if <= 85(n-1), else A."""
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    n = len(ordered)
    out = {}
    for r, (key, _) in enumerate(ordered, start=1):
        if 100 * (r - 1) <= c_pct * (n - 1):
            out[key] = "C"
        elif 100 * (r - 1) <= b_pct * (n - 1):
            out[key] = "B"
        else:
            out[key] = "A"
    return out


def ranked(spark, rows, by_rows=None):
    schema = "person_id string, composite_score double"
    df = spark.createDataFrame(rows, schema).repartition(5)
    return {r["person_id"]: r["lead_class"] for r in percentile_class(df).collect()}


@pytest.mark.parametrize("n", [1, 2, 3, 7, 20, 101, 1000])
def test_distinct_scores(spark, n):
    rows = [(f"p{i:05d}", round(i * 0.37 % 100, 2)) for i in range(n)]
    assert ranked(spark, rows) == brute_classes(rows)


def test_one_score_holds_a_third_of_rows(spark):
    rng = random.Random(7)
    rows = [(f"k{i:05d}", 42.5 if i % 3 == 0 else round(rng.uniform(0, 100), 2)) for i in range(3000)]
    # Keys of the heavy tie are spread across the key range, so the cut falls inside the tie.
    assert ranked(spark, rows) == brute_classes(rows)


def test_every_row_tied(spark):
    rows = [(f"id{i:04d}", 10.0) for i in range(500)]
    got = ranked(spark, rows)
    assert got == brute_classes(rows)
    assert sum(v == "C" for v in got.values()) == 275


def test_keys_compare_as_text(spark):
    # '10' sorts before '9' as text; the rank must follow text order within a tie.
    rows = [(str(i), 5.0) for i in range(1, 30)]
    assert ranked(spark, rows) == brute_classes(rows)


def test_empty_input(spark):
    df = spark.createDataFrame([], "person_id string, composite_score double")
    assert percentile_class(df).count() == 0


def test_ranks_per_group(spark):
    rng = random.Random(11)
    rows = []
    for g in range(4):
        for i in range(200 + 50 * g):
            rows.append((g, f"u{rng.randrange(10**6):07d}-{i}", float(rng.choice([1.5, 2.0, 2.5, 3.0, 50.0]))))
    df = spark.createDataFrame(rows, "g int, person_id string, composite_score double").repartition(6)
    got = {(r["g"], r["person_id"]): r["lead_class"] for r in percentile_class(df, by=["g"]).collect()}
    for g in range(4):
        want = brute_classes([(k, s) for gg, k, s in rows if gg == g])
        assert {k: v for (gg, k), v in got.items() if gg == g} == want
