"""Every job with a DuckDB statement returns exactly the statement's rows."""

from __future__ import annotations

import duckdb
import pytest

from leadlens import jobs
from leadlens.sql import with_lead_tables
from leadlens.sql.statements import all_statements, slice_statements
from tests.frames import assert_same_rows

SOURCE_TABLES = ("people", "registrations", "messages", "sessions", "campaigns",
                 "dim_level", "dim_profile", "dim_domain", "dim_track", "account_exports")

# Results whose row order is part of the answer.
ORDERED = {"top_leads", "high_intent_feed", "no_show_recovery"}


def run_statement(source_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con.sql(sql).df()


def spark_frame(df):
    # Arrow keeps timestamp-without-zone values as written.
    return df.toPandas()


# Statements of the library's jobs; the streams' statements are checked where their input is landed.
JOB_STATEMENTS = sorted(name for name in all_statements() if hasattr(jobs, name))


@pytest.mark.parametrize("name", JOB_STATEMENTS)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_statement(spark, request, folder, name):
    source_dir = request.getfixturevalue(folder)
    expected = run_statement(source_dir, all_statements()[name])
    actual = spark_frame(getattr(jobs, name)(spark, source_dir))
    assert_same_rows(actual, expected, ordered=name in ORDERED)


SLICE_FILTERS = [
    {"lead_class": "A"},
    {"no_show": True},
    {"lead_class": "B", "recency": "365d+"},
    {"region": "no such region"},
]


@pytest.mark.parametrize("flt", SLICE_FILTERS, ids=lambda f: "-".join(f"{k}={v}" for k, v in f.items()))
@pytest.mark.parametrize("name", sorted(slice_statements()))
def test_filtered_slice_matches_statement(spark, odd_dir, name, flt):
    expected = run_statement(odd_dir, with_lead_tables(slice_statements(**flt)[name]))
    actual = spark_frame(getattr(jobs, name)(spark, odd_dir, **flt))
    assert_same_rows(actual, expected)


def test_filtered_slice_on_top_region(spark, odd_dir):
    # The region holding most leads, so the slice is neither empty nor everything.
    top = spark_frame(jobs.slice_top_region(spark, odd_dir))
    region = top["region"].iloc[0]
    for name in ("slice_kpis", "slice_top_level", "slice_region_scores", "slice_recency"):
        expected = run_statement(odd_dir, with_lead_tables(slice_statements(region=region)[name]))
        actual = spark_frame(getattr(jobs, name)(spark, odd_dir, region=region))
        assert_same_rows(actual, expected)
