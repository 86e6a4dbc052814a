"""The quarantine of failing rows, on rows made up for the test."""

from __future__ import annotations

import json
from collections import Counter

from leadlens.operators.quality import quarantine_rows
from leadlens.sources.tables import SPECS


def table(spark, name, *rows):
    columns = [c for c, _ in SPECS[name].columns]
    return spark.createDataFrame([tuple(row.get(c) for c in columns) for row in rows], SPECS[name].schema)


def test_each_issue_of_a_row_is_written_for_each_copy_with_one_shuffle_of_the_rows(spark):
    messages = [("m1", "7.0"), ("m2", "8"), ("m2", "8"), ("m2", "8"), ("m3", None), ("m3", None), ("m4", "7"), ("m4", "7")]
    tables = {n: table(spark, n) for n in ("registrations", "campaigns")}
    tables["people"] = table(spark, "people", {"person_id": "7"})
    tables["sessions"] = table(spark, "sessions", *[{"session_id": "s1", "person_id": "9"}] * 2)
    tables["messages"] = table(spark, "messages", *[{"message_id": m, "person_id": p} for m, p in messages])
    found = quarantine_rows(tables)
    ids = Counter((r.table_name, r.issue, next(iter(json.loads(r.record).values()))) for r in found.collect())
    assert ids == {
        ("messages", "unknown_account", "m2"): 3, ("messages", "repeated_row", "m2"): 2, ("messages", "null_key", "m3"): 2,
        ("messages", "repeated_row", "m3"): 1, ("messages", "repeated_row", "m4"): 1, ("sessions", "unknown_account", "s1"): 2,
    }
    plan = found._jdf.queryExecution().executedPlan().toString()
    wide = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "theme_detail" in line.split("hashpartitioning(")[1]]
    assert not wide  # copies are grouped where the rows already are
