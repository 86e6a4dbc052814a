"""Back-test, response model, erasure and CSV import against plain re-computation."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadlens import jobs
from leadlens.operators import outcomes
from leadlens.operators.staging import stage_messages, stage_registrations, stage_sessions
from leadlens.sources import files
from leadlens.sources.tables import MissingColumnsError, load_sources, read_table, table_path


def test_backtest_counts_each_person_once(spark, odd_dir):
    dates = [datetime(2025, 10, 6), datetime(2025, 10, 20), datetime(2026, 3, 2)]
    src = load_sources(spark, odd_dir)
    events = {
        "clicked": stage_messages(src["messages"]).where("clicked").select("person_id", "sent_at").collect(),
        "registered": stage_registrations(src["registrations"]).select("person_id", "registered_at").collect(),
        "chatted": stage_sessions(src["sessions"]).select("person_id", "created_at").collect(),
    }
    times = {kind: {} for kind in events}
    for kind, rows in events.items():
        for person, moment in rows:
            times[kind].setdefault(person, []).append(moment)
    want = {}
    for row in jobs.weekly_class_history(spark, odd_dir, dates).collect():
        until = row.as_of + timedelta(days=30)
        did = [any(t and row.as_of <= t < until for t in of.get(row.person_id, ())) for of in times.values()]
        counts = want.setdefault((row.as_of, row.lead_class), [0] * 5)
        for i, hit in enumerate([True, *did, any(did)]):
            counts[i] += hit
    got = {(r.as_of, r.lead_class): list(r)[2:] for r in jobs.score_backtest(spark, odd_dir, dates).collect()}
    assert {k: v[:5] for k, v in got.items()} == want
    assert all(abs(v[5] - 100 * v[4] / v[0]) <= 0.0500001 for v in got.values())


def test_responses_are_ranked_and_calibrated(spark, small_dir):
    folder, as_of = os.path.join(os.path.dirname(small_dir), "sf0.01"), datetime(2026, 6, 1)
    found = jobs.response_propensity(spark, folder, as_of).toPandas()
    persons = {r.person_id for r in jobs.weekly_class_history(spark, folder, [as_of]).collect()}
    assert set(found.person_id) == persons and len(found) == len(persons)
    clicks = stage_messages(read_table(spark, folder, "messages")).where("clicked").where(F.col("sent_at").between(as_of, as_of + timedelta(days=30)))
    clicked = found.person_id.isin([r.person_id for r in clicks.collect()])
    yes, no = (found.probability[c].to_numpy() for c in (clicked, ~clicked))
    better = (yes[:, None] > no).mean() + 0.5 * (yes[:, None] == no).mean()
    assert found.probability.between(0, 1).all() and better > 0.7
    assert np.isclose(found.probability.mean(), clicked.mean(), rtol=0.4)


def test_responses_ignore_later_activity(spark, odd_dir, tmp_path):
    as_of = datetime(2026, 3, 1)
    moments = {"messages": "sent_at", "registrations": "registered_at", "sessions": "created_at"}
    for name, df in load_sources(spark, odd_dir).items():
        (df.where(F.col(moments[name]) < F.lit(as_of)) if name in moments else df).write.parquet(table_path(str(tmp_path), name))
    chances = [{r.person_id: round(r.probability, 6) for r in jobs.response_propensity(spark, d, as_of).collect()} for d in (odd_dir, str(tmp_path))]
    assert chances[0] == chances[1] and chances[0]


def test_erasure_finds_every_spelling_and_leaves_the_rest(spark, odd_dir, tmp_path):
    people = spark.read.parquet(table_path(odd_dir, "people"))
    key = next(r.person_id for r in people.collect() if r.person_id.isdigit())
    counts = {r.table_name: r for r in jobs.person_erasure(spark, odd_dir, [f" {key}.0 ", key, None, "nan", "", "nobody"], str(tmp_path)).collect()}
    assert counts["people"].rows_erased > 0
    for name, row in counts.items():
        before, after = (spark.read.parquet(table_path(d, name)) for d in (odd_dir, str(tmp_path)))
        gone = before.exceptAll(after)
        assert after.schema == before.schema and after.exceptAll(before).isEmpty()
        assert row.rows_erased == gone.count() == row.rows_before - row.rows_kept
        assert {r.person_id.strip().removesuffix(".0") for r in gone.collect()} <= {key}
    assert {r.rows_erased for r in jobs.person_erasure(spark, str(tmp_path), [key]).collect()} == {0}


def test_csv_import_keeps_bad_rows_and_names_every_missing_file(spark, odd_dir, tmp_path):
    source = str(tmp_path / "csv")
    for name, df in load_sources(spark, odd_dir).items():
        if name == "sessions":  # one value made unreadable for the test
            df = df.withColumn("created_at", F.when(F.col("session_id") == df.first().session_id, "yesterday").otherwise(F.col("created_at").cast("string")))
        if name != "campaigns":
            files.write_csv(df, table_path(source, name, "csv"))
    with pytest.raises(MissingColumnsError, match="campaigns"):
        jobs.csv_source_import(spark, source, str(tmp_path / "none"))
    files.write_csv(read_table(spark, odd_dir, "campaigns"), table_path(source, "campaigns", "csv"))
    report = {(r.table_name, r.column_name): r for r in jobs.csv_source_import(spark, source, str(tmp_path / "typed")).collect()}
    assert {k for k, r in report.items() if r.unparsed} == {("sessions", "created_at")}
    assert report["sessions", "created_at"].rows == read_table(spark, str(tmp_path / "typed"), "sessions").count()


def test_lift_deals_persons_over_all_partitions(spark, small_dir, monkeypatch):
    parts, store = {}, outcomes.materialize

    def stored(df):
        table = store(df)
        parts[tuple(sorted(table.columns))] = table.rdd.getNumPartitions()
        return table

    monkeypatch.setattr(outcomes, "materialize", stored)
    jobs.journey_registration_lift(spark, small_dir)
    wanted = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert parts[("day", "journey_id", "person_id")] == parts[("end", "low", "person_id")] == wanted
