"""Bursts of activity and chatbot triggers on rows made up for the test, in any order and with copies."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from leadlens.streaming.bursts import activity_cells, bursts_of, merge_cells
from leadlens.streaming.results import added_rows, append_batch, run_to_table
from leadlens.streaming.triggers import latest_triggers, trigger_candidates

START = datetime(2026, 1, 1)


def day(n: float) -> datetime:
    return START + timedelta(days=n)


def registrations(spark, rows):
    return spark.createDataFrame(rows, "registration_id string, person_id string, registered_at timestamp_ntz")


def messages(spark, rows):
    return spark.createDataFrame(rows, "message_id string, person_id string, sent_at timestamp_ntz, journey_id long, clicked string")


def sessions(spark, rows):
    return spark.createDataFrame(rows, "session_id string, person_id string, created_at timestamp_ntz")


def bursts(spark, signups, sent, chats):
    found = bursts_of(activity_cells(registrations(spark, signups), messages(spark, sent), sessions(spark, chats)))
    return sorted(tuple(r) for r in found.collect())


def test_a_late_action_joins_two_bursts(spark):
    signups = [("r1", "7.0", day(0)), ("r1", "7.0", day(0)), ("r2", None, day(1)), ("r3", "7", None)]
    chats = [("s1", "7", day(14))]
    unclicked = ("m1", "7", day(5), 1, "false")
    assert bursts(spark, signups, [unclicked], chats) == [("7", day(0), day(0), 1, 0, 0), ("7", day(14), day(14), 0, 0, 1)]
    # Exactly seven days from either neighbour.
    assert bursts(spark, signups, [unclicked, ("m2", "7", day(7), 1, "True")], chats) == [("7", day(0), day(14), 1, 1, 1)]


def test_bursts_of_nothing(spark):
    assert bursts(spark, [], [], []) == []


def test_bursts_grow_over_micro_batches_with_the_ids_as_only_state(spark, tmp_path):
    result, checkpoint = str(tmp_path / "result"), str(tmp_path / "checkpoint")
    arriving = [
        (registrations(spark, [("r1", "7", day(0)), ("r2", "7", day(6))]), messages(spark, [("m1", "8", day(3), 1, "true")]), sessions(spark, [("s1", "7", day(20))])),
        # A copy, an action between two others of its cell, and one that joins two bursts.
        (registrations(spark, [("r1", "7", day(0)), ("r3", "7.0", day(2))]), messages(spark, [("m2", "7", day(13), 1, "true")]), sessions(spark, [])),
    ]
    for tables in arriving:
        streams = []
        for name, rows in zip(("registrations", "messages", "sessions"), tables):
            rows.coalesce(1).write.mode("append").parquet(str(tmp_path / name))
            streams.append(spark.readStream.schema(rows.schema).parquet(str(tmp_path / name)))
        run_to_table(activity_cells(*streams), result, checkpoint, merge_cells, "append")
    assert os.listdir(f"{checkpoint}/state") == ["0"]
    expected = [("7", day(0), day(20), 3, 1, 1), ("8", day(3), day(3), 0, 1, 0)]
    assert sorted(tuple(r) for r in bursts_of(added_rows(spark, result, "person_id")).collect()) == expected
    # A micro-batch that is repeated after a stop adds its rows again.
    append_batch(spark.read.parquet(f"{result}/batch=0").localCheckpoint(), result, 0)
    assert sorted(tuple(r) for r in bursts_of(added_rows(spark, result, "person_id")).collect()) == expected


def test_triggers_take_the_latest_message_within_two_days(spark):
    chats = sessions(spark, [("s1", "7", day(3)), ("s2", "7.0", day(9)), ("s3", None, day(3)), ("s4", "8", day(3))])
    sent = [("m1", "7", day(1), 1, "true"), ("m2", "8", day(0.99), 2, "true"), ("m3", "7", day(3.01), 3, None)]
    later = [("m4", "7", day(2), 4, None), ("m5", "7", day(2), 5, "TRUE"), ("m4", "7", day(2), 4, None)]

    def found(*batches):
        parts = [latest_triggers(trigger_candidates(chats, messages(spark, b))) for b in batches]
        rows = latest_triggers(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])).collect()
        return {r.session_id: (r.message_id, r.journey_id, r.sent_at, r.clicked) for r in rows}

    none = (None, None, None, None)
    assert found(sent) == {"s1": ("m1", 1, day(1), True), "s2": none, "s4": none}
    assert found(sent, later) == found(later, sent) == found(sent + later) == {"s1": ("m5", 5, day(2), True), "s2": none, "s4": none}
