"""The parts in which a stream keeps its state, and what is done before rows reach it."""

from __future__ import annotations

import os

import pytest

from leadlens.sources.tables import SPECS
from leadlens.streaming.results import latest_rows, run_to_table
from leadlens.streaming.rollups import attendance_pair_updates, message_rollup_updates, registration_rollup_updates


def test_state_has_one_part_for_each_core(spark, small_dir, tmp_path):
    landing, result, checkpoint = (str(tmp_path / n) for n in ("landing", "result", "checkpoint"))
    spark.read.parquet(f"{small_dir}/messages.parquet").write.parquet(landing)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        stream = spark.readStream.schema(SPECS["messages"].schema).parquet(landing)
        run_to_table(message_rollup_updates(stream), result, checkpoint)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "23"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert latest_rows(spark, result, ["person_id"]).count() > 0
    parts = [p for p in os.listdir(f"{checkpoint}/state/0") if p.isdigit()]
    assert len(parts) == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("table, updates", [
    ("registrations", registration_rollup_updates), ("messages", message_rollup_updates), ("registrations", attendance_pair_updates)])
def test_keys_are_cleaned_once_before_copies_are_dropped(spark, small_dir, tmp_path, capsys, table, updates):
    landing = str(tmp_path / table)
    spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(landing)
    updates(spark.readStream.schema(SPECS[table].schema).parquet(landing)).explain()
    after, before = capsys.readouterr().out.split("StreamingDeduplicate")  # a plan starts with its last step
    assert "regexp_replace" in before and "regexp_replace" not in after
