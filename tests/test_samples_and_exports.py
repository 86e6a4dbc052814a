"""Samples, extracts and file round trips: laws checked by brute force over the same tables."""

from __future__ import annotations

import hashlib
import json
import math
import os

import pandas as pd

from leadlens import jobs
from tests.frames import assert_same_rows


def py_key(raw):
    if raw is None:
        return None
    text = str(raw).strip()
    if text.endswith(".0"):
        text = text[:-2]
    return None if text in ("", "nan", "None") else text


def py_in_sample(key, pct):
    return int(hashlib.md5(key.encode("utf-8")).hexdigest()[:8], 16) % 100 < pct


def test_hash_sample_matches_brute_force(spark, odd_dir):
    got = jobs.hash_sample(spark, odd_dir).toPandas()
    first = {"people": "person_id", "registrations": "registration_id", "messages": "message_id", "sessions": "session_id"}
    want = []
    for table, rec in first.items():
        raw = pd.read_parquet(os.path.join(odd_dir, f"{table}.parquet"), columns=list(dict.fromkeys([rec, "person_id"])))
        for r, p in zip(raw[rec], raw["person_id"]):
            k = py_key(p)
            if k is not None and py_in_sample(k, 30):
                want.append((table, str(r), k))
    assert sorted(map(tuple, got[["table_name", "record_key", "person_key"]].values.tolist())) == sorted(want)
    # A person's rows are kept in every table or in none.
    kept = set(got["person_key"])
    assert all(py_in_sample(k, 30) for k in kept)


def test_fraction_sample_is_repeatable_and_sized(spark, odd_dir):
    a = jobs.fraction_sample(spark, odd_dir, "messages")
    b = jobs.fraction_sample(spark, odd_dir, "messages")
    rows_a, rows_b = a.collect(), b.collect()
    assert sorted(map(str, rows_a)) == sorted(map(str, rows_b))
    n, f = spark.read.parquet(f"{odd_dir}/messages.parquet").count(), 0.10
    assert abs(len(rows_a) - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    assert a.columns == spark.read.parquet(f"{odd_dir}/messages.parquet").columns


def test_activation_csv_round_trip(spark, small_dir, tmp_path):
    back = jobs.activation_export(spark, small_dir, out_dir=str(tmp_path / "activation"))
    assert_same_rows(back.toPandas(), jobs.lead_activation(spark, small_dir).toPandas())
    # Best score first in the written files.
    written = spark.read.option("header", True).csv(str(tmp_path / "activation")).toPandas()
    scores = written["composite_score"].astype(float).tolist()
    assert scores == sorted(scores, reverse=True)


def test_scored_export_leaves_out_contact_data(spark, small_dir, tmp_path):
    plain = jobs.scored_export(spark, small_dir, out_dir=str(tmp_path / "plain"))
    assert not {"email", "phone", "birth_date"} & set(plain.columns)
    full = jobs.scored_export(spark, small_dir, include_contact=True, out_dir=str(tmp_path / "full"))
    assert {"email", "phone", "birth_date"} <= set(full.columns)
    assert_same_rows(full.toPandas(), jobs.profile_scoring(spark, small_dir, out_dir=str(tmp_path / "scored")).toPandas())


def test_selection_export_names_the_file_by_slice(spark, small_dir, tmp_path):
    out = tmp_path / "sel"
    got = jobs.selection_export(spark, small_dir, lead_class="A", out_dir=str(out))
    assert os.listdir(out) == ["leads_A_all_2026-07-01"]
    want = jobs.slice_leads(spark, small_dir, lead_class="A").toPandas()
    assert sorted(got.toPandas()["person_id"]) == sorted(want["person_id"])
    empty = jobs.selection_export(spark, small_dir, region="no such region", out_dir=str(tmp_path / "none"))
    assert empty.count() == 0 and not (tmp_path / "none").exists()


SECTION_JOBS = {
    "kpis": jobs.kpis, "abc_distribution": jobs.class_distribution, "life_moments": jobs.life_moment_counts,
    "region_scores": jobs.region_scores, "recency_buckets": jobs.recency_counts, "noshow_by_level": jobs.no_show_by_level,
    "crm_campaigns": jobs.campaign_click_rate, "chatbot_weekly": jobs.weekly_sessions, "filter_options": jobs.filter_options,
    "leads": jobs.lead_records,
}


def written_report(folder) -> list:
    return [line for part in sorted(folder.glob("part-*")) for line in part.read_text(encoding="utf-8").splitlines()]


def test_batch_outputs_equal_their_own_jobs(spark, odd_dir, tmp_path):
    leads = jobs.lead_scoring_batch(spark, odd_dir, out_dir=str(tmp_path / "run"))
    own = jobs.lead_activation(spark, odd_dir).toPandas()
    assert len(own) > 50
    assert_same_rows(leads.toPandas(), own)
    assert_same_rows(jobs.read_activation(spark, str(tmp_path / "run/activation")).toPandas(), own)
    scored = jobs.profile_scoring(spark, odd_dir).drop("email", "phone", "birth_date")
    assert_same_rows(spark.read.parquet(str(tmp_path / "run/scored")).toPandas(), scored.toPandas())
    lines = written_report(tmp_path / "run/report")
    found = {}
    for line in map(json.loads, lines):
        found.setdefault(line.pop("section"), []).append(line)
    stored = str(tmp_path / "run/leads")
    for section, job in SECTION_JOBS.items():
        plain = job(spark, odd_dir) if section in ("kpis", "noshow_by_level", "crm_campaigns", "chatbot_weekly") else job(spark, odd_dir, leads_path=stored)
        want = [json.loads(row) for row in plain.toJSON().collect()]
        want = [{c: row.get(c) for c in plain.columns} for row in want]
        assert sorted(map(str, found[section])) == sorted(map(str, want)), section
    scores = [float(lead["composite_score"]) for lead in found["leads"]]
    assert scores == sorted(scores, reverse=True)
    # A second run writes the same report.
    jobs.lead_scoring_batch(spark, odd_dir, out_dir=str(tmp_path / "again"))
    assert written_report(tmp_path / "again/report") == lines


def test_csv_sources_give_the_same_leads(spark, odd_dir, tmp_path):
    from leadlens.sources import files, tables

    for name, df in tables.load_sources(spark, odd_dir).items():
        files.write_csv(df, str(tmp_path / f"{name}.csv"))
    want = jobs.lead_activation(spark, odd_dir).toPandas()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        got = jobs.lead_activation(spark, str(tmp_path)).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert_same_rows(got, want)


def test_each_csv_file_is_bound_by_its_own_header(spark, tmp_path):
    from leadlens.sources import tables

    folder = tmp_path / "sessions.csv"
    folder.mkdir()
    # Made-up rows for the test: the second file orders its columns differently, and one time is no time.
    (folder / "part-0.csv").write_text('session_id,person_id,status,created_at,last_message_at\nCHAT1,7,"said ""yes, but""",2026-03-29 02:30:00,soon\n')
    (folder / "part-1.csv").write_text("person_id,session_id,created_at,last_message_at,status\n8,CHAT2,2026-01-05 10:00:00,,open\n")
    first, second = tables.read_table(spark, str(tmp_path), "sessions").orderBy("session_id").collect()
    assert (first["session_id"], first["person_id"], first["status"], first["last_message_at"]) == ("CHAT1", "7", 'said "yes, but"', None)
    assert first["created_at"].hour == 2
    assert (second["session_id"], second["person_id"], second["status"]) == ("CHAT2", "8", "open")


def test_one_error_names_every_missing_table_and_column(spark, odd_dir, tmp_path):
    import pytest

    from leadlens.sources import tables

    for name in set(tables.SOURCE_NAMES) - {"people", "sessions", "dim_track"}:
        os.symlink(os.path.join(odd_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    spark.read.parquet(f"{odd_dir}/people.parquet").drop("birth_date").write.parquet(str(tmp_path / "people.parquet"))
    with pytest.raises(tables.MissingColumnsError) as caught:
        jobs.load_tables(spark, str(tmp_path))
    assert caught.value.missing == {"sessions": [], "dim_track": [], "people": ["birth_date"]}


def test_fraction_sample_ignores_how_files_are_split(spark, small_dir):
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    samples = []
    try:
        for split in ("128m", "64k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            samples.append(sorted(map(str, jobs.fraction_sample(spark, small_dir, "messages").collect())))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert samples[0] == samples[1] and samples[0]


def test_snapshot_extracts_leave_out_contact_data_on_request(spark, small_dir, tmp_path):
    jobs.snapshot_extract(spark, small_dir, out_dir=str(tmp_path / "plain"), include_contact=False)
    jobs.snapshot_extract(spark, small_dir, out_dir=str(tmp_path / "full"))
    headers = {run: spark.read.option("header", True).csv(str(tmp_path / run / "people")).columns for run in ("plain", "full")}
    assert set(headers["full"]) - set(headers["plain"]) == {"email", "phone"}


def test_csv_scan_turns_null_tokens_into_nulls(spark, tmp_path):
    from leadlens.sources import files
    from leadlens.sources.tables import SESSIONS

    folder = tmp_path / "sessions_csv"
    folder.mkdir()
    # Made-up rows for the test: a quoted comment with a comma and a line break, and null tokens.
    (folder / "part-0.csv").write_text(
        "session_id,person_id,status,created_at,last_message_at,input_tokens,output_tokens,feedback\n"
        'CHAT1,123,ended,2026-01-05 10:00:00,2026-01-05 10:05:00,10,20,"good, but\nslow"\n'
        "CHAT2,,open,,NaN,null,5,\n",
        encoding="utf-8",
    )
    rows = files.read_csv(spark, str(folder), SESSIONS.schema, null_tokens=files.CSV_NULL_TOKENS).orderBy("session_id").collect()
    assert rows[0]["feedback"] == "good, but\nslow" and rows[0]["input_tokens"] == 10
    assert rows[1]["person_id"] is None and rows[1]["created_at"] is None and rows[1]["input_tokens"] is None
