"""Weekly history, approximate results and the no-show model, checked by brute force."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from leadlens import jobs
from leadlens.config import ScoringConfig
from leadlens.plans.model import LeadModel
from leadlens.sources.tables import load_sources

DATES = [datetime(2025, 12, 1), datetime(2026, 3, 2)]


def scored_at(spark, source_dir, as_of):
    """The whole model re-run on the activity known before ``as_of``."""
    src = load_sources(spark, source_dir)
    src["registrations"] = src["registrations"].where(F.col("registered_at") < F.lit(as_of))
    src["messages"] = src["messages"].where(F.col("sent_at") < F.lit(as_of))
    src["sessions"] = src["sessions"].where(F.col("created_at") < F.lit(as_of))
    scored = LeadModel(src, ScoringConfig(as_of=as_of)).scored
    return {(r["person_id"]): (r["composite_score"], r["lead_class"]) for r in scored.select("person_id", "composite_score", "lead_class").collect()}


def test_weekly_history_equals_rescoring_each_date(spark, odd_dir):
    hist = jobs.weekly_class_history(spark, odd_dir, DATES).collect()
    for d in DATES:
        got = {r["person_id"]: (r["composite_score"], r["lead_class"]) for r in hist if r["as_of"] == d}
        assert got == scored_at(spark, odd_dir, d)


def test_rank_changes_follow_the_history(spark, small_dir):
    now = datetime(2026, 6, 29)
    changes = {r["person_id"]: r for r in jobs.weekly_rank_changes(spark, small_dir, now).collect()}
    before = scored_at(spark, small_dir, datetime(2026, 6, 22))
    after = scored_at(spark, small_dir, now)
    assert set(changes) == set(before) | set(after)
    order = {"C": 0, "B": 1, "A": 2}
    for pid, row in changes.items():
        if pid not in before:
            assert row["change"] == "new"
        else:
            b, a = order[before[pid][1]], order[after[pid][1]]
            assert row["change"] == ("up" if a > b else "down" if a < b else "same")


def test_weekly_feed_resumes_without_redoing_weeks(spark, small_dir, tmp_path):
    out = str(tmp_path / "feed")
    weeks = [datetime(2026, 6, 1), datetime(2026, 6, 8), datetime(2026, 6, 15)]
    first = jobs.weekly_feed_restart(spark, small_dir, weeks[:2], out_dir=out).collect()
    assert {r["as_of"] for r in first} == set(weeks[:2])
    resumed = jobs.weekly_feed_restart(spark, small_dir, weeks, out_dir=out).collect()
    fresh = jobs.weekly_feed_restart(spark, small_dir, weeks, out_dir=str(tmp_path / "fresh")).collect()
    assert sorted(map(tuple, resumed)) == sorted(map(tuple, fresh))
    assert {r["as_of"] for r in resumed} == set(weeks)


def test_weekly_feed_takes_empty_weeks_and_resumes_after_a_stop(spark, small_dir, tmp_path, monkeypatch):
    from leadlens.plans.weekly_feed import WeeklyFeed

    out, weeks = str(tmp_path / "feed"), [datetime(2020, 1, 6), datetime(2026, 6, 1), datetime(2026, 6, 8)]
    compute, passes = WeeklyFeed._compute, []

    def stop_at_third(feed, model, dates, cfg):
        passes.append(dates)
        if len(passes) == 3:
            raise RuntimeError("stopped for the test")
        compute(feed, model, dates, cfg)

    monkeypatch.setattr(WeeklyFeed, "_compute", stop_at_third)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        jobs.weekly_feed_restart(spark, small_dir, weeks, out_dir=out, weeks_per_pass=1)
    rows = jobs.weekly_feed_restart(spark, small_dir, weeks, out_dir=out, weeks_per_pass=1).collect()
    assert passes == [[w] for w in weeks] + [weeks[2:]]
    assert {r["as_of"] for r in rows} == set(weeks[1:])  # nobody had registered in 2020


def test_weekly_feed_reads_the_activity_once_for_all_passes(spark, small_dir, tmp_path, monkeypatch):
    from leadlens.plans import history

    staged, states = [], history.profile_states
    monkeypatch.setattr(history, "profile_states", lambda *args: staged.append(args[-1]) or states(*args))
    weeks = [datetime(2026, 1, 5), datetime(2026, 3, 2), datetime(2026, 6, 8)]
    apart = jobs.weekly_feed_restart(spark, small_dir, weeks, out_dir=str(tmp_path / "apart"), weeks_per_pass=1).collect()
    assert staged == [weeks]
    together = jobs.weekly_feed_restart(spark, small_dir, weeks, out_dir=str(tmp_path / "together")).collect()
    assert sorted(map(tuple, apart)) == sorted(map(tuple, together)) and {r["as_of"] for r in apart} == set(weeks)


def test_approx_classes_compare_whole_keys(spark):
    from leadlens.operators.approximate import approx_percentile_class

    scores = spark.range(1000).select(F.format_string("person-%06d", "id").alias("person_id"), F.lit(50.0).alias("composite_score"))
    classes = [r["lead_class"] for r in approx_percentile_class(scores).orderBy("person_id").collect()]
    assert classes == sorted(classes, reverse=True)
    assert [classes.count(c) for c in "CBA"] == [550, 300, 150]


def test_approx_classes_are_exact_away_from_the_cuts(spark, odd_dir):
    exact = jobs.profile_scoring(spark, odd_dir).select("person_id", "composite_score", "lead_class").collect()
    approx = {r["person_id"]: r["lead_class"] for r in jobs.approx_percentile_class(spark, odd_dir).collect()}
    n = len(exact)
    ranked = sorted(exact, key=lambda r: (r["composite_score"], r["person_id"]))
    e = 0.01 * n
    for r, row in enumerate(ranked, start=1):
        if abs(r - 0.55 * n) > e and abs(r - 0.85 * n) > e:
            assert approx[row["person_id"]] == row["lead_class"]
    order = {"C": 0, "B": 1, "A": 2}
    classes = [order[approx[row["person_id"]]] for row in ranked]
    assert classes == sorted(classes)


def test_approx_quantiles_fall_within_one_percent_of_rank(spark, odd_dir):
    scores = sorted(r[0] for r in jobs.profile_scoring(spark, odd_dir).select("composite_score").collect())
    n = len(scores)
    got = jobs.approx_score_quantiles(spark, odd_dir).collect()[0]
    for q, value in ((0.25, got["q25"]), (0.5, got["median"]), (0.75, got["q75"])):
        lo = sum(s < value for s in scores) + 1
        hi = sum(s <= value for s in scores)
        assert hi >= lo, "the value must occur in the data"
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_approx_reach_within_five_percent(spark, odd_dir):
    from leadlens.functions.keys import normalize_key

    msgs = spark.read.parquet(f"{odd_dir}/messages.parquet")
    exact = {
        r["journey_id"]: r["n"]
        for r in msgs.groupBy("journey_id").agg(F.countDistinct(normalize_key(F.col("person_id"))).alias("n")).collect()
    }
    got = {r["journey_id"]: r["reach"] for r in jobs.approx_journey_reach(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for j, n in exact.items():
        assert abs(got[j] - n) <= 0.05 * n


def test_no_show_model_beats_chance_on_held_out_registrations(spark, odd_dir):
    pred = jobs.no_show_propensity(spark, odd_dir).toPandas()
    assert len(pred) > 0
    assert pred["no_show_probability"].between(0, 1).all()
    assert (pred["registered_at"] >= datetime(2026, 3, 1)).all()
    labelled = pred.dropna(subset=["observed_no_show"])
    pos = labelled[labelled["observed_no_show"] == 1.0]["no_show_probability"].to_numpy()
    neg = labelled[labelled["observed_no_show"] == 0.0]["no_show_probability"].to_numpy()
    if len(pos) == 0 or len(neg) == 0:
        pytest.skip("held-out registrations hold one outcome only")
    # Area under the ROC curve by pair counting: the chance a no-show outranks an attendee.
    import numpy as np

    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    auc = wins / (len(pos) * len(neg))
    assert auc > 0.5


def test_no_show_model_ignores_later_activity(spark, odd_dir, tmp_path):
    split = datetime(2026, 3, 1)
    for name, df in load_sources(spark, odd_dir).items():
        moment = {"messages": "sent_at", "sessions": "created_at"}.get(name)
        (df.where(F.col(moment) < F.lit(split)) if moment else df).write.parquet(str(tmp_path / f"{name}.parquet"))
    chances = [
        {r["registration_id"]: round(r["no_show_probability"], 6) for r in jobs.no_show_propensity(spark, folder, split).collect()}
        for folder in (odd_dir, str(tmp_path))
    ]
    assert chances[0] == chances[1] and chances[0]


def test_no_show_model_ignores_outcomes_of_later_fairs(spark, odd_dir, tmp_path):
    split = datetime(2026, 3, 1)
    for name, df in load_sources(spark, odd_dir).items():
        if name == "registrations":
            begins = df.groupBy("event_id").agg(F.min("arrival_at").alias("begins"))
            early = df.join(begins.where(F.col("begins") >= F.lit(split)), "event_id").where(F.col("registered_at") < F.lit(split))
            assert not early.isEmpty()
            late = begins.where(F.col("begins") >= F.lit(split)).select("event_id", F.lit(True).alias("late"))
            df = df.join(late, "event_id", "left").withColumn("showed_up", F.when(F.col("late"), "true").otherwise(F.col("showed_up"))).drop("late")
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    chances = [
        {r["registration_id"]: round(r["no_show_probability"], 6) for r in jobs.no_show_propensity(spark, folder, split).collect()}
        for folder in (odd_dir, str(tmp_path))
    ]
    assert chances[0] == chances[1] and chances[0]
