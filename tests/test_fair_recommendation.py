"""Recommended fairs: new to the person, inside groups that share no fair, and about as good as popularity."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from leadlens import jobs
from leadlens.operators.recommendation import recommend_fairs

AS_OF = datetime(2025, 10, 1)
SCHEMA = "person_id string, city string, event_type string, registered_at timestamp_ntz"


def lists(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.person_id, r.rank)):
        out.setdefault(r.person_id, []).append((r.city, r.event_type))
        assert r.rank == len(out[r.person_id])
    return out


def test_groups_that_share_no_fair_stay_apart(spark):
    early = datetime(2025, 3, 1)
    # A large group with popular fairs, and a small one whose fairs hang together only in a chain.
    rows = [(f"big{i}", f"B{(i + j) % 5}", "fair", early) for i in range(600) for j in range(2)]
    rows += [(f"small{i}", f"S{i % 5 + j}", "fair", early) for i in range(100) for j in range(2)]
    found = lists(recommend_fairs(spark.createDataFrame(rows, SCHEMA), AS_OF).collect())
    assert len(found) == 700
    for person, fairs in found.items():
        own = {(c, e) for p, c, e, _ in rows if p == person} if person in ("big0", "small0", "small4") else set()
        assert len(set(fairs)) == 3 and not own & set(fairs)
        assert {city[0] for city, _ in fairs} == {person[0].upper()}


def test_few_fairs_missing_values_and_copies(spark):
    early, late = datetime(2025, 3, 1), datetime(2025, 11, 1)
    rows = [("1.0", "A", "x", early), ("1", "A", "x", early), ("2", "A", "y", early), ("3", "C", "x", late),
            (None, "D", "x", early), ("4", None, "x", early), ("5", "E", None, early), ("6", "F", "x", None)]
    assert lists(recommend_fairs(spark.createDataFrame(rows, SCHEMA), AS_OF).collect()) == {"1": [("A", "y")], "2": [("A", "x")]}
    assert recommend_fairs(spark.createDataFrame([], SCHEMA), AS_OF).count() == 0


def test_hits_keep_up_with_popularity(spark, odd_dir):
    past, future = {}, {}
    signups = Counter()
    for r in set(jobs.read_table(spark, odd_dir, "registrations").select("registration_id", "person_id", "city", "event_type", "registered_at").collect()):
        if None in (r.person_id, r.city, r.event_type, r.registered_at) or not r.person_id.strip():
            continue
        person, fair = r.person_id.strip().removesuffix(".0"), (r.city, r.event_type)
        (past if r.registered_at < AS_OF else future).setdefault(person, set()).add(fair)
        signups[fair] += r.registered_at < AS_OF
    best = [fair for fair, n in signups.most_common() if n]
    found = lists(jobs.fair_recommendation(spark, odd_dir).collect())
    hits = sum(fair in future.get(p, ()) for p, fairs in found.items() for fair in fairs)
    usual = sum(fair in future.get(p, ()) for p in found for fair in [f for f in best if f not in past[p]][:3])
    assert usual >= 200 and hits >= 0.85 * usual
