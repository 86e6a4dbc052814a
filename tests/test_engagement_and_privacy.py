"""Credit for sign-ups, private groups and disclosure against plain recounts."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from leadlens import jobs
from leadlens.operators import engagement, private

LEADS = "estimated_age long, region string, level_label string, lead_class string, composite_score double"


def _credit(clicks, signups):
    """Paths walked one by one; the chain is then solved by repeated steps, once without each theme."""
    events = {}
    for person, at, key, theme in clicks:
        events.setdefault(person, []).append((at, 0, key, theme))
    for person, at, key in signups:
        events.setdefault(person, []).append((at, 1, key, None))
    paths, steps = 0, Counter()
    for found in events.values():
        path = []
        for _, signed, _, theme in [*sorted(found, key=lambda e: e[:3]), (None, 2, None, None)]:
            if not signed:
                path.append(("theme", theme))
            elif path:
                paths += signed == 1
                steps.update(zip(["start", *path], [*path, "sign-up" if signed == 1 else "end"]))
                path = []
    leaving = Counter()
    for (a, _), n in steps.items():
        leaving[a] += n

    def chance(without=None):
        reach = {"sign-up": 1.0}
        for _ in range(2000):
            reach = {a: sum(n / leaving[a] * reach.get(b, 0.0) for (x, b), n in steps.items() if x == a and b != without) for a in leaving} | {"sign-up": 1.0}
        return reach["start"]

    effects = {theme: 1 - chance(("theme", theme)) / chance() for _, theme in (s for s in leaving if s != "start")}
    return {t: (sum(n for (_, b), n in steps.items() if b == ("theme", t)), e, paths * e / sum(effects.values())) for t, e in effects.items()}


def test_signups_are_credited_by_removal_effect(spark):
    noon = datetime(2026, 1, 1, 12)
    themes = ["jobs", "housing", None, "jobs", "start"]
    clicks = [(f"p{i % 7}", noon + timedelta(hours=13 * (i % 11)), f"m{i:02d}", themes[i * i % 5]) for i in range(60)]
    signups = [(f"p{i % 9}", noon + timedelta(hours=13 * (i % 6 + 2)), f"r{i}") for i in range(14)]
    rows = [(m, p + ".0", at, theme, "TRUE") for p, at, m, theme in clicks]
    rows += rows[:5] + [("x1", None, noon, "jobs", "true"), ("x2", "p1", None, "jobs", "true"), ("x3", "p1", noon, "jobs", "false")]
    messages = spark.createDataFrame(rows, "message_id string, person_id string, sent_at timestamp_ntz, theme string, clicked string")
    registrations = spark.createDataFrame(signups, "person_id string, registered_at timestamp_ntz, registration_id string")
    got = {r.theme: tuple(r)[1:] for r in engagement.signup_attribution(messages, registrations).collect()}
    want = _credit(clicks, signups)
    assert set(got) == set(want)
    for theme, row in want.items():
        assert got[theme] == pytest.approx(row, abs=1e-9)
    assert engagement.signup_attribution(messages, registrations.limit(0)).count() == 0
    assert engagement.signup_attribution(messages.limit(0), registrations).count() == 0
    with pytest.raises(ValueError, match="more than 2 themes"):
        engagement.signup_attribution(messages, registrations, most_themes=2)


def _groups(leads, k):
    """Cut one group after the other, trying every cut."""
    low = lambda v: (v is not None, v)
    cuts = []
    for trait in range(3):
        for place, value in enumerate(sorted({r[trait] for r in leads}, key=low)):
            smaller = min(n := sum(low(r[trait]) <= low(value) for r in leads), len(leads) - n)
            if smaller >= k:
                cuts.append((-smaller, trait, place, value))
    if not cuts:
        return [leads] if len(leads) >= k else []
    _, trait, _, value = min(cuts, key=lambda c: c[:3])
    return [g for side in (True, False) for g in _groups([r for r in leads if (low(r[trait]) <= low(value)) == side], k)]


@pytest.mark.parametrize("k", [3, 20, 500])
def test_private_groups_match_recursive_cuts(spark, k):
    rows = [((None, 18, 19, 22, 40)[i * i % 5], (None, "Bretagne", "Île", "a")[i // 7 % 4], ("L1", "L2", None)[i % 3], "ABC"[i % 3 if i % 4 else 0], i % 97 + 0.25) for i in range(300)]
    low = lambda v: (v is not None, v)
    want = sorted((str([sorted({r[t] for r in g}, key=low) for t in range(3)]), len(g), sum(r[3] == "A" for r in g), round(sum(r[4] for r in g) / len(g), 6)) for g in _groups(rows, k))
    got = private.private_groups(spark.createDataFrame(rows, LEADS), k).collect()
    assert sorted((str([r.ages, r.regions, r.levels]), r.leads, r.class_a, round(r.mean_score, 6)) for r in got) == want
    assert private.private_groups(spark.createDataFrame([], LEADS), k).count() == 0


def test_disclosure_holds_every_row_of_the_persons(spark, odd_dir):
    keys = [r.person_id for r in jobs.stage_registrations(spark, odd_dir, keyed_only=True).select("person_id").distinct().limit(5).collect()]
    got = Counter({(r.person_id, r.table_name, tuple(r.record)): r.copies for r in jobs.person_disclosure(spark, odd_dir, [f" {keys[0]}.0", *keys, None, "", "nobody"]).collect()})
    want = Counter()
    for name in jobs.PERSONAL_TABLES:
        for row in pq.read_table(f"{odd_dir}/{name}.parquet").to_pylist():
            key = (row["person_id"] or "").strip().removesuffix(".0")
            if key in keys:
                want[key, name, tuple(v.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(v, datetime) else None if v is None else str(v) for v in row.values())] += 1
    assert got == want and want
    erased = {r.table_name: r.rows_erased for r in jobs.person_erasure(spark, odd_dir).collect()}
    held = {r.table_name: r.copies for r in jobs.person_disclosure(spark, odd_dir).groupBy("table_name").sum("copies").toDF("table_name", "copies").collect()}
    assert held == {name: n for name, n in erased.items() if n}


def test_delivery_is_written_apart_by_life_moment(spark, odd_dir, tmp_path):
    decided = jobs.audience_delivery(spark, odd_dir, out_dir=str(tmp_path / "out"))
    released, withheld = spark.read.parquet(str(tmp_path / "out/released")), spark.read.parquet(str(tmp_path / "out/withheld"))
    assert released.count() == decided.where("decision = 'released'").count() > 0
    assert withheld.count() == decided.where("decision != 'released'").count() > 0
    assert not {"email", "phone", "birth_date"} & set(released.columns)
