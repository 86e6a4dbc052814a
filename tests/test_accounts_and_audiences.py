"""Matching of double accounts on made-up persons, and audience overlaps against exact counts."""

from __future__ import annotations

import random
from itertools import combinations

from leadlens import jobs
from leadlens.operators import audiences, matching, staging
from leadlens.sources.tables import load_sources

SCHEMA = "person_id string, email string, phone string, birth_date string, postal_code string, gender string"


def _persons(n: int) -> list[list]:
    rng = random.Random(1)
    return [[f"{i:05d}", f"p{i}@mail.example", f"06{i:08d}", f"{rng.randint(1950, 2010)}-{rng.randint(1, 12):02d}-{rng.randint(1, 28):02d}",
             f"{rng.randint(1, 2000):05d}", rng.choice("FH")] for i in range(n)]


def test_double_accounts_are_found_and_households_kept_apart(spark):
    persons = _persons(1500)
    for i in range(100, 130):  # parent and child: one phone and postal code, other birth dates and genders
        persons[i][2], persons[i][4], persons[i][5] = persons[i + 100][2], persons[i + 100][4], "F" if persons[i + 100][5] == "H" else "H"
    doubles = []
    for i in range(300, 400):
        double = [f"x{persons[i][0]}", None, *persons[i][2:]]
        double[2 + i % 3] = (None, " ", "")[i % 3]
        doubles.append(double)
    third = ["a-third", persons[300][1], None, None, None, None]  # linked to its person by email alone
    odd = [["only-key", *[None] * 5], ["blank", *[" "] * 5], ["no-date-1", None, None, "0000-00-00", "00001", "F"], ["no-date-2", None, None, "0000-00-00", "00001", "F"]]
    got = {r.person_id: r.main_id for r in matching.match_accounts(spark.createDataFrame([*persons, *doubles, third, *odd], SCHEMA)).collect()}
    want = {row[0]: row[0] for row in [*persons, *odd]} | {row[0]: row[0][1:] for row in doubles} | {"a-third": persons[300][0]}
    assert got == want


def test_no_accounts_and_no_matches(spark):
    assert matching.match_accounts(spark.createDataFrame([], SCHEMA)).count() == 0
    alone = matching.match_accounts(spark.createDataFrame(_persons(3), SCHEMA)).collect()
    assert all(r.person_id == r.main_id for r in alone) and len(alone) == 3


def test_small_audiences_are_counted_exactly(spark, odd_dir):
    src = load_sources(spark, odd_dir)
    members = {}
    rows = audiences.audience_members(jobs.lead_activation(spark, odd_dir), staging.stage_people(src["people"]), staging.stage_registrations(src["registrations"]), src["messages"])
    for audience, person in rows.select("audience", "person_id").collect():
        members.setdefault(audience, set()).add(person)
    want = {(a, b, len(members[a]), len(members[b]), len(members[a] & members[b])) for a, b in combinations(sorted(members), 2)}
    assert {tuple(r) for r in jobs.audience_overlap(spark, odd_dir).collect()} == want and want


def test_large_audiences_are_estimated_within_their_error(spark):
    ids = "explode(array_compact(array('a', if(id % 3 = 0, 'b', null), if(id < 50000, 'c', null)))) AS audience"
    rows = spark.range(200_000).selectExpr(ids, "string(id) AS person_id")
    exact = {("a", "b"): (200_000, 66_667, 66_667), ("a", "c"): (200_000, 50_000, 50_000), ("b", "c"): (66_667, 50_000, 16_667)}
    for row in audiences.audience_overlap(rows.union(rows.limit(1000))).collect():
        want = exact.pop((row.audience_a, row.audience_b))
        either = want[0] + want[1] - want[2]
        assert all(abs(g - w) <= 0.03 * either for g, w in zip(row[2:], want))
    assert not exact
