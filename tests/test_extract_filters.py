"""The optional filters of the extracts: a season, keyed rows only, and strict compliance."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from leadlens.config import ScoringConfig
from leadlens.operators import staging
from leadlens.operators.compliance import compliance_flags, compliant_only
from leadlens.sources.tables import SPECS, bind

KEYS = ["7", " 7.0 ", None, "", "nan"]


def _rows(spark, table: str, id_column: str):
    """Five persons' keys, of which three are missing, in each of two seasons and in none."""
    rows = [(f"{season}-{i}", key, season) for season in ("24/25", "25/26", None) for i, key in enumerate(KEYS)]
    return bind(spark.createDataFrame(rows, f"{id_column} string, person_id string, season string"), SPECS[table])


@pytest.mark.parametrize("table, id_column, stage", [
    ("registrations", "registration_id", staging.stage_registrations),
    ("messages", "message_id", staging.stage_messages),
])
def test_season_and_keyed_rows(spark, table, id_column, stage):
    rows = _rows(spark, table, id_column)
    found = lambda **options: sorted(r[0] for r in stage(rows, **options).select(id_column).collect())
    assert len(found()) == 15
    assert found(season="25/26") == [f"25/26-{i}" for i in range(5)]
    assert found(keyed_only=True) == sorted(f"{s}-{i}" for s in ("24/25", "25/26", None) for i in (0, 1))
    assert found(season="24/25", keyed_only=True) == ["24/25-0", "24/25-1"]


def test_keyed_sessions_and_campaigns_of_a_season(spark):
    sessions = _rows(spark, "sessions", "session_id")
    assert staging.stage_sessions(sessions).count() == 15
    assert {r.person_id for r in staging.stage_sessions(sessions, keyed_only=True).collect()} == {"7"}
    campaigns = bind(spark.createDataFrame([(1, "24/25"), (2, "25/26"), (2, "25/26"), (3, None)], "journey_id long, season string"), SPECS["campaigns"])
    assert [r.journey_id for r in staging.stage_campaigns(campaigns, season="25/26").collect()] == [2]
    assert staging.stage_campaigns(campaigns).count() == 3


def test_strict_compliance_needs_a_known_age_and_status(spark):
    rows = [("adult", True, "2000-01-01", "Toujours inscrit"), ("no age", True, None, "Toujours inscrit"), ("no status", True, "2000-01-01", None),
            ("blank status", True, "2000-01-01", " "), ("minor", True, "2015-01-01", "Toujours inscrit"), ("refused", False, "2000-01-01", "Toujours inscrit")]
    scored = spark.createDataFrame(rows, "person_id string, optin_commercial boolean, birth_date string, account_status string")
    kept = lambda strict: {r.person_id for r in compliant_only(scored, ScoringConfig(as_of=datetime(2026, 7, 1), strict=strict)).collect()}
    assert kept(False) == {"adult", "no age", "no status", "blank status"}
    assert kept(True) == {"adult"}
    assert compliance_flags(scored, ScoringConfig(strict=True)).where(F.col("compliant")).count() == 1
