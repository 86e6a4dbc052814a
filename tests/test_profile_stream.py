"""Profiles built from a micro-batch of activity."""

from __future__ import annotations

from leadlens.sources.tables import SPECS
from leadlens.streaming.profiles import activity_updates, profiles_of


def empty(spark, table):
    return spark.createDataFrame([], SPECS[table].schema)


def test_profiles_read_a_micro_batch_once(spark):
    activity = activity_updates(*[empty(spark, t) for t in ("registrations", "messages", "sessions")])
    batch = spark.createDataFrame([], activity.schema)
    labels = "study_level string, profile string, domaine_etude string, serie string"
    flags = "optin_commercial boolean, optin_finance boolean, optin_housing boolean, optin_coaching boolean"
    accounts = spark.createDataFrame([], "person_id string, account_created_at timestamp_ntz, birth_date string, email string, phone string, region string, "
                                         f"acquisition_source string, account_status string, {labels}, {flags}")
    plan = profiles_of(batch, accounts)._jdf.queryExecution().analyzed().toString()
    assert plan.count("LogicalRDD") == 2  # the micro-batch and the accounts
