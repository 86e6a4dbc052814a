"""One profile per registered person: registration, account, message and chatbot activity.

Each fact table is reduced to one row per person before any join, so the joins are one-to-one
on a shared key. All four inputs end up hash-partitioned on ``person_id``; Spark's sort-merge
joins then reuse that partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.text import is_blank, strip

PROFILE_COLUMNS = (
    "person_id", "event_registrations", "events_attended", "no_show", "last_salon_date", "seasons",
    "study_level", "level_label", "field_interest", "channel_interest", "city", "account_created_at",
    "birth_date", "email", "phone", "region", "acquisition_source", "profile", "domaine_etude", "serie",
    "optin_commercial", "optin_finance", "optin_housing", "optin_coaching", "account_status",
    "emails_received", "email_opened", "email_clicked", "last_crm_date", "chatbot_sessions",
    "chatbot_last_date", "last_interaction",
)

_MISSING_LEVEL_TOKENS = ("nan", "None", "(Vide)")


def level_label(study_level: Column) -> Column:
    """Short level label: text before the first ``;``, then before the first ``¤``, trimmed.

    Missing levels (null, ``nan``, ``None``, ``(Vide)``) give ``''``.
    """
    head = strip(F.substring_index(F.substring_index(study_level, ";", 1), "¤", 1))
    return F.when(study_level.isNull() | head.isin(*_MISSING_LEVEL_TOKENS), F.lit("")).otherwise(head)


def build_profiles(
    registration_rollup: DataFrame,
    accounts: DataFrame,
    message_rollup: DataFrame,
    session_rollup: DataFrame,
) -> DataFrame:
    """Join the per-person rollups onto the registrants; see :func:`profiles_of_activity`."""
    msg = message_rollup.withColumnRenamed("person_id", "_msg_key")
    ses = session_rollup.withColumnRenamed("person_id", "_ses_key")
    activity = registration_rollup.join(msg, registration_rollup["person_id"] == msg["_msg_key"], "left").join(
        ses, registration_rollup["person_id"] == ses["_ses_key"], "left")
    return profiles_of_activity(activity, accounts)


def profiles_of_activity(activity: DataFrame, accounts: DataFrame) -> DataFrame:
    """Profiles from ``activity``, which has the columns of all three rollups, one row per registrant.

    ``accounts`` is the staged account table with decoded dimension labels, one row per key.
    Registrants without an account keep null account columns; accounts without a registration
    are not profiles.
    """
    acc = accounts.select(
        F.col("person_id").alias("_acc_key"),
        "account_created_at", "birth_date", "email", "phone", "region", "acquisition_source",
        F.col("study_level").alias("_account_level"), "profile", "domaine_etude", "serie",
        "optin_commercial", "optin_finance", "optin_housing", "optin_coaching", "account_status",
    )
    joined = activity.join(acc, activity["person_id"] == acc["_acc_key"], "left")
    study_level = F.when(is_blank(F.col("_account_level")), F.col("first_level")).otherwise(F.col("_account_level"))
    return joined.select(
        "person_id", "event_registrations", "events_attended", "no_show", "last_salon_date", "seasons",
        study_level.alias("study_level"),
        level_label(study_level).alias("level_label"),
        F.col("first_field").alias("field_interest"),
        F.col("first_channel").alias("channel_interest"),
        F.col("first_city").alias("city"),
        "account_created_at", "birth_date", "email", "phone", "region", "acquisition_source",
        "profile", "domaine_etude", "serie", "optin_commercial", "optin_finance", "optin_housing",
        "optin_coaching", "account_status",
        F.coalesce("emails_received", F.lit(0)).cast("long").alias("emails_received"),
        F.coalesce("email_opened", F.lit(False)).alias("email_opened"),
        F.coalesce("email_clicked", F.lit(False)).alias("email_clicked"),
        "last_crm_date",
        F.coalesce("chatbot_sessions", F.lit(0)).cast("long").alias("chatbot_sessions"),
        "chatbot_last_date",
        F.greatest("last_salon_date", "last_crm_date", "chatbot_last_date", "account_created_at").alias(
            "last_interaction"
        ),
    )
