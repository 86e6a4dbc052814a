"""Keep the profile table current while registrations, messages and sessions stream in.

The three streams are one stream of activity. Its aggregation state holds everything a profile needs
of each person, so every micro-batch emits the complete activity of the persons it touched, and only
their profiles are built anew; no earlier result is read. Persons with messages or sessions but no
registration have no profile until a registration arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.flags import exact_true
from leadlens.functions.keys import normalize_key
from leadlens.operators.profiles import profiles_of_activity
from leadlens.streaming import rollups

PROFILE_STREAM_COLUMNS = ("person_id", "event_registrations", "no_show", "emails_received", "chatbot_sessions", "last_interaction", "level_label")


def activity_updates(registrations: DataFrame, messages: DataFrame, sessions: DataFrame) -> DataFrame:
    """Streaming aggregates per person over all three sources (complete values per touched person)."""
    events = (
        registrations.select("registration_id", "person_id", "season", "showed_up", "registered_at", "study_level", "children_level", "field_interest", "channel_interest", "city")
        .unionByName(messages.select("message_id", "person_id", "opened", "clicked", "sent_at"), allowMissingColumns=True)
        .unionByName(sessions.select("session_id", "person_id", "last_message_at"), allowMissingColumns=True)
        .dropDuplicates(["registration_id", "message_id", "session_id"])
        .withColumn("person_id", normalize_key(F.col("person_id"))).where("person_id is not null")
    )
    return events.groupBy("person_id").agg(
        *rollups.registration_aggregates(),
        F.count("message_id").alias("emails_received"),
        F.bool_or(exact_true(F.col("opened"))).alias("email_opened"),
        F.bool_or(exact_true(F.col("clicked"))).alias("email_clicked"),
        F.max("sent_at").alias("last_crm_date"),
        F.count("session_id").alias("chatbot_sessions"),
        F.max("last_message_at").alias("chatbot_last_date"),
    )


def profiles_of(activity: DataFrame, accounts: DataFrame) -> DataFrame:
    """Profiles of the persons in ``activity`` (rows of :func:`activity_updates`) who have registered.

    ``activity`` is read once: each reading of a micro-batch would update its state anew.
    """
    others = ("emails_received", "email_opened", "email_clicked", "last_crm_date", "chatbot_sessions", "chatbot_last_date")
    registered = rollups.finish_registration_rollup(activity.where("event_registrations > 0"), *others)
    return profiles_of_activity(registered, accounts).select(*PROFILE_STREAM_COLUMNS)
