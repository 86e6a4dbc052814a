"""Per-person rollups of registrations, CRM messages and chatbot sessions.

Every rollup is a single ``groupBy(person_id)`` of partial aggregates (counts, ``max``,
``bool_or``, ``min`` of a struct), so Spark combines rows map-side before the shuffle and a hot
key (such as an internal test inbox copied on a tenth of all messages) reaches the reducer as one
partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REGISTRATION_ROLLUP_COLUMNS = (
    "person_id", "event_registrations", "events_attended", "no_show", "last_salon_date", "seasons",
    "first_level", "first_field", "first_channel", "first_city",
)


def registration_level(study_level: Column, children_level: Column) -> Column:
    """The level of one registration: the pupil's own, else the child's on a parent's sign-up."""
    own = F.when(study_level.isNull() | (study_level == ""), children_level).otherwise(study_level)
    return F.when(own == "", F.lit(None).cast("string")).otherwise(own)


def _first_known(value: Column) -> Column:
    """Value of the earliest registration (date nulls last, then id) where it is not null."""
    order = F.struct(
        F.col("registered_at").isNull().alias("_late"),
        F.col("registered_at").alias("_at"),
        F.col("registration_id").alias("_id"),
        value.alias("_v"),
    )
    return F.min(F.when(value.isNotNull(), order)).getField("_v")


def registration_rollup(staged_registrations: DataFrame) -> DataFrame:
    """Per person: registrations, attendances, no-show flag, last date, seasons, first attributes."""
    regs = staged_registrations.where(F.col("person_id").isNotNull()).withColumn(
        "_level", registration_level(F.col("study_level"), F.col("children_level"))
    )
    return (
        regs.groupBy("person_id")
        .agg(
            F.count(F.lit(1)).alias("event_registrations"),
            F.count_if(F.col("showed_up")).alias("events_attended"),
            F.max("registered_at").alias("last_salon_date"),
            F.array_join(F.array_sort(F.collect_set("season")), ";").alias("seasons"),
            _first_known(F.col("_level")).alias("first_level"),
            _first_known(F.col("field_interest")).alias("first_field"),
            _first_known(F.col("channel_interest")).alias("first_channel"),
            _first_known(F.col("city")).alias("first_city"),
        )
        .withColumn("no_show", F.col("events_attended") == 0)
        .select(*REGISTRATION_ROLLUP_COLUMNS)
    )


def message_rollup(staged_messages: DataFrame) -> DataFrame:
    """Per person: messages received, any opened, any clicked, latest send."""
    return (
        staged_messages.where(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(
            F.count(F.lit(1)).alias("emails_received"),
            F.coalesce(F.bool_or("opened"), F.lit(False)).alias("email_opened"),
            F.coalesce(F.bool_or("clicked"), F.lit(False)).alias("email_clicked"),
            F.max("sent_at").alias("last_crm_date"),
        )
    )


def session_rollup(staged_sessions: DataFrame) -> DataFrame:
    """Per person: chatbot sessions of any status and the latest chatbot message time."""
    return (
        staged_sessions.where(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(
            F.count(F.lit(1)).alias("chatbot_sessions"),
            F.max("last_message_at").alias("chatbot_last_date"),
        )
    )
