"""Continuously maintained rollups over streams of registrations, messages and sessions.

Each stream is typed and cleaned as in batch staging, re-sent copies are dropped by their id
with Structured Streaming's deduplication state (kept without a watermark, because a copy may
arrive however late), and the per-key aggregates live in the streaming aggregation state. In
``update`` mode every micro-batch emits the complete new values of the keys it touched, which
:mod:`leadlens.streaming.results` keeps. Progress and state are checkpointed, so a stopped query
resumes without losing or double-counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.dates import week_label, week_start
from leadlens.functions.flags import exact_true
from leadlens.functions.keys import normalize_key
from leadlens.functions.rounding import rounded_rate
from leadlens.operators.rollups import REGISTRATION_ROLLUP_COLUMNS, registration_level


def _first_known(value):
    at = F.col("registered_at")
    order = F.struct(at.isNull().alias("_late"), at.alias("_at"), F.col("registration_id").alias("_id"), value.alias("_v"))
    return F.min(F.when(value.isNotNull(), order))


def registration_aggregates() -> list:
    """Aggregates over raw registrations; rows of other sources, which have no registration id, add nothing."""
    return [
        F.count("registration_id").alias("event_registrations"),
        F.count_if(exact_true(F.col("showed_up"))).alias("events_attended"),
        F.max("registered_at").alias("last_salon_date"),
        F.collect_set("season").alias("_seasons"),
        _first_known(registration_level(F.col("study_level"), F.col("children_level"))).alias("_fl"),
        _first_known(F.col("field_interest")).alias("_ff"),
        _first_known(F.col("channel_interest")).alias("_fc"),
        _first_known(F.col("city")).alias("_fy"),
    ]


def registration_rollup_updates(registrations: DataFrame) -> DataFrame:
    """Streaming per-person registration aggregates (complete values per touched key)."""
    regs = registrations.withColumn("person_id", normalize_key(F.col("person_id"))).dropDuplicates(["registration_id"])
    return regs.where("person_id is not null").groupBy("person_id").agg(*registration_aggregates())


def finish_registration_rollup(updates: DataFrame, *others: str) -> DataFrame:
    """Rollups from the rows of :func:`registration_aggregates`, followed by the columns ``others``."""
    return updates.select(
        "person_id", "event_registrations", "events_attended",
        (F.col("events_attended") == 0).alias("no_show"),
        "last_salon_date",
        F.array_join(F.array_sort(F.col("_seasons")), ";").alias("seasons"),
        F.col("_fl._v").alias("first_level"), F.col("_ff._v").alias("first_field"),
        F.col("_fc._v").alias("first_channel"), F.col("_fy._v").alias("first_city"), *others,
    ).select(*REGISTRATION_ROLLUP_COLUMNS, *others)


def message_rollup_updates(messages: DataFrame) -> DataFrame:
    msgs = messages.select(
        "message_id",
        normalize_key(F.col("person_id")).alias("person_id"),
        exact_true(F.col("opened")).alias("opened"),
        exact_true(F.col("clicked")).alias("clicked"),
        "sent_at",
    ).dropDuplicates(["message_id"]).where(F.col("person_id").isNotNull())
    return msgs.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("emails_received"),
        F.bool_or("opened").alias("email_opened"),
        F.bool_or("clicked").alias("email_clicked"),
        F.max("sent_at").alias("last_crm_date"),
    )


def weekly_session_updates(sessions: DataFrame) -> DataFrame:
    ses = sessions.dropDuplicates(["session_id"]).where(F.col("created_at").isNotNull())
    return ses.groupBy(week_start(F.col("created_at")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("status") == "ended").alias("ended")
    )


def finish_weekly_sessions(updates: DataFrame) -> DataFrame:
    return updates.select("week_start", week_label(F.col("week_start")).alias("week"), "sessions", "ended")


def attendance_pair_updates(registrations: DataFrame) -> DataFrame:
    """Streaming per (city, season, person key) counts; keyless rows form their own pair."""
    regs = registrations.select(
        "registration_id", "city", "season", normalize_key(F.col("person_id")).alias("person_id"),
        exact_true(F.col("showed_up")).alias("showed_up"),
    ).dropDuplicates(["registration_id"])
    return regs.groupBy("city", "season", "person_id").agg(
        F.count(F.lit(1)).alias("registrations"), F.count_if(F.col("showed_up")).alias("attended")
    )


def attendance_from_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("city", "season").agg(
        F.sum("registrations").cast("long").alias("registrations"),
        F.sum("attended").cast("long").alias("attended"),
        F.count("person_id").alias("registrants"),
    ).select("city", "season", "registrations", "attended", "registrants",
             rounded_rate(F.col("attended"), F.col("registrations")).alias("attendance_rate"))
