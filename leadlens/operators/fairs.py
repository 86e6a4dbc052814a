"""Fair-edition and season reports over staged registrations, joined to the lead table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.rounding import rounded_rate


def fair_attendance(staged_registrations: DataFrame) -> DataFrame:
    """Per (city, season): registrations, attendances, distinct registrants, attendance rate."""
    return (
        staged_registrations.groupBy("city", "season")
        .agg(
            F.count(F.lit(1)).alias("registrations"),
            F.count_if(F.col("showed_up")).alias("attended"),
            F.countDistinct("person_id").alias("registrants"),
        )
        .select("city", "season", "registrations", "attended", "registrants",
                rounded_rate(F.col("attended"), F.col("registrations")).alias("attendance_rate"))
    )


def cross_season_registrants(staged_registrations: DataFrame, first: str = "24/25", second: str = "25/26") -> DataFrame:
    """Persons registered in both seasons, with their registrations per season."""
    return (
        staged_registrations.where(F.col("person_id").isNotNull() & F.col("season").isin(first, second))
        .groupBy("person_id")
        .agg(
            F.count_if(F.col("season") == first).alias("registrations_2425"),
            F.count_if(F.col("season") == second).alias("registrations_2526"),
        )
        .where((F.col("registrations_2425") > 0) & (F.col("registrations_2526") > 0))
    )


def _no_show_pairs(staged_registrations: DataFrame) -> DataFrame:
    """Distinct (edition, person) pairs with a no-show registration."""
    return (
        staged_registrations.where(F.col("person_id").isNotNull() & ~F.coalesce(F.col("showed_up"), F.lit(False)))
        .select("event_id", "person_id")
        .distinct()
    )


def fair_no_show_leads(staged_registrations: DataFrame, activation: DataFrame) -> DataFrame:
    """Per edition, the no-show registrants who are contactable leads, with engagement flags."""
    leads = activation.select(
        "person_id", "life_moment", "lead_class", "composite_score",
        F.coalesce(F.col("email_opened"), F.lit(False)).alias("opened_email"),
        (F.coalesce(F.col("chatbot_sessions"), F.lit(0)) > 0).alias("chatted"),
    )
    return _no_show_pairs(staged_registrations).join(leads, "person_id").select(
        "event_id", "person_id", "life_moment", "lead_class", "composite_score", "opened_email", "chatted",
        (F.col("opened_email") | F.col("chatted")).alias("reengageable"),
    )


def fair_no_show_segments(no_show_leads: DataFrame) -> DataFrame:
    return no_show_leads.groupBy("event_id", "life_moment").agg(
        F.count(F.lit(1)).alias("leads"), F.count_if(F.col("reengageable")).alias("reengageable")
    )


def fair_no_show_report(staged_registrations: DataFrame, activation: DataFrame) -> DataFrame:
    """Per edition: registrations, no-shows, rate, and no-shows who are contactable leads."""
    editions = (
        staged_registrations.groupBy("event_id")
        .agg(
            F.min("fair_code").alias("fair_code"),
            F.min("city").alias("city"),
            F.min("season").alias("season"),
            F.count(F.lit(1)).alias("registrations"),
            F.count_if(~F.coalesce(F.col("showed_up"), F.lit(False))).alias("no_shows"),
        )
    )
    contactable = (
        _no_show_pairs(staged_registrations)
        .join(activation.select("person_id"), "person_id", "left_semi")
        .groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("no_shows_contactable"))
    )
    return editions.join(contactable, "event_id", "left").select(
        "event_id", "fair_code", "city", "season", "registrations", "no_shows",
        rounded_rate(F.col("no_shows"), F.col("registrations")).alias("no_show_rate"),
        F.coalesce(F.col("no_shows_contactable"), F.lit(0)).cast("long").alias("no_shows_contactable"),
    )


def season_retention(staged_registrations: DataFrame, first: str = "24/25", second: str = "25/26") -> DataFrame:
    """Per city of a first-season registration: registrants, and how many came back next season.

    registrants: distinct person keys with a ``first``-season registration in the city (null city
    is its own group); returned: those with any ``second``-season registration, in any city;
    attended_again: those who attended a ``second``-season fair; return_rate: 100 * returned /
    registrants, one decimal, ties to even. Both sides are reduced to one row per
    (city, person) and per person before the join, so a person's many sign-ups never meet.
    """
    keyed = staged_registrations.where(F.col("person_id").isNotNull())
    cohort = keyed.where(F.col("season") == first).select("city", "person_id").distinct()
    later = (
        keyed.where(F.col("season") == second)
        .groupBy("person_id")
        .agg(F.max(F.col("showed_up")).alias("_attended"))
    )
    joined = cohort.join(later, "person_id", "left")
    return joined.groupBy("city").agg(
        F.count(F.lit(1)).alias("registrants"),
        F.count(F.col("_attended")).alias("returned"),
        F.count_if(F.col("_attended")).alias("attended_again"),
    ).select("city", "registrants", "returned", "attended_again",
             rounded_rate(F.col("returned"), F.col("registrants")).alias("return_rate"))
