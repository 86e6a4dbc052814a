"""Partner audiences and how many leads they share, from one sketch per audience."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.flags import exact_true
from leadlens.functions.keys import normalize_key

CONSENTS = ("finance", "housing", "coaching", "health", "newsletter")


def audience_members(leads: DataFrame, accounts: DataFrame, registrations: DataFrame, messages: DataFrame) -> DataFrame:
    """``audience`` and ``person_id``: leads by consent, by city of a sign-up and by theme of a clicked message.

    ``accounts`` and ``registrations`` are staged, ``messages`` raw. A lead may stand in an audience several times.
    """
    consents = [F.when(F.col(f"optin_{c}"), F.lit(f"consent: {c}")) for c in CONSENTS]
    clicked = messages.where(exact_true(F.col("clicked"))).select(F.concat(F.lit("theme: "), "theme").alias("audience"), normalize_key(F.col("person_id")).alias("person_id"))
    members = (
        accounts.select(F.explode(F.array_compact(F.array(*consents))).alias("audience"), "person_id")
        .unionByName(registrations.select(F.concat(F.lit("fair: "), "city").alias("audience"), "person_id"))
        .unionByName(clicked)
    )
    return members.where("audience is not null").join(leads.select("person_id"), "person_id", "left_semi")


def audience_overlap(members: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimated persons in each of two audiences and in both, for every pair of audiences.

    Each audience is reduced to a sketch of at most ``2 ** log_size`` hashes while its rows are read,
    so what is compared grows with the number of audiences only. Up to that many persons the numbers
    are exact; beyond it the standard error is about 0.8 % of the persons in either audience.
    """
    sketches = members.groupBy("audience").agg(F.theta_sketch_agg("person_id", log_size).alias("sketch")).checkpoint(eager=True)
    a, b = (sketches.select(F.col("audience").alias(f"audience_{x}"), F.col("sketch").alias(x)) for x in "ab")
    return a.join(b, F.col("audience_a") < F.col("audience_b")).select(
        "audience_a", "audience_b", F.theta_sketch_estimate("a").alias("leads_a"), F.theta_sketch_estimate("b").alias("leads_b"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("shared"))
