"""Commercial consent over time, from dated account exports.

A person consents at an export when every row that the export holds for them says so: one refusal
outweighs a consent. Copies of a row and the spelling of keys and flags change nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.config import ACTIVE_STATUS
from leadlens.functions.dates import ts_literal
from leadlens.functions.flags import trimmed_true
from leadlens.functions.keys import normalize_key
from leadlens.functions.text import strip


def consent_by_export(exports: DataFrame) -> DataFrame:
    """``person_id``, ``exported_at``, ``consent`` and the first ``acquisition_source`` by code point."""
    return (
        exports.select(normalize_key(F.col("person_id")).alias("person_id"), "exported_at", "acquisition_source",
                       trimmed_true(F.col("optin_commercial")).alias("consent"))
        .where(F.col("person_id").isNotNull())
        .groupBy("person_id", "exported_at")
        .agg(F.bool_and("consent").alias("consent"), F.min("acquisition_source").alias("acquisition_source"))
    )


def consent_history(exports: DataFrame) -> DataFrame:
    """One row per person and longest run of exports with the same consent.

    The windows see one row per person and export, so a key repeated within the exports stays small.
    """
    in_time = Window.partitionBy("person_id").orderBy("exported_at")
    changed = F.coalesce(F.lag("consent").over(in_time) != F.col("consent"), F.lit(True))
    runs = consent_by_export(exports).withColumn("changed", changed).withColumn("run", F.count_if("changed").over(in_time))
    periods = runs.groupBy("person_id", "run").agg(
        F.min("exported_at").alias("valid_from"), F.bool_and("consent").alias("consent"), F.count(F.lit(1)).alias("exports"))
    valid_to = F.lead("valid_from").over(Window.partitionBy("person_id").orderBy("run"))
    return periods.select("person_id", "valid_from", valid_to.alias("valid_to"), "consent", "exports")


def consent_drift(exports: DataFrame) -> DataFrame:
    """Per acquisition source: accounts, and those whose consent changed, by how it ended."""
    persons = consent_by_export(exports).groupBy("person_id").agg(
        F.max_by(F.struct("consent", "acquisition_source"), "exported_at").alias("latest"),
        (F.bool_or("consent") & ~F.bool_and("consent")).alias("drifted"),
    )
    consents = F.col("latest.consent")
    return persons.groupBy(F.col("latest.acquisition_source").alias("acquisition_source")).agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if("drifted").alias("drifted"),
        F.count_if(F.col("drifted") & ~consents).alias("withdrawn"), F.count_if(F.col("drifted") & consents).alias("granted"),
    )


def send_consent_audit(messages: DataFrame, exports: DataFrame) -> DataFrame:
    """Each staged message with the latest consent exported by the time it was sent.

    A person's exports travel as one short array, so a message joins one row and a person who
    holds many messages can be split by Spark's skew join. Messages without a key or a date match
    nothing and stay out of the join.
    """
    columns = ("message_id", "person_id", "journey_id", "service", "sent_at")
    known = consent_by_export(exports).groupBy("person_id").agg(F.array_sort(F.collect_list(F.struct("exported_at", "consent"))).alias("known"))
    datable = F.col("person_id").isNotNull() & F.col("sent_at").isNotNull()
    before = F.filter("known", lambda e: e["exported_at"] <= F.col("sent_at"))
    matched = messages.where(datable).select(*columns).join(known, "person_id", "left").select(*columns, F.try_element_at(before, F.lit(-1)).alias("last"))
    found = matched.unionByName(messages.where(~datable).select(*columns), allowMissingColumns=True)
    consent = F.when(F.col("last").isNull(), "unknown").when(F.col("last.consent"), "granted").otherwise("refused")
    return found.select(*columns, F.col("last.exported_at").alias("consent_at"), consent.alias("consent"))


def delivery_decisions(leads: DataFrame, exports: DataFrame, as_of: datetime) -> DataFrame:
    """``leads`` with ``checked_at``, ``decision`` and ``consent_since``, by the latest export before ``as_of``.

    A lead in no export is ``unproven``; one refusal or one closed account in the latest export that
    holds the person outweighs its other rows (``refused``, ``inactive``). All others are ``released``,
    with the start of the consent that still held.
    """
    status = F.coalesce(strip(F.col("account_status")), F.lit(""))
    rows = exports.where(F.col("exported_at") < ts_literal(as_of)).select(
        normalize_key(F.col("person_id")).alias("person_id"), "exported_at", trimmed_true(F.col("optin_commercial")).alias("consent"), status.isin("", ACTIVE_STATUS).alias("active"))
    dated = rows.where("person_id is not null").groupBy("person_id", "exported_at").agg(F.bool_and("consent").alias("consent"), F.bool_and("active").alias("active"))
    # A person's exports are few, so the dates with consent travel as one short array.
    known = dated.groupBy("person_id").agg(
        F.max(F.struct("exported_at", "consent", "active")).alias("latest"), F.max(F.when(~F.col("consent"), F.col("exported_at"))).alias("refused_at"),
        F.collect_list(F.when(F.col("consent"), F.col("exported_at"))).alias("granted"))
    decision = (F.when(F.col("latest").isNull(), "unproven").when(~F.col("latest.consent"), "refused")
                .when(~F.col("latest.active"), "inactive").otherwise("released"))
    since = F.array_min(F.filter("granted", lambda d: F.col("refused_at").isNull() | (d > F.col("refused_at"))))
    return leads.join(known, "person_id", "left").withColumn("decision", decision).select(
        *leads.columns, F.col("latest.exported_at").alias("checked_at"), "decision", F.when(F.col("decision") == "released", since).alias("consent_since"))
