"""Typed, cleaned staging tables built from the raw exports.

Each function takes a raw table bound to its declared schema (see ``leadlens.sources.tables``)
and returns the staged DataFrame. Rows that share an id are copies equal in every column, so
``distinct`` over the staged columns, a hash aggregate keyed by all of them, leaves one of each;
person keys are normalised so every later join lines up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.flags import exact_true, trimmed_true
from leadlens.functions.keys import normalize_key
from leadlens.functions.numbers import decimal_or_zero

PEOPLE_FLAG_COLUMNS = ("optin_newsletter", "optin_finance", "optin_housing", "optin_coaching", "optin_health")
DIMENSION_KEYS = (
    ("level", "level_id", "study_level"),
    ("profile", "profile_id", "profile"),
    ("domain", "domain_id", "domain"),
    ("track", "track_id", "track"),
)


def first_rows(people: DataFrame) -> DataFrame:
    """``_key`` and ``_row`` per normalised person key: the row that sorts first by its raw values."""
    keyed = people.withColumn("_key", normalize_key(F.col("person_id"))).where(F.col("_key").isNotNull())
    return keyed.groupBy("_key").agg(F.min(F.struct(*[F.col(c) for c in people.columns])).alias("_row"))


def stage_people(people: DataFrame) -> DataFrame:
    """One account per normalised person key, with parsed consent flags.

    Among rows sharing a key the one that sorts first by its raw values, column by column in
    table order (nulls first), is kept, so exact copies collapse and a later export with a
    different status loses or wins deterministically. ``min`` of a struct is a partial
    aggregate, so even a key repeated on a third of the rows is reduced map-side.
    """
    best = first_rows(people)

    def r(c):
        return F.col(f"_row.{c}")

    return best.select(
        F.col("_key").alias("person_id"),
        r("account_created_at").alias("account_created_at"),
        r("birth_date").alias("birth_date"),
        r("email").alias("email"),
        r("phone").alias("phone"),
        r("region").alias("region"),
        r("acquisition_source").alias("acquisition_source"),
        normalize_key(r("level_id")).alias("level_id"),
        normalize_key(r("profile_id")).alias("profile_id"),
        normalize_key(r("domain_id")).alias("domain_id"),
        normalize_key(r("track_id")).alias("track_id"),
        trimmed_true(r("optin_commercial")).alias("optin_commercial"),
        *[exact_true(r(c)).alias(c) for c in PEOPLE_FLAG_COLUMNS],
        r("account_status").alias("account_status"),
    )


def stage_registrations(registrations: DataFrame, season: str | None = None, keyed_only: bool = False) -> DataFrame:
    """One row per registration id with a normalised key and a parsed attendance flag."""
    df = registrations
    if season is not None:
        df = df.where(F.col("season") == season)
    df = df.select(
        "registration_id",
        normalize_key(F.col("person_id")).alias("person_id"),
        "season",
        "event_id",
        "fair_code",
        "city",
        exact_true(F.col("showed_up")).alias("showed_up"),
        "registered_at",
        "arrival_at",
        "study_level",
        "children_level",
        "field_interest",
        "channel_interest",
    )
    if keyed_only:
        df = df.where(F.col("person_id").isNotNull())
    return df.distinct()


def stage_messages(messages: DataFrame, season: str | None = None, keyed_only: bool = False) -> DataFrame:
    """One row per message id with a normalised key and parsed open, click and unsubscribe flags."""
    df = messages
    if season is not None:
        df = df.where(F.col("season") == season)
    df = df.select(
        "message_id",
        normalize_key(F.col("person_id")).alias("person_id"),
        "journey_id",
        "service",
        "sent_at",
        "season",
        exact_true(F.col("opened")).alias("opened"),
        exact_true(F.col("clicked")).alias("clicked"),
        exact_true(F.col("unsubscribed")).alias("unsubscribed"),
    )
    if keyed_only:
        df = df.where(F.col("person_id").isNotNull())
    return df.distinct()


def stage_messages_with_names(messages: DataFrame) -> DataFrame:
    """As :func:`stage_messages`, keeping the journey name for journey reports."""
    return messages.select(
        "message_id",
        normalize_key(F.col("person_id")).alias("person_id"),
        "journey_id",
        "journey_name",
        exact_true(F.col("opened")).alias("opened"),
        exact_true(F.col("clicked")).alias("clicked"),
    ).distinct()


def stage_sessions(sessions: DataFrame, keyed_only: bool = False) -> DataFrame:
    """Chatbot sessions with a normalised key; anonymous sessions stay unless ``keyed_only``."""
    df = sessions.select(
        "session_id",
        normalize_key(F.col("person_id")).alias("person_id"),
        "status",
        "created_at",
        "last_message_at",
    )
    if keyed_only:
        df = df.where(F.col("person_id").isNotNull())
    return df


def stage_campaigns(campaigns: DataFrame, season: str | None = None) -> DataFrame:
    """Distinct campaign counter rows with send and click counts parsed; junk counts as 0."""
    df = campaigns
    if season is not None:
        df = df.where(F.col("season") == season)
    return df.distinct().select(
        "journey_id",
        "journey_name",
        "message_date",
        "service",
        "season",
        decimal_or_zero(F.col("sent")).alias("sent"),
        decimal_or_zero(F.col("unique_clicks")).alias("unique_clicks"),
    )


def dimension_lookup(dim_level: DataFrame, dim_profile: DataFrame, dim_domain: DataFrame, dim_track: DataFrame) -> DataFrame:
    """Clean id-to-label lookups of the four dimensions, one label per (dimension, id).

    An id spelled several ways (``12`` and ``12.0``) or given two labels keeps the label of the
    row that sorts first by raw id, then raw label, nulls first.
    """
    parts = []
    for (dimension, id_col, label_col), dim in zip(DIMENSION_KEYS, (dim_level, dim_profile, dim_domain, dim_track)):
        parts.append(
            dim.select(
                F.lit(dimension).alias("dimension"),
                F.col(id_col).cast("string").alias("raw_id"),
                F.col(label_col).cast("string").alias("raw_label"),
            )
        )
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return (
        union.withColumn("id", normalize_key(F.col("raw_id")))
        .where(F.col("id").isNotNull())
        .groupBy("dimension", "id")
        .agg(F.min(F.struct("raw_id", "raw_label")).alias("_first"))
        .select("dimension", "id", F.col("_first.raw_label").alias("label"))
    )


def decode_dimensions(staged_people: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attach study level, profile, study domain and track labels to each staged account.

    The lookups are fixed-size lookup tables (tens of rows), so each join is a broadcast
    hash join and the account table is never shuffled for it.
    """
    out = staged_people
    for dimension, id_col, label_name in (
        ("level", "level_id", "study_level"),
        ("profile", "profile_id", "profile"),
        ("domain", "domain_id", "domaine_etude"),
        ("track", "track_id", "serie"),
    ):
        labels = F.broadcast(
            lookup.where(F.col("dimension") == dimension).select(
                F.col("id").alias(f"_{dimension}_id"), F.col("label").alias(label_name)
            )
        )
        out = out.join(labels, out[id_col] == labels[f"_{dimension}_id"], "left").drop(f"_{dimension}_id")
    return out


def person_key_map(people: DataFrame, registrations: DataFrame, messages: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every raw person-key spelling seen in any source, its normalised key and account presence."""
    spellings = (
        people.select("person_id")
        .unionByName(registrations.select("person_id"))
        .unionByName(messages.select("person_id"))
        .unionByName(sessions.select("person_id"))
        .where(F.col("person_id").isNotNull())
        .distinct()
        .select(F.col("person_id").alias("raw_key"), normalize_key(F.col("person_id")).alias("person_key"))
    )
    accounts = (
        people.select(normalize_key(F.col("person_id")).alias("_account"))
        .where(F.col("_account").isNotNull())
        .distinct()
    )
    return spellings.join(accounts, spellings["person_key"] == accounts["_account"], "left").select(
        "raw_key", "person_key", F.col("_account").isNotNull().alias("has_account")
    )
