"""Samples of the sources for local exploration and narrow snapshot extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.keys import normalize_key

DEFAULT_FRACTIONS = {"registrations": 0.05, "people": 0.10, "messages": 0.10, "campaigns": 0.01}

# Narrow column lists of the snapshot extracts, per table.
SNAPSHOT_COLUMNS = {
    "registrations": ("registration_id", "person_id", "season", "city", "fair_code", "showed_up", "registered_at",
                      "arrival_at", "study_level", "field_interest", "channel_interest", "profiles", "category"),
    "people": ("person_id", "account_created_at", "birth_date", "gender", "acquisition_source", "email", "phone",
               "region", "department", "country", "optin_commercial", "optin_newsletter", "optin_finance",
               "optin_housing", "optin_coaching", "account_status"),
    "messages": ("person_id", "message_id", "journey_name", "sent_at", "service", "interaction_type", "opened",
                 "clicked", "unsubscribed"),
    "sessions": ("session_id", "person_id", "status", "created_at", "last_message_at", "feedback"),
    "campaigns": ("journey_id", "journey_name", "message_date", "message_type", "service", "status", "season",
                  "interaction_type", "unsubscribes", "clicks", "sent", "unique_clicks", "target", "target_detail"),
}


def fraction_sample(df: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Each row of a Parquet table, copies included, kept independently with probability ``fraction``.

    A row is chosen by a hash of the seed, its file's name and its position in that file, so the
    same files give the same sample however Spark splits them. Other formats do not tell a row's
    position: there the sample repeats only while the files are split alike.
    """
    if "row_index" not in df.select("_metadata.*").columns:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return df.where(F.pmod(place, F.lit(1 << 30)) < fraction * (1 << 30))


def md5_bucket(text: Column) -> Column:
    """Integer value of the first eight hex digits of the MD5 of the text."""
    return F.conv(F.substring(F.md5(text.cast("string")), 1, 8), 16, 10).cast("long")


def in_hash_sample(text: Column, pct: int) -> Column:
    return F.pmod(md5_bucket(text), F.lit(100)) < pct


def hash_sample(tables: dict, pct: int = 30) -> DataFrame:
    """Rows of people, registrations, messages and sessions whose normalised person key falls in
    the sample; a person's rows are kept in every table or in none."""
    parts = []
    for name, record_col in (
        ("people", "person_id"),
        ("registrations", "registration_id"),
        ("messages", "message_id"),
        ("sessions", "session_id"),
    ):
        df = tables[name].select(
            F.lit(name).alias("table_name"),
            F.col(record_col).cast("string").alias("record_key"),
            normalize_key(F.col("person_id")).alias("person_key"),
        )
        parts.append(df.where(F.col("person_key").isNotNull() & in_hash_sample(F.col("person_key"), pct)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def snapshot_extracts(tables: dict, cap: int = 10000, season: str = "25/26", include_contact: bool = True) -> dict:
    """Narrow, hash-sampled extracts, each capped at its first ``cap`` rows by hash then key.

    The cap is the feature: a snapshot for local analysis. ``orderBy().limit()`` runs as a
    distributed top-k. Returns ``{table: DataFrame}`` with ``record_key`` first.
    ``include_contact=False`` leaves out email and phone.
    """
    regs = tables["registrations"].where(F.col("person_id").isNotNull() & in_hash_sample(F.col("registration_id"), 30))
    people = tables["people"].where(in_hash_sample(F.col("person_id"), 30))
    msgs = tables["messages"].where((F.col("season") == season) & in_hash_sample(F.col("message_id"), 40))
    out = {}
    for name, df, key in (("registrations", regs, "registration_id"), ("people", people, "person_id"), ("messages", msgs, "message_id")):
        out[name] = df.orderBy(md5_bucket(F.col(key)), F.col(key)).limit(cap).select(
            F.col(key).cast("string").alias("record_key"), *SNAPSHOT_COLUMNS[name]
        )
    out["sessions"] = tables["sessions"].orderBy("session_id").limit(cap).select(
        F.col("session_id").alias("record_key"), *SNAPSHOT_COLUMNS["sessions"]
    )
    out["campaigns"] = tables["campaigns"].where(F.col("season") == season).select(
        F.col("journey_id").cast("string").alias("record_key"), *SNAPSHOT_COLUMNS["campaigns"]
    )
    return out if include_contact else {name: df.drop("email", "phone") for name, df in out.items()}
