"""Validation of the raw sources: counts of issue rows per table, and the failing rows.

Checks never remove rows from the staged tables; they only count and quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.dates import parse_birth_date
from leadlens.functions.keys import normalize_key
from leadlens.functions.numbers import is_decimal_text
from leadlens.functions.text import strip

ISSUES = (
    ("people", "repeated_key"),
    ("people", "bad_birth_date"),
    ("registrations", "null_key"),
    ("registrations", "repeated_row"),
    ("registrations", "unknown_account"),
    ("messages", "null_key"),
    ("messages", "repeated_row"),
    ("messages", "unknown_account"),
    ("sessions", "null_key"),
    ("sessions", "unknown_account"),
    ("campaigns", "repeated_row"),
    ("campaigns", "junk_sent"),
)


def _account_keys(people: DataFrame) -> DataFrame:
    return people.select(normalize_key(F.col("person_id")).alias("_acct")).where(F.col("_acct").isNotNull()).distinct()


def _unknown_keys(df: DataFrame, people: DataFrame) -> DataFrame:
    """Keys without an account and their row counts; rows are counted per key before the join."""
    per_key = df.groupBy(normalize_key(F.col("person_id")).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
    return per_key.where(F.col("_key").isNotNull()).join(_account_keys(people), F.col("_key") == F.col("_acct"), "left_anti")


SALTS = 32


def _activity_issues(df: DataFrame, people: DataFrame, repeats: bool) -> DataFrame:
    """``df``'s failing rows with ``_issue``, once for each issue and copy: no key, no account and, with ``repeats``, extra copies.

    One shuffle of the whole rows serves all issues: by key and, as one key may hold many rows, by ``SALTS`` parts
    that keep identical rows together.
    """
    salted = df.withColumns({"_key": normalize_key(F.col("person_id")), "_salt": F.pmod(F.xxhash64(*df.columns), F.lit(SALTS)).cast("int")})
    rows = salted.repartition("_key", "_salt").groupBy("_key", "_salt", *df.columns).agg(F.count(F.lit(1)).cast("int").alias("_n"))
    unknown = _unknown_keys(df, people).select("_key", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"), F.lit(True).alias("_unknown"))
    times = {"null_key": F.when(F.col("_key").isNull(), F.col("_n")), "unknown_account": F.when(F.col("_unknown"), F.col("_n"))}
    if repeats:
        times["repeated_row"] = F.col("_n") - 1
    issues = F.flatten(F.array(*[F.array_repeat(F.lit(issue), F.coalesce(n, F.lit(0))) for issue, n in times.items()]))
    return rows.join(unknown.hint("shuffle_hash"), ["_key", "_salt"], "left").select(*df.columns, F.explode(issues).alias("_issue"))


def _bad_birth(col) -> F.Column:
    return col.isNotNull() & (strip(col) != "") & parse_birth_date(col).isNull()


def quality_counts(tables: dict) -> DataFrame:
    """One row per (table_name, issue), zero when no row has the issue."""
    people, regs, msgs, ses, camp = (tables[n] for n in ("people", "registrations", "messages", "sessions", "campaigns"))
    rows = []
    p = people.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(normalize_key(F.col("person_id")).isNotNull()).alias("keyed"),
        F.count_distinct(normalize_key(F.col("person_id"))).alias("keys"),
        F.count_if(_bad_birth(F.col("birth_date"))).alias("bad_birth"),
    )
    rows.append(p.selectExpr("stack(2, 'people', 'repeated_key', keyed - keys, 'people', 'bad_birth_date', bad_birth) AS (table_name, issue, rows)"))
    for name, df, id_col in (("registrations", regs, "registration_id"), ("messages", msgs, "message_id"), ("sessions", ses, None)):
        issues = {"null_key": F.count_if(normalize_key(F.col("person_id")).isNull())}
        if id_col:
            issues["repeated_row"] = F.count(F.lit(1)) - F.count_distinct(F.col(id_col))
        agg = df.agg(*[count.alias(issue) for issue, count in issues.items()])
        rows.append(agg.selectExpr(f"stack({len(issues)}, {', '.join(f"'{name}', '{issue}', {issue}" for issue in issues)}) AS (table_name, issue, rows)"))
        rows.append(_unknown_keys(df, people).agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit("unknown_account").alias("issue"), "rows"))
    # Identical rows are grouped first (map-side); copies and junk counts come from the groups.
    groups = camp.groupBy(*camp.columns).agg(F.count(F.lit(1)).alias("_c"))
    c = groups.agg(
        (F.sum("_c") - F.count(F.lit(1))).alias("repeated"),
        F.sum(F.when(~is_decimal_text(F.col("sent")), F.col("_c")).otherwise(F.lit(0))).alias("junk"),
    )
    rows.append(c.selectExpr(
        "stack(2, 'campaigns', 'repeated_row', coalesce(repeated, 0), 'campaigns', 'junk_sent', coalesce(junk, 0)) AS (table_name, issue, rows)"
    ))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.withColumn("rows", F.col("rows").cast("long"))


def _repeat(df: DataFrame, times: str) -> DataFrame:
    """Each row repeated ``times`` times (the count column is dropped)."""
    return df.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col(times)))).drop("_i", times)


def _extra_copies(df: DataFrame) -> DataFrame:
    """Every copy of an identical row after the first; identical rows are grouped map-side."""
    copies = df.groupBy(*df.columns).agg((F.count(F.lit(1)) - 1).alias("_extra")).where(F.col("_extra") > 0)
    return _repeat(copies, "_extra")


def quarantine_rows(tables: dict) -> DataFrame:
    """The failing rows themselves, as (table_name, issue, record) with the row as JSON text.

    Repeated rows are quarantined as their extra copies only (every copy after the first).
    """
    people, regs, msgs, ses, camp = (tables[n] for n in ("people", "registrations", "messages", "sessions", "campaigns"))

    def rec(df, table, issue):  # without an issue, each row names its own
        cols = [c for c in df.columns if not c.startswith("_")]
        issue = F.col("_issue") if issue is None else F.lit(issue)
        return df.select(F.lit(table).alias("table_name"), issue.alias("issue"), F.to_json(F.struct(*cols)).alias("record"))

    parts = [rec(people.where(_bad_birth(F.col("birth_date"))), "people", "bad_birth_date")]
    # Every row of a repeated key except the one kept by staging (the first by raw values).
    cols = people.columns
    variants = (
        people.withColumn("_key", normalize_key(F.col("person_id")))
        .where(F.col("_key").isNotNull())
        .groupBy("_key", *cols)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    kept = variants.groupBy(F.col("_key").alias("_k")).agg(F.min(F.struct(*cols)).alias("_kept"))
    extra = variants.join(kept, variants["_key"] == kept["_k"]).withColumn(
        "_extra", F.col("_c") - F.when(F.struct(*cols) == F.col("_kept"), F.lit(1)).otherwise(F.lit(0))
    )
    parts.append(rec(_repeat(extra.where(F.col("_extra") > 0).select(*cols, "_extra"), "_extra"), "people", "repeated_key"))
    for name, df in (("registrations", regs), ("messages", msgs), ("sessions", ses)):
        parts.append(rec(_activity_issues(df, people, repeats=name != "sessions"), name, None))
    parts.append(rec(_extra_copies(camp), "campaigns", "repeated_row"))
    parts.append(rec(camp.where(~is_decimal_text(F.col("sent"))), "campaigns", "junk_sent"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
