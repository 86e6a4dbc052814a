"""Declared schemas of the nine source tables, and loading them by name.

Columns bind by name, never by position. A required column that is absent fails the load,
with every missing table and column reported together; an absent optional column is added as
a typed null so downstream jobs see one stable shape.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.sources import files

S, L, TS = T.StringType(), T.LongType(), T.TimestampNTZType()


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple  # (column, type) in table order
    required: tuple  # columns the jobs read

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])


PEOPLE = TableSpec(
    "people",
    (
        ("person_id", S), ("account_created_at", TS), ("birth_date", S), ("gender", S),
        ("acquisition_source", S), ("email", S), ("phone", S), ("profile_id", S), ("level_id", S),
        ("domain_id", S), ("track_id", S), ("postal_code", S), ("region", S), ("department", S),
        ("country", S), ("optin_commercial", S), ("optin_newsletter", S), ("optin_finance", S),
        ("optin_housing", S), ("optin_coaching", S), ("optin_health", S), ("account_status", S),
    ),
    (
        "person_id", "account_created_at", "birth_date", "email", "phone", "region",
        "acquisition_source", "profile_id", "level_id", "domain_id", "track_id",
        "optin_commercial", "optin_finance", "optin_housing", "optin_coaching", "account_status",
    ),
)

REGISTRATIONS = TableSpec(
    "registrations",
    (
        ("registration_id", S), ("person_id", S), ("season", S), ("event_type", S), ("event_id", L),
        ("city", S), ("fair_code", S), ("showed_up", S), ("group_size", L), ("registered_at", TS),
        ("arrival_at", TS), ("study_level", S), ("children_level", S), ("group_profile", S),
        ("profiles", S), ("field_interest", S), ("channel_interest", S), ("category", S), ("volume", L),
    ),
    ("registration_id", "person_id", "showed_up", "registered_at", "season", "study_level", "event_id", "city"),
)

MESSAGES = TableSpec(
    "messages",
    (
        ("message_id", S), ("person_id", S), ("journey_id", L), ("journey_name", S), ("service", S),
        ("message_type", S), ("sent_at", TS), ("season", S), ("interaction_type", S), ("opened", S),
        ("clicked", S), ("unsubscribed", S), ("unique_clicks", L), ("theme", S), ("theme_detail", S),
    ),
    ("message_id", "person_id", "journey_id", "sent_at", "season", "opened", "clicked"),
)

SESSIONS = TableSpec(
    "sessions",
    (
        ("session_id", S), ("person_id", S), ("status", S), ("created_at", TS),
        ("last_message_at", TS), ("input_tokens", L), ("output_tokens", L), ("feedback", S),
    ),
    ("session_id", "person_id", "status", "created_at", "last_message_at"),
)

CAMPAIGNS = TableSpec(
    "campaigns",
    (
        ("journey_id", L), ("journey_name", S), ("message_date", TS), ("message_type", S),
        ("service", S), ("status", S), ("season", S), ("interaction_type", S), ("unsubscribes", S),
        ("clicks", S), ("sent", S), ("unique_clicks", S), ("target", S), ("target_detail", S),
    ),
    ("journey_id", "service", "season", "sent", "unique_clicks"),
)

DIM_LEVEL = TableSpec("dim_level", (("level_id", S), ("study_level", S)), ("level_id", "study_level"))
DIM_PROFILE = TableSpec("dim_profile", (("profile_id", S), ("profile", S)), ("profile_id", "profile"))
DIM_DOMAIN = TableSpec("dim_domain", (("domain_id", S), ("domain", S)), ("domain_id", "domain"))
DIM_TRACK = TableSpec("dim_track", (("track_id", S), ("track", S)), ("track_id", "track"))

SPECS = {
    spec.name: spec
    for spec in (PEOPLE, REGISTRATIONS, MESSAGES, SESSIONS, CAMPAIGNS, DIM_LEVEL, DIM_PROFILE, DIM_DOMAIN, DIM_TRACK)
}
SOURCE_NAMES = tuple(SPECS)  # what the lead model reads

ACCOUNT_EXPORTS = TableSpec(
    "account_exports",
    (("person_id", S), ("exported_at", TS), ("acquisition_source", S), ("optin_commercial", S), ("account_status", S)),
    ("person_id", "exported_at", "acquisition_source", "optin_commercial"),
)
SPECS[ACCOUNT_EXPORTS.name] = ACCOUNT_EXPORTS


class MissingColumnsError(ValueError):
    """Raised when sources lack required columns; lists every missing table and column."""

    def __init__(self, missing: dict):
        self.missing = missing
        detail = "; ".join(f"{t}: {', '.join(cols) if cols else '(table missing)'}" for t, cols in sorted(missing.items()))
        super().__init__(f"Sources lack required columns: {detail}")


class MissingTableError(LookupError):
    """Raised when a folder holds none of the known forms of a table."""


FILE_FORMATS = ("parquet", "csv")


def table_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def _absent(exc: AnalysisException) -> bool:
    return exc.getCondition() in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND")


def read_raw(spark: SparkSession, source_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """The table as stored, with the file's own columns (text columns for CSV).

    ``fmt`` is ``parquet``, ``csv`` or ``table`` (a catalog table of the database ``source_dir``);
    without it the folder's ``NAME.parquet`` is read, or else its ``NAME.csv``.
    """
    for form in (fmt,) if fmt else FILE_FORMATS:
        try:
            if form == "table":
                return spark.table(name if not source_dir else f"{source_dir}.{name}")
            path = table_path(source_dir, name, form)
            return files.read_csv_text(spark, path) if form == "csv" else spark.read.format(form).load(path)
        except AnalysisException as exc:
            if not _absent(exc):
                raise
    raise MissingTableError(name)


def missing_columns(df: DataFrame, spec: TableSpec) -> list:
    present = set(df.columns)
    return sorted(c for c in spec.required if c not in present)


def bind(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns by name with declared types; absent ones become typed nulls.

    Text that does not fit a column's type becomes null.
    """
    present = set(df.columns)
    cols = []
    for name, dtype in spec.columns:
        if name not in present:
            cols.append(F.lit(None).cast(dtype).alias(name))
        elif df.schema[name].dataType == dtype:
            cols.append(F.col(name))
        else:
            cols.append(F.col(name).try_cast(dtype).alias(name))
    return df.select(*cols)


def read_sources(spark: SparkSession, source_dir: str, names=SOURCE_NAMES, fmt: str | None = None) -> dict:
    """All named sources as stored, after checking every one of them.

    All problems are collected first, so one failed run lists every missing table and column.
    """
    raws, missing = {}, {}
    for name in names:
        try:
            raws[name] = read_raw(spark, source_dir, name, fmt)
        except MissingTableError:
            missing[name] = []
            continue
        cols = missing_columns(raws[name], SPECS[name])
        if cols:
            missing[name] = cols
    if missing:
        raise MissingColumnsError(missing)
    return raws


def load_sources(spark: SparkSession, source_dir: str, names=SOURCE_NAMES, fmt: str | None = None) -> dict:
    """All named sources bound to their schemas; fails on missing tables and required columns."""
    return {name: bind(df, SPECS[name]) for name, df in read_sources(spark, source_dir, names, fmt).items()}


def read_table(spark: SparkSession, source_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """One source table bound to its declared schema; fails when it or a required column is missing."""
    return load_sources(spark, source_dir, (name,), fmt)[name]


def load_report(spark: SparkSession, source_dir: str, names=SOURCE_NAMES, fmt: str | None = None) -> DataFrame:
    """Per source table: rows read (copies included), missing required columns, and ``ok``.

    Fails like :func:`load_sources`, so a report that returns holds no missing column.
    """
    parts = [
        raw.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.array().cast("array<string>").alias("missing_columns"), F.lit(True).alias("ok"),
        )
        for name, raw in read_sources(spark, source_dir, names, fmt).items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def import_csv_sources(spark: SparkSession, source_dir: str, out_dir: str, names=SOURCE_NAMES) -> DataFrame:
    """Turn the CSV exports ``NAME.csv`` of a folder into typed Parquet tables under ``out_dir``.

    Null tokens become nulls in every column; a value that does not fit its type becomes null and
    its row stays. Returns, per table and column, ``rows``, ``filled`` (values that are not null),
    ``characters`` (code points of a text column, else null) and ``unparsed`` (values that did not
    fit). One error names every missing table and column, before anything is written.
    """
    parts = []
    for name, raw in read_sources(spark, source_dir, names, "csv").items():
        texts = raw.select(*[F.when(~F.col(c).isin(*files.CSV_NULL_TOKENS), F.col(c)).alias(c) for c in raw.columns])
        typed = spark.read.parquet(files.write_parquet(bind(texts, SPECS[name]), table_path(out_dir, name)))
        characters = lambda c, t: F.coalesce(F.sum(F.length(c)), F.lit(0)) if t == S else F.lit(None).cast("long")
        filled = typed.agg(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("rows"), F.count(c).alias("filled"), characters(c, t).alias("characters"))
            for c, t in SPECS[name].columns]).alias("c"))
        given = texts.agg(F.array(*[F.struct(F.lit(c).alias("column_name"), F.count(c).alias("given")) for c in texts.columns]).alias("c"))
        report = filled.select(F.inline("c")).join(given.select(F.inline("c")), "column_name", "left")
        parts.append(report.select(F.lit(name).alias("table_name"), "column_name", "rows", "filled", "characters",
                                   (F.coalesce("given", F.lit(0)) - F.col("filled")).alias("unparsed")))
    return reduce(DataFrame.unionByName, parts)
