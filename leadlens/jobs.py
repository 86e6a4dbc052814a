"""Runnable jobs: each reads a folder of source tables and returns one result DataFrame.

Every job takes ``(spark, source_dir)`` plus keyword parameters with the product defaults, so
it can be called from a scheduler or a notebook. A source table is read from ``NAME.parquet``, or
from ``NAME.csv`` where there is none. Jobs that need only the leads take ``leads_path``, the
``leads`` output of the batch, and then score nothing.
Jobs that deliver files write them under ``out_dir``; when it is not given they write to a
fresh folder under the session's shared checkpoint folder, and they return what they wrote as
read back.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.config import DEFAULT_AS_OF, ScoringConfig
from leadlens.functions.dates import ts_literal
from leadlens.operators import audiences, compliance, consent, engagement, erasure, fairs, journeys, matching, outcomes, private, quality, recommendation, reports, rollups, slices, staging
from leadlens.operators.activation import ACTIVATION_COLUMNS, ACTIVATION_SCHEMA, CONTACT_COLUMNS
from leadlens.operators.slices import SliceFilter
from leadlens.plans.model import LeadModel
from leadlens.session import checkpoint_root, scratch_path
from leadlens.sources import files, sampling, tables
from leadlens.sources.tables import load_sources, read_table


def _model(spark, source_dir, as_of=DEFAULT_AS_OF, strict=False, **kw) -> LeadModel:
    return LeadModel.from_dir(spark, source_dir, ScoringConfig(as_of=as_of, strict=strict), **kw)


def _leads(spark, source_dir, as_of, leads_path) -> DataFrame:
    """The leads as the batch stored them, or else worked out from the sources."""
    return spark.read.parquet(leads_path) if leads_path else _model(spark, source_dir, as_of).activation


def _out(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    return out_dir.rstrip("/") if out_dir else scratch_path(spark, purpose)


def _flt(lead_class=None, region=None, level=None, recency=None, no_show=None) -> SliceFilter:
    return SliceFilter(lead_class, region, level, recency, no_show)


# Sources ---------------------------------------------------------------------------------------

def load_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read and missing required columns per source table."""
    return tables.load_report(spark, source_dir)


def csv_source_import(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Import the nine CSV exports of a folder as typed tables; returns what each column holds."""
    return tables.import_csv_sources(spark, source_dir, _out(spark, out_dir, "imported"))


def fraction_sample(spark: SparkSession, source_dir: str, table: str = "registrations", fraction: float | None = None, seed: int = 42) -> DataFrame:
    """A seeded Bernoulli sample of one source table, all columns kept."""
    frac = sampling.DEFAULT_FRACTIONS[table] if fraction is None else fraction
    raw = tables.read_sources(spark, source_dir, (table,))[table]
    return tables.bind(sampling.fraction_sample(raw, frac, seed), tables.SPECS[table])


def hash_sample(spark: SparkSession, source_dir: str, pct: int = 30) -> DataFrame:
    """Person-based deterministic sample across the activity tables."""
    return sampling.hash_sample(load_sources(spark, source_dir, names=("people", "registrations", "messages", "sessions")), pct)


def snapshot_extract(spark: SparkSession, source_dir: str, out_dir: str | None = None, cap: int = 10000, include_contact: bool = True) -> DataFrame:
    """Narrow capped extracts, each written as a headered CSV folder; returns the extracted keys."""
    src = load_sources(spark, source_dir, names=("registrations", "people", "messages", "sessions", "campaigns"))
    root = _out(spark, out_dir, "snapshot")
    parts = []
    for name, df in sampling.snapshot_extracts(src, cap, include_contact=include_contact).items():
        path = files.write_csv(df, f"{root}/{name}")
        back = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
        parts.append(back.select(F.lit(name).alias("table_name"), F.col("record_key")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def source_quality_report(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Issue counts per source table; the failing rows go to a quarantine folder."""
    src = load_sources(spark, source_dir, names=("people", "registrations", "messages", "sessions", "campaigns"))
    files.write_parquet(quality.quarantine_rows(src), _out(spark, out_dir, "quarantine"))
    return quality.quality_counts(src)


# Staging ---------------------------------------------------------------------------------------

def _staged(spark, df: DataFrame, out_dir, purpose) -> DataFrame:
    path = files.write_parquet(df, _out(spark, out_dir, purpose))
    return spark.read.parquet(path)


def stage_people(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned accounts, one per normalised key, written and read back."""
    return _staged(spark, staging.stage_people(read_table(spark, source_dir, "people")), out_dir, "stage_people")


def stage_registrations(spark: SparkSession, source_dir: str, season: str | None = None, keyed_only: bool = False, out_dir: str | None = None) -> DataFrame:
    df = staging.stage_registrations(read_table(spark, source_dir, "registrations"), season, keyed_only)
    return _staged(spark, df, out_dir, "stage_registrations")


def stage_messages(spark: SparkSession, source_dir: str, season: str | None = None, keyed_only: bool = False, out_dir: str | None = None) -> DataFrame:
    df = staging.stage_messages(read_table(spark, source_dir, "messages"), season, keyed_only)
    return _staged(spark, df, out_dir, "stage_messages")


def stage_sessions(spark: SparkSession, source_dir: str, keyed_only: bool = False, out_dir: str | None = None) -> DataFrame:
    df = staging.stage_sessions(read_table(spark, source_dir, "sessions"), keyed_only)
    return _staged(spark, df, out_dir, "stage_sessions")


def stage_campaigns(spark: SparkSession, source_dir: str, season: str | None = None) -> DataFrame:
    return staging.stage_campaigns(read_table(spark, source_dir, "campaigns"), season)


def dimension_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).lookup


def decode_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).accounts.select("person_id", "study_level", "profile", "domaine_etude", "serie")


def person_key_map(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir, names=("people", "registrations", "messages", "sessions"))
    return staging.person_key_map(src["people"], src["registrations"], src["messages"], src["sessions"])


# Rollups and profiles --------------------------------------------------------------------------

def registration_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.registration_rollup(staging.stage_registrations(read_table(spark, source_dir, "registrations")))


def message_rollup(spark: SparkSession, source_dir: str, season: str | None = None) -> DataFrame:
    return rollups.message_rollup(staging.stage_messages(read_table(spark, source_dir, "messages"), season))


def session_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.session_rollup(staging.stage_sessions(read_table(spark, source_dir, "sessions")))


def profile_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).profiles


def profile_scoring(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Scored profiles with exact percentile classes, written as the scored table."""
    scored = _model(spark, source_dir, as_of).scored
    return _staged(spark, scored, out_dir, "scored")


def lead_activation(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, strict: bool = False) -> DataFrame:
    return _model(spark, source_dir, as_of, strict).activation


def compliance_audit(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, strict: bool = False) -> DataFrame:
    m = _model(spark, source_dir, as_of, strict)
    return compliance.compliance_flags(m.scored, m.cfg)


# Reports ---------------------------------------------------------------------------------------

def kpis(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    m = _model(spark, source_dir, as_of)
    return reports.kpis(m.activation, m.scored)


def class_distribution(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, leads_path: str | None = None) -> DataFrame:
    return reports.class_distribution(_leads(spark, source_dir, as_of, leads_path))


def life_moment_counts(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, leads_path: str | None = None) -> DataFrame:
    return reports.life_moment_counts(_leads(spark, source_dir, as_of, leads_path))


def region_scores(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, min_leads: int = 3, k: int = 10, leads_path: str | None = None) -> DataFrame:
    return reports.region_scores(_leads(spark, source_dir, as_of, leads_path), min_leads, k)


def recency_counts(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, leads_path: str | None = None) -> DataFrame:
    return reports.recency_counts(_leads(spark, source_dir, as_of, leads_path))


def no_show_by_level(spark: SparkSession, source_dir: str, k: int = 8) -> DataFrame:
    return reports.no_show_by_level(staging.stage_registrations(read_table(spark, source_dir, "registrations")), k)


def campaign_click_rate(spark: SparkSession, source_dir: str, k: int = 6, season: str | None = None) -> DataFrame:
    return reports.campaign_click_rate(staging.stage_campaigns(read_table(spark, source_dir, "campaigns"), season), k)


def weekly_sessions(spark: SparkSession, source_dir: str, n: int = 16) -> DataFrame:
    return reports.weekly_sessions(read_table(spark, source_dir, "sessions"), n)


def filter_options(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, leads_path: str | None = None) -> DataFrame:
    return reports.filter_options(_leads(spark, source_dir, as_of, leads_path))


def profile_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.profile_coverage(_model(spark, source_dir).profiles)


def score_summary(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return reports.score_summary(_model(spark, source_dir, as_of).scored)


def compliance_funnel(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    m = _model(spark, source_dir, as_of)
    return reports.compliance_funnel(m.scored, m.activation)


def activation_summary(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, leads_path: str | None = None) -> DataFrame:
    return reports.activation_summary(_leads(spark, source_dir, as_of, leads_path))


def lead_records(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, leads_path: str | None = None) -> DataFrame:
    return reports.lead_records(_leads(spark, source_dir, as_of, leads_path))


def top_leads(spark: SparkSession, source_dir: str, n: int = 20, as_of: datetime = DEFAULT_AS_OF, leads_path: str | None = None) -> DataFrame:
    return reports.top_leads(_leads(spark, source_dir, as_of, leads_path), n)


def high_intent_feed(spark: SparkSession, source_dir: str, n: int = 15, as_of: datetime = DEFAULT_AS_OF, leads_path: str | None = None) -> DataFrame:
    return reports.high_intent_feed(_leads(spark, source_dir, as_of, leads_path), n)


def no_show_recovery(spark: SparkSession, source_dir: str, n: int = 15, as_of: datetime = DEFAULT_AS_OF, leads_path: str | None = None) -> DataFrame:
    return reports.no_show_recovery(_leads(spark, source_dir, as_of, leads_path), n)


def class_by_region_level(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, leads_path: str | None = None) -> DataFrame:
    return reports.class_by_region_level(_leads(spark, source_dir, as_of, leads_path))


def recency_by_class(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, leads_path: str | None = None) -> DataFrame:
    return reports.recency_by_class(_leads(spark, source_dir, as_of, leads_path))


def score_drivers(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, leads_path: str | None = None) -> DataFrame:
    """Mean score parts per lead class: what separates A leads from C leads."""
    return reports.score_drivers(_leads(spark, source_dir, as_of, leads_path))


def class_migration(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    m = _model(spark, source_dir, as_of)
    return reports.class_migration(m.scored, m.activation)


def life_moment_audience(spark: SparkSession, source_dir: str, segment: str = "financial_entry", as_of: datetime = DEFAULT_AS_OF, leads_path: str | None = None) -> DataFrame:
    return reports.life_moment_audience(_leads(spark, source_dir, as_of, leads_path), segment)


def audience_overlap(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, leads_path: str | None = None) -> DataFrame:
    """Estimated leads that each pair of partner audiences shares."""
    src = load_sources(spark, source_dir, names=("people", "registrations", "messages"))
    members = audiences.audience_members(_leads(spark, source_dir, as_of, leads_path), staging.stage_people(src["people"]),
                                         staging.stage_registrations(src["registrations"]), src["messages"])
    checkpoint_root(spark)
    return audiences.audience_overlap(members)


def account_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main account of every account: the smallest key among those of the same person."""
    return matching.match_accounts(matching.account_records(read_table(spark, source_dir, "people")))


# Dashboard slices ------------------------------------------------------------------------------

def slice_leads(spark, source_dir, lead_class=None, region=None, level=None, recency=None, no_show=None, as_of=DEFAULT_AS_OF, leads_path=None):
    act = _leads(spark, source_dir, as_of, leads_path)
    return slices.slice_leads(act, _flt(lead_class, region, level, recency, no_show)).select(*slices.SLICE_COLUMNS)


def slice_kpis(spark, source_dir, lead_class=None, region=None, level=None, recency=None, no_show=None, as_of=DEFAULT_AS_OF, leads_path=None):
    return slices.slice_kpis(_leads(spark, source_dir, as_of, leads_path), _flt(lead_class, region, level, recency, no_show))


def slice_kpis_by_region(spark, source_dir, as_of=DEFAULT_AS_OF, leads_path=None):
    return slices.slice_kpis_by_region(_leads(spark, source_dir, as_of, leads_path))


def slice_top_region(spark, source_dir, lead_class=None, region=None, level=None, recency=None, no_show=None, as_of=DEFAULT_AS_OF, leads_path=None):
    return slices.slice_top_region(_leads(spark, source_dir, as_of, leads_path), _flt(lead_class, region, level, recency, no_show))


def slice_top_level(spark, source_dir, lead_class=None, region=None, level=None, recency=None, no_show=None, as_of=DEFAULT_AS_OF, leads_path=None):
    return slices.slice_top_level(_leads(spark, source_dir, as_of, leads_path), _flt(lead_class, region, level, recency, no_show))


def slice_classes(spark, source_dir, lead_class=None, region=None, level=None, recency=None, no_show=None, as_of=DEFAULT_AS_OF, leads_path=None):
    return slices.slice_classes(_leads(spark, source_dir, as_of, leads_path), _flt(lead_class, region, level, recency, no_show))


def slice_life_moments(spark, source_dir, lead_class=None, region=None, level=None, recency=None, no_show=None, as_of=DEFAULT_AS_OF, leads_path=None):
    return slices.slice_life_moments(_leads(spark, source_dir, as_of, leads_path), _flt(lead_class, region, level, recency, no_show))


def slice_region_scores(spark, source_dir, lead_class=None, region=None, level=None, recency=None, no_show=None, as_of=DEFAULT_AS_OF, leads_path=None):
    return slices.slice_region_scores(_leads(spark, source_dir, as_of, leads_path), _flt(lead_class, region, level, recency, no_show))


def slice_recency(spark, source_dir, lead_class=None, region=None, level=None, recency=None, no_show=None, as_of=DEFAULT_AS_OF, leads_path=None):
    return slices.slice_recency(_leads(spark, source_dir, as_of, leads_path), _flt(lead_class, region, level, recency, no_show))


def slice_no_show_by_level(spark, source_dir, lead_class=None, region=None, level=None, recency=None, no_show=None, as_of=DEFAULT_AS_OF):
    m = _model(spark, source_dir, as_of)
    return slices.slice_no_show_by_level(m.activation, m.registrations, _flt(lead_class, region, level, recency, no_show))


# Fairs and journeys ----------------------------------------------------------------------------

def staged_registrations_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_registrations(read_table(spark, source_dir, "registrations"))


def fair_attendance(spark: SparkSession, source_dir: str) -> DataFrame:
    return fairs.fair_attendance(staging.stage_registrations(read_table(spark, source_dir, "registrations")))


def cross_season_registrants(spark: SparkSession, source_dir: str) -> DataFrame:
    return fairs.cross_season_registrants(staging.stage_registrations(read_table(spark, source_dir, "registrations")))


def season_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city, first-season registrants who came back (and attended) the next season."""
    return fairs.season_retention(staged_registrations_of(spark, source_dir))


def fair_no_show_report(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    m = _model(spark, source_dir, as_of)
    return fairs.fair_no_show_report(m.registrations, m.activation)


def fair_no_show_leads(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    m = _model(spark, source_dir, as_of)
    return fairs.fair_no_show_leads(m.registrations, m.activation)


def fair_no_show_segments(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    m = _model(spark, source_dir, as_of)
    return fairs.fair_no_show_segments(fairs.fair_no_show_leads(m.registrations, m.activation))


def journey_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    return journeys.journey_engagement(staging.stage_messages_with_names(read_table(spark, source_dir, "messages")))


def campaign_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    src = load_sources(spark, source_dir, names=("campaigns", "messages"))
    return journeys.campaign_reconciliation(staging.stage_campaigns(src["campaigns"]), staging.stage_messages(src["messages"]))


def approx_journey_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    return journeys.approx_journey_reach(read_table(spark, source_dir, "messages"))


def journey_registration_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per CRM journey, how many recipients signed up for a fair after it, against other accounts."""
    src = load_sources(spark, source_dir, names=("people", "messages", "registrations"))
    return outcomes.journey_registration_lift(
        staging.stage_people(src["people"]), staging.stage_messages(src["messages"]), staging.stage_registrations(src["registrations"]))


def contact_pressure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open and unsubscribe rates by the number of messages a person got within a week."""
    return engagement.contact_pressure(staging.stage_messages(read_table(spark, source_dir, "messages")))


def no_show_return(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """How soon persons become active again after a fair they missed."""
    src = load_sources(spark, source_dir, names=("registrations", "messages", "sessions"))
    return engagement.no_show_return(
        staging.stage_registrations(src["registrations"]), staging.stage_messages(src["messages"]), staging.stage_sessions(src["sessions"]), as_of)


def fair_recommendation(spark: SparkSession, source_dir: str, as_of: datetime = datetime(2025, 10, 1), k: int = 3) -> DataFrame:
    """The ``k`` fairs that each registrant is most likely to sign up for next."""
    return recommendation.recommend_fairs(read_table(spark, source_dir, "registrations"), as_of, k)


def signup_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sign-ups credited to the themes of the messages clicked before them."""
    src = load_sources(spark, source_dir, names=("messages", "registrations"))
    return engagement.signup_attribution(src["messages"], staging.stage_registrations(src["registrations"]))


# Consent and erasure ---------------------------------------------------------------------------

def consent_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account's commercial consent as dated periods."""
    return consent.consent_history(read_table(spark, source_dir, "account_exports"))


def consent_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per acquisition source, accounts whose commercial consent changed between exports."""
    return consent.consent_drift(read_table(spark, source_dir, "account_exports"))


def send_consent_audit(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The consent each message was sent under; sends despite a refusal are also written apart."""
    src = load_sources(spark, source_dir, names=("messages", "account_exports"))
    root = _out(spark, out_dir, "send_consent")
    audit = _staged(spark, consent.send_consent_audit(staging.stage_messages(src["messages"]), src["account_exports"]), f"{root}/audit", "")
    files.write_parquet(audit.where(F.col("consent") == "refused"), f"{root}/refused")
    return audit


PERSONAL_TABLES = ("people", "account_exports", "registrations", "messages", "sessions")


def _persons(spark: SparkSession, people: DataFrame, person_ids: list | DataFrame | None) -> DataFrame:
    if person_ids is None:
        return _staged(spark, erasure.closed_accounts(staging.stage_people(tables.bind(people, tables.PEOPLE))), None, "closed_accounts")
    return person_ids if isinstance(person_ids, DataFrame) else spark.createDataFrame([(p,) for p in person_ids], "person_id string")


def person_erasure(spark: SparkSession, source_dir: str, person_ids: list | DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the tables with personal data anew, without the given persons, and count what is gone.

    ``person_ids`` is a list of keys or a table with a column ``person_id``; by default the holders
    of closed accounts go. The source tables are left untouched.
    """
    src = tables.read_sources(spark, source_dir, PERSONAL_TABLES)
    person_ids = _persons(spark, src["people"], person_ids)
    root, counts = _out(spark, out_dir, "erased"), []
    for name, before in src.items():
        kept = _staged(spark, erasure.without_persons(before, person_ids), tables.table_path(root, name), "")
        rows = before.select(F.lit(1).alias("b"), F.lit(0).alias("k")).unionByName(kept.select(F.lit(0).alias("b"), F.lit(1).alias("k")))
        total = lambda c: F.coalesce(F.sum(c), F.lit(0))
        counts.append(rows.agg(total("b").alias("rows_before"), (total("b") - total("k")).alias("rows_erased"), total("k").alias("rows_kept"))
                      .select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, counts)


def person_disclosure(spark: SparkSession, source_dir: str, person_ids: list | DataFrame | None = None) -> DataFrame:
    """All that the tables with personal data hold on the given persons, one row per distinct table row.

    ``person_ids`` is given as for :func:`person_erasure`, which removes exactly these rows.
    """
    src = tables.read_sources(spark, source_dir, PERSONAL_TABLES)
    persons = _persons(spark, src["people"], person_ids)
    found = [erasure.records_of_persons(table, persons).select("person_id", F.lit(name).alias("table_name"), "record", "copies") for name, table in src.items()]
    return reduce(DataFrame.unionByName, found)


def audience_delivery(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, leads_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Which leads may be delivered, with the proof of their consent.

    Released leads are written to ``released``, one folder per life moment and without contact data; the
    others to ``withheld``, with the reason.
    """
    root = _out(spark, out_dir, "delivery")
    leads = _leads(spark, source_dir, as_of, leads_path)
    decided = _staged(spark, consent.delivery_decisions(leads, read_table(spark, source_dir, "account_exports"), as_of), f"{root}/decisions", "")
    released = decided.where("decision = 'released'").drop("decision", *CONTACT_COLUMNS)
    released.repartition("life_moment", F.pmod(F.hash("person_id"), F.lit(64))).write.partitionBy("life_moment").parquet(f"{root}/released")
    columns = ("person_id", "life_moment", "lead_class", "checked_at", "decision")
    files.write_parquet(decided.where("decision != 'released'").select(*columns), f"{root}/withheld")
    return decided.select(*columns, "consent_since")


def private_audience(spark: SparkSession, source_dir: str, k: int = 20, as_of: datetime = DEFAULT_AS_OF, leads_path: str | None = None) -> DataFrame:
    """The leads in groups of at least ``k``, described by age, region and level, for partners."""
    return private.private_groups(_leads(spark, source_dir, as_of, leads_path), k)


# Exports ---------------------------------------------------------------------------------------

def scored_export(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, include_contact: bool = False, out_dir: str | None = None) -> DataFrame:
    """All scored profiles as a CSV folder; contact columns only on request. Returns the read-back rows."""
    scored = _model(spark, source_dir, as_of).scored
    if not include_contact:
        scored = scored.drop(*CONTACT_COLUMNS)
    path = files.write_csv(scored, _out(spark, out_dir, "scored_csv"))
    return files.read_csv(spark, path, scored.schema, own_export=True)


def activation_export(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """The 20-column lead table, best score first, as a CSV folder; returns the read-back rows."""
    act = _model(spark, source_dir, as_of).activation
    ordered = act.select(*ACTIVATION_COLUMNS).orderBy(F.desc("composite_score"), F.desc("person_id"))
    path = files.write_csv(ordered, _out(spark, out_dir, "activation_csv"))
    return files.read_csv(spark, path, ACTIVATION_SCHEMA, own_export=True)


def read_activation(spark: SparkSession, path: str) -> DataFrame:
    """An activation CSV folder as a typed lead table; columns are found by header name."""
    return files.read_csv(spark, path, ACTIVATION_SCHEMA)


def _file_safe(text: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in text)


SELECTION_COLUMNS = (
    "person_id", "lead_class", "composite_score", "score_freshness", "score_intent", "score_completeness",
    "region", "level_label", "recency_bucket", "no_show", "life_moment",
)


def selection_export(spark, source_dir, lead_class=None, region=None, level=None, recency=None, no_show=None,
                     run_date: datetime | None = None, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """The current slice as an 11-column CSV named by class, region and date; nothing for an empty slice."""
    act = _model(spark, source_dir, as_of).activation
    chosen = slices.slice_leads(act, _flt(lead_class, region, level, recency, no_show)).select(*SELECTION_COLUMNS)
    if chosen.isEmpty():
        return chosen.limit(0)
    day = (run_date or as_of).strftime("%Y-%m-%d")
    name = f"leads_{lead_class or 'all'}_{_file_safe(region) if region else 'all'}_{day}"
    path = files.write_csv(chosen, f"{_out(spark, out_dir, 'selection')}/{name}")
    return files.read_csv(spark, path, chosen.schema, own_export=True)


# Whole runs, history and models ----------------------------------------------------------------

def lead_scoring_batch(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                       include_contact: bool = False, out_dir: str | None = None) -> DataFrame:
    """The end-to-end batch; writes scored, leads, activation and report outputs, returns the leads."""
    from leadlens.plans.batch import run_batch

    return run_batch(spark, source_dir, _out(spark, out_dir, "batch"), ScoringConfig(as_of=as_of), include_contact)


def report_document(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """The report sections and all leads as JSON Lines, written to a folder and returned line by line."""
    from leadlens.plans.batch import write_report

    m = _model(spark, source_dir, as_of)
    leads = _staged(spark, m.activation, None, "report_leads")
    return write_report(m, leads, m.scored, _out(spark, out_dir, "report"))


def approx_score_quantiles(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    from leadlens.operators.approximate import approx_score_quantiles as quantiles
    from leadlens.operators.scoring import add_scores

    m = _model(spark, source_dir, as_of)
    return quantiles(add_scores(m.profiles, m.cfg))


def approx_percentile_class(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    from leadlens.operators.activation import materialize
    from leadlens.operators.approximate import approx_percentile_class as classes
    from leadlens.operators.scoring import add_scores

    m = _model(spark, source_dir, as_of)
    return classes(materialize(add_scores(m.profiles, m.cfg)), m.cfg)


def weekly_class_history(spark: SparkSession, source_dir: str, dates: list | None = None) -> DataFrame:
    """Scores and classes of all profiles at each weekly date, from activity known by then."""
    from leadlens.plans import history

    m = _model(spark, source_dir)
    dates = dates or history.season_mondays()
    profiles = history.history_profiles(m.registrations, m.messages, m.sessions, m.accounts, dates)
    return history.class_history(profiles, m.cfg).select("as_of", "person_id", "composite_score", "lead_class")


def weekly_rank_changes(spark: SparkSession, source_dir: str, as_of: datetime = datetime(2026, 6, 29)) -> DataFrame:
    """How each profile's score and class changed since the previous weekly scoring."""
    from leadlens.plans import history

    hist = weekly_class_history(spark, source_dir, [as_of - timedelta(days=7), as_of])
    return history.rank_changes(hist, as_of)


def weekly_feed_restart(spark: SparkSession, source_dir: str, dates: list | None = None, out_dir: str | None = None, weeks_per_pass: int = 8) -> DataFrame:
    """Weekly best class-A leads, computing only the weeks not yet committed under ``out_dir``."""
    from leadlens.plans import history
    from leadlens.plans.weekly_feed import WeeklyFeed

    feed = WeeklyFeed(spark, _out(spark, out_dir, "weekly_feed"), weeks_per_pass=weeks_per_pass)
    feed.run(_model(spark, source_dir), dates or history.season_mondays())
    return feed.feed()


def no_show_propensity(spark: SparkSession, source_dir: str, split_at: datetime = datetime(2026, 3, 1)) -> DataFrame:
    """No-show probability of each registration made from ``split_at`` on, trained on earlier ones."""
    from leadlens.operators import propensity

    m = _model(spark, source_dir)
    # Only what was known at the split: later opens, clicks and chats would give the outcome away.
    sent = m.messages.where(F.col("sent_at") < ts_literal(split_at))
    held = m.sessions.where(F.col("created_at") < ts_literal(split_at))
    opened_by = m.people.where(F.col("account_created_at").isNull() | (F.col("account_created_at") < ts_literal(split_at)))
    feats = propensity.registration_features(m.sources["registrations"], opened_by, rollups.message_rollup(sent), rollups.session_rollup(held), split_at)
    feats = _staged(spark, feats, None, "no_show_features")  # read by the indexer, each model pass and the predictions
    _, predictions = propensity.train_and_score(feats, split_at)
    return predictions


def score_backtest(spark: SparkSession, source_dir: str, dates: list | None = None) -> DataFrame:
    """How many persons of each class responded within 30 days of each past scoring date."""
    from leadlens.plans import history

    dates = dates or history.season_mondays(end=datetime(2026, 6, 1))
    m = _model(spark, source_dir)
    return outcomes.score_backtest(weekly_class_history(spark, source_dir, dates), m.messages, m.registrations, m.sessions, dates)


def response_propensity(spark: SparkSession, source_dir: str, as_of: datetime = datetime(2026, 6, 1), past_months: int = 3) -> DataFrame:
    """Probability that a person clicks a message within 30 days of ``as_of``, from activity before it."""
    from leadlens.operators import response

    m, clock = _model(spark, source_dir), ts_literal(as_of)
    dates = [as_of - timedelta(days=30 * k) for k in range(past_months + 1)]
    features = response.response_features(
        m.registrations.where(F.col("registered_at") < clock), m.messages.where(F.col("sent_at") < clock), m.sessions.where(F.col("created_at") < clock), dates)
    return response.predict_responses(_staged(spark, features, None, "response_features"), as_of)
