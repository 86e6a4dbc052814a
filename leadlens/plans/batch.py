"""The end-to-end lead scoring batch and its report.

One run loads and validates the nine sources, builds the profiles, scores and ranks them,
keeps and segments the compliant leads, and delivers from that same run:

- ``scored``: all scored profiles (without contact data unless asked for), as Parquet;
- ``leads``: the leads as Parquet, which report and slice jobs can read instead of scoring anew;
- ``activation``: the 20-column lead table, best score first, as CSV;
- ``report``: the figures of every report section and all leads, as JSON Lines.

The ranked tables are written first, and everything after them reads what was written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.config import ScoringConfig
from leadlens.operators import reports
from leadlens.operators.activation import ACTIVATION_COLUMNS, CONTACT_COLUMNS
from leadlens.plans.model import LeadModel
from leadlens.session import scratch_path, temporary_folders
from leadlens.sources import files
from leadlens.sources.tables import load_sources


def report_lines(model: LeadModel, leads: DataFrame, scored: DataFrame) -> DataFrame:
    """The report as JSON objects, one a row: each row of each section, then every lead, best first.

    An object holds ``section`` and the columns of that section's row, nulls included. Nothing is
    gathered: sections and leads of any length are sorted and written by many tasks. The figures are
    stored before they are sorted with the leads, as a sort reads its input twice.
    """
    desc = lambda name: -F.col(name).cast("double")
    sections = [
        ("kpis", reports.kpis(leads, scored), F.lit(0.0)),
        ("abc_distribution", reports.class_distribution(leads), F.lit(0.0)),
        ("life_moments", reports.life_moment_counts(leads), F.lit(0.0)),
        ("region_scores", reports.region_scores(leads), desc("leads")),
        ("recency_buckets", reports.recency_counts(leads), F.col("bucket_order").cast("double")),
        ("noshow_by_level", reports.no_show_by_level(model.registrations), desc("total")),
        ("crm_campaigns", reports.campaign_click_rate(model.campaigns), desc("sent")),
        ("chatbot_weekly", reports.weekly_sessions(model.sources["sessions"]), F.unix_date("week_start").cast("double")),
        ("filter_options", reports.filter_options(leads), F.lit(0.0)),
        ("leads", reports.lead_records(leads), desc("composite_score")),
    ]
    lines = []
    for number, (name, rows, place) in enumerate(sections):
        record = F.to_json(F.struct(F.lit(name).alias("section"), *rows.columns), {"ignoreNullFields": "false"})
        lines.append(rows.select(F.lit(number).alias("_section"), place.alias("_place"), record.alias("document")))
    spark, path = leads.sparkSession, scratch_path(leads.sparkSession, "report-figures")
    figures = spark.read.parquet(files.write_parquet(reduce(DataFrame.unionByName, lines[:-1]), path))
    return figures.unionByName(lines[-1]).orderBy("_section", "_place", "document").select("document")


def write_report(model: LeadModel, leads: DataFrame, scored: DataFrame, path: str) -> DataFrame:
    """Write the report as UTF-8 JSON Lines and return its lines (column ``document``)."""
    spark = leads.sparkSession
    with temporary_folders(spark):
        report_lines(model, leads, scored).write.text(path)
    return spark.read.text(path).withColumnRenamed("value", "document")


def run_batch(spark: SparkSession, source_dir: str, out_dir: str, cfg: ScoringConfig | None = None,
              include_contact: bool = False, fmt: str | None = None) -> DataFrame:
    """Run the whole batch, write its outputs under ``out_dir`` and return the leads."""
    model = LeadModel(load_sources(spark, source_dir, fmt=fmt), cfg or ScoringConfig())
    scored = model.scored if include_contact else model.scored.drop(*CONTACT_COLUMNS)
    scored = spark.read.parquet(files.write_parquet(scored, f"{out_dir}/scored"))
    leads = spark.read.parquet(files.write_parquet(model.activation, f"{out_dir}/leads"))
    ordered = leads.select(*ACTIVATION_COLUMNS).orderBy(F.desc("composite_score"), F.desc("person_id"))
    files.write_csv(ordered, f"{out_dir}/activation")
    write_report(model, leads, scored, f"{out_dir}/report")
    return leads
