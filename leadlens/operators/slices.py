"""Dashboard slices: the activatable leads matching optional filters, and their aggregates.

A slice is a plain ``where`` over the lead table, so Spark pushes it into the scan of a stored
activation table. With no filter set, the dashboard shows the precomputed report sections, and
the slice functions that mirror a report section return that section.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.rounding import hundredths, mean_of_hundredths, rounded_rate, whole_percent
from leadlens.functions.text import strip
from leadlens.operators import reports

SLICE_COLUMNS = ("person_id", "lead_class", "composite_score", "region", "level_label", "recency_bucket", "no_show", "life_moment")


@dataclass(frozen=True)
class SliceFilter:
    """Optional equality filters; an unset filter matches every row, nulls included."""

    lead_class: str | None = None
    region: str | None = None
    level: str | None = None
    recency: str | None = None
    no_show: bool | None = None

    @property
    def is_set(self) -> bool:
        return any(v is not None for v in (self.lead_class, self.region, self.level, self.recency, self.no_show))

    def condition(self):
        """The conjunction of the set filters as one predicate (true when none is set)."""
        cond = F.lit(True)
        for col, value in (
            ("lead_class", self.lead_class),
            ("region", self.region),
            ("level_label", self.level),
            ("recency_bucket", self.recency),
            ("no_show", self.no_show),
        ):
            if value is not None:
                cond = cond & F.coalesce(F.col(col) == F.lit(value), F.lit(False))
        return cond

    def apply(self, activation: DataFrame) -> DataFrame:
        return activation.where(self.condition()) if self.is_set else activation


def slice_leads(activation: DataFrame, flt: SliceFilter = SliceFilter()) -> DataFrame:
    return flt.apply(activation)


def _card_aggregates(cond=None):
    cond = F.lit(True) if cond is None else cond
    return [
        F.count_if(cond).alias("slice_leads"),
        F.count_if(cond & (F.col("lead_class") == "A")).alias("class_a"),
        F.count_if(cond & F.coalesce(F.col("no_show"), F.lit(False))).alias("no_shows"),
        F.sum(F.when(cond, hundredths(F.col("composite_score")))).alias("_h"),
    ]


def _card_columns(n: str = "slice_leads"):
    return [
        F.col("class_a"),
        whole_percent(F.col("class_a"), F.col(n)).alias("class_a_pct"),
        F.col("no_shows"),
        whole_percent(F.col("no_shows"), F.col(n)).alias("no_show_pct"),
        mean_of_hundredths(F.col("_h"), F.col(n), 1).alias("mean_score"),
    ]


def slice_kpis(activation: DataFrame, flt: SliceFilter = SliceFilter()) -> DataFrame:
    """Slice size, class-A and no-show counts with whole percentages and mean score, beside the
    global lead total and median, all in one pass over the lead table."""
    return activation.agg(
        *_card_aggregates(flt.condition()),
        F.count(F.lit(1)).alias("total_leads"),
        (F.rint(F.percentile("composite_score", 0.5) * 10.0) / 10.0).alias("score_median"),
    ).select("slice_leads", *_card_columns(), "total_leads", "score_median")


def slice_kpis_by_region(activation: DataFrame) -> DataFrame:
    """The slice cards for every region at once, in one grouped aggregation."""
    return (
        activation.where(F.col("region").isNotNull() & (strip(F.col("region")) != ""))
        .groupBy("region")
        .agg(*_card_aggregates())
        .select("region", F.col("slice_leads").alias("leads"), *_card_columns())
    )


def slice_top_region(activation: DataFrame, flt: SliceFilter = SliceFilter()) -> DataFrame:
    return (
        flt.apply(activation)
        .where(F.col("region").isNotNull() & (strip(F.col("region")) != ""))
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("leads"), F.sum(hundredths(F.col("composite_score"))).alias("_h"))
        .orderBy(F.desc("leads"), F.asc("region"))
        .limit(1)
        .select("region", "leads", mean_of_hundredths(F.col("_h"), F.col("leads"), 1).alias("mean_score"))
    )


def slice_top_level(activation: DataFrame, flt: SliceFilter = SliceFilter()) -> DataFrame:
    return (
        flt.apply(activation)
        .where(F.col("level_label").isNotNull() & (strip(F.col("level_label")) != ""))
        .groupBy("level_label")
        .agg(F.count(F.lit(1)).alias("leads"), F.count_if(F.col("no_show")).alias("no_shows"))
        .orderBy(F.desc("leads"), F.asc("level_label"))
        .limit(1)
        .select("level_label", "leads", "no_shows", whole_percent(F.col("no_shows"), F.col("leads")).alias("no_show_pct"))
    )


def slice_classes(activation: DataFrame, flt: SliceFilter = SliceFilter()) -> DataFrame:
    return reports.class_distribution(flt.apply(activation))


def slice_life_moments(activation: DataFrame, flt: SliceFilter = SliceFilter()) -> DataFrame:
    segment = F.when(F.col("life_moment").isNull() | (F.col("life_moment") == ""), F.lit("undifferentiated")).otherwise(
        F.col("life_moment")
    )
    return flt.apply(activation).groupBy(segment.alias("life_moment")).agg(F.count(F.lit(1)).alias("leads"))


def slice_region_scores(activation: DataFrame, flt: SliceFilter = SliceFilter()) -> DataFrame:
    if not flt.is_set:
        return reports.region_scores(activation)
    return reports.region_scores(flt.apply(activation), min_leads=2, k=8)


def slice_recency(activation: DataFrame, flt: SliceFilter = SliceFilter()) -> DataFrame:
    if not flt.is_set:
        return reports.recency_counts(activation)
    return reports.recency_counts(flt.apply(activation), unknown_as_oldest=True)


def slice_no_show_by_level(activation: DataFrame, staged_registrations: DataFrame, flt: SliceFilter = SliceFilter(), k: int = 8) -> DataFrame:
    """Per lead in a filtered slice; unfiltered, the per-registration report section."""
    if not flt.is_set:
        return reports.no_show_by_level(staged_registrations, k)
    return (
        flt.apply(activation)
        .where(F.col("level_label").isNotNull() & (F.col("level_label") != ""))
        .groupBy(F.col("level_label").alias("level"))
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("no_show")).alias("noshow"))
        .select("level", "total", "noshow", rounded_rate(F.col("noshow"), F.col("total")).alias("noshow_rate"))
        .orderBy(F.desc("total"), F.asc("level"))
        .limit(k)
    )
