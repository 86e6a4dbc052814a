"""Freshness, intent and completeness scores of each profile, and their weighted composite.

All scores are column expressions evaluated inside whole-stage code generation; no row leaves
the JVM. Each part is rounded to two decimals before it enters the composite, as the model
defines, so a composite takes at most 10,001 distinct values in [0, 100].
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.config import ScoringConfig
from leadlens.functions.dates import days_since
from leadlens.functions.rounding import clip, round_half_even


def _flag(col: Column) -> Column:
    return F.when(F.coalesce(col, F.lit(False)), F.lit(1.0)).otherwise(F.lit(0.0))


def _count(col: Column) -> Column:
    return F.coalesce(col, F.lit(0)).cast("double")


def freshness_score(last_interaction: Column, cfg: ScoringConfig, clock: Column | None = None) -> Column:
    days = F.coalesce(days_since(last_interaction, cfg.as_of if clock is None else clock), F.lit(cfg.freshness_missing_days))
    return round_half_even(clip(F.lit(100.0) * F.exp(F.lit(-cfg.freshness_decay) * days.cast("double"))), 2)


def intent_score(cfg: ScoringConfig) -> Column:
    raw = (
        F.lit(cfg.w_registration) * _count(F.col("event_registrations"))
        + F.lit(cfg.w_attended) * _count(F.col("events_attended"))
        + F.lit(cfg.w_session) * _count(F.col("chatbot_sessions"))
        + F.lit(cfg.w_clicked) * _flag(F.col("email_clicked"))
        + F.lit(cfg.w_opened) * _flag(F.col("email_opened"))
    )
    return round_half_even(clip(F.lit(100.0) * F.tanh(raw / F.lit(cfg.intent_scale))), 2)


def completeness_score(cfg: ScoringConfig) -> Column:
    def pts(present: Column, points: int) -> Column:
        return F.when(present, F.lit(points)).otherwise(F.lit(0))

    total = (
        pts(F.col("email").isNotNull(), cfg.pts_email)
        + pts(F.col("phone").isNotNull(), cfg.pts_phone)
        + pts(F.col("region").isNotNull(), cfg.pts_region)
        + pts(F.col("birth_date").isNotNull(), cfg.pts_birth_date)
        + pts(F.col("domaine_etude").isNotNull(), cfg.pts_domain)
        + pts(F.coalesce(F.col("level_label"), F.lit("")) != "", cfg.pts_level)
    )
    return total.cast("double")


def add_scores(profiles: DataFrame, cfg: ScoringConfig | None = None, clock: Column | None = None) -> DataFrame:
    """The profile table plus ``score_freshness``, ``score_intent``, ``score_completeness``
    and ``composite_score``. ``clock`` replaces ``cfg.as_of`` by a per-row timestamp column."""
    cfg = cfg or ScoringConfig()
    scored = profiles.select(
        "*",
        freshness_score(F.col("last_interaction"), cfg, clock).alias("score_freshness"),
        intent_score(cfg).alias("score_intent"),
        completeness_score(cfg).alias("score_completeness"),
    )
    composite = (
        F.lit(cfg.w_freshness) * F.col("score_freshness")
        + F.lit(cfg.w_intent) * F.col("score_intent")
        + F.lit(cfg.w_completeness) * F.col("score_completeness")
    )
    return scored.withColumn("composite_score", round_half_even(composite, 2))
