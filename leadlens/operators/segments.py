"""Life-moment segment, estimated age and recency bucket of each lead."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlens.config import RECENCY_BUCKETS, ScoringConfig
from leadlens.functions.dates import days_since, parse_birth_date


def _contains_any(text: Column, words) -> Column:
    return reduce(lambda a, b: a | b, [text.contains(w) for w in words])


def life_moment(cfg: ScoringConfig) -> Column:
    """First matching segment; keywords are lower-case substrings and accents matter."""
    domain = F.lower(F.coalesce(F.col("domaine_etude"), F.lit("")))
    level = F.lower(F.coalesce(F.col("level_label"), F.lit("")))

    def flag(c):
        return F.coalesce(F.col(c), F.lit(False))

    return (
        F.when(flag("optin_finance") | _contains_any(domain, cfg.finance_words), F.lit("financial_entry"))
        .when(flag("optin_housing") | _contains_any(domain, cfg.housing_words), F.lit("housing_transition"))
        .when(flag("optin_coaching"), F.lit("coaching"))
        .when(
            (F.coalesce(F.col("chatbot_sessions"), F.lit(0)) > 0) | _contains_any(level, cfg.school_words),
            F.lit("orientation_decision"),
        )
        .otherwise(F.lit("undifferentiated"))
    )


def estimated_age(cfg: ScoringConfig, clock: Column | None = None) -> Column:
    """Whole years of 365.25 days since the parsed birth date, truncated; null when unknown."""
    days = days_since(parse_birth_date(F.col("birth_date")), cfg.as_of if clock is None else clock)
    return (days.cast("double") / F.lit(365.25)).cast("long")


def recency_days(cfg: ScoringConfig, clock: Column | None = None) -> Column:
    return F.coalesce(days_since(F.col("last_interaction"), cfg.as_of if clock is None else clock), F.lit(cfg.recency_missing_days))


def recency_bucket(cfg: ScoringConfig, clock: Column | None = None) -> Column:
    """Bucket of the days since the last interaction; future dates fall outside every bucket."""
    days = recency_days(cfg, clock)
    expr = None
    for label, first, last in RECENCY_BUCKETS:
        cond = (days >= first) & (days <= last)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
