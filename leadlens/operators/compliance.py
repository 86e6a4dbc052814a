"""Contact rules: consent, minimum age and account status.

By default the rules are lenient where data is missing: an unknown or unparseable birth date
and an unknown account status pass. ``strict`` rejects them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.config import ACTIVE_STATUS, ADULT_DAYS, ScoringConfig
from leadlens.functions.dates import days_since, parse_birth_date
from leadlens.functions.text import strip


def consent_ok() -> Column:
    return F.coalesce(F.col("optin_commercial"), F.lit(False))


def adult_ok(cfg: ScoringConfig, clock: Column | None = None, born: Column | None = None) -> Column:
    born = parse_birth_date(F.col("birth_date")) if born is None else born
    unknown = F.lit(not cfg.strict)
    return F.when(born.isNull(), unknown).otherwise(days_since(born, cfg.as_of if clock is None else clock) >= ADULT_DAYS)


def active_ok(cfg: ScoringConfig) -> Column:
    status = strip(F.col("account_status"))
    if cfg.strict:
        return F.coalesce(status == ACTIVE_STATUS, F.lit(False))
    return status.isNull() | status.isin("", ACTIVE_STATUS)


def compliance_flags(scored: DataFrame, cfg: ScoringConfig | None = None) -> DataFrame:
    """Per scored profile: which of the consent, age and status rules it passes."""
    cfg = cfg or ScoringConfig()
    return scored.select(
        "person_id",
        consent_ok().alias("consent_ok"),
        adult_ok(cfg).alias("adult_ok"),
        active_ok(cfg).alias("active_ok"),
    ).withColumn("compliant", F.col("consent_ok") & F.col("adult_ok") & F.col("active_ok"))


def compliant_only(scored: DataFrame, cfg: ScoringConfig | None = None, clock: Column | None = None, born: Column | None = None) -> DataFrame:
    """The scored profiles that may be contacted. ``born`` is the parsed birth date, where there already is one."""
    cfg = cfg or ScoringConfig()
    return scored.where(consent_ok() & adult_ok(cfg, clock, born) & active_ok(cfg))
