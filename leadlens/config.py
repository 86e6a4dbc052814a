"""Parameters of the scoring model, with the defaults the product ships with."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

DEFAULT_AS_OF = datetime(2026, 7, 1, 0, 0, 0)

# Life-moment keywords, matched as lower-case substrings (accents matter).
FINANCE_DOMAIN_WORDS = ("banque", "finance", "assurance", "comptab")
HOUSING_DOMAIN_WORDS = ("logement", "immobilier")
SCHOOL_LEVEL_WORDS = ("terminale", "première", "seconde", "3ème", "4ème", "lycée", "bts", "bac+1")

# Life-moment segments, in rule priority order.
LIFE_MOMENTS = (
    "financial_entry",
    "housing_transition",
    "coaching",
    "orientation_decision",
    "undifferentiated",
)

# Recency buckets: (label, first day, last day), in bucket order.
RECENCY_BUCKETS = (
    ("0-7d", 0, 7),
    ("8-30d", 8, 30),
    ("31-90d", 31, 90),
    ("91-365d", 91, 365),
    ("365d+", 366, 99999),
)

LEAD_CLASSES = ("A", "B", "C")

# Account status text that counts as an active account.
ACTIVE_STATUS = "Toujours inscrit"

# Minimum age for contact, as whole days: 18 years of 365.25 days.
ADULT_DAYS = 6575


@dataclass(frozen=True)
class ScoringConfig:
    """Clock, weights and thresholds of the freshness / intent / completeness model."""

    as_of: datetime = DEFAULT_AS_OF
    # Freshness: 100 * exp(-decay * days); a profile with no dated activity counts this many days.
    freshness_decay: float = 0.015
    freshness_missing_days: int = 365
    # Intent: 100 * tanh(raw / scale), raw a weighted sum of activity counts and flags.
    intent_scale: float = 200.0
    w_registration: float = 20.0
    w_attended: float = 10.0
    w_session: float = 15.0
    w_clicked: float = 12.0
    w_opened: float = 5.0
    # Completeness points per filled attribute.
    pts_email: int = 25
    pts_phone: int = 15
    pts_region: int = 15
    pts_birth_date: int = 10
    pts_domain: int = 15
    pts_level: int = 20
    # Composite weights, applied to the already rounded parts.
    w_freshness: float = 0.35
    w_intent: float = 0.45
    w_completeness: float = 0.20
    # Percentile cuts in whole percent: rank <= 55% is C, <= 85% is B, above is A.
    cut_c_pct: int = 55
    cut_b_pct: int = 85
    # Recency of a profile with no dated activity, for bucketing.
    recency_missing_days: int = 9999
    # Compliance: strict mode rejects unknown ages and unknown account statuses.
    strict: bool = False
    finance_words: tuple = field(default=FINANCE_DOMAIN_WORDS)
    housing_words: tuple = field(default=HOUSING_DOMAIN_WORDS)
    school_words: tuple = field(default=SCHOOL_LEVEL_WORDS)
