"""From profiles to scored profiles to the activatable lead table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from leadlens.config import ScoringConfig
from leadlens.operators.compliance import compliant_only
from leadlens.operators.ranking import percentile_class
from leadlens.operators.scoring import add_scores
from leadlens.operators.segments import estimated_age, life_moment, recency_bucket

ACTIVATION_COLUMNS = (
    "person_id", "lead_class", "composite_score", "score_freshness", "score_intent", "score_completeness",
    "life_moment", "recency_bucket", "level_label", "field_interest", "city", "region", "acquisition_source",
    "estimated_age", "no_show", "event_registrations", "events_attended", "chatbot_sessions",
    "email_opened", "email_clicked",
)
# Types of the lead table's columns, for reading its CSV form.
_TYPES = {
    T.DoubleType(): ("composite_score", "score_freshness", "score_intent", "score_completeness"),
    T.LongType(): ("estimated_age", "event_registrations", "events_attended", "chatbot_sessions"),
    T.BooleanType(): ("no_show", "email_opened", "email_clicked"),
}
ACTIVATION_SCHEMA = T.StructType(
    [T.StructField(c, next((t for t, named in _TYPES.items() if c in named), T.StringType())) for c in ACTIVATION_COLUMNS]
)
CONTACT_COLUMNS = ("email", "phone", "birth_date")


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage by writing ``df`` to the shared checkpoint folder.

    Used where a table is read more than once (the ranks read the scores twice) so every read
    sees the same values and a lost executor does not recompute the whole chain.
    """
    from leadlens.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def score_profiles(profiles: DataFrame, cfg: ScoringConfig | None = None) -> DataFrame:
    """Profiles with the four scores and the exact percentile class among all profiles."""
    cfg = cfg or ScoringConfig()
    scores = materialize(add_scores(profiles, cfg))
    return percentile_class(scores, cfg=cfg)


def activate_leads(scored: DataFrame, cfg: ScoringConfig | None = None) -> DataFrame:
    """Compliant scored profiles, re-ranked among themselves and segmented (20 columns)."""
    cfg = cfg or ScoringConfig()
    kept = compliant_only(scored, cfg).select(
        "person_id", "composite_score", "score_freshness", "score_intent", "score_completeness",
        "level_label", "field_interest", "city", "region", "acquisition_source", "no_show",
        "event_registrations", "events_attended", "chatbot_sessions", "email_opened", "email_clicked",
        life_moment(cfg).alias("life_moment"),
        recency_bucket(cfg).alias("recency_bucket"),
        estimated_age(cfg).alias("estimated_age"),
    )
    kept = materialize(kept)
    return percentile_class(kept, cfg=cfg).select(*ACTIVATION_COLUMNS)
