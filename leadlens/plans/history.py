"""Re-scoring every profile at many weekly dates in one distributed pass.

Running the whole model once per date would rescan every fact table per date. Instead each
fact row is assigned the first scoring date at which it is known (a ``CASE`` over the sorted
dates), facts are pre-aggregated per (person, date index), and running totals per person carry
each state forward; a person's state row at index ``k`` then covers every date up to its next
activity. All dates are scored together and ranked by the grouped exact percentile rank, one
ranking per date. A hot person holds at most three pre-aggregated rows per date before the
per-person window, so no task receives a third of the raw rows. State rows may be stored and then
scored a few dates at a time, so the facts are read once however many dates there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.config import ScoringConfig
from leadlens.functions.dates import parse_birth_date, ts_literal
from leadlens.operators.activation import ACTIVATION_COLUMNS
from leadlens.operators.compliance import compliant_only
from leadlens.operators.profiles import level_label
from leadlens.operators.ranking import percentile_class
from leadlens.operators.rollups import registration_level
from leadlens.operators.scoring import add_scores
from leadlens.operators.segments import estimated_age, life_moment, recency_bucket
from leadlens.functions.text import is_blank


def season_mondays(start: datetime = datetime(2025, 9, 1), end: datetime = datetime(2026, 6, 29)) -> list:
    """Every Monday 00:00 from ``start`` to ``end`` inclusive."""
    out, day = [], start
    while day <= end:
        out.append(day)
        day += timedelta(days=7)
    return out


def _date_index(ts: Column, dates: list) -> Column:
    """Index of the first date strictly after ``ts``; null when ``ts`` is null or not before the last."""
    expr = None
    for i, d in enumerate(dates):
        cond = ts < ts_literal(d)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return F.when(ts.isNotNull(), expr)


def _first(value: Column) -> Column:
    order = F.struct(
        F.col("registered_at").isNull().alias("_late"), F.col("registered_at").alias("_at"),
        F.col("registration_id").alias("_id"), value.alias("_v"),
    )
    return F.min(F.when(value.isNotNull(), order))


STATE = (
    ("reg_n", "long"), ("att_n", "long"), ("last_reg", "timestamp_ntz"), ("seasons", "array<string>"),
    ("f_level", None), ("f_field", None), ("f_channel", None), ("f_city", None),
    ("msg_n", "long"), ("opened", "boolean"), ("clicked", "boolean"), ("last_msg", "timestamp_ntz"),
    ("ses_n", "long"), ("last_ses", "timestamp_ntz"),
)


def _pad(df: DataFrame, template: dict) -> DataFrame:
    cols = [F.col("person_id"), F.col("_idx")]
    for name, _ in STATE:
        cols.append(F.col(name) if name in df.columns else F.lit(None).cast(template[name]).alias(name))
    return df.select(*cols)


def history_profiles(registrations: DataFrame, messages: DataFrame, sessions: DataFrame, accounts: DataFrame, dates: list) -> DataFrame:
    """One profile row per (as_of, registered person) using only activity before each as_of."""
    dates = sorted(dates)
    return profiles_at(profile_states(registrations, messages, sessions, accounts, dates), dates)


def profiles_at(states: DataFrame, dates: list, start: int = 0, stop: int | None = None) -> DataFrame:
    """The profiles at ``dates[start:stop]``, from the :func:`profile_states` of the sorted ``dates``."""
    first, last = F.greatest("_idx", F.lit(start)), F.least("_next", F.lit(len(dates) if stop is None else stop)) - 1
    dense = states.where(first <= last).withColumn("_i", F.explode(F.sequence(first, last)))
    as_of = F.element_at(F.array(*[ts_literal(d) for d in dates]), F.col("_i") + 1)
    return dense.select(as_of.alias("as_of"), *[c for c in states.columns if c not in ("_idx", "_next")])


def profile_states(registrations: DataFrame, messages: DataFrame, sessions: DataFrame, accounts: DataFrame, dates: list) -> DataFrame:
    """The profiles of registered persons as they change over the sorted ``dates``.

    A row holds from the date with index ``_idx`` until before the one with index ``_next``.
    """
    n = len(dates)
    regs = (
        registrations.where(F.col("person_id").isNotNull())
        .withColumn("_idx", _date_index(F.col("registered_at"), dates))
        .where(F.col("_idx").isNotNull())
        .withColumn("_level", registration_level(F.col("study_level"), F.col("children_level")))
        .groupBy("person_id", "_idx")
        .agg(
            F.count(F.lit(1)).alias("reg_n"), F.count_if(F.col("showed_up")).alias("att_n"),
            F.max("registered_at").alias("last_reg"), F.collect_set("season").alias("seasons"),
            _first(F.col("_level")).alias("f_level"), _first(F.col("field_interest")).alias("f_field"),
            _first(F.col("channel_interest")).alias("f_channel"), _first(F.col("city")).alias("f_city"),
        )
    )
    msgs = (
        messages.where(F.col("person_id").isNotNull())
        .withColumn("_idx", _date_index(F.col("sent_at"), dates))
        .where(F.col("_idx").isNotNull())
        .groupBy("person_id", "_idx")
        .agg(F.count(F.lit(1)).alias("msg_n"), F.bool_or("opened").alias("opened"),
             F.bool_or("clicked").alias("clicked"), F.max("sent_at").alias("last_msg"))
    )
    ses = (
        sessions.where(F.col("person_id").isNotNull())
        .withColumn("_idx", _date_index(F.col("created_at"), dates))
        .where(F.col("_idx").isNotNull())
        .groupBy("person_id", "_idx")
        .agg(F.count(F.lit(1)).alias("ses_n"), F.max("last_message_at").alias("last_ses"))
    )
    template = {name: (t or regs.schema[name].dataType.simpleString()) for name, t in STATE}
    parts = _pad(regs, template).unionByName(_pad(msgs, template)).unionByName(_pad(ses, template))
    # At most three rows per date and person, one for each fact; the last of them has the date's totals.
    upto = Window.partitionBy("person_id").orderBy("_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nxt = Window.partitionBy("person_id").orderBy("_idx")
    running = parts.select(
        "person_id", "_idx",
        F.coalesce(F.lead("_idx").over(nxt), F.lit(n)).alias("_next"),
        *[F.coalesce(F.sum(c).over(upto), F.lit(0)).cast("long").alias(c) for c in ("reg_n", "att_n", "msg_n", "ses_n")],
        *[F.max(c).over(upto).alias(c) for c in ("last_reg", "last_msg", "last_ses")],
        *[F.coalesce(F.max(c).over(upto), F.lit(False)).alias(c) for c in ("opened", "clicked")],
        F.array_distinct(F.flatten(F.collect_list("seasons").over(upto))).alias("seasons"),
        *[F.min(c).over(upto).getField("_v").alias(c) for c in ("f_level", "f_field", "f_channel", "f_city")],
    ).where((F.col("reg_n") > 0) & (F.col("_next") > F.col("_idx")))
    acc = accounts.select(
        F.col("person_id").alias("_acc"), "account_created_at", "birth_date", parse_birth_date(F.col("birth_date")).alias("born"), "email", "phone", "region",
        "acquisition_source", F.col("study_level").alias("_account_level"), "profile", "domaine_etude", "serie",
        "optin_commercial", "optin_finance", "optin_housing", "optin_coaching", "account_status",
    )
    joined = running.join(acc, running["person_id"] == acc["_acc"], "left")
    study_level = F.when(is_blank(F.col("_account_level")), F.col("f_level")).otherwise(F.col("_account_level"))
    return joined.select(
        "_idx", "_next", "person_id",
        F.col("reg_n").alias("event_registrations"), F.col("att_n").alias("events_attended"),
        (F.col("att_n") == 0).alias("no_show"), F.col("last_reg").alias("last_salon_date"),
        F.array_join(F.array_sort("seasons"), ";").alias("seasons"),
        study_level.alias("study_level"), level_label(study_level).alias("level_label"),
        F.col("f_field").alias("field_interest"), F.col("f_channel").alias("channel_interest"), F.col("f_city").alias("city"),
        "account_created_at", "birth_date", "born", "email", "phone", "region", "acquisition_source", "profile",
        "domaine_etude", "serie", "optin_commercial", "optin_finance", "optin_housing", "optin_coaching", "account_status",
        F.col("msg_n").alias("emails_received"), F.col("opened").alias("email_opened"), F.col("clicked").alias("email_clicked"),
        F.col("last_msg").alias("last_crm_date"), F.col("ses_n").alias("chatbot_sessions"), F.col("last_ses").alias("chatbot_last_date"),
        F.greatest("last_reg", "last_msg", "last_ses", "account_created_at").alias("last_interaction"),
    )


def class_history(profiles_by_date: DataFrame, cfg: ScoringConfig | None = None) -> DataFrame:
    """Score and class of every (as_of, person) profile, ranked within each as_of."""
    from leadlens.operators.activation import materialize

    cfg = cfg or ScoringConfig()
    scores = add_scores(profiles_by_date, cfg, clock=F.col("as_of"))
    scores = materialize(scores.select("as_of", "person_id", "composite_score"))
    return percentile_class(scores, cfg=cfg, by=["as_of"])


def leads_by_date(profiles_by_date: DataFrame, cfg: ScoringConfig | None = None, columns: Sequence[str] = ACTIVATION_COLUMNS) -> DataFrame:
    """The activatable lead table at every as_of, ranked among each date's compliant leads.

    Only ``columns`` of it are worked out, and what the ranking needs.
    """
    from leadlens.operators.activation import materialize

    cfg = cfg or ScoringConfig()
    clock = F.col("as_of")
    kept = compliant_only(add_scores(profiles_by_date, cfg, clock=clock), cfg, clock, F.col("born")).select(
        "as_of", "person_id", "composite_score", "score_freshness", "score_intent", "score_completeness",
        "level_label", "field_interest", "city", "region", "acquisition_source", "no_show",
        "event_registrations", "events_attended", "chatbot_sessions", "email_opened", "email_clicked",
        life_moment(cfg).alias("life_moment"), recency_bucket(cfg, clock).alias("recency_bucket"),
        estimated_age(cfg, clock).alias("estimated_age"),
    )
    needed = {"as_of", "person_id", "composite_score", *columns}
    kept = materialize(kept.select(*[c for c in kept.columns if c in needed]))
    return percentile_class(kept, cfg=cfg, by=["as_of"]).select("as_of", *columns)


CLASS_ORDER = {"C": 0, "B": 1, "A": 2}


def rank_changes(history: DataFrame, now: datetime) -> DataFrame:
    """Per person present at ``now`` or a week before: scores, classes and the class change."""
    before_at = now - timedelta(days=7)
    now_rows = history.where(F.col("as_of") == ts_literal(now)).select(
        "person_id", F.col("composite_score").alias("score_now"), F.col("lead_class").alias("class_now"))
    before_rows = history.where(F.col("as_of") == ts_literal(before_at)).select(
        "person_id", F.col("composite_score").alias("score_before"), F.col("lead_class").alias("class_before"))

    def order(c):
        return F.when(c == "A", F.lit(2)).when(c == "B", F.lit(1)).when(c == "C", F.lit(0))

    both = before_rows.join(now_rows, "person_id", "full_outer")
    change = (
        F.when(F.col("class_before").isNull(), F.lit("new"))
        .when(order(F.col("class_now")) > order(F.col("class_before")), F.lit("up"))
        .when(order(F.col("class_now")) < order(F.col("class_before")), F.lit("down"))
        .otherwise(F.lit("same"))
    )
    return both.select("person_id", "score_before", "class_before", "score_now", "class_now", change.alias("change"))
