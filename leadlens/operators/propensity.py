"""No-show propensity: the probability that a fair registration ends in a no-show.

Trained with Spark MLlib logistic regression on past registrations, and applied to the
registrations made after a split date. Features use nothing that happened after that date:

- the person's earlier registrations and earlier no-shows (strictly before this sign-up),
- whether the key has an account, has opened or clicked CRM messages, and used the chatbot,
- the fair city, season, event type and channel of interest (one-hot encoded),
- group sign-up size.

Person histories come from a per-person window over keyed registrations ordered by time;
keyless sign-ups get zero history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.dates import ts_literal
from leadlens.functions.flags import exact_true
from leadlens.functions.keys import normalize_key

CATEGORICAL = ("city", "season", "event_type", "channel_interest")
NUMERIC = ("prior_registrations", "prior_no_shows", "prior_no_show_rate", "has_account", "email_opened",
           "email_clicked", "chatted", "group_size")


def stage_for_features(raw_registrations: DataFrame) -> DataFrame:
    """One row per registration id with the sign-up attributes the model uses."""
    return raw_registrations.select(
        "registration_id", normalize_key(F.col("person_id")).alias("person_id"), "event_id", "registered_at",
        "city", "season", "event_type", "channel_interest", "group_size",
        exact_true(F.col("showed_up")).alias("showed_up"),
    ).distinct()


def registration_features(raw_registrations: DataFrame, accounts: DataFrame, message_rollup: DataFrame,
                          session_rollup: DataFrame, outcomes_before: datetime | None = None) -> DataFrame:
    """One feature row per registration, with the label ``no_show`` (1.0 or 0.0).

    ``outcome_known`` tells whether the fair began before ``outcomes_before``. Only those outcomes
    are known when predicting the sign-ups made after that instant, and only they count as prior
    no-shows. A fair begins with its first arrival.
    """
    known = F.lit(True) if outcomes_before is None else F.coalesce(F.col("_begins") < ts_literal(outcomes_before), F.lit(False))
    fairs = raw_registrations.groupBy("event_id").agg(F.min("arrival_at").alias("_begins"))  # few rows
    registrations = stage_for_features(raw_registrations).join(fairs, "event_id", "left").withColumn("outcome_known", known).drop("_begins")
    # Prior history counts the person's registrations on earlier days. Registrations are first
    # reduced to one row per (person, day), so the running sum per person runs over at most one
    # row per calendar day, however many registrations a single person holds.
    keyed = registrations.where(F.col("person_id").isNotNull() & F.col("registered_at").isNotNull())
    days = keyed.groupBy("person_id", F.to_date("registered_at").alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(~F.col("showed_up") & F.col("outcome_known")).alias("_ns")
    )
    earlier = Window.partitionBy("person_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    history = days.select(
        F.col("person_id").alias("_hp"), "_day",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("prior_registrations"),
        F.coalesce(F.sum("_ns").over(earlier), F.lit(0)).alias("prior_no_shows"),
    )
    acc = accounts.select(F.col("person_id").alias("_a"))
    msg = message_rollup.select(F.col("person_id").alias("_m"), "email_opened", "email_clicked")
    ses = session_rollup.select(F.col("person_id").alias("_s"), (F.col("chatbot_sessions") > 0).alias("chatted"))
    person = F.col("person_id")
    known_person = (
        registrations.where(person.isNotNull())
        .join(history, (person == F.col("_hp")) & (F.to_date("registered_at") == F.col("_day")), "left")
        .join(acc, person == F.col("_a"), "left")
        .join(msg, person == F.col("_m"), "left")
        .join(ses, person == F.col("_s"), "left")
    )
    # Keyless sign-ups match nothing: they stay out of the joins, where they would share one task.
    df = known_person.unionByName(registrations.where(person.isNull()), allowMissingColumns=True)

    def num(c):
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    prior_n, prior_ns = num("prior_registrations"), num("prior_no_shows")
    return df.select(
        "registration_id", "person_id", "event_id", "registered_at", "outcome_known",
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in CATEGORICAL],
        prior_n.alias("prior_registrations"), prior_ns.alias("prior_no_shows"),
        F.when(prior_n > 0, prior_ns / prior_n).otherwise(F.lit(0.0)).alias("prior_no_show_rate"),
        F.col("_a").isNotNull().cast("double").alias("has_account"),
        num("email_opened").alias("email_opened"), num("email_clicked").alias("email_clicked"),
        num("chatted").alias("chatted"), num("group_size").alias("group_size"),
        F.when(F.col("showed_up"), F.lit(0.0)).otherwise(F.lit(1.0)).alias("no_show"),
    )


def propensity_pipeline() -> Pipeline:
    idx = StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_i" for c in CATEGORICAL], handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[*NUMERIC, *[f"{c}_v" for c in CATEGORICAL]], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="no_show", maxIter=50, regParam=0.01)
    return Pipeline(stages=[idx, enc, vec, lr])


def train_and_score(features: DataFrame, split_at: datetime):
    """Fit on sign-ups before ``split_at`` whose fair had begun by then; return (model, predictions for those made from then on).

    Sign-ups without a registration time are neither past nor upcoming and are left out.
    """
    clock = ts_literal(split_at)
    past = features.where((F.col("registered_at") < clock) & F.col("outcome_known"))
    upcoming = features.where(F.col("registered_at") >= clock)
    model = propensity_pipeline().fit(past)
    return model, predict(model, upcoming)


def predict(model, features: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(features)
    return scored.select(
        "registration_id", "person_id", "event_id", "registered_at",
        vector_to_array(F.col("probability"))[1].alias("no_show_probability"),
        F.col("no_show").alias("observed_no_show"),
    )
