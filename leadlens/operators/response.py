"""The chance that a person clicks a CRM message in the next days, learned from past behaviour."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.dates import ts_literal

FEATURES = ("registrations", "attended", "messages", "recent_messages", "opened", "clicked", "recent_clicks", "sessions")
RECENT_DAYS = 90


def response_features(registrations: DataFrame, messages: DataFrame, sessions: DataFrame, dates: list, days: int = 30) -> DataFrame:
    """Activity before each date, and whether a click followed within ``days`` days, per registered person.

    Every table is reduced to one row per person, map-side first, with one entry for each date;
    only those rows are joined.
    """

    def per_date(df: DataFrame, name: str, values) -> DataFrame:
        entries = [F.struct(*[v.alias(k) for k, v in values(ts_literal(d), d).items()]) for d in dates]
        return df.where(F.col("person_id").isNotNull()).groupBy("person_id").agg(F.array(*entries).alias(name))

    def of_messages(clock: Column, date: datetime) -> dict:
        sent = F.col("sent_at")
        past, recent = sent < clock, (sent < clock) & (sent >= ts_literal(date - timedelta(days=RECENT_DAYS)))
        follows = (sent >= clock) & (sent < ts_literal(date + timedelta(days=days)))
        return {"messages": F.count_if(past), "recent_messages": F.count_if(recent), "opened": F.count_if(past & F.col("opened")),
                "clicked": F.count_if(past & F.col("clicked")), "recent_clicks": F.count_if(recent & F.col("clicked")),
                "responds": F.count_if(follows & F.col("clicked"))}

    signed = per_date(registrations, "r", lambda clock, _: {
        "registrations": F.count_if(F.col("registered_at") < clock), "attended": F.count_if((F.col("registered_at") < clock) & F.col("showed_up"))})
    chats = per_date(sessions, "s", lambda clock, _: {"sessions": F.count_if(F.col("created_at") < clock)})
    rows = signed.join(per_date(messages, "m", of_messages), "person_id", "left").join(chats, "person_id", "left")
    rows = rows.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(len(dates) - 1))))
    part = {"registrations": "r", "attended": "r", "sessions": "s"}
    value = lambda name: F.coalesce(F.col(part.get(name, "m"))[F.col("i")][name], F.lit(0))
    return rows.where(value("registrations") > 0).select(
        "person_id", F.element_at(F.array(*[ts_literal(d) for d in dates]), F.col("i") + 1).alias("as_of"),
        *[F.log1p(value(name)).alias(name) for name in FEATURES], (value("responds") > 0).cast("double").alias("responds"))


def predict_responses(features: DataFrame, as_of: datetime) -> DataFrame:
    """``person_id`` and ``probability`` at ``as_of``, from a model of the earlier dates in ``features``.

    Without earlier rows nothing is known about responses and every probability is 0.
    """
    past, now = features.where(F.col("as_of") < ts_literal(as_of)), features.where(F.col("as_of") == ts_literal(as_of))
    if past.isEmpty():
        return now.select("person_id", F.lit(0.0).alias("probability"))
    model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                             LogisticRegression(labelCol="responds", maxIter=50, regParam=0.001)]).fit(past)
    return model.transform(now).select("person_id", vector_to_array("probability")[1].alias("probability"))
