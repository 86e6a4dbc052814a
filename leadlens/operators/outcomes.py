"""What happened after a message or a score: sign-ups that journeys bring, and responses per class."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.dates import ts_literal
from leadlens.functions.rounding import rounded_rate
from leadlens.operators.activation import materialize


def journey_registration_lift(people: DataFrame, messages: DataFrame, registrations: DataFrame, days: int = 30) -> DataFrame:
    """Per journey, the share of recipients who sign up within ``days`` days, against other accounts.

    A recipient's window opens the day after their first send of the journey. Each sign-up day of
    an account is turned into the range of send days whose window it is the first to fall in; the
    ranges of an account never overlap, so counting ranges over a day counts accounts. No pair of
    a recipient and another account is ever made: counts per journey and calendar day suffice.

    Rows are dealt by person over a set number of partitions. Partitions merged by their small compressed
    size would hold very many of these narrow rows, and sorting them takes memory.
    """
    parts = int(people.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    accounts = materialize(people.select("person_id"))
    sends = (
        messages.where(F.col("person_id").isNotNull() & F.col("sent_at").isNotNull())
        .groupBy("journey_id", "person_id").agg(F.to_date(F.min("sent_at")).alias("day"))
    )
    sends = materialize(sends.repartition(parts, "person_id").join(accounts, "person_id", "left_semi"))
    signups = (
        registrations.where(F.col("person_id").isNotNull() & F.col("registered_at").isNotNull())
        .select("person_id", F.to_date("registered_at").alias("signup")).repartition(parts, "person_id").distinct()
        .join(accounts, "person_id", "left_semi")
    )
    before = F.lag("signup").over(Window.partitionBy("person_id").orderBy("signup"))
    ranges = materialize(signups.select("person_id", F.greatest(F.date_sub("signup", days), before).alias("low"), F.col("signup").alias("end")))

    # A range adds one from its first day on and takes it back on its end day.
    steps = F.explode(F.array(F.struct(F.col("low").alias("day"), F.lit(1).alias("step")), F.struct(F.col("end").alias("day"), F.lit(-1).alias("step"))))
    theirs = sends.repartition(parts, "person_id").join(ranges, "person_id")
    hits = theirs.where("day >= low and day < end").groupBy("journey_id").agg(F.count(F.lit(1)).alias("registered"))
    moves = theirs.select("journey_id", steps.alias("s")).groupBy("journey_id", "s.day").agg(F.sum("s.step").alias("step"))
    windows = sends.groupBy("journey_id", "day").agg(F.count(F.lit(1)).alias("windows"))
    own = windows.unionByName(moves, allowMissingColumns=True).groupBy("journey_id", "day").agg(F.sum("windows").alias("windows"), F.sum("step").alias("step"))
    own = own.withColumn("own", F.coalesce(F.sum("step").over(Window.partitionBy("journey_id").orderBy("day")), F.lit(0))).where("windows > 0")

    # The same over all accounts: one row per calendar day.
    all_moves = ranges.select(steps.alias("s")).select("s.*").unionByName(windows.select("day", F.lit(0).alias("step"))).groupBy("day").agg(F.sum("step").alias("step"))
    everyone = all_moves.select("day", F.sum("step").over(Window.orderBy("day")).alias("everyone"))

    totals = own.join(everyone, "day").groupBy("journey_id").agg(
        F.sum("windows").alias("recipients"), F.sum(F.col("windows") * (F.col("everyone") - F.col("own"))).alias("others"))
    count, recipients = F.lit(accounts.count()), F.col("recipients")
    rate = F.lit(100.0) * F.coalesce("registered", F.lit(0)) / recipients
    others = F.when(count > recipients, F.lit(100.0) * F.col("others") / (count - recipients) / recipients)
    return totals.join(hits, "journey_id", "left").select(
        "journey_id", "recipients", F.coalesce("registered", F.lit(0)).cast("long").alias("registered"),
        rate.alias("recipient_rate"), others.alias("others_rate"), (rate - others).alias("lift"))


def score_backtest(history: DataFrame, messages: DataFrame, registrations: DataFrame, sessions: DataFrame, dates: list, days: int = 30) -> DataFrame:
    """Per scoring date and class of ``history``: persons who clicked, signed up or chatted within ``days`` days."""
    clocks = F.array(*[F.struct(ts_literal(d).alias("from"), ts_literal(d + timedelta(days=days)).alias("to")) for d in sorted(set(dates))])

    def responses(df: DataFrame, moment: str, kind: str) -> DataFrame:
        at = F.col(moment)
        followed = F.transform(F.filter(clocks, lambda c: (c["from"] <= at) & (at < c["to"])), lambda c: c["from"])
        return df.where(F.col("person_id").isNotNull() & at.isNotNull()).select("person_id", F.explode(followed).alias("as_of"), F.lit(True).alias(kind))

    kinds = ("clicked", "registered", "chatted")
    done = responses(messages.where("clicked"), "sent_at", "clicked")
    done = done.unionByName(responses(registrations, "registered_at", "registered"), allowMissingColumns=True)
    done = done.unionByName(responses(sessions, "created_at", "chatted"), allowMissingColumns=True)
    done = done.groupBy("as_of", "person_id").agg(*[F.bool_or(k).alias(k) for k in kinds], F.lit(True).alias("responded"))
    counts = history.join(done, ["as_of", "person_id"], "left").groupBy("as_of", "lead_class").agg(
        F.count(F.lit(1)).alias("persons"), *[F.count_if(k).alias(k) for k in (*kinds, "responded")])
    return counts.withColumn("response_rate", rounded_rate(F.col("responded"), F.col("persons")))
