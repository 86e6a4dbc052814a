"""How persons react over time: to frequent messages, after a missed fair, and on the way to a sign-up.

Everything ordered in time is cut into hours or days per person and only their totals are carried
from one to the next, so that a person who holds a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.flags import exact_true
from leadlens.functions.keys import normalize_key
from leadlens.operators.activation import materialize


def contact_pressure(messages: DataFrame, days: int = 7, top: int = 20) -> DataFrame:
    """Open and unsubscribe rates by how many messages the person got in the ``days`` days up to each message.

    A message adds one when it is sent and takes it back ``days`` days later, so its pressure is the sum
    of all steps so far. ``top`` stands for that many or more. Messages without a key or a date are left out.
    """
    sends = materialize(
        messages.where("person_id is not null and sent_at is not null").groupBy("person_id", F.col("sent_at").alias("at"))
        .agg(F.count(F.lit(1)).alias("messages"), F.count_if("opened").alias("opened"), F.count_if("unsubscribed").alias("unsubscribed")))
    ends = sends.select("person_id", F.expr(f"at + interval {days} days").alias("at"), (-F.col("messages")).alias("step"))
    hour = F.date_trunc("hour", "at").cast("timestamp_ntz").alias("hour")
    steps = sends.withColumn("step", F.col("messages")).unionByName(ends, allowMissingColumns=True).select("*", hour)
    earlier = Window.partitionBy("person_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = steps.groupBy("person_id", "hour").agg(F.sum("step").alias("step")).select("person_id", "hour", F.col("hour").alias("at"), F.sum("step").over(earlier).alias("step"))
    so_far = F.sum("step").over(Window.partitionBy("person_id", "hour").orderBy("at"))
    sums = [F.sum(c).alias(c) for c in ("messages", "opened", "unsubscribed")]
    judged = steps.unionByName(before, allowMissingColumns=True).withColumn("pressure", F.least(so_far, F.lit(top)).cast("long")).where("messages is not null")
    by_person = judged.groupBy("pressure", "person_id").agg(*sums)
    rate = lambda c: (F.lit(100.0) * F.col(c) / F.col("messages"))
    return by_person.groupBy("pressure").agg(F.count(F.lit(1)).alias("persons"), *sums).select(
        "pressure", "messages", "persons", "opened", "unsubscribed", rate("opened").alias("open_rate"), rate("unsubscribed").alias("unsubscribe_rate"))


def no_show_return(registrations: DataFrame, messages: DataFrame, sessions: DataFrame, as_of: datetime) -> DataFrame:
    """Survival table of persons who missed a fair: how many are still away each day after it.

    They return with a sign-up, a clicked message or a chat. Persons who have not returned count as
    at risk up to the day of ``as_of``. A fair takes place on the first day somebody arrives.
    """
    today = F.lit(as_of.date())
    fairs = registrations.groupBy("event_id").agg(F.to_date(F.min("arrival_at")).alias("fair")).where(F.col("fair") < today)
    missed = registrations.where("person_id is not null").groupBy("person_id", "event_id").agg(F.bool_or("showed_up").alias("came")).where("not came")
    active = [df.select("person_id", F.to_date(at).alias("day")) for df, at in ((registrations, "registered_at"), (messages.where("clicked"), "sent_at"), (sessions, "created_at"))]
    # A set of calendar days stays short, whatever a person does.
    days = active[0].unionByName(active[1]).unionByName(active[2]).where(F.col("person_id").isNotNull() & (F.col("day") < today)).groupBy("person_id").agg(F.collect_set("day").alias("days"))
    back = F.array_min(F.filter("days", lambda d: d > F.col("fair")))
    waits = missed.join(fairs, "event_id").join(days, "person_id", "left").withColumn("back", back)
    counts = waits.groupBy(F.date_diff(F.coalesce("back", today), "fair").cast("long").alias("day")).agg(F.count(F.lit(1)).alias("persons"), F.count("back").alias("returned"))
    # One row per day number is left.
    table = counts.withColumn("at_risk", F.sum("persons").over(Window.orderBy(F.desc("day")))).where("returned > 0")
    return table.select("day", "at_risk", "returned", F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("day")).alias("still_away"))


def signup_steps(clicks: DataFrame, signups: DataFrame) -> DataFrame:
    """How often one step follows another on the paths to sign-ups: ``from_theme``, ``to_theme``, ``started``, ``ended``, ``steps``.

    ``clicks`` has ``person_id``, ``at``, ``id`` and ``theme``; ``signups`` the first three. ``started`` marks steps
    from the start of a path, ``ended`` is ``sign-up`` or ``end`` for its last step and null for a click.
    """
    events = clicks.withColumn("kind", F.lit(0)).unionByName(signups.withColumn("kind", F.lit(1)), allowMissingColumns=True)
    events = materialize(events.where("person_id is not null and at is not null").select("person_id", F.to_date("at").alias("day"), F.struct("at", "kind", "id", "theme").alias("event")))
    within = events.select(F.lag("event").over(Window.partitionBy("person_id", "day").orderBy("event")).alias("before"), "event").where("before is not null")
    days = events.groupBy("person_id", "day").agg(F.min("event").alias("event"), F.max("event").alias("last"))
    in_time = Window.partitionBy("person_id").orderBy("day")
    days = days.select("event", "last", F.lag("last").over(in_time).alias("before"), F.lead("day").over(in_time).isNull().alias("final"))
    after_last = days.where("final and last.kind = 0").select(F.col("last").alias("before"), F.lit(None).cast(events.schema["event"].dataType).alias("event"))
    started = F.coalesce(F.col("before.kind") == 1, F.lit(True))
    ended = F.when(F.col("event").isNull(), "end").when(F.col("event.kind") == 1, "sign-up")
    steps = within.unionByName(days.select("before", "event")).unionByName(after_last).select(
        F.when(~started, F.col("before.theme")).alias("from_theme"), F.col("event.theme").alias("to_theme"), started.alias("started"), ended.alias("ended"))
    return steps.where("not started or ended is null").groupBy("from_theme", "to_theme", "started", "ended").agg(F.count(F.lit(1)).alias("steps"))


def signup_attribution(messages: DataFrame, registrations: DataFrame, most_themes: int = 2000) -> DataFrame:
    """Credit sign-ups to the themes of the messages clicked before them, by what would be lost without each.

    Paths are steps of a Markov chain over themes. A theme's removal effect is the share of sign-ups lost if
    every step into it led nowhere: the chance to pass it, times the chance to sign up from there. The
    chain is solved in the driver from one count per pair of themes; more than ``most_themes`` raise an error.
    ``messages`` are raw, ``registrations`` staged. A missing theme counts as one of its own.
    """
    spark = messages.sparkSession
    clicks = messages.where(exact_true(F.col("clicked"))).select(normalize_key(F.col("person_id")).alias("person_id"), F.col("sent_at").alias("at"), F.col("message_id").alias("id"), "theme").distinct()
    steps = materialize(signup_steps(clicks, registrations.select("person_id", F.col("registered_at").alias("at"), F.col("registration_id").alias("id"))))
    found = steps.where("ended is null").select("to_theme").distinct().limit(most_themes + 1).collect()
    if len(found) > most_themes:
        raise ValueError(f"The clicked messages have more than {most_themes} themes; group them before crediting sign-ups.")
    themes = sorted((r[0] for r in found), key=lambda t: (t is not None, t))
    place, n = {t: i for i, t in enumerate(themes)}, len(themes)
    counts, start, signed, ended = np.zeros((n, n)), np.zeros(n), np.zeros(n), np.zeros(n)
    for r in steps.collect():
        if r.started:
            start[place[r.to_theme]] = r.steps
        elif r.ended:
            (signed if r.ended == "sign-up" else ended)[place[r.from_theme]] = r.steps
        else:
            counts[place[r.from_theme], place[r.to_theme]] = r.steps
    schema = "theme string, clicks long, removal_effect double, signups double"
    if not signed.sum():
        return spark.createDataFrame([], schema)
    leaving = counts.sum(axis=1) + signed + ended
    visits = np.linalg.inv(np.eye(n) - counts / leaving[:, None])  # expected visits to each theme from each theme
    reach = visits @ (signed / leaving)
    first = start / start.sum()
    effect = (first @ visits) / visits.diagonal() * reach / (first @ reach)
    credit = signed.sum() * effect / effect.sum()
    clicked = counts.sum(axis=0) + start
    return spark.createDataFrame([(t, int(clicked[i]), float(effect[i]), float(credit[i])) for t, i in place.items()], schema)
