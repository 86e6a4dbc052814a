"""Which fairs to invite each registrant to next, from the fairs that persons sign up for together.

A fair is a city and an event type. Persons with the same set of past fairs get the same list, so the work
is done once for each distinct set. A fair scores by the share of persons who went on to
it from each fair of the set; where few persons tell, its share among all persons counts instead.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.dates import ts_literal
from leadlens.functions.keys import normalize_key
from leadlens.operators.activation import materialize


def recommend_fairs(registrations: DataFrame, as_of: datetime, k: int = 3, prior: float = 20.0) -> DataFrame:
    """``person_id``, ``rank`` (1 is best), ``city`` and ``event_type``: up to ``k`` new fairs for every registrant.

    Only sign-ups before ``as_of`` with a person key, a city and an event type count. ``prior`` is how many persons
    the overall share of a fair weighs as much as. Fairs that nobody shares with the person's own, directly or
    through other fairs, come last, the most popular first.
    """
    fair = F.struct("city", "event_type")
    signups = registrations.where((F.col("registered_at") < ts_literal(as_of)) & F.col("city").isNotNull() & F.col("event_type").isNotNull())
    persons = materialize(
        signups.select(normalize_key(F.col("person_id")).alias("person_id"), fair.alias("fair")).where("person_id is not null")
        .groupBy("person_id").agg(F.array_sort(F.collect_set("fair")).alias("own")))
    sets = materialize(persons.groupBy("own").agg(F.count(F.lit(1)).alias("n")))

    pairs = sets.select("n", "own", F.explode("own").alias("fair")).select("n", "fair", F.explode("own").alias("other"))
    pairs = materialize(pairs.groupBy("fair", "other").agg(F.sum("n").alias("together")))
    sizes = pairs.where("fair = other").select("fair", F.col("together").alias("size"))
    links = pairs.where("fair != other").join(sizes, "fair").select("fair", "other", (F.col("together") / (F.col("size") + prior)).alias("share"))

    fairs = materialize(_with_group(sizes, links))
    everybody = persons.agg(F.count(F.lit(1))).scalar()
    popular = fairs.select("fair", "group", "size", (F.col("size") / everybody).alias("overall"))
    by_size = lambda df: df.agg(F.array_sort(F.collect_list(F.struct((-F.col("size")).alias("_less"), "fair"))).alias("_fairs"))
    nearby = by_size(popular.groupBy("group")).select("group", F.col("_fairs.fair").alias("nearby"))
    anywhere = by_size(popular).select("_fairs.fair").scalar()

    own = sets.select("own", F.explode("own").alias("fair"))
    doubt = own.join(popular, "fair").groupBy("own").agg(F.min("group").alias("group"), F.sum(prior / (F.col("size") + prior)).alias("doubt"))
    linked = own.join(links, "fair").where(~F.array_contains("own", F.col("other"))).groupBy("own", F.col("other").alias("fair")).agg(F.sum("share").alias("share"))
    linked = linked.join(popular.select("fair", "overall"), "fair").join(doubt.select("own", "doubt"), "own")
    best = linked.groupBy("own").agg(F.array_sort(F.collect_list(F.struct((-F.col("share") - F.col("doubt") * F.col("overall")).alias("_less"), "fair"))).alias("_best"))

    lists = doubt.join(nearby, "group").join(best, "own", "left")
    first = F.coalesce(F.col("_best.fair"), F.array().cast(nearby.schema["nearby"].dataType))
    ordered = F.array_distinct(F.concat(first, F.array_except("nearby", "own"), F.array_except(anywhere, F.col("own"))))
    lists = lists.select("own", F.slice(ordered, 1, k).alias("next"))
    return persons.join(lists, "own").select("person_id", F.posexplode("next").alias("_at", "fair")).select(
        "person_id", (F.col("_at") + 1).cast("long").alias("rank"), "fair.city", "fair.event_type")


def _with_group(sizes: DataFrame, links: DataFrame) -> DataFrame:
    """``sizes`` with ``group``: the first of all fairs that can be reached over ``links``."""
    groups = materialize(sizes.withColumn("group", F.col("fair")))
    while True:
        reached = links.join(groups.select(F.col("fair").alias("other"), F.col("group").alias("_near")), "other").groupBy("fair").agg(F.min("_near").alias("_near"))
        nearer = materialize(groups.join(reached, "fair", "left").select("fair", "size", F.least("group", "_near").alias("group"), (F.col("_near") < F.col("group")).alias("_moved")))
        groups = nearer.drop("_moved")
        if not nearer.where("_moved").limit(1).count():
            return groups
