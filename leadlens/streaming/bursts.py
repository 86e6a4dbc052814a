"""Bursts of activity: stretches in which a person acts again and again, kept current over streams.

Actions are sign-ups for fairs, clicks in messages and chatbot sessions. Those of one person that follow
each other within a gap form a burst. Time is cut into cells as long as the gap, so all actions of a person
in one cell belong to one burst. Each micro-batch therefore adds a single row per person and cell it
touched, however many actions it holds, and bursts are put together from these rows. The stream's state holds
only the ids seen, which tell copies. An action may arrive at any time; where it joins two bursts, they are
one when next read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.flags import exact_true
from leadlens.functions.keys import normalize_key

GAP = "7 days"
_KINDS = {"signups": "registration_id", "clicks": "message_id", "chats": "session_id"}


def activity_cells(registrations: DataFrame, messages: DataFrame, sessions: DataFrame, gap: str = GAP) -> DataFrame:
    """Streaming actions, each once, as rows with their person, cell of length ``gap``, first and last time and count of each kind.

    Copies are told by the id of their source. Rows without a person key or a time are left out.
    """
    actions = (
        registrations.select("registration_id", "person_id", F.col("registered_at").alias("at"))
        .unionByName(messages.where(exact_true(F.col("clicked"))).select("message_id", "person_id", F.col("sent_at").alias("at")), allowMissingColumns=True)
        .unionByName(sessions.select("session_id", "person_id", F.col("created_at").alias("at")), allowMissingColumns=True)
        .withColumn("person_id", normalize_key(F.col("person_id"))).where("person_id is not null and at is not null")
        .dropDuplicates(list(_KINDS.values()))
    )
    return actions.select(
        "person_id", F.window("at", gap)["start"].alias("cell"), F.col("at").alias("started_at"), F.col("at").alias("ended_at"),
        *[F.col(i).isNotNull().cast("long").alias(kind) for kind, i in _KINDS.items()],
    )


def merge_cells(cells: DataFrame) -> DataFrame:
    """One row per person and cell, for the rows that a micro-batch adds."""
    return cells.groupBy("person_id", "cell").agg(*_spans())


def bursts_of(cells: DataFrame, gap: str = GAP) -> DataFrame:
    """One row per person and burst, from cells made with the same ``gap``; a cell may have a row from each micro-batch."""
    by_time = Window.partitionBy("person_id").orderBy("started_at")
    last = F.max("ended_at").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    joined = F.col("started_at") <= last + F.expr(f"interval {gap}")
    return (
        cells.withColumn("_new", ~F.coalesce(joined, F.lit(False)))
        .withColumn("_burst", F.count_if("_new").over(by_time))
        .groupBy("person_id", "_burst").agg(*_spans())
        .drop("_burst")
    )


def _spans() -> list:
    return [F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *[F.sum(kind).alias(kind) for kind in _KINDS]]
