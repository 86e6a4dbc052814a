"""The message that brought a person to the chatbot, found while sessions and messages stream in.

A session's trigger is the latest message its person got in the hours before it. Both streams are joined
on the person and a time slot as long as those hours, which spreads a person with very many messages over many
tasks. No watermark is set: a row counts however late it comes, so the join keeps all rows in its
state store. Taking the latest message is idempotent and needs no order, so copies and repeated micro-batches
change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.flags import exact_true
from leadlens.functions.keys import normalize_key

HOURS = 48
_SESSION = ("session_id", "person_id", "created_at")
_TRIGGER = ("sent_at", "message_id", "journey_id", "clicked")


def trigger_candidates(sessions: DataFrame, messages: DataFrame, hours: int = HOURS) -> DataFrame:
    """Every session with each message of the ``hours`` before it, and once without a message."""
    slot = lambda at: F.floor(F.unix_seconds(F.col(at).cast("timestamp")) / (hours * 3600))
    chats = sessions.select("session_id", normalize_key(F.col("person_id")).alias("person_id"), "created_at").where("person_id is not null and created_at is not null")
    sent = messages.select(normalize_key(F.col("person_id")).alias("_person"), slot("sent_at").alias("_sent_slot"), "sent_at", "message_id", "journey_id",
                           exact_true(F.col("clicked")).alias("clicked")).where("_person is not null and sent_at is not null")
    slots = chats.withColumn("_slot", F.explode(F.array(slot("created_at"), slot("created_at") - 1)))
    near = (F.col("person_id") == F.col("_person")) & (F.col("_slot") == F.col("_sent_slot"))
    within = F.col("sent_at").between(F.col("created_at") - F.expr(f"interval {hours} hours"), F.col("created_at"))
    return slots.join(sent, near & within).select(*_SESSION, *_TRIGGER).unionByName(chats, allowMissingColumns=True)


def latest_triggers(candidates: DataFrame) -> DataFrame:
    """One row per session with its latest message; of equal times the largest message id, nulls without any.

    May be applied again to its own results, so each micro-batch stores few rows and readers finish the work.
    """
    latest = candidates.groupBy(*_SESSION).agg(F.max(F.struct(*_TRIGGER)).alias("_last"))
    return latest.select(*_SESSION, "_last.message_id", "_last.journey_id", "_last.sent_at", "_last.clicked")
