"""CRM journey reports: engagement per journey and campaign counters against delivered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.rounding import rounded_rate


def journey_engagement(staged_messages: DataFrame) -> DataFrame:
    """Per journey: messages, distinct recipients, opens, clicks and their rates."""
    return (
        staged_messages.groupBy("journey_id")
        .agg(
            F.min("journey_name").alias("journey_name"),
            F.count(F.lit(1)).alias("messages"),
            F.countDistinct("person_id").alias("persons"),
            F.count_if(F.col("opened")).alias("opened"),
            F.count_if(F.col("clicked")).alias("clicked"),
        )
        .select(
            "journey_id", "journey_name", "messages", "persons", "opened", "clicked",
            rounded_rate(F.col("opened"), F.col("messages")).alias("open_rate"),
            rounded_rate(F.col("clicked"), F.col("messages")).alias("click_rate"),
        )
    )


def campaign_reconciliation(staged_campaigns: DataFrame, staged_messages: DataFrame) -> DataFrame:
    """Per journey: sends reported by campaign counters against message rows delivered."""
    sent = staged_campaigns.groupBy("journey_id").agg(F.sum("sent").alias("campaign_sent"))
    rows = staged_messages.groupBy("journey_id").agg(F.count(F.lit(1)).alias("message_rows"))
    return sent.join(rows, "journey_id", "full_outer").select(
        "journey_id",
        F.coalesce("campaign_sent", F.lit(0.0)).alias("campaign_sent"),
        F.coalesce("message_rows", F.lit(0)).cast("long").alias("message_rows"),
    ).withColumn("gap", F.col("campaign_sent") - F.col("message_rows"))


def approx_journey_reach(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct recipients per journey with HyperLogLog++ sketches.

    Sketches merge map-side, so a journey sent to billions of rows costs a fixed-size state per
    partition. The relative standard deviation ``rsd`` of 1% keeps estimates well within 5%.
    """
    from leadlens.functions.keys import normalize_key

    return messages.groupBy("journey_id").agg(
        F.approx_count_distinct(normalize_key(F.col("person_id")), rsd=rsd).alias("reach")
    )
