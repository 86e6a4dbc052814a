"""Erasing persons from tables that hold personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.keys import normalize_key
from leadlens.functions.text import strip

CLOSED_STATUS = "Compte fermé"


def closed_accounts(people: DataFrame) -> DataFrame:
    """Keys of the staged accounts that their holders closed."""
    return people.where(strip(F.col("account_status")) == CLOSED_STATUS).select("person_id")


def without_persons(table: DataFrame, persons: DataFrame) -> DataFrame:
    """``table`` without the rows of ``persons`` (column ``person_id``), however their keys are spelled.

    All other rows and all columns stay as they are. Rows without a key belong to nobody; they are
    kept apart from the join, where they would share one task.
    """
    key = normalize_key(F.col("person_id"))
    gone = persons.select(key.alias("_gone")).where(F.col("_gone").isNotNull()).distinct()
    keyed = table.withColumn("_key", key)
    kept = keyed.where(F.col("_key").isNotNull()).join(gone, F.col("_key") == F.col("_gone"), "left_anti")
    return kept.unionByName(keyed.where(F.col("_key").isNull())).drop("_key")


def records_of_persons(table: DataFrame, persons: DataFrame) -> DataFrame:
    """``person_id``, ``record`` and ``copies``: every distinct row that ``table`` holds on ``persons``, as text.

    Keys are found however they are spelled and rows are told apart by what is stored. Timestamps
    are written with six decimals, nulls stay null.
    """
    wanted = persons.select(normalize_key(F.col("person_id")).alias("_key")).where("_key is not null").distinct()
    text = [F.date_format(f"`{f.name}`", "yyyy-MM-dd HH:mm:ss.SSSSSS") if f.dataType.typeName().startswith("timestamp") else F.col(f"`{f.name}`").cast("string")
            for f in table.schema]
    rows = table.select(normalize_key(F.col("person_id")).alias("_key"), F.array(*text).alias("record")).where("_key is not null")
    return rows.join(wanted, "_key", "left_semi").groupBy(F.col("_key").alias("person_id"), "record").agg(F.count(F.lit(1)).alias("copies"))
