"""Merge batches of raw account rows into an accounts table with one row per person.

The table holds, per normalised person key, the raw row that sorts first by its raw values (the
rule of account staging). Each batch adds its own first rows, and readers take the first of those.
Taking a minimum is associative, commutative and idempotent, so neither the split into batches nor
their order matters, and merging a batch again, for instance after a stop, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.operators.staging import first_rows, stage_people


def merge_accounts(batch: DataFrame, path: str) -> None:
    """Merge raw account rows (the columns of the people table) into the table at ``path``."""
    first_rows(batch).select("_row.*").write.mode("append").parquet(path)


def merged_accounts(spark: SparkSession, path: str) -> DataFrame:
    """The table as staged accounts (parsed flags, normalised keys), one row per person."""
    return stage_people(spark.read.parquet(path))
