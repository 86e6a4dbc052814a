"""Result tables of streams: one Parquet folder per micro-batch, read as the latest row of each key or as all rows.

A streaming aggregation in ``update`` mode emits the complete new row of every key a micro-batch
touched, so the row of the latest batch is the current one. A micro-batch that is repeated after a
stop adds the same rows to the same folder again, which changes nothing for readers.

In ``append`` mode a micro-batch adds rows for its new input only, and readers put all of them together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.write.mode("append").parquet(f"{path.rstrip('/')}/batch={batch_id}")


def latest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current row of each key; a null in a key is a value like any other."""
    rows = spark.read.parquet(path)
    columns = [c for c in rows.columns if c != "batch"]
    latest = rows.groupBy(*[F.col(k).alias(f"_key_{k}") for k in keys]).agg(F.max_by(F.struct(*columns), "batch").alias("_row"))
    return latest.select("_row.*")


def added_rows(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The rows that all micro-batches added, dealt by ``key``. A micro-batch may not add two equal rows: they count once."""
    return spark.read.parquet(path).repartition(key).distinct().drop("batch")


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_STATE_SETTINGS = {
    # Counting the rows of a store takes one more look-up for each row written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # A join keeps one store for each part, not four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB rather than the executor heap, unless a store is chosen.

    Dropping re-sent copies "however late" keeps every id seen, so the state grows with the
    number of distinct ids; RocksDB holds it on local disk, snapshotted to the checkpoint.
    A restarted query keeps the store recorded in its checkpoint.
    """
    current = spark.conf.get(_PROVIDER_KEY, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_PROVIDER_KEY, ROCKSDB_PROVIDER)


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_to_table(updates: DataFrame, path: str, checkpoint: str, finish: Callable[[DataFrame], DataFrame] = lambda batch: batch, mode: str = "update",
                 state_parts: int | None = None) -> None:
    """Consume all input that a streaming aggregation has, adding the keys each micro-batch touched to ``path``.

    ``finish`` turns a micro-batch's aggregates into result rows. Running again resumes from ``checkpoint``.
    A query that only adds rows, such as a join of streams, takes the ``mode`` "append".

    Every micro-batch opens and commits each part of the state, however few rows reach it, so there is one part
    for each core unless ``state_parts`` is given. A checkpoint keeps the number that it began with.
    """
    spark = updates.sparkSession
    use_disk_state(spark)
    settings = {"spark.sql.shuffle.partitions": str(state_parts or spark.sparkContext.defaultParallelism)} | _STATE_SETTINGS
    # A table without rows, so that a stream without input has a result too.
    append_batch(spark.createDataFrame([], finish(updates).schema), path, -1)
    writer = (
        updates.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: append_batch(finish(batch), path, batch_id))
        .trigger(availableNow=True)
    )
    with _settings(spark, settings):  # a query keeps the settings that it starts with
        query = writer.start()
    query.awaitTermination()
