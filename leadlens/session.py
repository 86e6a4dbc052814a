"""Spark session settings the jobs are written for, and the shared folder they may write to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Checkpointed tables hold personal data: delete each once no DataFrame refers to it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "leadlens", **conf: str) -> SparkSession:
    """A session with the settings the jobs expect; extra ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names; jobs write intermediate tables there.

    Read from the session (``SparkContext.setCheckpointDir`` or ``spark.checkpoint.dir``).
    On a cluster it must be a folder every executor can reach, and a job fails when none is
    set; only a single-machine (``local``) session falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
            folder = sc.getCheckpointDir()
    if not folder and spark.sparkContext.master.split("[")[0] == "local":
        # A single-machine session: its own temporary folder is shared by every task.
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="leadlens-checkpoint-"))
        folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "No checkpoint folder is set: set spark.checkpoint.dir to a shared folder, "
            "or call SparkContext.setCheckpointDir before running this job."
        )
    return folder.rstrip("/")


#: The folders named since the innermost open :func:`temporary_folders` began; None outside of any.
_NAMED: ContextVar[list[str] | None] = ContextVar("named_folders", default=None)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the checkpoint root for one run of one job."""
    path = f"{checkpoint_root(spark)}/leadlens/{purpose}/{uuid.uuid4().hex}"
    if _NAMED.get() is not None:
        _NAMED.get().append(path)
    return path


@contextmanager
def temporary_folders(spark: SparkSession) -> Iterator[None]:
    """Delete the folders that :func:`scratch_path` names inside the block when it ends, even by an error.

    For jobs whose intermediate tables hold personal data or secrets. What is to be kept must be written
    before the end, to a folder named outside the block.
    """
    named: list[str] = []
    token = _NAMED.set(named)
    try:
        yield
    finally:
        _NAMED.reset(token)
        for path in named:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
