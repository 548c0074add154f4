"""Session settings the library depends on, and where it may write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC.

    Trip times are wall times without a zone; casting them to ``timestamp`` in
    another zone can move a pickup across a daylight-saving gap and flip the
    ordering rule, so every job reads them in UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)


#: Partitions that a task writes side by side. Only beyond them does it sort its remaining rows.
OPEN_PARTITIONS = 50


def write_unsorted(spark: SparkSession) -> None:
    """Let tasks write the rows of partitioned tables as they come.

    Otherwise every task first sorts all of its rows by partition, which takes memory for all of them at once.
    """
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_PARTITIONS)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and intermediate tables.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without the
    setting gets a fresh scratch folder (that is what tests run with); a
    cluster session without it is an error, since a machine-local folder is
    not visible to every executor.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        value = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.sparkContext.setCheckpointDir(value)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-reused folder under the shared folder."""
    return f"{shared_dir(spark)}/tollgate-{label}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder (eagerly, in one job).

    The result's lineage starts at the checkpoint files, so later steps never
    recompute ``df`` and survive the loss of any executor.  Makes sure the
    session's checkpoint folder is set first (see :func:`shared_dir`).
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
