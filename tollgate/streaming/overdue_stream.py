"""Alerts for expected files that are overdue, raised while audit rows stream in.

The clock is the newest time seen in the log, so an alert is raised by the passing of time alone, also for a file that
has no row at all.  Rows must arrive in order of their time.  What is kept from batch to batch is the clock, and per file the first success and
the failed runs before it.  Each batch publishes this state and its alerts in one commit under the batch's
number; a batch that is repeated after a restart finds its number and does nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tollgate.operators.audit_log import ERROR, SUCCESS
from tollgate.session import checkpointed, use_utc
from tollgate.sinks.store import TableStore
from tollgate.streaming.inventory_stream import LOG_SCHEMA

ALERTS_TABLE = "overdue_alerts"
OPEN_TABLE = "overdue_state"
CLOCK_TABLE = "overdue_clock"
STATE_COLUMNS = ("file_name", "ingestion_run_id", "ingestion_timestamp", "status")


def due_time(year: int, month: Column, days: int = 15) -> Column:
    """Midnight (UTC), ``days`` after the first day of the month after ``month``."""
    return F.date_add(F.add_months(F.make_date(F.lit(year), month, F.lit(1)), 1), days).cast("timestamp")


def alerts_so_far(expected: DataFrame, rows: DataFrame, clock: object) -> DataFrame:
    """All alerts that the rows of the log justify by the time ``clock``: ``OVERDUE`` at a file's due time, ``ARRIVED`` once it is there."""
    files = expected.select("file_name", "due").distinct()
    first = rows.where(F.col("status") == SUCCESS).groupBy("file_name").agg(F.min("ingestion_timestamp").alias("arrived"))
    late = files.join(first, "file_name", "left").where((F.col("due") <= F.lit(clock)) & (F.col("arrived").isNull() | (F.col("arrived") >= F.col("due"))))
    raised = late.select("file_name", F.inline(F.array(
        F.struct(F.lit("OVERDUE").alias("event"), F.col("due").alias("event_time")), F.struct(F.lit("ARRIVED").alias("event"), F.col("arrived").alias("event_time")),
    ))).where(F.col("event_time").isNotNull())
    failed = rows.where(F.col("status") == ERROR).select("file_name", "ingestion_run_id", "ingestion_timestamp")
    before = F.when(F.col("ingestion_timestamp") < F.col("event_time"), F.col("ingestion_run_id"))
    return raised.join(failed, "file_name", "left").groupBy("file_name", "event", "event_time").agg(F.countDistinct(before).alias("failed_runs"))


def overdue_stream(
    spark: SparkSession, log_dir: str, expected: DataFrame, store: TableStore, checkpoint: str,
    max_files_per_trigger: int = 1, available_now: bool = True,
) -> StreamingQuery:
    """Watch a folder of audit rows; ``expected`` has each file's ``file_name`` and ``due`` time."""
    use_utc(spark)
    rows = (
        spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).option("maxFileAge", "36500d").parquet(log_dir)
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        session, version = batch.sparkSession, f"batch-{batch_id:010d}"
        known = store.exists(CLOCK_TABLE)
        if known and store.current_version(CLOCK_TABLE) >= version:
            return
        clocks = batch.select(F.col("ingestion_timestamp").alias("clock"))
        clock = (clocks.unionByName(store.read(CLOCK_TABLE)) if known else clocks).agg(F.max("clock").alias("clock"))
        now = clock.first()["clock"]
        if now is None:
            return
        seen = batch.select(*STATE_COLUMNS).join(F.broadcast(expected.select("file_name").distinct()), "file_name", "left_semi")
        seen = (seen.unionByName(store.read(OPEN_TABLE)) if known else seen).distinct()
        # After a file's first success, nothing about it can change any more.
        first = F.min(F.when(F.col("status") == SUCCESS, F.col("ingestion_timestamp"))).over(Window.partitionBy("file_name"))
        state = checkpointed(seen.withColumn("first", first).where(F.col("first").isNull() | (F.col("ingestion_timestamp") <= F.col("first"))).drop("first"))
        alerts = alerts_so_far(expected, state, now)
        if known:
            alerts = alerts.join(store.read(ALERTS_TABLE), ["file_name", "event"], "left_anti")
        alerts = alerts.withColumn("batch", F.lit(batch_id)).coalesce(1)
        entries = [
            store.write_version(session.createDataFrame([(now,)], "clock timestamp"), CLOCK_TABLE, version),
            store.write_version(state.coalesce(1), OPEN_TABLE, version),
            store.write_partitions(alerts, ALERTS_TABLE, version, [(batch_id,)]) if known else store.write_version(alerts, ALERTS_TABLE, version, ("batch",)),
        ]
        store.commit(entries)

    w = rows.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def raised_alerts(store: TableStore) -> DataFrame:
    return store.read(ALERTS_TABLE).drop("batch")
