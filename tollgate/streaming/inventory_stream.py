"""Current status per expected file, kept up to date while audit rows stream in.

A streaming aggregation keyed by file name keeps, in Spark's state store,
the newest row by (ingestion_timestamp, ingestion_run_id) and the newest
success time.  ``max`` over a struct is order-independent and ignores exact
repeats, so the result does not depend on arrival order or batching.  The
complete result (one row per file) is published as a new table version on
every trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tollgate.operators.audit_log import SUCCESS
from tollgate.sinks.store import TableStore

LOG_SCHEMA = (
    "ingestion_run_id string, ingestion_timestamp timestamp, reference_month int, file_name string, "
    "source_url string, status string, file_size_bytes bigint, sha256_checksum string, error_message string"
)
STATUS_TABLE = "file_status"


def file_status_stream(
    spark: SparkSession,
    log_dir: str,
    store: TableStore,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    rows = (
        spark.readStream.schema(LOG_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", "36500d")
        .parquet(log_dir)
    )
    state = rows.groupBy("file_name").agg(
        F.max(
            F.struct("ingestion_timestamp", "ingestion_run_id", "reference_month", "status", "file_size_bytes", "sha256_checksum")
        ).alias("l"),
        F.max(F.when(F.col("status") == SUCCESS, F.col("ingestion_timestamp"))).alias("last_success_timestamp"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            "file_name", "l.reference_month", "l.ingestion_run_id", "l.ingestion_timestamp", "l.status",
            "l.file_size_bytes", "l.sha256_checksum", "last_success_timestamp",
        )
        store.publish({STATUS_TABLE: (out, ())}, version=f"batch-{batch_id:010d}")

    w = state.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def current_file_status(store: TableStore) -> DataFrame:
    return store.read(STATUS_TABLE)
