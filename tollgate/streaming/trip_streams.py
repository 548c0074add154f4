"""Streaming jobs over arriving trip files: quality counts, hourly counts with a
watermark, and an upserted daily summary.

All three run the file-arrival stream of :mod:`landing_stream`; every output
is keyed by micro-batch id so a replayed batch replaces its own output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tollgate.functions.rules import Rule
from tollgate.operators import quality as Q
from tollgate.operators.conform import RunStamp, stamp_quality_run
from tollgate.plans import taxi
from tollgate.sinks.store import TableStore, is_missing
from tollgate.streaming.landing_stream import BATCH_COL, batch_bronze, batch_files, read_batches, start, write_batch

METRIC_COUNTS_SCHEMA = "rule_order int, quality_rule string, invalid_records bigint, total_records bigint"


# -- running quality metrics ------------------------------------------------
def quality_stream(
    spark: SparkSession,
    watched_dir: str,
    expected: DataFrame,
    output_root: str,
    checkpoint: str,
    run: RunStamp = taxi.QUALITY_RUN,
    rules: Sequence[Rule] | None = None,
    available_now: bool = True,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Validate Bronze rows of each arriving file: rejected rows and per-rule counts per batch."""
    rules = taxi.trip_rules() if rules is None else rules

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = batch_files(batch)
        if not files:
            return
        bronze = batch_bronze(batch.sparkSession, files, expected, "stream-0001", checksum=False)
        # Kept for the two writes of this batch only; recomputed from the
        # batch's files if an executor holding it is lost.
        bronze = bronze.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            validated = stamp_quality_run(Q.validate(bronze, rules), run)
            write_batch(Q.rejected_rows(validated), f"{output_root}/rejected", batch_id)
            counts = Q.rule_metrics(bronze, rules).select("rule_order", "quality_rule", "invalid_records", "total_records")
            write_batch(counts, f"{output_root}/metric_counts", batch_id)
        finally:
            bronze.unpersist()

    return start(spark, watched_dir, checkpoint, handle, max_files_per_trigger, available_now, output_root)


def running_metrics(spark: SparkSession, output_root: str) -> DataFrame:
    """Per-rule violations so far: the sum of every committed batch's counts."""
    counts = read_batches(spark, f"{output_root}/metric_counts", METRIC_COUNTS_SCHEMA)
    agg = counts.groupBy("rule_order", "quality_rule").agg(
        F.sum("invalid_records").cast("bigint").alias("invalid_records"),
        F.sum("total_records").cast("bigint").alias("total_records"),
    )
    return agg.orderBy("rule_order").select(
        "quality_rule", "invalid_records", "total_records",
        Q.ratio(F.col("invalid_records"), F.col("total_records")).alias("invalid_percentage"),
    )


# -- hourly counts with an event-time watermark -------------------------------
LATE_SCHEMA = "source_file string, rows bigint, late_rows bigint, earliest_late_pickup timestamp"
HOURLY_SCHEMA = "window_start timestamp, window_end timestamp, trips bigint"
MAX_SCHEMA = "max_pickup timestamp"


def hourly_watermark_stream(
    spark: SparkSession,
    watched_dir: str,
    expected: DataFrame,
    output_root: str,
    checkpoint: str,
    delay: str = "2 days",
    rules: Sequence[Rule] | None = None,
    available_now: bool = True,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Count approved trips per pickup hour, dropping rows later than the watermark.

    Before a batch, the watermark is the greatest pickup of all earlier
    batches minus ``delay``; a row whose pickup is earlier is late.  Late rows
    are counted per file as a side output.  Each batch stores its greatest
    pickup so the next batch (also after a restart) can derive its watermark
    from committed batches only.
    """
    rules = taxi.trip_rules() if rules is None else rules

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        files = batch_files(batch)
        if not files:
            return
        bronze = batch_bronze(s, files, expected, "stream-0001", checksum=False)
        silver = bronze.where(Q.approved_filter(rules)).select("source_file", taxi.PICKUP)
        silver = silver.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            last = read_batches(s, f"{output_root}/batch_max", MAX_SCHEMA).where(F.col(BATCH_COL) < batch_id)
            prev_max, prev_batch = last.agg(F.max("max_pickup"), F.max(BATCH_COL)).first()
        except AnalysisException as e:
            if not is_missing(e):
                raise
            prev_max = prev_batch = None  # no batch has committed yet
        wm = s.range(1).select((F.lit(prev_max).cast("timestamp") - F.expr(f"INTERVAL {delay}")).alias("w")).first()[0] if prev_max else None
        pickup = F.col(taxi.PICKUP)
        late = pickup < F.lit(wm).cast("timestamp") if wm is not None else F.lit(False)
        flagged = silver.withColumn("__late", late)
        per_file = flagged.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if("__late").alias("late_rows"),
            F.min(F.when(F.col("__late"), pickup)).alias("earliest_late_pickup"),
        )
        window = F.window(pickup, "1 hour")
        hourly = (
            flagged.where(~F.col("__late"))
            .groupBy(window.alias("w"))
            .agg(F.count(F.lit(1)).alias("trips"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "trips")
        )
        batch_max = silver.agg(F.max(pickup)).first()[0]
        # Windows still open after the last batch go on counting; the rest is final and is not read again.
        counts = hourly
        if prev_batch is not None:
            still_open = read_batches(s, f"{output_root}/open", HOURLY_SCHEMA).where(F.col(BATCH_COL) == prev_batch)
            counts = counts.unionByName(still_open.drop(BATCH_COL))
        counts = counts.groupBy("window_start", "window_end").agg(F.sum("trips").cast("bigint").alias("trips"))
        counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
        # A window is emitted once, when the watermark passes its end: any later row for it would be late.
        maxima = [m for m in (prev_max, batch_max) if m is not None]
        new_wm = F.lit(max(maxima, default=None)).cast("timestamp") - F.expr(f"INTERVAL {delay}")
        passed = F.coalesce(F.col("window_end") <= new_wm, F.lit(False))
        write_batch(per_file, f"{output_root}/late_by_file", batch_id)
        write_batch(counts.where(passed), f"{output_root}/emitted", batch_id)
        write_batch(counts.where(~passed), f"{output_root}/open", batch_id)
        write_batch(s.createDataFrame([(batch_max,)], MAX_SCHEMA), f"{output_root}/batch_max", batch_id)
        counts.unpersist()
        silver.unpersist()

    return start(spark, watched_dir, checkpoint, handle, max_files_per_trigger, available_now, output_root)


def emitted_windows(spark: SparkSession, output_root: str) -> DataFrame:
    """Windows emitted so far, each once, when the watermark passed its end."""
    return read_batches(spark, f"{output_root}/emitted", HOURLY_SCHEMA).drop(BATCH_COL)


def hourly_windows(spark: SparkSession, output_root: str) -> DataFrame:
    """All hourly trip counts at the end of the input: windows emitted so far and those still open."""
    last = read_batches(spark, f"{output_root}/batch_max", MAX_SCHEMA).agg(F.max(BATCH_COL)).first()[0]
    still_open = read_batches(spark, f"{output_root}/open", HOURLY_SCHEMA).where(F.col(BATCH_COL) == last)
    return emitted_windows(spark, output_root).unionByName(still_open.drop(BATCH_COL))


def late_rows_by_file(spark: SparkSession, output_root: str) -> DataFrame:
    late = read_batches(spark, f"{output_root}/late_by_file", LATE_SCHEMA)
    return late.groupBy("source_file").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("late_rows").cast("bigint").alias("late_rows"),
        F.min("earliest_late_pickup").alias("earliest_late_pickup"),
    )


# -- daily summary maintained by upserts ----------------------------------------
DAILY_STATE = "daily_trip_summary_state"


def daily_upsert_stream(
    spark: SparkSession,
    watched_dir: str,
    expected: DataFrame,
    store: TableStore,
    checkpoint: str,
    rules: Sequence[Rule] | None = None,
    available_now: bool = True,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Merge each arriving file's approved rows into a table keyed by pickup date.

    The table keeps sums and counts per date, so an update adds the batch's
    partial sums to the date's row and a new date is inserted.  Each merge
    publishes a new version named by the batch id; a batch whose version is
    already current (a replay after restart) is skipped.
    """
    rules = taxi.trip_rules() if rules is None else rules

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        files = batch_files(batch)
        version = f"batch-{batch_id:010d}"
        if not files:
            return
        if store.exists(DAILY_STATE) and store.current_version(DAILY_STATE) >= version:
            return
        bronze = batch_bronze(s, files, expected, "stream-0001", checksum=False)
        day = F.to_date(taxi.PICKUP).alias("pickup_date")
        part = bronze.where(Q.approved_filter(rules)).groupBy(day).agg(
            F.count(F.lit(1)).alias("total_trips"),
            F.sum("total_amount").alias("sum_total_amount"),
            F.count("total_amount").alias("amount_rows"),
            F.sum("passenger_count").alias("sum_passengers"),
            F.count("passenger_count").alias("passenger_rows"),
        )
        merged = part
        if store.exists(DAILY_STATE):
            merged = store.read(DAILY_STATE).unionByName(part)
        merged = merged.groupBy("pickup_date").agg(
            *[F.sum(c).alias(c) for c in ["total_trips", "sum_total_amount", "amount_rows", "sum_passengers", "passenger_rows"]]
        )
        store.publish({DAILY_STATE: (merged.select(
            "pickup_date", F.col("total_trips").cast("bigint").alias("total_trips"), "sum_total_amount",
            F.col("amount_rows").cast("bigint").alias("amount_rows"), "sum_passengers",
            F.col("passenger_rows").cast("bigint").alias("passenger_rows"),
        ), ())}, version=version)

    return start(spark, watched_dir, checkpoint, handle, max_files_per_trigger, available_now, f"{store.root}/{DAILY_STATE}")


def daily_summary_table(store: TableStore) -> DataFrame:
    d = store.read(DAILY_STATE)
    return d.select(
        "pickup_date", "total_trips", "sum_total_amount",
        (F.col("sum_total_amount") / F.col("amount_rows")).alias("avg_total_amount"),
        (F.col("sum_passengers") / F.col("passenger_rows")).alias("avg_passenger_count"),
    )
