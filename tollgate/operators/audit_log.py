"""Views over the append-only ingestion audit log (one row per run and expected file).

The log may hold exact repeats (a run appended twice) and is not in time
order.  Every view here is either an aggregate with partial aggregation or a
window partitioned by file over distinct rows; all tolerate repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUCCESS = "SUCCESS"
ERROR = "ERROR"

INVENTORY_COLUMNS = [
    "ingestion_run_id",
    "ingestion_timestamp",
    "reference_month",
    "file_name",
    "source_url",
    "status",
    "file_size_bytes",
    "sha256_checksum",
    "error_message",
]


def latest_file_status(log: DataFrame) -> DataFrame:
    """Most recent audit row per file, by (timestamp, run id), and its last success time.

    ``max`` over a struct compares field by field, so the newest row is found
    by one partially aggregated ``groupBy`` without sorting the log.
    """
    latest = F.max(
        F.struct(
            "ingestion_timestamp", "ingestion_run_id", "reference_month", "status",
            F.col("file_size_bytes").cast("bigint").alias("file_size_bytes"), "sha256_checksum",
        )
    )
    agg = log.groupBy("file_name").agg(
        latest.alias("l"),
        F.max(F.when(F.col("status") == SUCCESS, F.col("ingestion_timestamp"))).alias("last_success_timestamp"),
    )
    return agg.select(
        "file_name", "l.reference_month", "l.ingestion_run_id", "l.ingestion_timestamp", "l.status",
        "l.file_size_bytes", "l.sha256_checksum", "last_success_timestamp",
    )


def checksum_drift(log: DataFrame) -> DataFrame:
    """Successful rows whose checksum differs from the file's previous successful row."""
    ok = (
        log.where((F.col("status") == SUCCESS) & F.col("sha256_checksum").isNotNull())
        .select("file_name", "ingestion_run_id", "ingestion_timestamp", "sha256_checksum",
                F.col("file_size_bytes").cast("bigint").alias("file_size_bytes"))
        .distinct()
    )
    w = Window.partitionBy("file_name").orderBy("ingestion_timestamp", "ingestion_run_id")
    prev = ok.select(
        "*",
        F.lag("ingestion_run_id").over(w).alias("previous_run_id"),
        F.lag("ingestion_timestamp").over(w).alias("previous_timestamp"),
        F.lag("sha256_checksum").over(w).alias("previous_checksum"),
        F.lag("file_size_bytes").over(w).alias("previous_size"),
    )
    changed = prev.where(F.col("previous_run_id").isNotNull() & (F.col("sha256_checksum") != F.col("previous_checksum")))
    return changed.select(
        "file_name", "previous_run_id", "previous_timestamp", "previous_checksum", "previous_size",
        "ingestion_run_id", "ingestion_timestamp", "sha256_checksum", "file_size_bytes",
    )


def error_head(message: str = "error_message"):
    """First line of a message, surrounding white space removed; null stays null."""
    first = F.regexp_extract(F.col(message), r"^[^\r\n]*", 0)
    return F.when(F.col(message).isNotNull(), F.regexp_replace(first, r"^\s+|\s+$", ""))


def error_message_digest(log: DataFrame) -> DataFrame:
    errors = log.where(F.col("status") == ERROR)
    return errors.groupBy(error_head().alias("error_head")).agg(
        F.countDistinct("ingestion_run_id").alias("runs"),
        F.countDistinct("file_name").alias("files"),
        F.min("ingestion_timestamp").alias("first_seen"),
        F.max("ingestion_timestamp").alias("last_seen"),
    )


def run_gate_history(log: DataFrame) -> DataFrame:
    """The completeness gate applied to every run: did all its files succeed?"""
    agg = log.groupBy("ingestion_run_id").agg(
        F.max("ingestion_timestamp").alias("ingestion_timestamp"),
        F.countDistinct("file_name").alias("expected_files"),
        F.countDistinct(F.when(F.col("status") == SUCCESS, F.col("file_name"))).alias("succeeded_files"),
    )
    return agg.withColumn("complete", F.col("succeeded_files") == F.col("expected_files"))


def file_versions_by_day(expected: DataFrame, log: DataFrame) -> DataFrame:
    """For every file and day: what the log knew by the end of that day, and which version the published tables were made from.

    The newest rows of each day are carried on to later days; no row is compared with all earlier ones.  Only a run in which every file
    succeeded publishes.  ``waiting``: good content of the file is not published yet.
    """
    day = F.to_date("ingestion_timestamp").alias("as_of_date")
    runs = run_gate_history(log).where("complete").groupBy(day).agg(F.max(F.struct("ingestion_timestamp", "ingestion_run_id")).alias("published"))
    span = log.agg(F.min(F.to_date("ingestion_timestamp")).alias("first"), F.max(F.to_date("ingestion_timestamp")).alias("last"))
    days = span.where(F.col("first").isNotNull()).select(F.explode(F.sequence("first", "last")).alias("as_of_date"))
    good = (F.col("status") == SUCCESS) & F.col("sha256_checksum").isNotNull()
    newest = log.groupBy("file_name", day).agg(
        F.max(F.struct("ingestion_timestamp", "ingestion_run_id", "status")).alias("last"),
        F.max(F.when(good, F.struct("ingestion_timestamp", "ingestion_run_id", "sha256_checksum"))).alias("good"),
    )
    # Days are few, and files one row each: the calendar is their product.
    calendar = days.join(runs, "as_of_date", "left").crossJoin(F.broadcast(expected.select("file_name").distinct()))
    so_far = Window.partitionBy("file_name").orderBy("as_of_date")
    known = calendar.join(newest, ["file_name", "as_of_date"], "left").select(
        "file_name", "as_of_date", *[F.max(c).over(so_far).alias(c) for c in ("last", "good", "published")]
    ).withColumn("published_run_id", F.col("published.ingestion_run_id"))
    content = log.groupBy("file_name", F.col("ingestion_run_id").alias("published_run_id")).agg(F.max("sha256_checksum").alias("published_checksum"))
    current = F.col("good.sha256_checksum").eqNullSafe(F.col("published_checksum"))
    return known.join(content, ["file_name", "published_run_id"], "left").select(
        "as_of_date", "file_name", F.col("last.status").alias("last_status"), F.col("good.ingestion_run_id").alias("good_run_id"),
        F.col("good.sha256_checksum").alias("good_checksum"), "published_run_id", "published_checksum",
        (F.col("good").isNotNull() & ~current).alias("waiting"),
    )


def run_outcomes_by_day(log: DataFrame) -> DataFrame:
    runs = run_gate_history(log)
    return runs.groupBy(F.to_date("ingestion_timestamp").alias("run_date")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if("complete").alias("complete_runs"),
        F.sum(F.col("expected_files") - F.col("succeeded_files")).cast("bigint").alias("failed_files"),
    )


def gate(inventory: DataFrame) -> DataFrame:
    """Expected, succeeded and complete for one run's inventory rows (one row)."""
    agg = inventory.agg(
        F.countDistinct("file_name").alias("expected"),
        F.countDistinct(F.when(F.col("status") == SUCCESS, F.col("file_name"))).alias("succeeded"),
    )
    return agg.withColumn("complete", F.col("expected") == F.col("succeeded"))


def merge_new_runs(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """New inventory rows whose (run, file) pair is not yet in ``history``.

    Appending exactly these rows makes re-merging the same run a no-op.  The
    anti-join is keyed by (run, file), which spreads evenly: no run or file
    dominates the log.
    """
    keys = history.select("ingestion_run_id", "file_name").distinct()
    fresh = new_rows.dropDuplicates(["ingestion_run_id", "file_name"])
    return fresh.join(keys, ["ingestion_run_id", "file_name"], "left_anti").select(*INVENTORY_COLUMNS)


def latest_recorded_checksum(log: DataFrame) -> DataFrame:
    """Per file: checksum of its latest successful row that recorded one."""
    ok = log.where((F.col("status") == SUCCESS) & F.col("sha256_checksum").isNotNull())
    latest = ok.groupBy("file_name").agg(
        F.max(F.struct("ingestion_timestamp", "ingestion_run_id", "sha256_checksum")).alias("l")
    )
    return latest.select("file_name", F.col("l.sha256_checksum").alias("recorded_checksum"))


def checksum_verification(expected: DataFrame, current: DataFrame, log: DataFrame) -> DataFrame:
    """Per expected file: recorded against current checksum; ``matches`` null if either is missing."""
    cur = current.select(F.col("file_name").alias("__c"), F.col("sha256_checksum").alias("current_checksum"))
    rec = latest_recorded_checksum(log).withColumnRenamed("file_name", "__r")
    j = expected.select("file_name").join(cur, F.col("file_name") == F.col("__c"), "left").join(
        rec, F.col("file_name") == F.col("__r"), "left"
    )
    both = F.col("recorded_checksum").isNotNull() & F.col("current_checksum").isNotNull()
    return j.select(
        "file_name", "recorded_checksum", "current_checksum",
        F.when(both, F.col("recorded_checksum") == F.col("current_checksum")).alias("matches"),
    )
