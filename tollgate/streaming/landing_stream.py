"""Structured Streaming over a landing folder: files are ingested as they land.

The source is Spark's file stream over the folder (``binaryFile`` format,
whose ``content`` column is never selected, so no bytes are read by the
source).  It tracks which files each micro-batch took in its checkpoint, so a
restarted query resumes after the last committed batch and never takes a file
twice.  Each micro-batch then runs the batch ingestion code on its files: the
audit checks, a scan per physical layout and the conform step, so files of
different layouts can land in the same stream.

Every sink write is keyed by the micro-batch id and uses dynamic partition
overwrite: if a batch is replayed after a failure, its output replaces the
earlier attempt's partitions instead of adding to them.  Together with the
source's checkpoint that gives exactly-once output per file.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tollgate.operators.conform import Contract, derive_partitions
from tollgate.plans import taxi
from tollgate.session import checkpointed, write_unsorted
from tollgate.sources import landing as L
from tollgate.sources.tables import checked_broadcast

BATCH_COL = "ingest_batch"


@dataclass(frozen=True)
class LandedFile:
    file_name: str
    path: str
    size: int
    landed_at: object


def file_arrivals(spark: SparkSession, watched_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream of newly landed files, oldest first: path, name, size and landing time."""
    src = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", "36500d")
        .load(watched_dir)
    )
    return src.select("path", "length", "modificationTime")


def batch_files(batch: DataFrame) -> list[LandedFile]:
    """The files of one micro-batch (at most ``maxFilesPerTrigger`` rows of metadata)."""
    rows = batch.orderBy("modificationTime", "path").collect()
    return [
        LandedFile(r["path"].rstrip("/").rsplit("/", 1)[-1], r["path"], int(r["length"]), r["modificationTime"])
        for r in rows
    ]


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Replace this micro-batch's partitions of the table at ``path``."""
    write_unsorted(df.sparkSession)
    (
        df.withColumn(BATCH_COL, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COL, *partition_by)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All micro-batch partitions of a table written with :func:`write_batch`."""
    return spark.read.schema(f"{schema}, {BATCH_COL} int").parquet(path)


def batch_bronze(
    spark: SparkSession,
    files: Sequence[LandedFile],
    expected: DataFrame,
    run_id: str,
    contract: Contract = taxi.TRIP_CONTRACT,
    checksum: bool = True,
    record: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Bronze rows for the files of one micro-batch.

    Only files the manifest lists are ingested; each gets one inventory row
    stamped with the run id and its landing time, which goes to ``record``.  ``ingestion_timestamp`` of
    a Bronze row is its file's landing time.  Jobs that keep no inventory
    rows leave out the ``checksum``, so files are not read in full for it.

    A listed file that can't be read is recorded and then stops the stream with an error, for Spark's file
    source never takes a name twice.  Once the file has come again whole, a restart repeats the batch and takes it in.
    """
    listing = spark.createDataFrame(
        [(f.file_name, f.path, f.size) for f in files], L.LISTING_SCHEMA
    )
    landed = spark.createDataFrame(
        [(f.file_name, f.landed_at) for f in files], "__lf string, landed_at timestamp"
    )
    names = [f.file_name for f in files]
    exp = expected.where(F.col("file_name").isin(names))
    checks = checkpointed(L.file_checks(listing, contract, checksum))
    inv = L.file_inventory(exp, checks, _Stamp(run_id))
    inv = inv.join(F.broadcast(landed), inv["file_name"] == landed["__lf"]).select(
        *[F.col("landed_at").alias("ingestion_timestamp") if c == "ingestion_timestamp" else F.col(c) for c in inv.columns]
    )
    if record is not None:
        record(inv)
    names_listed = checked_broadcast(exp.select("file_name").distinct())
    ok_files = L.readable_files(checks.join(names_listed, "file_name", "left_semi"))
    if not ok_files:
        return spark.createDataFrame([], _bronze_schema())
    rows = L.scan_by_layout(spark, ok_files, contract)
    urls = checked_broadcast(exp.select(F.col("file_name").alias("__f"), "source_url"))
    j = rows.join(urls, rows["source_file"] == urls["__f"]).join(F.broadcast(landed), F.col("source_file") == F.col("__lf"))
    bronze = j.select(
        *contract.names,
        "source_file",
        "source_url",
        F.lit(run_id).alias("ingestion_run_id"),
        F.col("landed_at").alias("ingestion_timestamp"),
    )
    return derive_partitions(bronze, taxi.PICKUP).select(*taxi.BRONZE_COLUMNS)


class _Stamp:
    """Run identity whose time is replaced per file by the landing time."""

    def __init__(self, run_id: str):
        self.run_id = run_id

    def time_column(self):
        return F.lit(None).cast("timestamp")


def _bronze_schema() -> str:
    return (
        "VendorID bigint, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, "
        "passenger_count double, total_amount double, source_file string, source_url string, "
        "ingestion_run_id string, ingestion_timestamp timestamp, pickup_year int, pickup_month int"
    )


BRONZE_SCHEMA = _bronze_schema()
INVENTORY_SCHEMA = (
    "ingestion_run_id string, ingestion_timestamp timestamp, reference_month int, file_name string, "
    "source_url string, status string, file_size_bytes bigint, sha256_checksum string, error_message string"
)


class ForeignOutputError(RuntimeError):
    """The output was written under another checkpoint, or its checkpoint is gone."""


def claim_output(spark: SparkSession, output: str, checkpoint: str) -> None:
    """Tie a stream's output to its checkpoint.

    Output is keyed by micro-batch number, and a new checkpoint counts from 0 again:
    its batches would replace or skip what the earlier stream wrote.  So the first start
    notes the checkpoint beside the output, and later starts must continue it.
    """
    checkpoint = checkpoint.rstrip("/")
    note = f"{output.rstrip('/')}/_checkpoint"
    fs, folder = L.filesystem(checkpoint)
    begun = fs.get_file_info(f"{folder}/commits").type != L.pafs.FileType.NotFound
    try:
        owner = spark.read.schema("checkpoint string").parquet(note).first()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        spark.createDataFrame([(checkpoint,)], "checkpoint string").coalesce(1).write.parquet(note)
        return
    if owner["checkpoint"] != checkpoint:
        raise ForeignOutputError(f"{output} belongs to the stream with checkpoint {owner['checkpoint']}; continue that one or choose a new output")
    fs, folder = L.filesystem(output.rstrip("/"))
    written = [i for i in fs.get_file_info(L.pafs.FileSelector(folder)) if i.base_name != "_checkpoint"]
    if written and not begun:
        raise ForeignOutputError(f"{output} holds data but its checkpoint {checkpoint} is gone; choose a new output")


def start(
    spark: SparkSession,
    watched_dir: str,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    output: str | None = None,
) -> StreamingQuery:
    """Start a file-arrival stream whose micro-batches go to ``handle(batch, id)``.

    With ``output``, the folder it writes to, a stream that would not continue
    that output's own checkpoint is refused (see :func:`claim_output`).
    """
    if output is not None:
        claim_output(spark, output, checkpoint)
    w = file_arrivals(spark, watched_dir, max_files_per_trigger).writeStream.foreachBatch(handle).option(
        "checkpointLocation", checkpoint
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def bronze_stream(
    spark: SparkSession,
    watched_dir: str,
    expected: DataFrame,
    output_root: str,
    checkpoint: str,
    run_id: str = "stream-0001",
    available_now: bool = True,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Ingest landed files into Bronze (and the inventory) as they arrive.

    Each micro-batch takes up to ``max_files_per_trigger`` files, oldest first.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = batch_files(batch)
        if not files:
            return
        log = partial(write_batch, path=f"{output_root}/inventory", batch_id=batch_id)
        bronze = batch_bronze(batch.sparkSession, files, expected, run_id, record=log)
        write_batch(bronze, f"{output_root}/bronze", batch_id, taxi.PARTITION_COLUMNS)

    return start(spark, watched_dir, checkpoint, handle, max_files_per_trigger, available_now, output_root)


def read_stream_bronze(spark: SparkSession, output_root: str) -> DataFrame:
    return read_batches(spark, f"{output_root}/bronze", BRONZE_SCHEMA).select(*taxi.BRONZE_COLUMNS)


def read_stream_inventory(spark: SparkSession, output_root: str) -> DataFrame:
    return read_batches(spark, f"{output_root}/inventory", INVENTORY_SCHEMA).drop(BATCH_COL)
