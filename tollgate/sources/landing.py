"""The landing zone: expected files, what has landed, checksums and footer checks.

Listing a directory is metadata (names and sizes) and happens once on the
Spark driver through pyarrow's filesystem layer, which speaks to local,
HDFS and object stores alike.  File *contents* never leave the executors:
hashing and footer reading run inside ``mapInPandas`` tasks, one file per
task, streaming each file in fixed-size chunks, so a file of any size (and a
zero-byte file, which Spark's ``binaryFile`` source skips) is handled in
bounded memory.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import conform as _conform
from tollgate.operators.conform import Contract, RunStamp, resolve_columns

# The file checks run inside Python tasks.  Their code travels with the task
# (pickled by value), so executors need pandas and pyarrow but not this
# package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(_conform)

CHUNK_BYTES = 8 * 1024 * 1024

LISTING_SCHEMA = "file_name string, path string, file_size_bytes bigint"
CHECKSUM_SCHEMA = "file_name string, path string, file_size_bytes bigint, sha256_checksum string"
FOOTER_SCHEMA = (
    "file_name string, path string, readable boolean, error_message string, "
    "contract_column string, source_column string, source_type string"
)


def filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """Filesystem and path for a plain local path, a ``file:`` URI or any other URI."""
    if uri.startswith("file:"):
        path = uri[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return pafs.LocalFileSystem(), path
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)


def expand_periods(
    spark: SparkSession, year: int, months: Sequence[int], name_template: str, url_prefix: str
) -> DataFrame:
    """Expected files of a year's months: ``(reference_month, file_name, source_url)``.

    ``name_template`` is a ``format_string`` pattern taking year and month.
    """
    base = spark.createDataFrame([(m,) for m in months], "reference_month int")
    name = F.format_string(name_template, F.lit(year), F.col("reference_month"))
    return base.select("reference_month", name.alias("file_name"), F.concat(F.lit(url_prefix), name).alias("source_url"))


def list_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Files directly inside ``landing_dir`` (hidden ``.``/``_`` names skipped).

    Returns ``(file_name, path, file_size_bytes)``; a missing folder lists as empty.
    """
    fs, root = filesystem(landing_dir)
    info = fs.get_file_info(pafs.FileSelector(root, allow_not_found=True, recursive=False))
    rows = [
        (i.base_name, f"{landing_dir.rstrip('/')}/{i.base_name}", int(i.size))
        for i in info
        if i.type == pafs.FileType.File and not i.base_name.startswith((".", "_"))
    ]
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def landing_reconcile(expected: DataFrame, listing: DataFrame) -> DataFrame:
    """One row per expected file with ``present``: a file of exactly that name landed."""
    names = listing.select(F.col("file_name").alias("__name")).distinct()
    j = expected.join(names, expected["file_name"] == names["__name"], "left")
    return j.select("reference_month", "file_name", "source_url", F.col("__name").isNotNull().alias("present"))


def _sha256(fs: pafs.FileSystem, p: str) -> tuple[str, int]:
    """Hex SHA-256 and byte count of one file, read in fixed-size chunks."""
    h = hashlib.sha256()
    size = 0
    with fs.open_input_stream(p) as f:
        while True:
            chunk = f.read(CHUNK_BYTES)
            if not chunk:
                break
            size += len(chunk)
            h.update(chunk)
    return h.hexdigest(), size


def _hash_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        digests, sizes = [], []
        for path in pdf["path"]:
            digest, size = _sha256(*filesystem(path))
            digests.append(digest)
            sizes.append(size)
        yield pd.DataFrame(
            {"file_name": pdf["file_name"], "path": pdf["path"], "file_size_bytes": sizes, "sha256_checksum": digests}
        )


def _one_file_per_task(listing: DataFrame) -> DataFrame:
    """Spread listed files over tasks, one file per task up to four tasks per core.

    Beyond that bound (landing zones of many small files) each task takes a
    contiguous range of paths, so the task count stays proportional to the
    cluster, not to the number of files.
    """
    files = listing.count()
    cap = 4 * listing.sparkSession.sparkContext.defaultParallelism
    return listing.repartitionByRange(max(1, min(files, cap)), "path")


def file_checksums(listing: DataFrame) -> DataFrame:
    """Byte size and lower-case hex SHA-256 of every listed file, hashed on executors."""
    return _one_file_per_task(listing).mapInPandas(_hash_files, CHECKSUM_SCHEMA)


_SPARK_TYPE_NAMES = {
    pa.int8(): "tinyint", pa.int16(): "smallint", pa.int32(): "int", pa.int64(): "bigint",
    pa.uint8(): "smallint", pa.uint16(): "int", pa.uint32(): "bigint",
    pa.float32(): "float", pa.float64(): "double", pa.bool_(): "boolean",
    pa.string(): "string", pa.large_string(): "string", pa.binary(): "binary", pa.large_binary(): "binary",
    pa.date32(): "date",
}


def spark_type_name(t: pa.DataType) -> str:
    """Short Spark SQL name of the type Spark reads for an Arrow/Parquet column."""
    if t in _SPARK_TYPE_NAMES:
        return _SPARK_TYPE_NAMES[t]
    if pa.types.is_timestamp(t):
        # The old 96-bit times show as nanoseconds without a zone; Spark reads them as instants.
        return "timestamp" if t.tz is not None or t.unit == "ns" else "timestamp_ntz"
    if pa.types.is_decimal(t):
        return f"decimal({t.precision},{t.scale})"
    return str(t)


def _read_footer(fs: pafs.FileSystem, p: str, contract_names: Sequence[str]):
    """(readable, error, [(contract column, source column, source type)]) of one file."""
    import pyarrow.parquet as pq

    try:
        with fs.open_input_file(p) as f:
            schema = pq.read_schema(f)
    except Exception as e:  # any unreadable file becomes an ERROR row
        msg = f"{type(e).__name__}: {e}".strip()
        return False, msg, [(c, None, None) for c in contract_names]
    found = resolve_columns(schema.names, contract_names)
    missing = [c for c, src in found.items() if src is None]
    err = f"missing contract columns: {', '.join(missing)}" if missing else None
    cols = [(c, found[c], spark_type_name(schema.field(found[c]).type) if found[c] else None) for c in contract_names]
    return not missing, err, cols


def _footer_reader(contract_names: Sequence[str]):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for name, path in zip(pdf["file_name"], pdf["path"]):
                fs, p = filesystem(path)
                ok, err, cols = _read_footer(fs, p, contract_names)
                out.extend((name, path, ok, err, c, src, typ) for c, src, typ in cols)
            yield pd.DataFrame(
                out,
                columns=["file_name", "path", "readable", "error_message", "contract_column", "source_column", "source_type"],
            )

    return read


def inspect_footers(listing: DataFrame, contract: Contract) -> DataFrame:
    """Per file and contract column: how the column was found in the Parquet footer.

    ``readable`` is true when the footer reads and every contract column
    resolves by name regardless of case; otherwise ``error_message`` says why.
    """
    return _one_file_per_task(listing).mapInPandas(_footer_reader(contract.names), FOOTER_SCHEMA)


def schema_drift_report(footers: DataFrame, contract: Contract) -> DataFrame:
    """Per landed file and contract column: source name and type, and whether a cast is needed."""
    types = footers.sparkSession.createDataFrame(list(contract.columns), "contract_column string, contract_type string")
    j = footers.join(F.broadcast(types), "contract_column")
    return j.select(
        "file_name", "contract_column", "source_column", "source_type", "contract_type",
        F.when(F.col("source_type").isNotNull(), F.col("source_type") != F.col("contract_type")).alias("cast_needed"),
    )


CHECKS_SCHEMA = (
    "file_name string, path string, file_size_bytes bigint, sha256_checksum string, "
    "readable boolean, error_message string, layout string"
)


def _checker(contract_names: Sequence[str], checksum: bool):
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for name, path in zip(pdf["file_name"], pdf["path"]):
                fs, p = filesystem(path)
                digest, size = _sha256(fs, p) if checksum else (None, fs.get_file_info(p).size)
                ok, err, cols = _read_footer(fs, p, contract_names)
                layout = ";".join(f"{c}={src}:{typ}" for c, src, typ in cols)
                out.append((name, path, size, digest, ok, err, layout))
            yield pd.DataFrame(out, columns=["file_name", "path", "file_size_bytes", "sha256_checksum", "readable", "error_message", "layout"])

    return check


def file_checks(listing: DataFrame, contract: Contract, checksum: bool = True) -> DataFrame:
    """One row per landed file, from one task per file that opens it once.

    Size, SHA-256 (streamed in chunks), whether the footer reads and resolves
    every contract column, the error if not, and a layout key (source name
    and type per contract column) that groups files for scanning.  Without
    ``checksum`` only the footers are read.
    """
    return _one_file_per_task(listing).mapInPandas(_checker(contract.names, checksum), CHECKS_SCHEMA)


class UnreadableFileError(RuntimeError):
    """A landed file that should be taken in can't be read."""


def readable_files(checks: DataFrame) -> list[tuple[str, str]]:
    """Path and layout key of every checked file, as :func:`scan_by_layout` takes them; an unreadable one is an error."""
    rows = checks.select("file_name", "path", "layout", "readable", "error_message").collect()
    failed = [f"{r['file_name']} ({(r['error_message'] or '').splitlines()[:1]})" for r in rows if not r["readable"]]
    if failed:
        raise UnreadableFileError(f"can't read {', '.join(sorted(failed))}")
    return [(r["path"], str(r["layout"])) for r in rows]


def file_inventory(expected: DataFrame, checks: DataFrame, run: RunStamp) -> DataFrame:
    """One audit row per expected file: SUCCESS, or ERROR with a message.

    Size and checksum are taken whenever the file exists, even if its footer
    cannot be read; a file that never landed has nulls and a message.
    """
    c = checks.select(
        F.col("file_name").alias("__name"), "file_size_bytes", "sha256_checksum", "readable", "error_message"
    )
    j = expected.join(c, expected["file_name"] == c["__name"], "left")
    present = F.col("__name").isNotNull()
    ok = present & F.coalesce(F.col("readable"), F.lit(False))
    message = F.when(~present, F.lit("file not found in the landing zone")).when(
        ~ok, F.coalesce(F.col("error_message"), F.lit("file could not be read"))
    )
    return j.select(
        F.lit(run.run_id).alias("ingestion_run_id"),
        run.time_column().alias("ingestion_timestamp"),
        F.col("reference_month").cast("int").alias("reference_month"),
        "file_name",
        "source_url",
        F.when(ok, F.lit("SUCCESS")).otherwise(F.lit("ERROR")).alias("status"),
        F.col("file_size_bytes").cast("bigint").alias("file_size_bytes"),
        "sha256_checksum",
        message.alias("error_message"),
    )


def scan_by_layout(
    spark: SparkSession, files: Sequence[tuple[str, str]], contract: Contract, safe_cast: bool = False
) -> DataFrame:
    """Read landed files, one scan per distinct physical layout, conformed and unioned.

    ``files`` are ``(path, layout_key)`` pairs.  Each scan reads its files with
    their own schema; the file name comes from the scan's ``_metadata``.  With
    ``safe_cast`` a value that does not cast becomes null (and then fails the
    null rules) instead of failing the job.
    """
    from tollgate.operators.conform import conform_schema, union_by_name

    groups: dict[str, list[str]] = {}
    for path, key in files:
        groups.setdefault(key, []).append(path)
    frames = []
    for paths in groups.values():
        df = spark.read.parquet(*paths)
        frames.append(
            conform_schema(
                df.withColumn("source_file", F.col("_metadata.file_name")), contract, keep=["source_file"], safe_cast=safe_cast
            )
        )
    return union_by_name(frames)
