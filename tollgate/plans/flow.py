"""The trip flow's layers derived straight from the landed-row tables.

``trip_records`` and ``trip_records_legacy`` hold every landed trip row with
the name of the file it landed in, so Bronze, the validated rows and Silver
can be derived from them with one narrow plan each: conform both layouts by
name, keep rows of listed files (a join with the small, size-checked
manifest, broadcast), stamp lineage and evaluate the rules.  No step shuffles
trip rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.rules import Rule
from tollgate.operators.conform import (
    Contract,
    RunStamp,
    conform_schema,
    derive_partitions,
    stamp_lineage,
    stamp_quality_run,
    union_by_name,
)
from tollgate.operators.quality import approved_filter, validate
from tollgate.plans import taxi
from tollgate.session import use_utc
from tollgate.sources.tables import TRIP_TABLES, checked_broadcast, read_table


def landed_rows(
    spark: SparkSession, tables_dir: str, contract: Contract = taxi.TRIP_CONTRACT, only: Column | None = None
) -> DataFrame:
    """Rows of both trip tables conformed to ``contract``, with ``landed_file`` in front.

    ``only`` filters the stored rows; it may use Spark's ``_metadata`` of their files.
    """
    use_utc(spark)
    frames = [
        conform_schema(read_table(spark, tables_dir, t).where(F.lit(True) if only is None else only), contract, keep=["landed_file"])
        for t in TRIP_TABLES
    ]
    return union_by_name(frames)


def manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_manifest")


def listed(rows: DataFrame, manifest_df: DataFrame, file_col: str = "landed_file") -> DataFrame:
    """Keep rows of files the manifest lists and attach each file's URL.

    The manifest has one row per expected file; it is broadcast after a size
    check, so the trip side is never shuffled.
    """
    m = checked_broadcast(
        manifest_df.select(F.col("file_name").alias("__file"), F.col("source_url"))
    )
    joined = rows.join(m, rows[file_col] == m["__file"], "inner")
    data = [c for c in rows.columns if c != file_col]
    return joined.select(*data, F.col(file_col).alias("source_file"), "source_url")


def bronze_rows(
    spark: SparkSession, tables_dir: str, run: RunStamp = taxi.INGEST_RUN, only: Column | None = None
) -> DataFrame:
    """Bronze: the five contract columns, lineage and pickup partitions."""
    rows = listed(landed_rows(spark, tables_dir, only=only), manifest(spark, tables_dir))
    return derive_partitions(stamp_lineage(rows, run), taxi.PICKUP)


def validated_rows(
    spark: SparkSession,
    tables_dir: str,
    rules: Sequence[Rule] | None = None,
    quality_run: RunStamp = taxi.QUALITY_RUN,
) -> DataFrame:
    """Bronze rows with reasons, status and the quality run (fifteen columns)."""
    rules = taxi.trip_rules() if rules is None else rules
    return stamp_quality_run(validate(bronze_rows(spark, tables_dir), rules), quality_run)


def silver_from_bronze(
    bronze: DataFrame,
    rules: Sequence[Rule] | None = None,
    quality_run: RunStamp = taxi.QUALITY_RUN,
) -> DataFrame:
    rules = taxi.trip_rules() if rules is None else rules
    approved = bronze.where(approved_filter(rules))
    return stamp_quality_run(approved, quality_run, before=taxi.PARTITION_COLUMNS).select(
        *taxi.SILVER_COLUMNS
    )


def silver_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver: Bronze rows violating no rule, in the thirteen-column layout."""
    return silver_from_bronze(bronze_rows(spark, tables_dir))


def approved_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All nineteen trip columns of listed-file rows that pass every rule."""
    rows = listed(landed_rows(spark, tables_dir, taxi.RAW_TRIP_CONTRACT), manifest(spark, tables_dir))
    return rows.where(approved_filter(taxi.trip_rules()))
