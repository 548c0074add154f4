"""Reports on landed rows and Bronze layout: conformance, repeats, nulls, stray rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.functions.time import month_label
from tollgate.operators import profiling as P
from tollgate.operators.conform import Contract, derive_partitions, stamp_lineage
from tollgate.operators.quality import approved_filter
from tollgate.plans import taxi
from tollgate.plans.flow import bronze_rows, landed_rows, listed, manifest
from tollgate.sources.tables import checked_broadcast, read_table


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed rows (listed or not) in the five-column contract, with their file."""
    return landed_rows(spark, tables_dir)


def null_profile_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of all nineteen trip columns per landed file."""
    rows = landed_rows(spark, tables_dir, taxi.RAW_WALL_TIME_CONTRACT)
    return P.null_profile(rows, "landed_file", taxi.RAW_TRIP_CONTRACT.names)


def repeated_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct rows, repeats and the largest copy count per landed file."""
    rows = landed_rows(spark, tables_dir, taxi.RAW_WALL_TIME_CONTRACT)
    return P.repeated_row_report(rows, "landed_file", taxi.RAW_TRIP_CONTRACT.names)


def deduplicated_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze with one row per distinct raw row of each listed file."""
    files = manifest(spark, tables_dir)
    names = checked_broadcast(files.select(F.col("file_name").alias("landed_file")))
    raw = landed_rows(spark, tables_dir, taxi.RAW_TRIP_CONTRACT).join(names, "landed_file", "left_semi")
    # The URL joins after the repeats are gone: every column is a key then, so Spark need not sort.
    five = listed(raw.distinct(), files).select(*taxi.TRIP_CONTRACT.names, "source_file", "source_url")
    return derive_partitions(stamp_lineage(five, taxi.INGEST_RUN), taxi.PICKUP)


def monthly_amount_dedup_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trips and mean amount with and without repeated deliveries.

    One pass: raw rows of listed files are grouped into identical classes
    (keyed by the whole row, so no key is hot) with their copy count; a class
    passes or fails the rules as a whole.  Per month, Silver counts every copy
    and deduplicated Silver counts each class once.
    """
    raw = listed(landed_rows(spark, tables_dir, taxi.RAW_TRIP_CONTRACT), manifest(spark, tables_dir))
    classes = raw.groupBy("source_file", *taxi.RAW_TRIP_CONTRACT.names).agg(F.count(F.lit(1)).alias("copies"))
    approved = classes.where(approved_filter(taxi.trip_rules()))
    per_month = approved.groupBy(month_label(taxi.PICKUP).alias("reference_month")).agg(
        F.sum("copies").cast("bigint").alias("total_trips"),
        (F.sum(F.col("total_amount") * F.col("copies")) / F.sum("copies")).alias("avg_total_amount"),
        F.count(F.lit(1)).alias("dedup_trips"),
        F.avg("total_amount").alias("dedup_avg_total_amount"),
    )
    return per_month.select(
        "reference_month", "total_trips", "avg_total_amount", "dedup_trips", "dedup_avg_total_amount",
        (F.col("total_trips") - F.col("dedup_trips")).cast("bigint").alias("removed_trips"),
    )


def late_arrival_trips(spark: SparkSession, tables_dir: str, year: int = 2023) -> DataFrame:
    """Per expected file: rows whose pickup falls before, in or after the file's month."""
    rows = landed_rows(spark, tables_dir, Contract((("tpep_pickup_datetime", "timestamp"),)))
    m = manifest(spark, tables_dir).select(
        "reference_month", "file_name",
        F.make_timestamp(F.lit(year), "reference_month", F.lit(1), F.lit(0), F.lit(0), F.lit(0)).alias("m_start"),
    ).withColumn("m_end", F.add_months("m_start", 1).cast("timestamp"))
    mb = checked_broadcast(m)
    joined = rows.join(mb, rows["landed_file"] == mb["file_name"], "inner")
    flags = P.pickup_position(F.col(taxi.PICKUP), F.col("m_start"), F.col("m_end"))
    counts = joined.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(c).alias(n) for n, c in flags.items()]
    )
    # counts has at most one row per expected file: broadcast it into the manifest join.
    out = m.select("reference_month", "file_name").join(F.broadcast(counts), "file_name", "left")
    return out.select(
        "reference_month", "file_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["rows", *flags]],
    )


def unlisted_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files the manifest does not expect, with row count and pickup range."""
    rows = landed_rows(spark, tables_dir, Contract((("tpep_pickup_datetime", "timestamp_ntz"),)))
    m = checked_broadcast(manifest(spark, tables_dir).select(F.col("file_name")))
    unlisted = rows.join(m, rows["landed_file"] == m["file_name"], "left_anti")
    return unlisted.groupBy("landed_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(taxi.PICKUP).alias("min_pickup"),
        F.max(taxi.PICKUP).alias("max_pickup"),
    )


def partition_layout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows per (pickup_year, pickup_month), including the null pair."""
    return bronze_rows(spark, tables_dir).groupBy(*taxi.PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("records")
    )


def volume_change_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows per expected file against the previous month's file."""
    counts = bronze_rows(spark, tables_dir).groupBy("source_file").agg(F.count(F.lit(1)).alias("records"))
    m = manifest(spark, tables_dir).select("reference_month", "file_name")
    # counts has one row per listed file present in Bronze.
    per_file = m.join(F.broadcast(counts), m["file_name"] == counts["source_file"], "left").select(
        "reference_month", "file_name", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")
    )
    # One row per expected file: the window's single partition is the manifest.
    w = Window.orderBy("reference_month")
    prev = F.lag("records").over(w)
    out = per_file.select("reference_month", "file_name", "records", prev.alias("previous_records"))
    change = F.when(F.col("previous_records") != 0, (F.col("records") - F.col("previous_records")) / F.col("previous_records"))
    return out.select(
        "reference_month", "file_name", "records", "previous_records",
        change.alias("change_fraction"),
        F.coalesce(change < -0.2, F.lit(False)).alias("drop_alert"),
    )


def landing_delay_by_file(spark: SparkSession, tables_dir: str, year: int = 2023) -> DataFrame:
    """Per expected file: when it landed and how long after the end of its month.

    ``landed_at`` is the earliest landing time recorded for the file's rows;
    ``delay_hours`` counts from the first instant of the following month.
    Files that never landed keep null times.
    """
    frames = [
        read_table(spark, tables_dir, t).groupBy("landed_file").agg(F.min("landed_at").alias("landed_at"))
        for t in ("trip_records", "trip_records_legacy")
    ]
    landed = frames[0].unionByName(frames[1]).groupBy("landed_file").agg(F.min("landed_at").alias("landed_at"))
    m = manifest(spark, tables_dir).select(
        "reference_month", "file_name",
        F.add_months(F.make_date(F.lit(year), "reference_month", F.lit(1)), 1).cast("timestamp").alias("month_end"),
    )
    # One row per landed file on the right: bounded by the files in the landing zone.
    j = m.join(F.broadcast(landed), m["file_name"] == landed["landed_file"], "left")
    return j.select(
        "reference_month", "file_name", "landed_at",
        ((F.unix_seconds("landed_at") - F.unix_seconds("month_end")) / F.lit(3600.0)).alias("delay_hours"),
    )
