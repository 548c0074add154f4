"""Zone-level views of approved trips, joined to the zone lookup.

Pickup zone 161 alone can hold a tenth of all trips (and a hot key may hold a
third).  Every join here is against the zone lookup, which has one row per
zone; it is broadcast after a size check so the skewed trip side is never
shuffled by zone.  Aggregates by zone are partially aggregated per task, so a
hot zone costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.functions.time import duration_micros, month_label
from tollgate.operators.graph import flow_rank
from tollgate.plans import taxi
from tollgate.plans.flow import approved_raw_rows
from tollgate.session import new_work_dir
from tollgate.sinks.store import TableStore
from tollgate.sources.tables import checked_broadcast, read_table


def zone_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "zone_lookup")


def _with_pickup_zone(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    trips = approved_raw_rows(spark, tables_dir)
    z = checked_broadcast(zone_lookup(spark, tables_dir).select(F.col("location_id").alias("__loc"), *cols))
    return trips.join(z, trips["PULocationID"] == z["__loc"], "left")


def trips_by_pickup_borough_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = _with_pickup_zone(spark, tables_dir, "borough")
    return j.groupBy(month_label(taxi.PICKUP).alias("reference_month"), "borough").agg(
        F.count(F.lit(1)).alias("total_trips"), F.avg("total_amount").alias("avg_total_amount")
    )


def airport_pickup_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = _with_pickup_zone(spark, tables_dir, "service_zone")
    agg = j.groupBy(month_label(taxi.PICKUP).alias("reference_month")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if(F.col("service_zone") == "Airports").alias("airport_trips"),
    )
    return agg.withColumn("airport_share", F.col("airport_trips") / F.col("total_trips"))


def unknown_zone_trips_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose pickup or drop-off zone is null, unmatched or has an unknown borough."""
    trips = approved_raw_rows(spark, tables_dir)
    known = checked_broadcast(
        zone_lookup(spark, tables_dir)
        .where(F.col("borough").isNotNull() & (F.col("borough") != "Unknown"))
        .select(F.col("location_id").alias("__known"))
    )
    pu = known.select(F.col("__known").alias("__pu"))
    do = known.select(F.col("__known").alias("__do"))
    j = trips.join(pu, trips["PULocationID"] == pu["__pu"], "left").join(
        do, trips["DOLocationID"] == do["__do"], "left"
    )
    unknown_pu = F.col("__pu").isNull()
    unknown_do = F.col("__do").isNull()
    return j.groupBy(month_label(taxi.PICKUP).alias("reference_month")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if(unknown_pu).alias("unknown_pickup"),
        F.count_if(unknown_do).alias("unknown_dropoff"),
        F.count_if(unknown_pu | unknown_do).alias("unknown_either"),
    )


def top_pickup_zones_by_month(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` busiest pickup zones per month; ties go to the lower zone id.

    The ranking window runs over (month, zone) counts, at most one row per zone
    per month, never over trips.
    """
    trips = approved_raw_rows(spark, tables_dir)
    counts = trips.groupBy(month_label(taxi.PICKUP).alias("reference_month"), "PULocationID").agg(
        F.count(F.lit(1)).alias("total_trips")
    )
    w = Window.partitionBy("reference_month").orderBy(F.desc("total_trips"), F.asc_nulls_last("PULocationID"))
    ranked = counts.withColumn("zone_rank", F.row_number().over(w).cast("int")).where(F.col("zone_rank") <= top)
    z = checked_broadcast(zone_lookup(spark, tables_dir).select(F.col("location_id").alias("__loc"), "zone_name"))
    j = ranked.join(z, ranked["PULocationID"] == z["__loc"], "left")
    return j.select("reference_month", "zone_rank", "PULocationID", "zone_name", "total_trips")


def zone_flow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = approved_raw_rows(spark, tables_dir)
    return trips.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.avg("total_amount").alias("avg_total_amount"),
        F.avg(duration_micros(taxi.DROPOFF, taxi.PICKUP) / F.lit(1_000_000.0)).alias("avg_duration_seconds"),
    )


def payment_type_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = approved_raw_rows(spark, tables_dir)
    counts = trips.groupBy(month_label(taxi.PICKUP).alias("reference_month"), "payment_type").agg(
        F.count(F.lit(1)).alias("total_trips"), F.avg("tip_amount").alias("avg_tip_amount")
    )
    # The window runs over (month, payment type) counts: a handful of rows per month.
    month_total = F.sum("total_trips").over(Window.partitionBy("reference_month"))
    return counts.select(
        "reference_month", "payment_type", "total_trips",
        (F.col("total_trips") / month_total).alias("trip_share"), "avg_tip_amount",
    )


def zone_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damped random-walk rank of zones in the approved-trip flow graph."""
    trips = approved_raw_rows(spark, tables_dir).where(
        F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()
    )
    edges = trips.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )
    ranks = flow_rank(edges, damping=0.85)
    return ranks.select(F.col("node").alias("location_id"), F.col("rank").alias("flow_rank"))


TRIP_MART_TABLE = "trip_mart"


def described_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved trips with all trip columns, both zones described, and their length in whole seconds."""
    trips = approved_raw_rows(spark, tables_dir)
    for end, zone_id in (("pickup", "PULocationID"), ("dropoff", "DOLocationID")):
        zone = zone_lookup(spark, tables_dir).dropDuplicates(["location_id"]).select(
            F.col("location_id").alias(f"{end}_id"), F.col("borough").alias(f"{end}_borough"),
            F.col("zone_name").alias(f"{end}_zone"), F.col("service_zone").alias(f"{end}_service_zone"),
        )
        trips = trips.join(checked_broadcast(zone), F.col(zone_id) == F.col(f"{end}_id"), "left").drop(f"{end}_id")
    return trips.select(
        "source_file", *taxi.RAW_TRIP_CONTRACT.names,
        *[f"{end}_{what}" for end in ("pickup", "dropoff") for what in ("borough", "zone", "service_zone")],
        F.floor(duration_micros(taxi.DROPOFF, taxi.PICKUP) / 1_000_000).cast("bigint").alias("duration_seconds"),
        F.year(taxi.PICKUP).alias("pickup_year"), F.month(taxi.PICKUP).alias("pickup_month"),
    )


def trip_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the described trips as one wide table by pickup year and month, and read it back."""
    store = TableStore(spark, new_work_dir(spark, "mart"))
    store.publish({TRIP_MART_TABLE: (described_trips(spark, tables_dir), taxi.PARTITION_COLUMNS)}, taxi.QUALITY_RUN.run_id)
    return store.read(TRIP_MART_TABLE)
