"""Business summaries over Silver, as DataFrames and as plain SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.functions.time import duration_seconds, month_label
from tollgate.operators import summaries as S
from tollgate.plans import taxi
from tollgate.plans.flow import silver_rows

# Monthly question in SQL: trips and mean amount per pickup month of Silver.
MONTHLY_AMOUNT_SQL = """
SELECT date_format(tpep_pickup_datetime, 'yyyy-MM') AS reference_month,
       count(*) AS total_trips,
       round(avg(total_amount), 2) AS avg_total_amount
FROM {silver}
GROUP BY 1
ORDER BY 1
"""

# May question in SQL: trips and mean passengers per pickup hour, half-open range.
HOURLY_PASSENGERS_SQL = """
SELECT CAST(hour(tpep_pickup_datetime) AS INT) AS pickup_hour,
       count(*) AS total_trips,
       round(avg(passenger_count), 2) AS avg_passenger_count
FROM {silver}
WHERE tpep_pickup_datetime >= TIMESTAMP '2023-05-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2023-06-01 00:00:00'
  AND pickup_year = 2023 AND pickup_month = 5
GROUP BY 1
ORDER BY 1
"""


def monthly_amount(silver: DataFrame) -> DataFrame:
    return S.avg_amount_by_month(silver, taxi.PICKUP)


def may_hourly_passengers(silver: DataFrame, start: str = taxi.MAY_START, end: str = taxi.MAY_END) -> DataFrame:
    return S.avg_passengers_by_hour(
        silver, taxi.PICKUP, start, end, partition_cols=("pickup_year", "pickup_month")
    )


def gold_monthly_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean total amount (2 decimals) per pickup month of Silver."""
    return monthly_amount(silver_rows(spark, tables_dir)).orderBy("reference_month")


def sql_over_silver(spark: SparkSession, silver: DataFrame, sql_template: str) -> DataFrame:
    """Register Silver as a view and answer a SQL question over it."""
    silver.createOrReplaceTempView("silver_yellow_taxi")
    return spark.sql(sql_template.format(silver="silver_yellow_taxi"))


def sql_monthly_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sql_over_silver(spark, silver_rows(spark, tables_dir), MONTHLY_AMOUNT_SQL)


def sql_hourly_passengers_may(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sql_over_silver(spark, silver_rows(spark, tables_dir), HOURLY_PASSENGERS_SQL)


def daily_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.daily_summary(silver_rows(spark, tables_dir), taxi.PICKUP)


def hourly_trips_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.weekday_hour_profile(silver_rows(spark, tables_dir), taxi.PICKUP)


def rolling_7day_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.rolling_daily_trips(silver_rows(spark, tables_dir), taxi.PICKUP, "2023-01-01", "2023-05-31")


def trip_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 50th, 90th and 99th percentile and maximum trip seconds per month."""
    silver = silver_rows(spark, tables_dir)
    out = S.exact_percentiles(
        silver,
        month_label(taxi.PICKUP),
        "reference_month",
        duration_seconds(taxi.DROPOFF, taxi.PICKUP),
        [(1, 2), (9, 10), (99, 100)],
        ["p50_seconds", "p90_seconds", "p99_seconds"],
    )
    return out.select(
        "reference_month", "trips",
        *[F.col(c).cast("bigint").alias(c) for c in ["p50_seconds", "p90_seconds", "p99_seconds"]],
        F.col("max_value").cast("bigint").alias("max_seconds"),
    )


def vendor_month_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = silver_rows(spark, tables_dir)
    return silver.groupBy("VendorID", month_label(taxi.PICKUP).alias("reference_month")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.avg("total_amount").alias("avg_total_amount"),
        F.avg("passenger_count").alias("avg_passenger_count"),
    )


def avg_passengers_by_hour(
    spark: SparkSession, tables_dir: str, start: str = taxi.MAY_START, end: str = taxi.MAY_END
) -> DataFrame:
    return may_hourly_passengers(silver_rows(spark, tables_dir), start, end).orderBy("pickup_hour")


def monthly_amount_intervals(spark: SparkSession, tables_dir: str, z: float = 1.96) -> DataFrame:
    """Monthly mean amounts with the range that holds the true mean in 95 % of cases, and whether a month's change is more than chance.

    Trips are taken as independent draws.  One pass sums the trips; the rest works on one row per month.
    """
    months = silver_rows(spark, tables_dir).groupBy(F.trunc(taxi.PICKUP, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("total_trips"), F.avg("total_amount").alias("mean"),
        (F.stddev_samp("total_amount") / F.sqrt(F.count("total_amount"))).alias("error"),
    )
    before = months.select(F.add_months("month", 1).alias("month"), F.col("mean").alias("mean_before"), F.col("error").alias("error_before"))
    change = F.col("mean") - F.col("mean_before")
    # A single trip tells nothing about the spread.
    both = F.sqrt(F.pow(F.coalesce("error", F.lit(0.0)), 2) + F.pow(F.coalesce("error_before", F.lit(0.0)), 2))
    return months.join(before, "month", "left").select(
        F.date_format("month", "yyyy-MM").alias("reference_month"), "total_trips", F.col("mean").alias("avg_total_amount"),
        F.col("error").alias("std_error"), (F.col("mean") - z * F.col("error")).alias("lower"), (F.col("mean") + z * F.col("error")).alias("upper"),
        change.alias("change"), (F.abs(change) > z * both).alias("change_is_clear"),
    )


def silver_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Ten Silver rows for a person to look at, in a repeatable order."""
    return S.preview_rows(silver_rows(spark, tables_dir), n, order_by=[taxi.PICKUP, "source_file", "total_amount"])


def hourly_trips_in_progress(
    spark: SparkSession, tables_dir: str, start: str = taxi.PERIOD_START, end: str = taxi.PERIOD_END
) -> DataFrame:
    """How many trips were under way in every hour of the period: the peak and the average.

    Each pickup adds one trip and each drop-off takes one away.  Changes are summed per instant, then run up
    within each hour (at most 3,600 instants, as meters record whole seconds); an hour's
    starting level is the sum of all hours before it, which takes one row per hour.  So long trips are not
    copied into every hour they touch.
    """
    hour = 3_600_000_000
    trips = silver_rows(spark, tables_dir)
    first, last = (F.unix_micros(F.lit(t).cast("timestamp")) for t in (start, end))

    def change(column: str, by: int):
        return F.struct(F.greatest(F.unix_micros(column), first).alias("at"), F.lit(by).cast("long").alias("change"))

    events = trips.select(F.explode(F.array(change(taxi.PICKUP, 1), change(taxi.DROPOFF, -1))).alias("e")).select("e.at", "e.change")
    hours = spark.range(1).select(F.explode(F.sequence(first, last - hour, F.lit(hour))).alias("at"), F.lit(0).cast("long").alias("change"))
    instants = events.where(F.col("at") < last).unionByName(hours).groupBy("at").agg(F.sum("change").alias("change"))
    placed = instants.withColumn("hour", F.col("at") - F.pmod(F.col("at") - first, F.lit(hour)))
    level = placed.withColumn("level", F.sum("change").over(Window.partitionBy("hour").orderBy("at")))
    per_hour = level.groupBy("hour").agg(
        F.sum("change").alias("change"), F.max("level").alias("peak"), F.sum(F.col("change") * (F.col("hour") + hour - F.col("at"))).alias("time")
    )
    before = F.coalesce(F.sum("change").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return per_hour.withColumn("before", before).select(
        F.timestamp_micros("hour").alias("hour_start"),
        (F.col("before") + F.col("peak")).alias("peak_trips"),
        ((F.col("before") * hour + F.col("time")) / F.lit(hour)).alias("avg_trips"),
    )
