"""Time-bucketed summaries over validated trips.

All are ``groupBy`` aggregates with map-side partial aggregation, so a hot
bucket (one month holding a fifth of the rows) costs the same as any other:
each task ships one partial row per bucket.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.functions.time import in_period, month_label
from tollgate.session import checkpointed


def months_between(start: str, end: str) -> list[tuple[int, int]]:
    """(year, month) pairs that intersect the half-open range ``[start, end)``."""
    s = dt.datetime.fromisoformat(start)
    e = dt.datetime.fromisoformat(end)
    out = []
    y, m = s.year, s.month
    while dt.datetime(y, m, 1) < e:
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def filter_period(
    df: DataFrame,
    ts_col: str,
    start: str,
    end: str,
    partition_cols: tuple[str, str] | None = None,
) -> DataFrame:
    """Rows with ``start <= ts < end``.

    When the table is partitioned by the year and month of ``ts_col``, also
    filter on those columns so the scan only lists the matching partitions
    (a timestamp predicate alone does not prune them).
    """
    out = df.where(in_period(ts_col, start, end))
    if partition_cols:
        ycol, mcol = partition_cols
        pairs = months_between(start, end)
        pred = F.lit(False)
        for y, m in pairs:
            pred = pred | ((F.col(ycol) == y) & (F.col(mcol) == m))
        out = out.where(pred)
    return out


def bucket_summary(
    df: DataFrame,
    bucket: Column,
    bucket_name: str,
    value_col: str,
    avg_name: str,
    decimals: int | None = 2,
    count_name: str = "total_trips",
) -> DataFrame:
    """Row count and mean of ``value_col`` per bucket; buckets without rows are absent."""
    mean = F.avg(value_col)
    if decimals is not None:
        mean = F.round(mean, decimals)
    return df.groupBy(bucket.alias(bucket_name)).agg(
        F.count(F.lit(1)).alias(count_name), mean.alias(avg_name)
    )


def avg_amount_by_month(silver: DataFrame, ts_col: str, value_col: str = "total_amount") -> DataFrame:
    """Trips and mean amount (2 decimals) per ``yyyy-MM`` of the pickup."""
    return bucket_summary(
        silver, month_label(ts_col), "reference_month", value_col, "avg_total_amount"
    )


def avg_passengers_by_hour(
    silver: DataFrame,
    ts_col: str,
    start: str,
    end: str,
    value_col: str = "passenger_count",
    partition_cols: tuple[str, str] | None = None,
) -> DataFrame:
    """Trips and mean passengers (2 decimals) per hour of day within ``[start, end)``."""
    kept = filter_period(silver, ts_col, start, end, partition_cols)
    return bucket_summary(
        kept, F.hour(ts_col).cast("int"), "pickup_hour", value_col, "avg_passenger_count"
    )


def daily_summary(silver: DataFrame, ts_col: str) -> DataFrame:
    """Trips, summed and mean amount and mean passengers per pickup calendar date."""
    return silver.groupBy(F.to_date(ts_col).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("total_amount").alias("sum_total_amount"),
        F.avg("total_amount").alias("avg_total_amount"),
        F.avg("passenger_count").alias("avg_passenger_count"),
    )


def weekday_hour_profile(silver: DataFrame, ts_col: str) -> DataFrame:
    """Trips and mean passengers per ISO weekday (1 = Monday) and hour of day."""
    iso = ((F.dayofweek(ts_col) + 5) % 7 + 1).cast("int")
    return silver.groupBy(iso.alias("iso_weekday"), F.hour(ts_col).cast("int").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.avg("passenger_count").alias("avg_passenger_count"),
    )


def calendar(spark_df_source: DataFrame, first_date: str, last_date: str) -> DataFrame:
    """One row per date from ``first_date`` to ``last_date`` inclusive."""
    return spark_df_source.sparkSession.range(1).select(
        F.explode(
            F.sequence(F.lit(first_date).cast("date"), F.lit(last_date).cast("date"))
        ).alias("pickup_date")
    )


def rolling_daily_trips(
    silver: DataFrame, ts_col: str, first_date: str, last_date: str, days: int = 7
) -> DataFrame:
    """Daily trips over a fixed calendar and the trailing ``days``-day total.

    Missing days count as zero; the calendar bounds the window's single
    partition to the number of dates, not to the number of trips.
    """
    daily = silver.groupBy(F.to_date(ts_col).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    cal = calendar(silver, first_date, last_date)
    # Joined on the calendar, so only dates inside it are kept; both sides
    # hold at most one row per date of the calendar.
    daily = daily.where(F.col("pickup_date").between(F.lit(first_date).cast("date"), F.lit(last_date).cast("date")))
    filled = cal.join(F.broadcast(daily), "pickup_date", "left").select(
        "pickup_date", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips")
    )
    w = Window.orderBy("pickup_date").rowsBetween(-(days - 1), 0)
    return filled.select("pickup_date", "trips", F.sum("trips").over(w).cast("bigint").alias(f"trips_{days}d"))


def exact_percentiles(
    df: DataFrame,
    bucket: Column,
    bucket_name: str,
    value: Column,
    qs: Sequence[tuple[int, int]],
    names: Sequence[str],
) -> DataFrame:
    """Per bucket: for each fraction ``p/d`` the smallest value v with at least
    ``p/d * n`` values ``<= v``; also the count ``trips`` and ``max_value``.

    The rank ``ceil(p * n / d)`` is computed in integers, so no floating-point
    rounding can move it.  The running count is a distributed prefix sum, so
    no bucket is ever held by one task:

    1. count rows per (bucket, value), combining map-side;
    2. range-partition those counts by (bucket, value) and take running sums
       inside each task (a window per task and bucket);
    3. total each (task, bucket) - a table of tasks x buckets rows - and turn
       the totals of earlier tasks into offsets, broadcast back.
    """
    counts = df.groupBy(bucket.alias(bucket_name), value.alias("__v")).agg(F.count(F.lit(1)).alias("__c"))
    ranged = counts.repartitionByRange(bucket_name, "__v").withColumn("__p", F.spark_partition_id())
    in_task = Window.partitionBy("__p", bucket_name).orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    local = checkpointed(ranged.withColumn("__local", F.sum("__c").over(in_task)))
    totals = local.groupBy("__p", bucket_name).agg(F.sum("__c").alias("__t"))
    before = Window.partitionBy(bucket_name).orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "__p", bucket_name,
        F.coalesce(F.sum("__t").over(before), F.lit(0)).alias("__off"),
        F.sum("__t").over(Window.partitionBy(bucket_name)).alias("__n"),
    )
    cum = local.join(F.broadcast(offsets), ["__p", bucket_name]).withColumn("__cum", F.col("__off") + F.col("__local"))
    aggs = [
        F.min(F.when(F.col("__cum") >= F.expr(f"(__n * {p} + {d - 1}) div {d}"), F.col("__v"))).alias(n)
        for (p, d), n in zip(qs, names)
    ]
    return cum.groupBy(bucket_name).agg(
        F.max("__n").cast("bigint").alias("trips"), *aggs, F.max("__v").alias("max_value")
    )


def layer_counts(layers: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named layer, as ``(layer, records)`` rows."""
    frames = [df.select(F.lit(name).alias("layer"), F.count(F.lit(1)).alias("records")) for name, df in layers.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def preview_rows(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """``n`` rows of a layer for a person to look at; repeatable when ordered."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
