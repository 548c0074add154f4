"""Estimates, samples and models over validated trips.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles)
are Spark's built-in aggregates: each task keeps a fixed-size summary and the
summaries merge, so memory does not grow with the rows.  The regression and
the anomaly baseline are moment aggregates solved on a handful of numbers.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.functions.time import duration_micros, duration_seconds, month_label
from tollgate.operators.quality import STATUS, REJECTED
from tollgate.plans import taxi
from tollgate.plans.flow import approved_raw_rows, bronze_rows, silver_from_bronze, silver_rows, validated_rows
from tollgate.session import checkpointed
from tollgate.sources.tables import checked_broadcast, read_table


def approx_distinct_zone_pairs_by_month(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact trips and an HLL++ estimate of distinct (pickup, drop-off) zone pairs per month."""
    trips = approved_raw_rows(spark, tables_dir)
    pair = F.when(
        F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull(),
        F.struct("PULocationID", "DOLocationID"),
    )
    return trips.groupBy(month_label(taxi.PICKUP).alias("reference_month")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.approx_count_distinct(pair, rsd).alias("approx_zone_pairs"),
    )


def approx_duration_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile trip seconds per month from one sketch pass.

    ``percentile_approx`` returns values that occur in the data with a rank
    error of at most ``1 / accuracy`` of the group size.
    """
    silver = silver_rows(spark, tables_dir)
    q = F.percentile_approx(duration_seconds(taxi.DROPOFF, taxi.PICKUP), [0.5, 0.9, 0.99], accuracy)
    agg = silver.groupBy(month_label(taxi.PICKUP).alias("reference_month")).agg(
        F.count(F.lit(1)).alias("trips"), q.alias("q")
    )
    return agg.select(
        "reference_month", "trips",
        *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50_seconds", "p90_seconds", "p99_seconds"])],
    )


def heavy_hitter_pickup_zones(spark: SparkSession, tables_dir: str, share: float = 0.02) -> DataFrame:
    """Pickup zones holding at least ``share`` of a month's approved trips.

    Counts per (month, zone) are combined per task before the shuffle, so each
    task holds at most one counter per zone and month; the hot zone adds no
    load.  The month totals come from the same aggregate through a window over
    the per-zone counts (a few hundred rows per month).
    """
    trips = approved_raw_rows(spark, tables_dir)
    counts = trips.groupBy(month_label(taxi.PICKUP).alias("reference_month"), "PULocationID").agg(
        F.count(F.lit(1)).alias("approx_trips")
    )
    month_total = F.sum("approx_trips").over(Window.partitionBy("reference_month"))
    with_total = counts.select("*", month_total.cast("bigint").alias("month_trips"))
    return with_total.where(
        F.col("PULocationID").isNotNull() & (F.col("approx_trips") >= F.lit(share) * F.col("month_trips"))
    )


def silver_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 20230601) -> DataFrame:
    """Bernoulli sample of Silver rows, each kept independently with ``fraction``.

    A row's draw is a hash of its file, its position there and the seed, so the
    same input gives the same sample however Spark splits the files into tasks.
    """
    bits = F.shiftrightunsigned(F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(seed)), 11)
    drawn = bits.cast("double") * F.lit(2.0**-53) < F.lit(fraction)
    return silver_from_bronze(bronze_rows(spark, tables_dir, only=drawn))


def _regression_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = approved_raw_rows(spark, tables_dir)
    minutes = duration_micros(taxi.DROPOFF, taxi.PICKUP) / F.lit(60_000_000.0)
    return trips.select(
        F.col("trip_distance").alias("x1"), minutes.alias("x2"), F.col("total_amount").alias("y")
    ).where(F.col("x1").between(0, 100) & (F.col("x2") <= 180))


def total_amount_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordinary least squares of total amount on distance and duration minutes.

    One aggregate takes the means, variances and covariances, from which the
    normal equations give the slopes and the share of variance explained.
    """
    rows = _regression_rows(spark, tables_dir)
    s = rows.agg(
        F.count(F.lit(1)).alias("n"), F.avg("x1").alias("m1"), F.avg("x2").alias("m2"), F.avg("y").alias("my"),
        *[F.covar_pop(a, b).alias(f"{a}{b}") for a, b in (("x1", "x1"), ("x1", "x2"), ("x2", "x2"), ("x1", "y"), ("x2", "y"), ("y", "y"))],
    ).first()
    n = int(s["n"])
    if n < 3:
        return spark.createDataFrame(
            [(None, None, None, None, n)], "intercept double, coef_distance double, coef_minutes double, r2 double, rows_used bigint"
        )
    a = np.array([[s["x1x1"], s["x1x2"]], [s["x1x2"], s["x2x2"]]], dtype=float)
    b = np.array([s["x1y"], s["x2y"]], dtype=float)
    beta, *_ = np.linalg.lstsq(a, b, rcond=None)
    intercept = s["my"] - beta[0] * s["m1"] - beta[1] * s["m2"]
    r2 = float(beta @ b) / s["yy"] if s["yy"] else None
    return spark.createDataFrame(
        [(float(intercept), float(beta[0]), float(beta[1]), None if r2 is None else float(r2), n)],
        "intercept double, coef_distance double, coef_minutes double, r2 double, rows_used bigint",
    )


def daily_rejection_anomalies(
    spark: SparkSession, tables_dir: str, lookback_days: int = 28, min_days: int = 7, sigmas: float = 3.0
) -> DataFrame:
    """Days whose rejected fraction exceeds the trailing four-week mean by three deviations.

    The window runs over one row per day (the daily aggregate), never over trips.
    """
    v = validated_rows(spark, tables_dir)
    day = F.to_date(taxi.PICKUP)
    daily = (
        v.where(day.between(F.lit("2023-01-01").cast("date"), F.lit("2023-05-31").cast("date")))
        .groupBy(day.alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(STATUS) == REJECTED).alias("rejected"))
        .select("pickup_date", "rows", (F.col("rejected") / F.col("rows")).alias("rejected_rate"))
    )
    w = Window.orderBy(F.unix_date("pickup_date")).rangeBetween(-lookback_days, -1)
    base = daily.select(
        "*",
        F.avg("rejected_rate").over(w).alias("m"),
        F.stddev_pop("rejected_rate").over(w).alias("sd"),
        F.count(F.lit(1)).over(w).alias("k"),
    )
    enough = F.col("k") >= min_days
    out = base.select(
        "pickup_date", "rows", "rejected_rate",
        F.when(enough, F.col("m")).alias("baseline_mean"),
        F.when(enough, F.col("sd")).alias("baseline_sd"),
    )
    return out.withColumn(
        "anomaly",
        F.coalesce(F.col("rejected_rate") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_sd"), F.lit(False)),
    )


def hourly_demand_forecast(
    spark: SparkSession,
    tables_dir: str,
    history_weeks: int = 4,
    horizon_start: str = "2023-06-01 00:00:00",
    horizon_hours: int = 168,
) -> DataFrame:
    """Seasonal forecast of hourly approved trips for the week after the period.

    For each hour of the horizon, the forecast is the mean count of the same
    weekday and hour over the last ``history_weeks`` weeks before the horizon
    (hours without trips count as zero), scaled by the ratio of the last
    week's volume to the mean weekly volume of that history (a level
    adjustment).  ``lower``/``upper`` are the mean plus or minus two standard
    deviations of those weekly values, floored at zero.
    """
    silver = silver_rows(spark, tables_dir)
    hour = F.date_trunc("hour", taxi.PICKUP)
    start = F.lit(horizon_start).cast("timestamp")
    hist_start = start - F.expr(f"INTERVAL {7 * history_weeks} DAYS")
    counts = (
        silver.where((F.col(taxi.PICKUP) >= hist_start) & (F.col(taxi.PICKUP) < start))
        .groupBy(hour.alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    hours = spark.range(7 * 24 * history_weeks).select(
        (hist_start + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("hour_start"),
        (F.col("id") / F.lit(168)).cast("int").alias("week"),
        (F.col("id") % F.lit(168)).cast("int").alias("slot"),
    )
    # Both sides hold at most one row per hour of the history window, so the
    # join is broadcast and the filled table (history_weeks * 168 rows) is
    # checkpointed once and reused by the two small aggregates below.
    filled = checkpointed(
        hours.join(F.broadcast(counts), "hour_start", "left")
        .select("week", "slot", F.coalesce("trips", F.lit(0)).cast("double").alias("trips"))
    )
    weekly = filled.groupBy("week").agg(F.sum("trips").alias("w"))
    level = weekly.agg(
        F.max(F.when(F.col("week") == history_weeks - 1, F.col("w"))).alias("last"), F.avg("w").alias("mean_w")
    ).select(F.coalesce(F.try_divide("last", "mean_w"), F.lit(1.0)).alias("level"))
    per_slot = filled.groupBy("slot").agg(F.avg("trips").alias("mean"), F.stddev_pop("trips").alias("sd"))
    ahead = spark.range(horizon_hours).select(F.col("id").cast("int").alias("ahead"), (F.col("id") % 168).cast("int").alias("slot"))
    fc = ahead.join(F.broadcast(per_slot), "slot").crossJoin(F.broadcast(level)).select(
        (start + F.make_dt_interval(hours=F.col("ahead"))).alias("forecast_hour"),
        (F.col("mean") * F.col("level")).alias("forecast_trips"),
        F.greatest(F.lit(0.0), F.col("mean") * F.col("level") - 2 * F.col("sd")).alias("lower"),
        (F.col("mean") * F.col("level") + 2 * F.col("sd")).alias("upper"),
        F.lit(history_weeks).alias("history_weeks"),
    )
    iso = ((F.dayofweek("forecast_hour") + 5) % 7 + 1).cast("int")
    return fc.select(
        "forecast_hour", iso.alias("iso_weekday"), F.hour("forecast_hour").cast("int").alias("pickup_hour"),
        "forecast_trips", "lower", "upper", "history_weeks",
    )


def trip_anomaly_scores(spark: SparkSession, tables_dir: str, min_pair_trips: int = 30, threshold: float = 3.0) -> DataFrame:
    """Score every approved trip by how far its distance, duration and amount sit from
    what is typical for its pickup/drop-off zone pair.

    Features are ``log1p`` of distance, duration minutes and amount.  Per zone
    pair (with at least ``min_pair_trips`` trips), and globally otherwise,
    their mean and standard deviation come from one aggregate over the trips;
    the pair table has at most one row per zone pair and is
    broadcast after a size check, so the skewed trip side is not shuffled.
    The score is the root mean square of the three z-scores; trips above
    ``threshold`` are flagged.
    """
    trips = approved_raw_rows(spark, tables_dir)
    minutes = duration_micros(taxi.DROPOFF, taxi.PICKUP) / F.lit(60_000_000.0)
    feats = {
        "f_dist": F.log1p(F.greatest(F.col("trip_distance"), F.lit(0.0))),
        "f_min": F.log1p(F.greatest(minutes, F.lit(0.0))),
        "f_amt": F.log1p(F.greatest(F.col("total_amount"), F.lit(0.0))),
    }
    rows = trips.select(
        "source_file", taxi.PICKUP, taxi.DROPOFF, "PULocationID", "DOLocationID",
        "trip_distance", minutes.alias("duration_minutes"), "total_amount",
        *[c.alias(n) for n, c in feats.items()],
    )
    stats = [F.count(F.lit(1)).alias("pair_n")]
    for n in feats:
        stats += [F.avg(n).alias(f"{n}_m"), F.stddev_pop(n).alias(f"{n}_s")]
    # The global baseline is combined from the pairs' (at most one row per zone pair), so trips are aggregated once.
    both = checkpointed(rows.groupBy("PULocationID", "DOLocationID").agg(*stats))
    means = both.agg(*[(F.sum(F.col("pair_n") * F.col(f"{n}_m")) / F.sum("pair_n")).alias(f"g{n}_m") for n in feats])
    spread = {n: F.col(f"{n}_s") ** 2 + (F.col(f"{n}_m") - F.col(f"g{n}_m")) ** 2 for n in feats}
    glob = both.crossJoin(F.broadcast(means)).agg(
        *[F.first(f"g{n}_m").alias(f"g{n}_m") for n in feats],
        *[F.sqrt(F.sum(F.col("pair_n") * spread[n]) / F.sum("pair_n")).alias(f"g{n}_s") for n in feats],
    )
    pairs = both.where(F.col("pair_n") >= min_pair_trips)
    pairs = checked_broadcast(pairs)
    j = rows.join(pairs, ["PULocationID", "DOLocationID"], "left").crossJoin(F.broadcast(glob))
    z2 = []
    for n in feats:
        use_pair = F.col("pair_n").isNotNull() & (F.col(f"{n}_s") > 0)
        mean = F.when(use_pair, F.col(f"{n}_m")).otherwise(F.col(f"g{n}_m"))
        sd = F.when(use_pair, F.col(f"{n}_s")).otherwise(F.col(f"g{n}_s"))
        z = F.coalesce(F.try_divide(F.col(n) - mean, sd), F.lit(0.0))
        z2.append(z * z)
    score = F.sqrt((z2[0] + z2[1] + z2[2]) / F.lit(3.0))
    zones = checked_broadcast(
        read_table(spark, tables_dir, "zone_lookup").select(F.col("location_id").alias("__loc"), F.col("borough").alias("pickup_borough"))
    )
    out = j.select(
        "source_file", taxi.PICKUP, taxi.DROPOFF, "PULocationID", "DOLocationID", "trip_distance",
        "duration_minutes", "total_amount", score.alias("anomaly_score"),
        F.col("pair_n").isNotNull().alias("pair_baseline"),
    )
    out = out.join(zones, out["PULocationID"] == zones["__loc"], "left").drop("__loc")
    return out.withColumn("is_anomaly", F.col("anomaly_score") > F.lit(threshold))


def hourly_demand_forecast_accuracy(spark: SparkSession, tables_dir: str, held_out: str = "2023-05-25 00:00:00") -> DataFrame:
    """The hourly forecast of the week from ``held_out`` on, against what happened and against the week before.

    The forecast sees no trip of that week.  The table of hourly counts it is compared with has one row per
    hour, so it is broadcast.
    """
    forecast = hourly_demand_forecast(spark, tables_dir, horizon_start=held_out).select(F.col("forecast_hour").alias("hour_start"), "forecast_trips")
    start = F.lit(held_out).cast("timestamp")
    week = F.expr("INTERVAL 7 DAYS")
    counts = (
        silver_rows(spark, tables_dir)
        .where((F.col(taxi.PICKUP) >= start - week) & (F.col(taxi.PICKUP) < start + week))
        .groupBy(F.date_trunc("hour", taxi.PICKUP).alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    # An hour's count is its own actual value, and the naive forecast of the hour a week later.
    uses = F.explode(F.array(F.struct(F.col("hour").alias("at"), F.lit(0).alias("age")), F.struct((F.col("hour") + week).alias("at"), F.lit(1).alias("age"))))
    known = counts.select("trips", uses.alias("use")).groupBy(F.col("use.at").alias("hour_start")).agg(
        F.sum(F.when(F.col("use.age") == 0, F.col("trips"))).alias("actual_trips"), F.sum(F.when(F.col("use.age") == 1, F.col("trips"))).alias("naive_trips")
    )
    rows = forecast.join(F.broadcast(known), "hour_start", "left").select(
        "hour_start", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("actual_trips", "naive_trips")], "forecast_trips"
    )
    errors = checkpointed(rows.withColumn("abs_error", F.abs(F.col("forecast_trips") - F.col("actual_trips"))))
    return errors.crossJoin(F.broadcast(errors.agg(F.avg("abs_error").alias("mean_abs_error"))))


def trip_anomaly_top(spark: SparkSession, tables_dir: str, places: int = 20, min_pair_trips: int = 30) -> DataFrame:
    """The approved trips of each month whose distance, duration and amount fit together worst for their zones.

    Each trip's logs of the three are compared with the mean of its zone pair, or of all trips if the pair has fewer
    than ``min_pair_trips``.  The score is the Mahalanobis distance, which also catches values that are
    usual by themselves but not together.  One aggregate per zone pair gives all means and
    covariances; ranks need no full sort, as each task keeps only its own first places of a month.
    """
    minutes = duration_micros(taxi.DROPOFF, taxi.PICKUP) / F.lit(60_000_000.0)
    trips = approved_raw_rows(spark, tables_dir).withColumn("duration_minutes", minutes)
    features = {"a": "trip_distance", "b": "duration_minutes", "c": "total_amount"}
    for c in ("trip_distance", "total_amount"):
        trips = trips.where((F.col(c) >= 0) & (F.col(c) < float("inf")))
    trips = trips.select("*", *[F.log1p(c).alias(n) for n, c in features.items()])
    zones = ["PULocationID", "DOLocationID"]
    crossed = [(i, j) for i in features for j in features if i <= j]
    pairs = checkpointed(
        trips.groupBy(*zones).agg(
            F.count(F.lit(1)).alias("n"), *[F.avg(i).alias(f"mean_{i}") for i in features], *[F.covar_pop(i, j).alias(i + j) for i, j in crossed]
        )
    )
    total = pairs.agg(F.sum("n").alias("n"), *[(F.sum(F.col("n") * F.col(f"mean_{i}")) / F.sum("n")).alias(i) for i in features]).first()
    common = F.col("n") >= min_pair_trips
    off = {i: F.when(common, 0.0).otherwise(F.col(f"mean_{i}") - F.lit(total[i])) for i in features}
    products = pairs.agg(*[(F.sum(F.col("n") * (F.col(i + j) + off[i] * off[j])) / F.sum("n")).alias(i + j) for i, j in crossed]).first()
    matrix = np.array([[products[min(i, j) + max(i, j)] or 0.0 for j in features] for i in features])
    inverse = np.linalg.pinv(matrix, hermitian=True)
    baseline = checked_broadcast(pairs.where(common).select(*[F.col(z).alias(f"of_{z}") for z in zones], *[f"mean_{i}" for i in features]))
    same = [F.col(z).eqNullSafe(F.col(f"of_{z}")) for z in zones]
    d = [F.col(i) - F.coalesce(f"mean_{i}", F.lit(total[i])) for i in features]
    squared = sum((F.lit(float(inverse[i, j])) * d[i] * d[j] for i in range(3) for j in range(3)), F.lit(0.0))
    scored = trips.join(baseline, same[0] & same[1], "left").select(
        month_label(taxi.PICKUP).alias("reference_month"), F.sqrt(F.greatest(squared, F.lit(0.0))).alias("score"),
        F.col("source_file").alias("landed_file"), taxi.PICKUP, *zones, *features.values(),
    )
    rank = F.rank().over(Window.partitionBy("reference_month").orderBy(F.desc("score")))
    top = scored.withColumn("anomaly_rank", rank).where(F.col("anomaly_rank") <= places)
    return top.select("reference_month", "anomaly_rank", *[c for c in scored.columns if c != "reference_month"])
