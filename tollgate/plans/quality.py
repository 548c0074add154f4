"""Quality views over Bronze: validation, quarantine, metrics and their breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.rules import equal_to
from tollgate.functions.time import month_label
from tollgate.operators import quality as Q
from tollgate.operators.drivers import flag_drivers
from tollgate.plans import taxi
from tollgate.plans.flow import bronze_rows, landed_rows, listed, manifest, validated_rows
from tollgate.plans.stages import gold_refresh


def validate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Bronze row with its reasons, status and quality run."""
    return validated_rows(spark, tables_dir)


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantined rows in the rejected table's fifteen-column layout."""
    return Q.rejected_rows(validated_rows(spark, tables_dir))


def rule_violation_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per Bronze row and rule it breaks."""
    return Q.violation_rows(
        bronze_rows(spark, tables_dir), taxi.trip_rules(), taxi.TRIP_CONTRACT.names + ["source_file"]
    )


def dq_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine-row metrics table, computed in one aggregate over Bronze."""
    return Q.dq_metrics(bronze_rows(spark, tables_dir), taxi.trip_rules(), taxi.QUALITY_RUN, taxi.SILVER_TABLE)


def quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.quality_summary(validated_rows(spark, tables_dir))


def rank_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.rank_rules(dq_metrics(spark, tables_dir))


def reason_combination_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.reason_combinations(rejected_rows(spark, tables_dir))


def dq_metrics_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-rule violations broken down by the Bronze row's source file."""
    m = Q.rule_metrics(bronze_rows(spark, tables_dir), taxi.trip_rules(), by=["source_file"])
    return m.select("source_file", "quality_rule", "invalid_records", "total_records", "invalid_percentage")


def rejection_rate_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = Q.status_counts(validated_rows(spark, tables_dir), ["source_file"])
    return counts.select(
        "source_file", "total_records", "approved_records", "rejected_records",
        Q.ratio(F.col("rejected_records"), F.col("total_records"), None).alias("rejected_rate"),
    )


def custom_rule_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics under a caller-chosen rule set: a March-to-May period and a zero-passenger rule."""
    rules = taxi.trip_rules("2023-03-01 00:00:00", "2023-06-01 00:00:00") + [
        equal_to("passenger_count_zero", "passenger_count", 0.0)
    ]
    bronze = bronze_rows(spark, tables_dir)
    m = Q.rule_metrics(bronze, rules, extra={"rejected_records": F.count_if(~Q.approved_filter(rules))})
    return m.select(
        "quality_rule", "invalid_records", "total_records", "invalid_percentage",
        F.col("rejected_records").cast("bigint").alias("rejected_records"),
    )


def refund_trips_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative-total Bronze rows per pickup month, and how many also break another rule."""
    rules = taxi.trip_rules()
    negative = next(r for r in rules if r.name == "total_amount_negative")
    others = [r for r in rules if r.name != "total_amount_negative"]
    bronze = bronze_rows(spark, tables_dir).where(negative.violation)
    return bronze.groupBy(month_label(taxi.PICKUP).alias("reference_month")).agg(
        F.count(F.lit(1)).alias("refund_rows"),
        F.sum("total_amount").alias("refund_total"),
        F.count_if(~Q.approved_filter(others)).alias("also_rejected_for_other"),
    )


def layer_balance(validated: DataFrame, gold_monthly: DataFrame) -> DataFrame:
    """Bronze against approved plus rejected, and Silver against the monthly Gold table, per pickup month.

    A month that Gold lacks counts as 0 trips there.
    """
    counts = validated.groupBy(month_label(taxi.PICKUP).alias("reference_month")).agg(
        F.count(F.lit(1)).alias("bronze_records"),
        F.count_if(F.col(Q.STATUS) == Q.APPROVED).alias("approved_records"),
        F.count_if(F.col(Q.STATUS) == Q.REJECTED).alias("rejected_records"),
    )
    gold = gold_monthly.select(F.col("reference_month").alias("__month"), F.col("total_trips").alias("gold_trips"))
    joined = counts.join(gold, F.col("reference_month").eqNullSafe(F.col("__month")), "left")
    trips = F.coalesce("gold_trips", F.lit(0)).cast("bigint")
    complete = F.col("bronze_records") == F.col("approved_records") + F.col("rejected_records")
    return joined.select(
        "reference_month", "bronze_records", "approved_records", "rejected_records", trips.alias("gold_trips"),
        (complete & (trips == F.col("approved_records"))).alias("balanced"),
    )


def layer_balance_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The balance of all layers, with Gold as the Gold stage publishes it."""
    return layer_balance(validated_rows(spark, tables_dir), gold_refresh(spark, tables_dir))


def _violating(spark: SparkSession, tables_dir: str, rule_name: str) -> DataFrame:
    """Bronze rows that break one named rule of the built-in set."""
    rule = next(r for r in taxi.trip_rules() if r.name == rule_name)
    return bronze_rows(spark, tables_dir).where(rule.violation)


def vendor_id_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _violating(spark, tables_dir, "vendor_id_null")


def pickup_datetime_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _violating(spark, tables_dir, "pickup_datetime_null")


def dropoff_datetime_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _violating(spark, tables_dir, "dropoff_datetime_null")


def passenger_count_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _violating(spark, tables_dir, "passenger_count_null")


def passenger_count_negative_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _violating(spark, tables_dir, "passenger_count_negative")


def total_amount_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _violating(spark, tables_dir, "total_amount_null")


def total_amount_negative_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _violating(spark, tables_dir, "total_amount_negative")


def dropoff_before_or_equal_pickup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _violating(spark, tables_dir, "dropoff_before_or_equal_pickup")


def pickup_outside_expected_period_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _violating(spark, tables_dir, "pickup_outside_expected_period")


def quality_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows failing each quality dimension (completeness, validity, consistency,
    temporal conformity): a row counts once per dimension however many of its rules it breaks."""
    return Q.dimension_metrics(bronze_rows(spark, tables_dir), taxi.trip_rules())


#: What a delivery or a trip can have in common with others without any rule looking at it.
DRIVER_ATTRIBUTES = ("landed_file", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type")


def rejection_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of columns outside the rules, alone or together, whose rows are rejected unusually often."""
    rows = listed(landed_rows(spark, tables_dir, taxi.RAW_TRIP_CONTRACT), manifest(spark, tables_dir))
    judged = rows.withColumn("rejected", ~Q.approved_filter(taxi.trip_rules())).withColumnRenamed("source_file", "landed_file")
    return flag_drivers(judged, DRIVER_ATTRIBUTES, "rejected")
