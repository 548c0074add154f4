"""Every table-based query equals its reference SQL, run in DuckDB over the same tables."""

import os

import pytest

from tests.compare import diff
from tollgate.plans import audit, estimates, gold, landed, quality, stages, zones
from tollgate.plans import reference_sql as ref

CASES = [
    (landed.conform_schema, ref.CONFORMED_ROWS_SQL),
    (landed.null_profile_by_file, ref.NULL_PROFILE_SQL),
    (landed.repeated_row_report, ref.REPEATED_ROWS_SQL),
    (landed.deduplicated_bronze, ref.DEDUPLICATED_BRONZE_SQL),
    (landed.monthly_amount_dedup_effect, ref.MONTHLY_AMOUNT_DEDUP_EFFECT_SQL),
    (landed.late_arrival_trips, ref.LATE_ARRIVAL_SQL),
    (landed.unlisted_file_report, ref.UNLISTED_FILES_SQL),
    (landed.partition_layout_report, ref.PARTITION_LAYOUT_SQL),
    (landed.volume_change_by_file, ref.VOLUME_CHANGE_SQL),
    (landed.landing_delay_by_file, ref.LANDING_DELAY_SQL),
    (quality.quality_by_dimension, ref.QUALITY_BY_DIMENSION_SQL),
    (quality.validate_rows, ref.VALIDATED_ROWS_SQL),
    (quality.rejected_rows, ref.REJECTED_ROWS_SQL),
    (stages.silver_quality, ref.SILVER_ROWS_SQL),
    (quality.rule_violation_rows, ref.RULE_VIOLATION_ROWS_SQL),
    (quality.dq_metrics, ref.DQ_METRICS_SQL),
    (quality.quality_summary, ref.QUALITY_SUMMARY_SQL),
    (quality.rank_rules, ref.RANK_RULES_SQL),
    (quality.reason_combination_counts, ref.REASON_COMBINATIONS_SQL),
    (quality.dq_metrics_by_file, ref.DQ_METRICS_BY_FILE_SQL),
    (quality.rejection_rate_by_file, ref.REJECTION_RATE_BY_FILE_SQL),
    (quality.custom_rule_metrics, ref.CUSTOM_RULE_METRICS_SQL),
    (quality.refund_trips_by_month, ref.REFUND_TRIPS_BY_MONTH_SQL),
    (quality.layer_balance_by_month, ref.LAYER_BALANCE_BY_MONTH_SQL),
    (quality.vendor_id_null_rows, ref.VENDOR_ID_NULL_ROWS_SQL),
    (quality.pickup_outside_expected_period_rows, ref.PICKUP_OUTSIDE_EXPECTED_PERIOD_ROWS_SQL),
    (quality.dropoff_before_or_equal_pickup_rows, ref.DROPOFF_BEFORE_OR_EQUAL_PICKUP_ROWS_SQL),
    (stages.gold_refresh, ref.MONTHLY_AMOUNT_REFERENCE_SQL),
    (gold.gold_monthly_from_tables, ref.MONTHLY_AMOUNT_REFERENCE_SQL),
    (gold.avg_passengers_by_hour, ref.MAY_HOURLY_PASSENGERS_REFERENCE_SQL),
    (gold.sql_monthly_amount, ref.MONTHLY_AMOUNT_REFERENCE_SQL),
    (gold.sql_hourly_passengers_may, ref.MAY_HOURLY_PASSENGERS_REFERENCE_SQL),
    (stages.silver_period_slice, ref.SILVER_MAY_ROWS_SQL),
    (gold.daily_trip_summary, ref.DAILY_TRIP_SUMMARY_SQL),
    (gold.hourly_trips_by_weekday, ref.HOURLY_TRIPS_BY_WEEKDAY_SQL),
    (gold.rolling_7day_trips, ref.ROLLING_7DAY_TRIPS_SQL),
    (gold.trip_duration_percentiles, ref.TRIP_DURATION_PERCENTILES_SQL),
    (gold.vendor_month_summary, ref.VENDOR_MONTH_SUMMARY_SQL),
    (zones.trips_by_pickup_borough_month, ref.TRIPS_BY_PICKUP_BOROUGH_MONTH_SQL),
    (zones.top_pickup_zones_by_month, ref.TOP_PICKUP_ZONES_BY_MONTH_SQL),
    (zones.zone_flow_matrix, ref.ZONE_FLOW_MATRIX_SQL),
    (zones.airport_pickup_share, ref.AIRPORT_PICKUP_SHARE_SQL),
    (zones.unknown_zone_trips_by_month, ref.UNKNOWN_ZONE_TRIPS_BY_MONTH_SQL),
    (zones.payment_type_mix_by_month, ref.PAYMENT_TYPE_MIX_BY_MONTH_SQL),
    (estimates.daily_rejection_anomalies, ref.DAILY_REJECTION_ANOMALIES_SQL),
    (audit.latest_file_status, ref.LATEST_FILE_STATUS_SQL),
    (audit.checksum_drift, ref.CHECKSUM_DRIFT_SQL),
    (audit.error_message_digest, ref.ERROR_MESSAGE_DIGEST_SQL),
    (audit.run_gate_history, ref.RUN_GATE_HISTORY_SQL),
    (audit.run_outcomes_by_day, ref.RUN_OUTCOMES_BY_DAY_SQL),
    (audit.file_versions_by_day, ref.FILE_VERSIONS_BY_DAY_SQL),
    (gold.monthly_amount_intervals, ref.MONTHLY_AMOUNT_INTERVALS_SQL),
    (quality.rejection_drivers, ref.REJECTION_DRIVERS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sf001(spark, sf001, fn, sql):
    assert diff(fn(spark, sf001), sf001, sql) is None


ODD_CASES = [c for c in CASES if c[0] in (
    landed.repeated_row_report, landed.deduplicated_bronze, landed.monthly_amount_dedup_effect, landed.null_profile_by_file, quality.dq_metrics,
    quality.validate_rows, gold.trip_duration_percentiles, audit.latest_file_status, audit.checksum_drift,
    audit.error_message_digest, audit.run_gate_history, audit.file_versions_by_day, quality.rejection_drivers, zones.top_pickup_zones_by_month,
)]


@pytest.mark.parametrize("fn,sql", ODD_CASES, ids=[f.__name__ for f, _ in ODD_CASES])
def test_matches_reference_on_odd_tables(spark, data_root, fn, sql):
    odd = f"{data_root}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    assert diff(fn(spark, odd), odd, sql) is None
