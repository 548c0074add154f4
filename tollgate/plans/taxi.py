"""The yellow-taxi configuration: contracts, rules, periods, run values, table names.

The library's operators take all of these as arguments; this module is the
one place where the trip flow's concrete choices live.
"""

from __future__ import annotations

from tollgate.functions.rules import Rule, at_least, not_null, strictly_after, within
from tollgate.operators.conform import Contract, RunStamp

# The five columns Bronze keeps from every landed file, with their types.
TRIP_CONTRACT = Contract(
    (
        ("VendorID", "bigint"),
        ("tpep_pickup_datetime", "timestamp"),
        ("tpep_dropoff_datetime", "timestamp"),
        ("passenger_count", "double"),
        ("total_amount", "double"),
    )
)

# All nineteen trip columns of the current file layout, with their types.
RAW_TRIP_CONTRACT = Contract(
    (
        ("VendorID", "bigint"),
        ("tpep_pickup_datetime", "timestamp"),
        ("tpep_dropoff_datetime", "timestamp"),
        ("passenger_count", "double"),
        ("trip_distance", "double"),
        ("RatecodeID", "double"),
        ("store_and_fwd_flag", "string"),
        ("PULocationID", "bigint"),
        ("DOLocationID", "bigint"),
        ("payment_type", "bigint"),
        ("fare_amount", "double"),
        ("extra", "double"),
        ("mta_tax", "double"),
        ("tip_amount", "double"),
        ("tolls_amount", "double"),
        ("improvement_surcharge", "double"),
        ("total_amount", "double"),
        ("congestion_surcharge", "double"),
        ("airport_fee", "double"),
    )
)

# The same nineteen columns with the times kept as zone-less wall times.
RAW_WALL_TIME_CONTRACT = Contract(
    tuple(
        (n, "timestamp_ntz" if t == "timestamp" else t) for n, t in RAW_TRIP_CONTRACT.columns
    )
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Expected period of the flow: January to May 2023, half-open.
PERIOD_START = "2023-01-01 00:00:00"
PERIOD_END = "2023-06-01 00:00:00"
MAY_START = "2023-05-01 00:00:00"
MAY_END = "2023-06-01 00:00:00"

INGEST_RUN = RunStamp("ingest-0001", "2023-06-02 00:00:00")
QUALITY_RUN = RunStamp("quality-0001", "2023-06-02 01:00:00")

LINEAGE_COLUMNS = ["source_file", "source_url", "ingestion_run_id", "ingestion_timestamp"]
PARTITION_COLUMNS = ["pickup_year", "pickup_month"]
BRONZE_COLUMNS = TRIP_CONTRACT.names + LINEAGE_COLUMNS + PARTITION_COLUMNS
SILVER_COLUMNS = (
    TRIP_CONTRACT.names + LINEAGE_COLUMNS + ["quality_run_id", "quality_timestamp"] + PARTITION_COLUMNS
)

# Published table names.
INVENTORY_TABLE = "bronze_file_inventory"
BRONZE_TABLE = "bronze_yellow_taxi"
SILVER_TABLE = "silver_yellow_taxi"
REJECTED_TABLE = "silver_yellow_taxi_rejected"
METRICS_TABLE = "dq_metrics"
GOLD_MONTHLY_TABLE = "gold_avg_total_amount_by_month"
GOLD_HOURLY_TABLE = "gold_avg_passenger_count_by_hour_may"

# Expected monthly files: name and published location, by month number.
FILE_NAME_TEMPLATE = "trip_data_%04d-%02d.parquet"


def trip_rules(period_start: str = PERIOD_START, period_end: str = PERIOD_END) -> list[Rule]:
    """The nine quality rules, in the order that fixes the reason string."""
    return [
        not_null("vendor_id_null", "VendorID"),
        not_null("pickup_datetime_null", PICKUP),
        not_null("dropoff_datetime_null", DROPOFF),
        not_null("passenger_count_null", "passenger_count"),
        at_least("passenger_count_negative", "passenger_count", 0),
        not_null("total_amount_null", "total_amount"),
        at_least("total_amount_negative", "total_amount", 0),
        strictly_after("dropoff_before_or_equal_pickup", DROPOFF, PICKUP),
        within("pickup_outside_expected_period", PICKUP, period_start, period_end),
    ]
