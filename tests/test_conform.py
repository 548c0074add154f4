"""Conforming drifting layouts: letter case, integer widths, extra and missing columns."""

import pytest

from tollgate.operators.conform import SchemaContractError, conform_schema, resolve_columns
from tollgate.plans import taxi


def test_case_insensitive_and_widening(spark):
    df = spark.createDataFrame(
        [(1, "2023-01-01 10:00:00", "2023-01-01 10:05:00", 2, 12.5, "x")],
        "vendorid int, TPEP_PICKUP_DATETIME string, tpep_dropoff_datetime string, passenger_count bigint, "
        "Total_Amount double, extra_column string",
    )
    out = conform_schema(df, taxi.TRIP_CONTRACT)
    assert out.columns == taxi.TRIP_CONTRACT.names
    assert dict(out.dtypes) == {
        "VendorID": "bigint", "tpep_pickup_datetime": "timestamp", "tpep_dropoff_datetime": "timestamp",
        "passenger_count": "double", "total_amount": "double",
    }
    row = out.first()
    assert row["VendorID"] == 1 and row["passenger_count"] == 2.0


def test_missing_column_is_an_error(spark):
    df = spark.createDataFrame([(1,)], "VendorID bigint")
    with pytest.raises(SchemaContractError):
        conform_schema(df, taxi.TRIP_CONTRACT)


def test_exact_name_wins_over_case_match():
    assert resolve_columns(["a", "A"], ["A"]) == {"A": "A"}
    with pytest.raises(SchemaContractError):
        resolve_columns(["ab", "AB"], ["Ab"])


def test_safe_cast_turns_bad_values_into_nulls(spark):
    df = spark.createDataFrame(
        [("x", "2023-01-01 10:00:00", "bad", "1", "2.5")],
        "VendorID string, tpep_pickup_datetime string, tpep_dropoff_datetime string, passenger_count string, total_amount string",
    )
    row = conform_schema(df, taxi.TRIP_CONTRACT, safe_cast=True).first()
    assert row["VendorID"] is None and row["tpep_dropoff_datetime"] is None and row["total_amount"] == 2.5
