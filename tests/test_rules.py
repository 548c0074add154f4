"""The nine rules on hand-written edge rows: every rule, every boundary, NaN and repeats."""

import math
from datetime import datetime

import pytest

from tollgate.operators import quality as Q
from tollgate.plans import taxi
from tollgate.plans.gold import may_hourly_passengers, monthly_amount
from tollgate.functions.rules import Rule, at_least, check_unique_names, not_null
from pyspark.sql import functions as F

A = datetime(2023, 1, 15, 10, 0, 0)
B = datetime(2023, 1, 15, 10, 20, 0)
NAN = float("nan")

# (vendor, pickup, dropoff, passengers, amount, expected reason)
EDGE_ROWS = [
    (1, A, B, 1.0, 10.0, ""),
    (None, A, B, 1.0, 10.0, "vendor_id_null"),
    (1, None, B, 1.0, 10.0, "pickup_datetime_null"),
    (1, A, None, 1.0, 10.0, "dropoff_datetime_null"),
    (1, A, B, None, 10.0, "passenger_count_null"),
    (1, A, B, -1.0, 10.0, "passenger_count_negative"),
    (1, A, B, 1.0, None, "total_amount_null"),
    (1, A, B, 1.0, -0.01, "total_amount_negative"),
    (1, A, A, 1.0, 10.0, "dropoff_before_or_equal_pickup"),
    (1, B, A, 1.0, 10.0, "dropoff_before_or_equal_pickup"),
    (1, datetime(2022, 12, 31, 23, 59, 59), B, 1.0, 10.0, "pickup_outside_expected_period"),
    (1, datetime(2023, 6, 1), datetime(2023, 6, 1, 0, 10), 1.0, 10.0, "pickup_outside_expected_period"),
    (2, datetime(2023, 1, 1), datetime(2023, 1, 1, 0, 0, 1), 0.0, 0.0, ""),
    (2, datetime(2023, 5, 31, 23, 59, 59), datetime(2023, 6, 1, 0, 10), 3.0, 30.0, ""),
    (1, A, A, None, -5.0, "passenger_count_null|total_amount_negative|dropoff_before_or_equal_pickup"),
    (None, None, None, None, None,
     "vendor_id_null|pickup_datetime_null|dropoff_datetime_null|passenger_count_null|total_amount_null"),
    (1, A, B, 1.0, 10.0, ""),
    (2, datetime(2023, 3, 10, 8), datetime(2023, 3, 10, 8, 30), 1.0, NAN, ""),
    (2, datetime(2023, 5, 1), datetime(2023, 5, 1, 0, 15), 2.0, 20.5, ""),
    (2, datetime(2023, 4, 30, 23, 59, 59), datetime(2023, 5, 1, 0, 15), 4.0, 40.0, ""),
]


@pytest.fixture()
def edge(spark):
    rows = [r[:5] + (i,) for i, r in enumerate(EDGE_ROWS)]
    df = spark.createDataFrame(
        rows,
        "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count double, total_amount double, row_id int",
    )
    # Wall times without a zone, read as timestamps in the UTC session.
    return df.withColumns({c: F.col(c).cast("timestamp") for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime")})


def test_reasons_in_rule_order(edge):
    out = {r["row_id"]: r for r in Q.validate(edge, taxi.trip_rules()).collect()}
    for i, expected in enumerate(EDGE_ROWS):
        assert out[i][Q.REASON] == expected[5], i
        assert out[i][Q.STATUS] == ("APPROVED" if expected[5] == "" else "REJECTED")


def test_counts_per_rule(edge):
    m = Q.rule_metrics(edge, taxi.trip_rules()).orderBy("rule_order").collect()
    assert [r["invalid_records"] for r in m] == [2, 2, 2, 3, 1, 2, 2, 3, 2]
    assert all(r["total_records"] == 20 for r in m)
    s = Q.quality_summary(Q.validate(edge, taxi.trip_rules())).first()
    assert (s["approved_records"], s["rejected_records"]) == (7, 13)


def test_monthly_and_hourly_answers(edge):
    silver = edge.where(Q.approved_filter(taxi.trip_rules()))
    monthly = {r["reference_month"]: r for r in monthly_amount(silver).collect()}
    assert set(monthly) == {"2023-01", "2023-03", "2023-04", "2023-05"}
    assert (monthly["2023-01"]["total_trips"], monthly["2023-01"]["avg_total_amount"]) == (3, 6.67)
    assert math.isnan(monthly["2023-03"]["avg_total_amount"])
    assert monthly["2023-04"]["avg_total_amount"] == 40.0
    assert (monthly["2023-05"]["total_trips"], monthly["2023-05"]["avg_total_amount"]) == (2, 25.25)
    silver_parts = silver.withColumns({"pickup_year": F.year("tpep_pickup_datetime"), "pickup_month": F.month("tpep_pickup_datetime")})
    hourly = sorted(tuple(r) for r in may_hourly_passengers(silver_parts).collect())
    assert hourly == [(0, 1, 2.0), (23, 1, 3.0)]


def test_violation_rows_match_reasons(edge):
    rows = Q.violation_rows(edge, taxi.trip_rules(), ["row_id"]).collect()
    assert len(rows) == sum(len(r[5].split("|")) for r in EDGE_ROWS if r[5])


def test_rule_names_are_checked():
    with pytest.raises(ValueError):
        check_unique_names([not_null("a", "x"), at_least("a", "y", 0)])
    with pytest.raises(ValueError):
        check_unique_names([Rule("bad|name", F.lit(True))])
