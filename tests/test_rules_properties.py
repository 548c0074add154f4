"""Property tests: the rules engine against a plain-Python reading of the nine rules."""

import math
from collections import Counter
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tollgate.operators import quality as Q
from tollgate.plans import taxi

START, END = datetime(2023, 1, 1), datetime(2023, 6, 1)
# The nine rule names in the order that fixes the reason string.
NAMES = [
    "vendor_id_null", "pickup_datetime_null", "dropoff_datetime_null", "passenger_count_null",
    "passenger_count_negative", "total_amount_null", "total_amount_negative",
    "dropoff_before_or_equal_pickup", "pickup_outside_expected_period",
]

instants = st.one_of(
    st.none(),
    st.sampled_from([START, END, START - timedelta(seconds=1), END - timedelta(seconds=1)]),
    st.datetimes(min_value=datetime(2022, 12, 30), max_value=datetime(2023, 6, 3)).map(lambda d: d.replace(microsecond=0)),
)
numbers = st.one_of(
    st.none(),
    st.sampled_from([0.0, -0.0, -1.0, -0.01, float("nan"), float("inf"), float("-inf")]),
    st.floats(min_value=-5, max_value=50, allow_nan=False),
)
rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 6)), instants, instants, numbers, numbers), min_size=0, max_size=30
)


def python_reason(vendor, pickup, dropoff, passengers, amount) -> str:
    bad = [
        vendor is None,
        pickup is None,
        dropoff is None,
        passengers is None,
        passengers is not None and passengers < 0,
        amount is None,
        amount is not None and amount < 0,
        pickup is not None and dropoff is not None and dropoff <= pickup,
        pickup is not None and (pickup < START or pickup >= END),
    ]
    return "|".join(n for n, b in zip(NAMES, bad) if b)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_reasons_status_and_counts(spark, data):
    df = spark.createDataFrame(
        [r + (i,) for i, r in enumerate(data)],
        "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count double, total_amount double, row_id int",
    ).withColumns({c: F.col(c).cast("timestamp") for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime")})
    rules = taxi.trip_rules()
    assert [r.name for r in rules] == NAMES
    got = {r["row_id"]: r for r in Q.validate(df, rules).collect()}
    expected = [python_reason(*r) for r in data]
    for i, reason in enumerate(expected):
        assert got[i][Q.REASON] == reason
        assert got[i][Q.STATUS] == ("APPROVED" if reason == "" else "REJECTED")
    approved = df.where(Q.approved_filter(rules)).count()
    assert approved == sum(1 for e in expected if e == "")
    per_rule = Counter(n for e in expected if e for n in e.split("|"))
    metrics = {m["quality_rule"]: m for m in Q.rule_metrics(df, rules).collect()}
    assert len(metrics) == 9
    for n in NAMES:
        assert metrics[n]["invalid_records"] == per_rule[n]
        assert metrics[n]["total_records"] == len(data)
        share = per_rule[n] / len(data) if data else 0.0
        assert math.isclose(metrics[n]["invalid_percentage"], share)
    assert Q.violation_rows(df, rules, ["row_id"]).count() == sum(per_rule.values())
