"""Metrics history, named tables, trips under way, the wide trip table and the most unusual trips."""

from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.compare import bag
from tollgate.plans import estimates, flow, gold, lineage, quality, stages, taxi, zones
from tollgate.sinks.store import TableStore


def test_metrics_history_compares_each_rule_with_the_run_before(spark, sf0001):
    rows = lineage.quality_metrics_history(spark, sf0001).collect()
    assert len(rows) == 45
    by_run = {(r["quality_run_id"], r["quality_rule"]): r for r in rows}
    runs = sorted({r["quality_run_id"] for r in rows})
    for (run, rule), r in by_run.items():
        if run == runs[0]:
            assert r["previous_invalid_percentage"] is None and r["percentage_change"] is None
        else:
            before = by_run[runs[runs.index(run) - 1], rule]["invalid_percentage"]
            assert r["previous_invalid_percentage"] == before
            assert r["percentage_change"] == r["invalid_percentage"] - before
    last = {r["quality_rule"]: (r["invalid_records"], r["total_records"]) for r in rows if r["quality_run_id"] == runs[-1]}
    assert last == {r["quality_rule"]: (r["invalid_records"], r["total_records"]) for r in quality.dq_metrics(spark, sf0001).collect()}


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_tables_are_found_by_name_in_another_session(spark, sf0001, tmp_path, file_format):
    spark.sql(f"CREATE DATABASE named_{file_format} LOCATION '{tmp_path}/database'")
    store = TableStore(spark, str(tmp_path / "tables"), format=file_format, database=f"named_{file_format}")
    bronze = flow.bronze_rows(spark, sf0001)
    store.publish({taxi.BRONZE_TABLE: (bronze, taxi.PARTITION_COLUMNS)}, "ingest-0001")
    stages.run_quality(store, taxi.QUALITY_RUN)
    stages.refresh_gold(store, "gold-1")
    other = spark.newSession()
    silver = f"named_{file_format}.{taxi.SILVER_TABLE}"
    published = bag(other.table(silver).collect())
    assert published == bag(flow.silver_rows(spark, sf0001).collect())
    # A stage that stops after its first write leaves the name on the earlier version.
    store.write_version(store.read(taxi.SILVER_TABLE).limit(1), taxi.SILVER_TABLE, "stopped", taxi.PARTITION_COLUMNS)
    assert bag(other.table(silver).collect()) == published
    columns = lineage.data_dictionary(other, f"named_{file_format}", [taxi.SILVER_TABLE]).orderBy("position").collect()
    assert [c["column_name"] for c in columns] == taxi.SILVER_COLUMNS
    assert [c["column_name"] for c in columns if c["is_partition"]] == taxi.PARTITION_COLUMNS
    assert {c["records"] for c in columns} == {sum(published.values()) if isinstance(published, Counter) else len(published)}


def test_a_name_that_owns_its_files_is_not_taken_over(spark, tmp_path):
    spark.sql(f"CREATE DATABASE owned LOCATION '{tmp_path}/database'")
    spark.sql("CREATE TABLE owned.t (x int) USING parquet")
    store = TableStore(spark, str(tmp_path / "tables"), database="owned")
    with pytest.raises(ValueError):
        store.publish({"t": (spark.range(1), ())}, "v1")


def test_trips_under_way_by_brute_force(spark, sf0001):
    trips = [(r[0], r[1]) for r in flow.silver_rows(spark, sf0001).select(taxi.PICKUP, taxi.DROPOFF).collect()]
    got = {r["hour_start"]: (r["peak_trips"], r["avg_trips"]) for r in gold.hourly_trips_in_progress(spark, sf0001).collect()}
    assert len(got) == 3624
    hour = timedelta(hours=1)
    for start in [*sorted(got)[:30], *sorted(got)[-30:], *sorted(got)[::61]]:
        here = [(a, b) for a, b in trips if a < start + hour and b > start]
        peak = max((sum(a <= t < b for a, b in here) for t in [start, *[a for a, _ in here if a >= start]]), default=0)
        time = sum((min(b, start + hour) - max(a, start)).total_seconds() for a, b in here)
        assert got[start] == (peak, pytest.approx(time / 3600))
        assert got[start][1] <= got[start][0]


def test_trip_mart_keeps_every_approved_trip(spark, sf0001):
    mart = zones.trip_mart(spark, sf0001)
    assert mart.count() == flow.silver_rows(spark, sf0001).count()
    zone = {r["location_id"]: (r["borough"], r["zone_name"], r["service_zone"]) for r in zones.zone_lookup(spark, sf0001).collect()}
    for r in mart.collect():
        assert (r["pickup_borough"], r["pickup_zone"], r["pickup_service_zone"]) == zone.get(r["PULocationID"], (None,) * 3)
        assert (r["dropoff_borough"], r["dropoff_zone"], r["dropoff_service_zone"]) == zone.get(r["DOLocationID"], (None,) * 3)
        assert r["duration_seconds"] == (r[taxi.DROPOFF] - r[taxi.PICKUP]) // timedelta(seconds=1)


def test_most_unusual_trips_by_brute_force(spark, sf001):
    rows = [r for r in flow.approved_raw_rows(spark, sf001).collect() if all(r[c] is not None and 0 <= r[c] < float("inf") for c in ("trip_distance", "total_amount"))]
    x = np.log1p([[r["trip_distance"], (r[taxi.DROPOFF] - r[taxi.PICKUP]).total_seconds() / 60, r["total_amount"]] for r in rows])
    pair = [(r["PULocationID"], r["DOLocationID"]) for r in rows]
    size, total = Counter(pair), {}
    for p, v in zip(pair, x):
        total[p] = total.get(p, 0) + v
    d = np.array([v - (total[p] / size[p] if size[p] >= 30 else x.mean(axis=0)) for p, v in zip(pair, x)])
    score = np.sqrt(np.einsum("ni,ij,nj->n", d, np.linalg.inv(d.T @ d / len(d)), d))
    months: dict[str, list[float]] = {}
    for r, s in zip(rows, score):
        months.setdefault(r[taxi.PICKUP].strftime("%Y-%m"), []).append(s)
    got: dict[str, list] = {}
    for r in estimates.trip_anomaly_top(spark, sf001).collect():
        got.setdefault(r["reference_month"], []).append((r["anomaly_rank"], r["score"]))
    assert got.keys() == months.keys()
    for month, found in got.items():
        best = sorted(months[month], reverse=True)
        assert len(found) >= 20
        assert [s for _, s in sorted(found)] == pytest.approx(best[: len(found)])
        assert all(rank == 1 + sum(other > own for _, other in found) for rank, own in found)


def test_forecast_accuracy_on_the_held_out_week(spark, sf001):
    rows = estimates.hourly_demand_forecast_accuracy(spark, sf001).orderBy("hour_start").collect()
    assert len(rows) == 168 and rows[0]["hour_start"] == datetime(2023, 5, 25)
    trips = Counter(r[0].replace(minute=0, second=0, microsecond=0) for r in flow.silver_rows(spark, sf001).select(taxi.PICKUP).collect())
    for r in rows:
        assert r["actual_trips"] == trips[r["hour_start"]] and r["naive_trips"] == trips[r["hour_start"] - timedelta(days=7)]
    naive = sum(abs(r["naive_trips"] - r["actual_trips"]) for r in rows) / 168
    assert rows[0]["mean_abs_error"] == pytest.approx(sum(r["abs_error"] for r in rows) / 168)
    assert rows[0]["mean_abs_error"] <= 1.1 * naive
