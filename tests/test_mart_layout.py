"""The stored trip mart keeps every trip, and reads by day or zone skip most of it."""

from collections import Counter

from tests.compare import bag
from tollgate.plans import mart_layout, taxi, zones
from tollgate.sinks.store import TableStore


def test_reads_open_few_pieces(spark, sf001, tmp_path):
    trips = zones.trip_mart(spark, sf001)
    store = TableStore(spark, str(tmp_path / "t"))
    mart_layout.store_trip_mart(store, trips, "1")
    stored = store.read(mart_layout.MART_TABLE)
    assert stored.columns == trips.columns and bag(stored.collect()) == bag(trips.collect())
    assert len(stored.inputFiles()) <= 128
    rows = mart_layout.mart_reads(store).collect()
    held = trips.select(taxi.PICKUP, mart_layout.ZONE).collect()
    asked = Counter(("pickup_date", str(r[0].date())) for r in held) + Counter((mart_layout.ZONE, str(r[1])) for r in held if r[1] is not None)
    assert {(r["read_column"], r["asked_value"]): r["matching_rows"] for r in rows} == asked
    assert all(r["matching_rows"] <= r["opened_rows"] <= r["table_rows"] == len(held) for r in rows)
    for column in ("pickup_date", mart_layout.ZONE):
        shares = [r["opened_rows"] / r["table_rows"] for r in rows if r["read_column"] == column]
        assert sum(shares) / len(shares) <= 0.25


def test_an_empty_mart(spark, sf0001, tmp_path):
    store = TableStore(spark, str(tmp_path / "t"))
    mart_layout.store_trip_mart(store, zones.trip_mart(spark, sf0001).limit(0), "1")
    assert mart_layout.mart_reads(store).count() == 0
