"""Landing cases on a hand-built landing folder: drift, missing, corrupt, empty and unlisted files."""

import hashlib
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tollgate.operators.conform import RunStamp
from tollgate.plans import stages, taxi
from tollgate.sinks.store import TableStore
from tollgate.sources import landing as L

RUN = RunStamp("ingest-0001", "2023-06-02 00:00:00")


def _trips(n: int, month: int, legacy: bool = False) -> pa.Table:
    base = [f"2023-{month:02d}-{1 + i % 27:02d} 10:00:00" for i in range(n)]
    pu = pa.array(base).cast(pa.timestamp("us"))
    do = pa.array([s.replace("10:00:00", "10:20:00") for s in base]).cast(pa.timestamp("us"))
    if legacy:
        return pa.table({
            "vendorid": pa.array([1] * n, pa.int32()), "tpep_pickup_datetime": pu, "tpep_dropoff_datetime": do,
            "passenger_count": pa.array([1] * n, pa.int64()), "total_amount": pa.array([10.0] * n), "Extra_Col": pa.array(["x"] * n),
        })
    return pa.table({
        "VendorID": pa.array([2] * n, pa.int64()), "tpep_pickup_datetime": pu, "tpep_dropoff_datetime": do,
        "passenger_count": pa.array([2.0] * n), "total_amount": pa.array([20.0] * n),
    })


def _manifest(spark, months=range(1, 6)):
    rows = [(m, f"trip_data_2023-{m:02d}.parquet", f"https://example.invalid/trip_data_2023-{m:02d}.parquet") for m in months]
    return spark.createDataFrame(rows, "reference_month int, file_name string, source_url string")


def _zone(scratch, skip=(), junk=(), empty=(), no_amount=(), zero_rows=(), extra=()):
    for m in range(1, 6):
        name = f"trip_data_2023-{m:02d}.parquet"
        path = os.path.join(scratch, name)
        if m in skip:
            continue
        if m in junk:
            # Bytes that are not Parquet, made up for the test.
            open(path, "wb").write(b"not a parquet file" * 10)
        elif m in empty:
            open(path, "wb").close()
        elif m in no_amount:
            pq.write_table(_trips(5, m).drop(["total_amount"]), path)
        elif m in zero_rows:
            pq.write_table(_trips(0, m), path)
        else:
            pq.write_table(_trips(5 + m, m, legacy=(m == 1)), path)
    for name in extra:
        pq.write_table(_trips(3, 6), os.path.join(scratch, name))
    return scratch


def _sha(path):
    return hashlib.sha256(open(path, "rb").read()).hexdigest()


def test_clean_zone_all_success(spark, scratch):
    zone = _zone(scratch, extra=["trip_data_2023-06.parquet"])
    inv, _ = stages.audit_landing(spark, _manifest(spark), zone, RUN)
    rows = {r["file_name"]: r for r in inv.collect()}
    assert len(rows) == 5 and all(r["status"] == "SUCCESS" and r["error_message"] is None for r in rows.values())
    for name, r in rows.items():
        assert r["sha256_checksum"] == _sha(os.path.join(zone, name))
        assert r["file_size_bytes"] == os.path.getsize(os.path.join(zone, name))


def test_checksums_include_empty_files(spark, scratch):
    zone = _zone(scratch, empty=[2])
    sums = {r["file_name"]: r for r in L.file_checksums(L.list_landing(spark, zone)).collect()}
    assert sums["trip_data_2023-02.parquet"]["file_size_bytes"] == 0
    assert sums["trip_data_2023-02.parquet"]["sha256_checksum"] == hashlib.sha256(b"").hexdigest()
    assert len(sums) == 5


def test_bad_files_are_errors_and_the_rest_succeed(spark, scratch):
    zone = _zone(scratch, skip=[3], junk=[4], empty=[2], no_amount=[5])
    inv, _ = stages.audit_landing(spark, _manifest(spark), zone, RUN)
    rows = {r["reference_month"]: r for r in inv.collect()}
    assert rows[1]["status"] == "SUCCESS"
    for m in (2, 3, 4, 5):
        assert rows[m]["status"] == "ERROR" and rows[m]["error_message"]
    assert rows[3]["file_size_bytes"] is None and rows[3]["sha256_checksum"] is None
    assert rows[4]["file_size_bytes"] == 180 and rows[4]["sha256_checksum"] == _sha(os.path.join(zone, "trip_data_2023-04.parquet"))
    assert rows[2]["file_size_bytes"] == 0
    assert "total_amount" in rows[5]["error_message"]


def test_reconcile_marks_missing_file(spark, scratch):
    zone = _zone(scratch, skip=[3], extra=["trip_data_2023-06.parquet"])
    out = {r["reference_month"]: r["present"] for r in L.landing_reconcile(_manifest(spark), L.list_landing(spark, zone)).collect()}
    assert out == {1: True, 2: True, 3: False, 4: True, 5: True}


def test_ingest_publishes_typed_bronze_and_reruns_replace(spark, scratch, tmp_path):
    zone = _zone(scratch, zero_rows=[5], extra=["trip_data_2023-06.parquet"])
    store = TableStore(spark, str(tmp_path / "tables"))
    stages.ingest(spark, store, _manifest(spark), zone, RUN)
    bronze = store.read(taxi.BRONZE_TABLE)
    assert bronze.columns == taxi.BRONZE_COLUMNS
    assert bronze.count() == sum(5 + m for m in range(1, 5))
    assert bronze.where(F.col("source_file") == "trip_data_2023-01.parquet").first()["VendorID"] == 1
    stages.ingest(spark, store, _manifest(spark), zone, RunStamp("ingest-0002", "2023-06-03 00:00:00"))
    assert store.read(taxi.BRONZE_TABLE).count() == sum(5 + m for m in range(1, 5))
    assert {r[0] for r in store.read(taxi.BRONZE_TABLE).select("ingestion_run_id").distinct().collect()} == {"ingest-0002"}
    assert stages.read_inventory(store).count() == 10


def test_failed_gate_keeps_previous_bronze(spark, scratch, tmp_path):
    good = _zone(scratch)
    store = TableStore(spark, str(tmp_path / "tables"))
    stages.ingest(spark, store, _manifest(spark), good, RUN)
    before = sorted(map(tuple, store.read(taxi.BRONZE_TABLE).collect()))
    bad_dir = tmp_path / "bad"
    bad_dir.mkdir()
    bad = _zone(str(bad_dir), skip=[3], junk=[4])
    with pytest.raises(stages.IncompleteLandingError):
        stages.ingest(spark, store, _manifest(spark), bad, RunStamp("ingest-0003", "2023-06-04 00:00:00"))
    assert sorted(map(tuple, store.read(taxi.BRONZE_TABLE).collect())) == before
    failed = stages.read_inventory(store).where(F.col("ingestion_run_id") == "ingest-0003")
    assert failed.count() == 5 and failed.where("status = 'ERROR'").count() == 2


def test_merge_is_idempotent(spark, scratch, tmp_path):
    zone = _zone(scratch)
    store = TableStore(spark, str(tmp_path / "tables"))
    inv, _ = stages.audit_landing(spark, _manifest(spark), zone, RUN)
    inv = inv.checkpoint()
    assert stages.merge_inventory(store, inv) == 5
    assert stages.merge_inventory(store, inv) == 0
    assert stages.read_inventory(store).count() == 5


def test_schema_drift_report(spark, scratch):
    zone = _zone(scratch)
    rep = L.schema_drift_report(L.inspect_footers(L.list_landing(spark, zone), taxi.TRIP_CONTRACT), taxi.TRIP_CONTRACT)
    jan = {r["contract_column"]: r for r in rep.where("file_name = 'trip_data_2023-01.parquet'").collect()}
    assert jan["VendorID"]["source_column"] == "vendorid" and jan["VendorID"]["source_type"] == "int"
    assert jan["passenger_count"]["source_type"] == "bigint" and jan["passenger_count"]["cast_needed"] is True
    assert jan["tpep_pickup_datetime"]["source_type"] == "timestamp_ntz"


def test_many_files_share_tasks_and_all_hash(spark, scratch):
    cap = 4 * spark.sparkContext.defaultParallelism
    count = cap + 7
    for i in range(count):
        # Small made-up payloads, one per file.
        with open(os.path.join(scratch, f"part-{i:04d}.bin"), "wb") as f:
            f.write(bytes([i % 251]) * (i + 1))
    sums = {r["file_name"]: r for r in L.file_checksums(L.list_landing(spark, scratch)).collect()}
    assert len(sums) == count
    for name, r in sums.items():
        assert r["sha256_checksum"] == _sha(os.path.join(scratch, name))


def test_reused_run_id_needs_the_same_outcome(spark, scratch, tmp_path):
    zone = _zone(scratch)
    store = TableStore(spark, str(tmp_path / "tables"))
    stages.ingest(spark, store, _manifest(spark), zone, RUN)
    stages.ingest(spark, store, _manifest(spark), zone, RUN)
    assert stages.read_inventory(store).count() == 5
    before = store.read(taxi.BRONZE_TABLE).count()
    (tmp_path / "partial").mkdir()
    partial = _zone(str(tmp_path / "partial"), skip=[3])
    with pytest.raises(stages.ReusedRunError):
        stages.ingest(spark, store, _manifest(spark), partial, RUN)
    assert store.read(taxi.BRONZE_TABLE).count() == before


def test_unexpected_files_are_not_opened(spark, scratch):
    zone = _zone(scratch, extra=["trip_data_2023-06.parquet"])
    _, checks = stages.audit_landing(spark, _manifest(spark), zone, RUN)
    assert "trip_data_2023-06.parquet" not in {r["file_name"] for r in checks.collect()}


def test_stream_output_keeps_to_its_checkpoint(spark, scratch, tmp_path):
    from tollgate.streaming import landing_stream

    zone, out = _zone(scratch, skip=[2, 3, 4, 5]), str(tmp_path / "out")
    for _ in range(2):
        landing_stream.bronze_stream(spark, zone, _manifest(spark), out, str(tmp_path / "first")).awaitTermination()
    rows = landing_stream.read_stream_bronze(spark, out).count()
    assert rows > 0
    with pytest.raises(landing_stream.ForeignOutputError):
        landing_stream.bronze_stream(spark, zone, _manifest(spark), out, str(tmp_path / "second"))
    assert landing_stream.read_stream_bronze(spark, out).count() == rows


def test_old_parquet_times_are_instants(spark, tmp_path):
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    path = str(tmp_path / "old.parquet")
    pq.write_table(pa.table({"t": [dt.datetime(2023, 1, 1)]}), path, use_deprecated_int96_timestamps=True)
    assert L.spark_type_name(pq.read_schema(path).field("t").type) == spark.read.parquet(path).dtypes[0][1] == "timestamp"
