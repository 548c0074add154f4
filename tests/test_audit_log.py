"""Audit-log operators on small hand-built logs (the rows are made up for the test)."""

from datetime import datetime

from tollgate.operators import audit_log as A

SCHEMA = (
    "ingestion_run_id string, ingestion_timestamp timestamp, reference_month int, file_name string, "
    "source_url string, status string, file_size_bytes bigint, sha256_checksum string, error_message string"
)
T1, T2 = datetime(2023, 6, 1), datetime(2023, 6, 2)


def _log(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_gate_counts_files_once_and_needs_every_success(spark):
    rows = [
        ("r1", T1, 1, "a", "u", "SUCCESS", 1, "x", None),
        ("r1", T1, 1, "a", "u", "SUCCESS", 1, "x", None),
        ("r1", T1, 2, "b", "u", "ERROR", None, None, "boom"),
    ]
    g = A.gate(_log(spark, rows)).first()
    assert (g["expected"], g["succeeded"], g["complete"]) == (2, 1, False)


def test_merge_adds_only_new_pairs(spark):
    history = _log(spark, [("r1", T1, 1, "a", "u", "SUCCESS", 1, "x", None)])
    new = _log(spark, [
        ("r1", T1, 1, "a", "u", "SUCCESS", 1, "x", None),
        ("r2", T2, 1, "a", "u", "SUCCESS", 1, "y", None),
        ("r2", T2, 1, "a", "u", "SUCCESS", 1, "y", None),
    ])
    fresh = A.merge_new_runs(history, new).collect()
    assert [(r["ingestion_run_id"], r["file_name"]) for r in fresh] == [("r2", "a")]


def test_checksum_drift_skips_first_and_equal(spark):
    rows = [
        ("r1", T1, 1, "a", "u", "SUCCESS", 1, "x", None),
        ("r2", T2, 1, "a", "u", "SUCCESS", 2, "y", None),
        ("r2", T2, 1, "a", "u", "SUCCESS", 2, "y", None),
        ("r3", datetime(2023, 6, 3), 1, "a", "u", "SUCCESS", 2, "y", None),
    ]
    out = A.checksum_drift(_log(spark, rows)).collect()
    assert [(r["previous_run_id"], r["ingestion_run_id"]) for r in out] == [("r1", "r2")]


def test_error_head_trims_first_line(spark):
    rows = [
        ("r1", T1, 1, "a", "u", "ERROR", None, None, "  Boom: bad file \n  at frame 1\n  at frame 2"),
        ("r2", T2, 1, "a", "u", "ERROR", None, None, "Boom: bad file"),
        ("r2", T2, 2, "b", "u", "ERROR", None, None, None),
    ]
    out = {r["error_head"]: r for r in A.error_message_digest(_log(spark, rows)).collect()}
    assert set(out) == {"Boom: bad file", None}
    assert (out["Boom: bad file"]["runs"], out["Boom: bad file"]["files"]) == (2, 1)
