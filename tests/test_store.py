"""The table store: versions become visible only when committed, and together."""

import pytest

from tollgate.sinks.store import TableStore


def test_uncommitted_version_is_invisible(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    a = spark.createDataFrame([(1, "x")], "id int, run string")
    store.publish({"t": (a, ()), "u": (a, ())}, version="r1")
    b = spark.createDataFrame([(2, "y")], "id int, run string")
    store.write_version(b, "t", "r2")  # written, never committed
    assert [r["run"] for r in store.read("t").collect()] == ["x"]
    store.publish({"t": (b, ()), "u": (b, ())}, version="r3")
    assert [r["run"] for r in store.read("t").collect()] == ["y"]
    assert [r["run"] for r in store.read("u").collect()] == ["y"]


def test_empty_partitioned_table_reads_back(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    empty = spark.createDataFrame([], "v double, y int, m int")
    store.publish({"e": (empty, ["y", "m"])}, version="r1")
    out = store.read("e")
    assert out.columns == ["v", "y", "m"] and out.count() == 0


def test_partition_columns_keep_their_place_and_nulls(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    df = spark.createDataFrame([(1.0, 2023, 1), (2.0, None, None)], "v double, y int, m int")
    store.publish({"p": (df, ["y", "m"])}, version="r1")
    rows = sorted(store.read("p").collect(), key=lambda r: r["v"])
    assert [tuple(r) for r in rows] == [(1.0, 2023, 1), (2.0, None, None)]


def test_unknown_table_raises(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.publish({"a": (spark.createDataFrame([(1,)], "x int"), ())}, version="r1")
    with pytest.raises(LookupError):
        store.read("b")
