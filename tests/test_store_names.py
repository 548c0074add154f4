"""Names in the catalog, partial renewal and going back to earlier versions."""

import pytest

from tollgate.sinks.store import TableStore


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_name_survives_a_failed_publication(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path / "t"), database="made_here")
    store.publish({"a": (spark.range(2), ()), "b": (spark.range(3), ())}, "v1")

    def fail(entry):
        raise RuntimeError("made-up catalog failure")

    with monkeypatch.context() as broken:
        broken.setattr(store, "_catalog_table", fail)
        with pytest.raises(RuntimeError):
            store.publish({"a": (spark.range(5), ()), "b": (spark.range(5), ())}, "v2")
    assert spark.table("made_here.a").count() == store.read("a").count() == 2
    with monkeypatch.context() as broken:
        broken.setattr(store, "_show", lambda *_: fail(None))
        with pytest.raises(RuntimeError):
            store.publish({"a": (spark.range(7), ()), "b": (spark.range(7), ())}, "v3")
    assert store.read("a").count() == 7 and spark.newSession().table("made_here.a").count() == 2
    store.renew_names()
    assert spark.newSession().table("made_here.a").count() == spark.table("made_here.b").count() == 7


@pytest.mark.parametrize("parts", [["y", "m"], ["_file"]])
def test_only_replaced_partitions_get_new_files(spark, tmp_path, parts):
    store = TableStore(spark, str(tmp_path / "t"), database="in_part_" + parts[0])
    schema = "x int, _file string, y int, m int"
    first = spark.createDataFrame([(1, "it's", 2023, 1), (2, "b", 2023, 2), (3, "c", None, None)], schema)
    keep = [c for c in first.columns if c in ("x", "y", "m") or c in parts]
    store.publish({"t": (first.select(keep), parts)}, "v1")
    files = set(store.read("t").inputFiles())
    gone = {"y": [(2023, 2), (2024, 5)], "_file": [("b",), ("new",)]}[parts[0]]
    entry = store.write_partitions(spark.createDataFrame([(9, "new", 2024, 5)], schema).select(keep), "t", "v2", gone)
    assert rows(store.read("t").select("x")) == [(1,), (2,), (3,)]
    store.commit([entry])
    assert rows(store.read("t").select("x", "y", "m")) == [(1, 2023, 1), (3, None, None), (9, 2024, 5)]
    assert len(files & set(store.read("t").inputFiles())) == 2
    assert rows(spark.newSession().table(f"in_part_{parts[0]}.t").select("x", "y", "m")) == rows(store.read("t").select("x", "y", "m"))
    assert store.read("t").columns == ["x", "y", "m"]
    # A second renewal starts from the folders of the first.
    store.commit([store.write_partitions(first.select(keep).limit(0), "t", "v3", gone)])
    assert rows(store.read("t").select("x")) == [(1,), (3,)]
    store.restore(["t"], store.commit_times("t")[0])
    assert rows(store.read("t").select("x")) == [(1,), (2,), (3,)]
