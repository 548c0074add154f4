import zlib

from pyspark.sql import functions as F

from tests.llm.samples import docs_frame, with_clashing_columns
from tollgate.llm.sharding import rendezvous_shard, sharded_documents, with_slots


def test_documents_get_gapless_slots_and_move_only_to_the_new_shard(spark, sf001):
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = sharded_documents(spark, sf001).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(docs)
    for shard in range(8):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and len(slots) > len(rows) / 16
    for r in rows:
        text = docs[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"], r["law"]) == (len(text) + 1, zlib.crc32(text), "key")
        assert r["grown_shard"] in (r["shard"], 8)
    moved = sum(r["grown_shard"] == 8 for r in rows)
    assert 0.06 < moved / len(rows) < 0.17
    nine = {r["doc_id"]: r["shard"] for r in sharded_documents(spark, sf001, shards=9).collect()}
    assert all(nine[r["doc_id"]] == r["grown_shard"] for r in rows)


def test_weights_set_the_shares(spark):
    keys = spark.range(40_000).withColumn("shard", rendezvous_shard(["id"], {0: 1.0, 1: 3.0, 2: 0.0}))
    counts = {r["shard"]: r["count"] for r in keys.groupBy("shard").count().collect()}
    assert set(counts) == {0, 1} and 0.73 < counts[1] / 40_000 < 0.77


def test_odd_keys_and_empty_input(spark):
    docs = with_clashing_columns(docs_frame(spark)).withColumns({"_start": F.lit(5), "_number": F.lit("n")})
    docs = docs.withColumn("shard", rendezvous_shard(["doc_id"], {0: 1.0, 1: 1.0}))
    placed = with_slots(docs, ["doc_id"])
    rows = placed.collect()
    assert placed.columns == docs.columns and {(r["_range"], r["_start"], r["_number"]) for r in rows} == {("made up _range", 5, "n")}
    assert len(rows) == docs.count() and len({(r["shard"], r["slot"]) for r in rows}) == len(rows)
    assert with_slots(docs.where(F.lit(False)), ["doc_id"]).count() == 0
