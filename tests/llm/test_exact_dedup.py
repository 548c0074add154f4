import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import docs_frame, with_clashing_columns
from tollgate.llm import exact_dedup


def by_text(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    return groups


def test_groups_equal_brute_force(spark, sf001):
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    groups, texts = by_text(docs), dict(docs)
    rows = exact_dedup.document_copies(spark, sf001).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        same = groups[text]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(same), len(same), r["doc_id"] == max(same))
        assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_chunks_join_to_the_text(spark):
    rows = docs_frame(spark).select(F.coalesce("text", F.lit("")).alias("t")).withColumn("c", exact_dedup.text_chunks(F.col("t")))
    assert rows.where(F.concat_ws("", "c") != F.col("t")).count() == 0


@pytest.mark.parametrize("clash", [False, True])
def test_odd_rows_also_with_ambiguous_chunk_ids(spark, monkeypatch, clash):
    docs = with_clashing_columns(docs_frame(spark))
    if clash:  # as if two texts shared these ids
        every = docs.select(F.explode(exact_dedup.text_chunks(F.col("text"))).alias("c")).select(F.xxhash64("c"))
        ids = [r[0] for r in every.distinct().collect()]
        monkeypatch.setattr(exact_dedup, "ambiguous_ids", lambda _: ids)
    rows = exact_dedup.exact_copies(docs).collect()
    kept = sorted((r["doc_id"] for r in rows if r["kept"]), key=lambda x: (x is None, x))
    assert kept == [2, 3, 4, 5, 7, 7, 9, 10, 11, 12, 13, 14, 15, 16, None]
    left = exact_dedup.without_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r["doc_id"] for r in left.collect()), key=lambda x: (x is None, x)) == [2, 3, 4, 5, 7, 9, 10, 11, 12, 13, 14, 15, 16, None]
    assert exact_dedup.exact_copies(docs.where(F.lit(False))).count() == 0


def test_ambiguous_ids_are_found_by_text(spark):
    chunks = spark.createDataFrame([("a",), ("a",), ("b",)], "chunk string")
    assert exact_dedup.ambiguous_ids(chunks) == []
