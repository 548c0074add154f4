import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import docs_frame, with_clashing_columns
from tollgate.llm.substring_dedup import COVERS, document_repeats, without_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(docs, window=20):
    """Word count, removed words and kept text per document, read in id order."""
    seen, out = {}, {}
    for doc, text in sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0)):
        own = WORD.findall(text or "")
        gone = set()
        for at in range(len(own) - window + 1):
            if seen.setdefault(tuple(own[at : at + window]), (doc, at)) != (doc, at):
                gone.update(range(at, at + window))
        out[doc] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    return out


def test_covers_hold_every_difference():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_repeats_equal_brute_force(spark, sf001):
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    expected = brute_force(docs)
    rows = document_repeats(spark, sf001).collect()
    assert len(rows) == len(docs) and sum(r["n_removed"] for r in rows) > 1000
    for r in rows:
        n, gone, text = expected[r["doc_id"]]
        assert (r["n_words"], r["n_removed"], r["kept_sha256"]) == (n, gone, hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("window", [3, 9, 20, 45])
def test_odd_rows(spark, window):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        docs = with_clashing_columns(docs_frame(spark))
        expected = brute_force({(r["doc_id"], r["text"]) for r in docs.collect()}, window)
        rows = without_repeated_passages(docs, window).collect()
        assert len(rows) == docs.count()
        for r in rows:
            assert (r["n_words"], r["n_removed"], r["kept_text"]) == expected[r["doc_id"]]
        assert without_repeated_passages(docs.where(F.lit(False)), window).count() == 0
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
