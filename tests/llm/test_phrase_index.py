import hashlib
import re

from pyspark.sql import functions as F

from tests.llm.samples import docs_frame, with_clashing_columns
from tollgate.llm import phrase_index

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, window=10):
    phrases = {}
    for item, text in items:
        own = words_of(text)
        for at in range(max(1, len(own) - window + 1) if own else 0):
            phrases.setdefault(tuple(own[at : at + window]), set()).add(item)
    sizes = {len(p) for p in phrases}
    out = {}
    for doc, text in docs:
        own, hit, found = words_of(text), set(), set()
        for n in sizes:
            for at in range(len(own) - n + 1):
                if p := phrases.get(tuple(own[at : at + n])):
                    hit.update(range(at, at + n))
                    found |= p
        out[doc] = (len(own), len(hit), found)
    return out


def test_overlap_equals_brute_force(spark, sf001):
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    expected = brute_force(docs, items)
    rows = phrase_index.document_benchmark_overlap(spark, sf001).collect()
    assert len(rows) == len(docs) and sum(r["contaminated"] for r in rows) > 3
    for r in rows:
        n, hit, found = expected[r["doc_id"]]
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) == (n, hit, len(found), digest, hit > 0)
        assert r["n_near_items"] >= r["n_items"]


def test_short_items_odd_rows_and_several_passes(spark, monkeypatch):
    docs = with_clashing_columns(docs_frame(spark))
    # Made-up items: short, repeated, without words, without an id.
    items = [(1, "ONE two"), (2, "b c d e f g h i j k l"), (2, "b c d e f g h i j k l"), (3, "?!"), (4, None), (None, "one")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    texts = [(r["doc_id"], r["text"]) for r in docs.collect() if r["doc_id"] != 7]
    expected = brute_force(texts, items)
    for limit in (phrase_index.PASS_CHARS, 10):
        monkeypatch.setattr(phrase_index, "PASS_CHARS", limit)
        for r in phrase_index.benchmark_overlap(docs, bench).where("doc_id <> 7 or doc_id is null").collect():
            n, hit, found = expected[r["doc_id"]]
            assert (r["n_words"], r["n_hit"], set(r["item_ids"])) == (n, hit, found - {None})
    clean = phrase_index.without_benchmark_text(docs, bench)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {d for d, v in expected.items() if not v[1]}
    assert phrase_index.benchmark_overlap(docs.where(F.lit(False)), bench).count() == 0
    assert phrase_index.benchmark_overlap(docs, bench.where(F.lit(False))).where("n_hit > 0").count() == 0


def test_words_near_each_other_in_any_order(spark):
    docs = spark.createDataFrame([(1, "red apples and green pears"), (2, "pears green apples red"), (3, "red " + "x " * 40 + "pears green apples")], "doc_id long, text string")
    bench = spark.createDataFrame([(9, "red apples green pears")], "item_id long, text string")
    rows = {r["doc_id"]: (r["item_ids"], r["near_item_ids"]) for r in phrase_index.benchmark_overlap(docs, bench).collect()}
    assert rows == {1: ([], [9]), 2: ([], [9]), 3: ([], [])}


def test_repeated_rows_have_a_result_each_in_any_number_of_passes(spark, monkeypatch):
    docs = docs_frame(spark)
    items = spark.createDataFrame([(i, " ".join(f"word{(i * 31 + j) % 977}" for j in range(12))) for i in range(20)], "item_id long, text string")

    def rows():
        found = phrase_index.benchmark_overlap(docs, items).collect()
        return sorted((str(r["doc_id"]), r["n_words"], r["n_hit"], sorted(r["item_ids"])) for r in found)

    at_once = rows()
    assert len(at_once) == docs.count()
    monkeypatch.setattr(phrase_index, "PASS_CHARS", 500)
    assert rows() == at_once
