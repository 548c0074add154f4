import numpy as np
from pyspark.sql import functions as F

from tests.llm.samples import docs_frame, with_clashing_columns
from tollgate.llm.importance import ImportanceModel, BUCKETS, best_threshold, kth_largest, resample, resampled_documents, without_poor_text
from tollgate.sources.tables import read_table


def test_labelled_documents_are_parted(spark, data_root):
    tables = f"{data_root}/sf0.1"
    drawn = resampled_documents(spark, tables).select("doc_id", F.lit(True).alias("drawn"))
    labels = read_table(spark, tables, "labels")
    share = {r["quality"]: r["s"] for r in labels.join(drawn, "doc_id", "left").groupBy("quality").agg(F.avg(F.col("drawn").isNotNull().cast("int")).alias("s")).collect()}
    assert share[1] > 0.99 and share[0] < 0.05


def test_draws_follow_the_weights(spark):
    # Made up: two kinds of text, the first three times as likely to be drawn.
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "aa").otherwise("bb").alias("text"))
    one = resample(docs, ImportanceModel(np.zeros(BUCKETS)), 0).where("doc_id < 2").orderBy("doc_id")
    assert one.select("kept").collect() == [(False,), (False,)]
    from tollgate.llm.importance import ngram_buckets
    from tollgate.llm.words import NOT_SPACE, split_words
    import pyarrow as pa

    ratio = np.zeros(BUCKETS)
    ratio[ngram_buckets(next(split_words(pa.array(["aa"]), NOT_SPACE)))[0]] = np.log(3)
    draws = []
    for seed in (1, 2, 3):
        kept = {r["doc_id"] for r in resample(docs, ImportanceModel(ratio), 1000, seed).where("kept").collect()}
        assert len(kept) == 1000 and 0.70 < sum(i % 2 == 0 for i in kept) / 1000 < 0.80
        draws.append(kept)
    # Another seed draws other documents.
    assert len(draws[0] & draws[1]) < 200 and len(draws[1] & draws[2]) < 200


def test_kth_largest_equals_sorting(spark):
    values = np.random.default_rng(3).normal(size=5000).round(2)
    frame = spark.createDataFrame([(float(v),) for v in values], "v double")
    for k in (1, 7, 2500, 5000):
        assert kth_largest(frame, "v", k, few=50) == sorted(values, reverse=True)[k - 1]


def test_threshold():
    assert best_threshold(np.array([3.0, 1.0, 2.0, 5.0]), np.array([True, False, False, True])) == 2.5
    assert best_threshold(np.array([1.0]), np.array([True])) == 0.0


def test_odd_rows(spark):
    docs = with_clashing_columns(docs_frame(spark))
    labels = spark.createDataFrame([(8, 1, 0), (8, 1, 0), (9, 1, 0), (10, 1, 0), (13, 1, 0), (15, 0, 0), (None, 1, 0), (4, None, 0), (99, 0, 1)], "doc_id long, quality int, toxic int")
    left = without_poor_text(docs, labels)
    assert left.columns == docs.columns and 8 in {r["doc_id"] for r in left.collect()}
    none = F.lit(False)
    assert without_poor_text(docs.where(none), labels).count() == 0
    assert without_poor_text(docs, labels.where(none)).count() > 0
