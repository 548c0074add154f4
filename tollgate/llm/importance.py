"""Quality by importance: how much likelier a text is under good text's n-grams than under all text's."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.tables import map_texts, row_key, text_or_empty, without_rows
from tollgate.llm.words import NOT_SPACE, Words, split_words
from tollgate.session import checkpointed
from tollgate.sources.tables import read_table

#: Hashed n-gram counts are kept in this many buckets, so a model's size doesn't depend on the corpus.
BUCKETS = 1 << 16
#: At most this many labelled documents, chosen by a hash of their id, are used to fit the target model and the threshold.
LABELLED_ROWS = 20_000
#: Scales the Gumbel noise. At 1 documents are drawn in proportion to their weights; lower values stay closer to the ranking.
TEMPERATURE = 1.0


def ngram_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and every pair of neighbouring words, and the text each belongs to."""
    at, pairs = words.windows(2)
    hashes = np.concatenate([words.hash, pairs])
    text = words.text_of
    return (hashes >> np.uint64(48)).astype(np.int64) % BUCKETS, np.concatenate([text, text[at]])


@dataclass
class ImportanceModel:
    """Per n-gram bucket, the log ratio of its share in target text to its share in raw text; and the mean ratio to pass."""

    log_ratio: np.ndarray
    threshold: float = 0.0
    #: Log odds that a labelled document is good. Decides where a text is too short to say much.
    prior: float = 0.0


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros(BUCKETS, dtype=np.int64), np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        good = batch["good"].to_numpy(zero_copy_only=False).astype(bool)
        for words in split_words(batch["text"], NOT_SPACE):
            bucket, text = ngram_buckets(words)
            raw += np.bincount(bucket, minlength=BUCKETS)
            target += np.bincount(bucket[good[words.rows][text]], minlength=BUCKETS)
    seen = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(raw[seen]), pa.array(target[seen])], names=["bucket", "raw", "target"])


def labelled_sample(labels: DataFrame, limit: int = LABELLED_ROWS) -> DataFrame:
    """At most ``limit`` labelled ids with ``good`` (1 or 0) and ``held_out``, true for a fifth of them."""
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    place = F.xxhash64("doc_id", F.lit("labelled"))
    return known.orderBy(place, "doc_id").limit(limit).withColumn("held_out", F.pmod(place, F.lit(5)) == 0)


def fit(docs: DataFrame, labels: DataFrame) -> ImportanceModel:
    """Models of the labelled good texts and of all texts, and the threshold that parts good from bad best.

    The raw model counts every document.  The threshold is the one with the best balanced
    accuracy on labelled documents that the target model has not seen; without labels of both
    kinds it is 0.
    """
    docs = docs.select("doc_id", "text")
    sample = checkpointed(labelled_sample(labels))
    marked = docs.join(F.broadcast(sample), "doc_id", "left")
    target = F.coalesce(F.col("good") & ~F.col("held_out"), F.lit(False)).alias("good")
    counts = map_texts(marked.select("text", target), _counts, "bucket long, raw long, target long")
    raw, good = np.ones(BUCKETS), np.ones(BUCKETS)
    for r in counts.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect():
        raw[r[0]] += r[1]
        good[r[0]] += r[2]
    model = ImportanceModel(np.log(good / good.sum()) - np.log(raw / raw.sum()))
    held = docs.join(F.broadcast(sample.where("held_out").drop("held_out")), "doc_id")
    scores = weights(held.select("doc_id", "text", "good"), model).where("n_ngrams > 0")
    rows = scores.select("good", (F.col("log_weight") / F.col("n_ngrams")).alias("score")).toPandas()
    held_good = rows["good"].to_numpy(bool)
    model.threshold = best_threshold(rows["score"].to_numpy(float), held_good)
    model.prior = float(np.log(held_good.sum() + 1) - np.log((~held_good).sum() + 1))
    return model


def best_threshold(scores: np.ndarray, good: np.ndarray) -> float:
    """Between which scores a cut leaves the largest share of good ones above plus bad ones below."""
    if not good.any() or good.all():
        return 0.0
    order = np.argsort(scores)
    scores, good = scores[order], good[order]
    right = np.cumsum(~good) / (~good).sum() + 1 - np.cumsum(good) / good.sum()
    # Of equally good cuts, the middle of the widest gap.
    gap = np.append(np.diff(scores), 0.0)
    best = np.flatnonzero(right >= right.max() - 1e-12)
    cut = best[np.argmax(gap[best])]
    return float(scores[cut] + gap[cut] / 2)


def weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """``docs`` (its last columns, without ``text``) with ``n_ngrams`` and ``log_weight``, the sum of their log ratios.

    A text without words has no n-grams and weight 0.
    """
    log_ratio = model.log_ratio.astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = batch.drop_columns(["text"])
            for words in split_words(batch["text"], NOT_SPACE):
                bucket, text = ngram_buckets(words)
                total = np.bincount(text, weights=log_ratio[bucket], minlength=words.n_texts).astype(float)
                n = np.bincount(text, minlength=words.n_texts)
                part = rest.slice(words.rows.start, words.n_texts)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(n), pa.array(total)], names=[*rest.schema.names, "n_ngrams", "log_weight"])

    schema = docs.drop("text").withColumn("n_ngrams", F.lit(0).cast("long")).withColumn("log_weight", F.lit(0.0)).schema
    return map_texts(docs, run, schema)


def gumbel(key: Column, seed: int) -> Column:
    """Standard Gumbel noise, always the same for a key and seed."""
    draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11).cast("double") + 0.5) * F.lit(2.0**-53)
    return -F.log(-F.log(draw))


def kth_largest(rows: DataFrame, column: str, k: int, few: int = 10_000) -> float:
    """The ``k``-th largest value, found by counting values in ever narrower ranges."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0
    while True:
        inside = rows.where(F.col(column).between(low, high))
        n = inside.count()
        if n <= few or low == high:
            values = inside.select(column).orderBy(F.desc(column)).limit(few).collect() if low < high else []
            return values[k - above - 1][0] if values else low
        width = (high - low) / 1024
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(1023))
        for r in inside.groupBy(place.alias("place")).agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).orderBy(F.desc("place")).collect():
            if above + r["n"] >= k:
                low, high = r["low"], r["high"]
                break
            above += r["n"]


def resample(docs: DataFrame, model: ImportanceModel, size: int | None = None, seed: int = 1, temperature: float = TEMPERATURE) -> DataFrame:
    """Every document's importance and whether it is among the ``size`` drawn without replacement.

    Documents are drawn by Gumbel top-k: noise is added to each log weight (measured
    from the model's threshold, plus its prior), and the largest sums stay.  Without a ``size``, as many are
    drawn as lie above the threshold.  Texts without words are never drawn.  Returns
    ``doc_id``, ``row_key``, ``n_ngrams``, ``log_weight``, ``draw`` and ``kept``; ties at the last place
    are all kept, so rows that repeat an id and its text are judged alike.
    """
    rows = docs.select("doc_id", row_key("doc_id", "text").alias("row_key"), text_or_empty("text").alias("text"))
    excess = F.lit(model.prior) + F.col("log_weight") - F.lit(model.threshold) * F.col("n_ngrams")
    draw = excess + F.lit(temperature) * gumbel(F.col("row_key"), seed)
    scored = checkpointed(weights(rows, model).withColumn("excess", excess).withColumn("draw", F.when(F.col("n_ngrams") > 0, draw)))
    drawable = scored.where("draw is not null")
    counts = drawable.agg(F.count(F.lit(1)), F.count_if(F.col("excess") > 0)).first()
    k = min(counts[0], counts[1] if size is None else size)
    cut = kth_largest(drawable, "draw", k) if k > 0 else float("inf")
    return scored.withColumn("kept", F.coalesce(F.col("draw") >= F.lit(cut), F.lit(False))).drop("excess")


def without_poor_text(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that resampling leaves out. Texts without words go too."""
    judged = resample(docs, fit(docs, labels))
    return without_rows(docs, judged.where(~F.col("kept")).select("row_key"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents drawn by importance, with their weight and draw."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return resample(docs, fit(docs, labels)).where("kept").select("doc_id", "n_ngrams", "log_weight", "draw")
