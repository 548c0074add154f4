"""Hard negatives: for an anchor and a positive, the rows of other labels that come close to the positive's score, but not too close."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.llm.tables import map_texts
from tollgate.session import checkpointed
from tollgate.sources.tables import read_table

#: Vectors that a task holds and compares with all anchors.
GROUP_ROWS = 500_000
#: Scores that a task works out at once.
SCORES = 1 << 22
#: Stands for no limit where scores are compared.
NONE = -np.inf


def usable_vectors(rows: DataFrame, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``id``, ``label`` and ``vector``, each component times ``scale`` rounded down to a whole number.

    Rows without a label or vector, or with a component that is null or not finite, are left out.  Scores of whole numbers do
    not depend on the order in which they are added up, as long as they stay below 2**53.
    """
    wrong = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & ~wrong).select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
    )


def _matrix(column: pa.ListArray) -> np.ndarray:
    """One row per vector; shorter ones are filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    width = int(sizes.max(initial=0))
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _scores(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    shared = min(anchors.shape[1], vectors.shape[1])
    return anchors[:, :shared] @ vectors[:, :shared].T


def _first(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest scores of each row, without those that are ``NONE``; of equal ones the leftmost."""
    if scores.shape[1] > k:
        least = -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k]
        row, column = np.nonzero((scores >= least) & (scores > NONE))
    else:
        row, column = np.nonzero(scores > NONE)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    begins = np.searchsorted(row, row)
    keep = np.arange(len(row)) - begins < k
    return row[keep], column[keep]


def _best_per_slot(
    vectors: DataFrame, anchors: DataFrame, slots: Callable[[np.ndarray, np.ndarray, pa.RecordBatch, np.ndarray], Iterator[np.ndarray]], k: int
) -> DataFrame:
    """The best ``k`` vectors of each anchor's slots: ``anchor_id``, ``slot``, ``score``, ``id``.

    ``slots`` gives, slot by slot, the scores that count there and ``NONE`` elsewhere.  Vectors are dealt evenly into groups that
    fit a task's memory, and every group meets all anchors, a batch at a time.  Each task keeps only
    its best ``k`` a slot; those are then merged.
    """
    spark = vectors.sparkSession
    groups = max(spark.sparkContext.defaultParallelism, -(-vectors.count() // GROUP_ROWS))
    extra = [F.lit(None).cast(anchors.schema[c].dataType).alias(c) for c in anchors.columns if c not in vectors.columns]
    dealt = vectors.select(F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group"), F.lit(0).alias("kind"), "*", *extra)
    every = anchors.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"), F.lit(1).alias("kind"), "*")
    rows = dealt.unionByName(every).repartition(groups, "group").sortWithinPartitions("group", "kind", "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, table = None, [], None
        for whole in batches:
            keys = whole["group"].to_numpy(zero_copy_only=False) * 2 + whole["kind"].to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for begin, end in zip(cuts[:-1], cuts[1:]):
                batch = whole.slice(begin, end - begin)
                if not len(batch):
                    continue
                if keys[begin] // 2 != group:
                    group, held, table = keys[begin] // 2, [], None
                if keys[begin] % 2 == 0:
                    held.append((batch["id"].to_numpy(), batch["label"].to_numpy(), _matrix(batch["vector"])))
                    continue
                if table is None:
                    width = max((m.shape[1] for _, _, m in held), default=0)
                    filled = [np.pad(m, ((0, 0), (0, width - m.shape[1]))) for _, _, m in held]
                    table = [np.concatenate(x) for x in ([i for i, _, _ in held], [n for _, n, _ in held], filled)] if held else []
                    held = []
                if table:
                    yield from _compare(batch, *table, slots, k)

    schema = "anchor_id long, slot int, score double, id long"
    found = map_texts(rows, run, schema)
    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place")


def _compare(batch: pa.RecordBatch, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, slots, k: int) -> Iterator[pa.RecordBatch]:
    anchors = _matrix(batch["vector"])
    at_once = max(1, SCORES // len(ids))
    for begin in range(0, len(batch), at_once):
        part = batch.slice(begin, at_once)
        scores = _scores(anchors[begin : begin + at_once], vectors)
        anchor_ids = part["id"].to_numpy()
        for slot, counting in enumerate(slots(ids, labels, part, scores)):
            row, column = _first(counting, k)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor_ids[row]), pa.array(np.full(len(row), slot, np.int32)), pa.array(counting[row, column]), pa.array(ids[column])],
                names=["anchor_id", "slot", "score", "id"],
            )


def _same_label(ids: np.ndarray, labels: np.ndarray, anchors: pa.RecordBatch, scores: np.ndarray) -> Iterator[np.ndarray]:
    counts = (labels == anchors["label"].to_numpy()[:, None]) & (ids != anchors["id"].to_numpy()[:, None])
    yield np.where(counts, scores, NONE)


def _between_limits(ids: np.ndarray, labels: np.ndarray, anchors: pa.RecordBatch, scores: np.ndarray) -> Iterator[np.ndarray]:
    """Scores of other labels, cut into slots by the anchor's falling upper limits; the last slot ends at the lowest limit."""
    scores = np.where(labels == anchors["label"].to_numpy()[:, None], NONE, scores)
    limits = _matrix(anchors["limits"])
    for upper, below in zip(limits.T[:-1], limits.T[1:]):
        yield np.where((scores <= upper[:, None]) & (scores > below[:, None]), scores, NONE)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, lowest: int = 30, highest: int = 90) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score ``lowest`` to ``highest`` percent of the positive.

    ``vectors`` are those of :func:`usable_vectors`; scores are inner products with the anchor.  An anchor's positives
    are the first ``positives`` other rows of its label.  Higher scores come first, of equal ones the smaller id.

    The windows of one anchor overlap.  Their upper limits cut its scores into slots that don't, and each task keeps the
    best few rows of every slot.  Going down from a window's own slot, these rows in turn are the best
    ones below its upper limit, so one set of slots serves all windows.  Returns ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score`` and ``negative_score``; windows without rows have none.
    Rows that repeat an id take part each time.
    """
    vectors = checkpointed(vectors)
    anchors = vectors.where(is_anchor)
    chosen = checkpointed(_best_per_slot(vectors, anchors.dropDuplicates(["id"]), _same_label, positives))
    # Below zero the lower limit is above the upper one, so nothing fits.
    score = F.col("score")
    chosen = chosen.where(score >= 0).select(
        "anchor_id", F.col("id").alias("positive_id"), score.alias("positive_score"),
        F.ceil(score * lowest / 100).cast("double").alias("lower"), F.floor(score * highest / 100).cast("double").alias("upper"),
        (F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")) - 1).alias("slot"),
    )
    chosen = checkpointed(chosen)
    uppers = F.transform(F.sort_array(F.collect_list(F.struct("slot", "upper"))), lambda x: x["upper"])
    limits = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.concat(uppers, F.array(F.min("lower") - 1)).alias("limits"))
    # Anchors with fewer windows have empty slots at the end.
    padded = F.concat("limits", F.array_repeat(F.element_at("limits", -1), F.lit(positives + 1) - F.size("limits")))
    asked = anchors.dropDuplicates(["id"]).join(limits, "id").withColumn("limits", padded)
    kept = _best_per_slot(vectors, asked, _between_limits, negatives)

    row = F.struct((-F.col("score")).alias("order"), "id")
    per_slot = [F.sort_array(F.collect_list(F.when(F.col("slot") == s, row))).alias(f"s{s}") for s in range(positives)]
    merged = kept.groupBy("anchor_id").agg(*per_slot)
    below = F.array().cast(merged.schema["s0"].dataType)
    windows = []
    for slot in reversed(range(positives)):
        below = F.slice(F.concat(f"s{slot}", below), 1, negatives)
        windows.insert(0, below)
    merged = merged.select("anchor_id", F.array(*windows).alias("windows"))
    found = chosen.join(merged, "anchor_id").select(
        "anchor_id", "positive_id", "positive_score", "lower", F.posexplode(F.col("windows")[F.col("slot")]).alias("place", "n")
    )
    return found.where(-F.col("n.order") >= F.col("lower")).select(
        "anchor_id", "positive_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("n.id").alias("negative_id"),
        F.col("positive_score").cast("long").alias("positive_score"), (-F.col("n.order")).cast("long").alias("negative_score"),
    )


def embedding_negatives(spark: SparkSession, tables_dir: str, label: Column | None = None) -> DataFrame:
    """Hard negatives of every hundredth row of ``embeddings``, against all its rows; ``label`` may stand in for the column of that name."""
    rows = read_table(spark, tables_dir, "embeddings")
    if label is not None:
        rows = rows.withColumn("label", label)
    return hard_negatives(usable_vectors(rows), F.col("id") % 100 == 0)
