"""Repeated passages found by anchors at difference-cover positions, and removed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.tables import map_texts, row_key
from tollgate.llm.words import NOT_SPACE, Words, join_words, mix, split_words
from tollgate.session import checkpointed
from tollgate.sources.tables import read_table

#: Difference covers by period: any two positions, moved on by the same number of words below the period, both fall on the cover.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
#: Anchors are no shorter than this if a window allows, so that few chance repeats are followed up.
ANCHOR_WORDS = 8
FIRST_ID = -(2**63)
#: A run of windows that goes on to the end of any text.
ALL_WINDOWS = 2**30
#: What changes from row to row comes first and what a document's rows share comes last, so that shuffled rows compress well.
ANCHORS = "hash long, place int, repeated boolean, key long"
WINDOWS = "hash long, place int, run int, id long, key long"


def cover_for(window: int) -> tuple[int, int]:
    """The cover's period and the anchor's length: every run of ``window`` words holds the anchor at each shift below the period."""
    period = max((p for p in COVERS if window - p + 1 >= ANCHOR_WORDS), default=1)
    return period, window - period + 1


def _spread(hashes: np.ndarray) -> np.ndarray:
    """Other groups for rows that need no partner, so copies of one passage don't meet in one task."""
    return mix(hashes + np.arange(1, len(hashes) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _anchors(window: int):
    period, size = cover_for(window)
    on_cover = np.isin(np.arange(period), COVERS[period])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            for words in split_words(batch["text"], NOT_SPACE):
                at, hashes = words.windows(size)
                text = words.text_of[at]
                place = at - words.first[text]
                chosen = on_cover[place % period] & (words.counts[text] >= window)
                place, text, hashes = place[chosen], text[chosen], hashes[chosen]
                _, lead, group, n = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
                repeated = n[group] > 1
                extra = np.ones(len(hashes), dtype=bool)
                extra[lead] = False
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.where(extra, _spread(hashes), hashes).view(np.int64)),
                        pa.array(place.astype(np.int32)),
                        pa.array(repeated),
                        pa.array(keys[words.rows][text]),
                    ],
                    names=["hash", "place", "repeated", "key"],
                )

    return read


def _repeated_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by hash, those whose hash is there twice or that were known to repeat."""
    held: pa.RecordBatch | None = None
    before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        h = batch["hash"].to_numpy()
        same = h[1:] == h[:-1]
        repeats = batch["repeated"].to_numpy(zero_copy_only=False).copy()
        repeats[1:] |= same
        repeats[:-1] |= same
        repeats[0] |= before is not None and before == h[0]
        # The last row waits for the row after it.
        before = h[-2] if len(h) > 1 else before
        held = batch.slice(len(h) - 1)
        found = np.flatnonzero(repeats[:-1])
        yield batch.select(["key", "place"]).take(pa.array(found))
    if held is not None and (held["repeated"][0].as_py() or before == held["hash"][0].as_py()):
        yield held.select(["key", "place"])


def _lists(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A list column's row offsets and its values."""
    column = column.fill_null([]) if column.null_count else column
    offsets = column.offsets.to_numpy()
    return offsets - offsets[0], column.values.slice(offsets[0], offsets[-1] - offsets[0])


def _marked(words: Words, offsets: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Flags over all words, set in the given ranges, which are numbered within each text."""
    rows = slice(offsets[words.rows.start], offsets[words.rows.stop])
    text = np.repeat(np.arange(words.n_texts), np.diff(offsets[words.rows.start : words.rows.stop + 1]))
    edges = np.zeros(len(words.hash) + 1, dtype=np.int64)
    np.add.at(edges, words.first[text] + np.maximum(begin[rows], 0), 1)
    np.add.at(edges, np.minimum(words.first[text] + end[rows], words.first[text + 1]), -1)
    return np.cumsum(edges[:-1]) > 0


def _windows(window: int):
    period, _ = cover_for(window)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = batch["key"].to_numpy(), batch["id"].to_numpy()
            offsets, places = _lists(batch["places"])
            places = places.to_numpy().astype(np.int64)
            for words in split_words(batch["text"], NOT_SPACE):
                # A window may repeat if it holds a repeated anchor at one of its first places.
                near = _marked(words, offsets, places - period + 1, places + 1)
                at, hashes = words.windows(window)
                at, hashes = at[near[at]], hashes[near[at]]
                text = words.text_of[at]
                place = at - words.first[text]
                row = np.lexsort((place, ids[words.rows][text], hashes))
                later = np.zeros(len(row), dtype=bool)
                later[1:] = hashes[row[1:]] == hashes[row[:-1]]
                first = row[np.maximum.accumulate(np.where(later, 0, np.arange(len(row))))]
                # An equal row of the table is the same document, not an earlier one.
                later &= (keys[words.rows][text[first]] != keys[words.rows][text[row]]) | (place[first] != place[row])
                known = np.zeros(len(row), dtype=bool)
                known[row] = later
                # Runs of windows known to repeat travel as one row.
                joined = np.zeros(len(at), dtype=bool)
                joined[1:] = known[1:] & known[:-1] & (np.diff(at) == 1) & (text[1:] == text[:-1])
                heads = np.flatnonzero(~joined)
                run = np.diff(np.append(heads, len(at)))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.where(known, _spread(hashes), hashes)[heads].view(np.int64)),
                        pa.array(place[heads].astype(np.int32)),
                        pa.array(np.where(known[heads], run, 0).astype(np.int32)),
                        pa.array(ids[words.rows][text[heads]]),
                        pa.array(keys[words.rows][text[heads]]),
                    ],
                    names=["hash", "place", "run", "id", "key"],
                )

    return read


def _later_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by hash, id and place, those that come after the first of their hash."""
    lead = None
    for batch in batches:
        if not batch.num_rows:
            continue
        h, place, key, run = (batch[c].to_numpy() for c in ("hash", "place", "key", "run"))
        begins = np.ones(len(h), dtype=bool)
        begins[1:] = h[1:] != h[:-1]
        first = np.maximum.accumulate(np.where(begins, np.arange(len(h)), 0))
        lead_key, lead_place = key[first], place[first]
        if lead is not None and lead[0] == h[0]:
            lead_key[first == 0], lead_place[first == 0] = lead[1], lead[2]
        lead = (h[-1], lead_key[-1], lead_place[-1])
        found = np.flatnonzero((run > 0) | (key != lead_key) | (place != lead_place))
        yield pa.RecordBatch.from_arrays(
            [pa.array(key[found]), pa.array(place[found]), pa.array(np.maximum(run[found], 1))], names=["key", "place", "run"]
        )


def _kept_text(window: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, runs = _lists(batch["runs"])
            begin = runs.field("place").to_numpy().astype(np.int64)
            end = begin + runs.field("run").to_numpy() + window - 1
            for words in split_words(batch["text"], NOT_SPACE):
                repeated = _marked(words, offsets, begin, end) & (words.counts >= window)[words.text_of]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"][words.rows],
                        batch["key"][words.rows],
                        pa.array(words.counts),
                        pa.array(np.bincount(words.text_of[repeated], minlength=words.n_texts)),
                        join_words(words, ~repeated),
                    ],
                    names=["doc_id", "row_key", "n_words", "n_removed", "kept_text"],
                )

    return read


def later_copies(texts: DataFrame) -> DataFrame:
    """Keys of the texts that equal one with a smaller id, by hash and length."""
    rows = texts.where("text <> ''").select("key", "id", F.xxhash64("text").alias("hash"), F.octet_length("text").alias("size"))
    first = rows.groupBy("hash", "size").agg(F.min(F.struct("id", F.col("key").alias("first_key"))).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return rows.join(first, ["hash", "size"]).where("key <> first.first_key").select("key").distinct()


def without_repeated_passages(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the words of passages that were there before.

    A word goes if some run of ``window`` words around it also starts earlier: in
    a document with a smaller id, or before it in the same one.  Returns
    ``doc_id``, ``row_key``, ``n_words``, ``n_removed`` and ``kept_text`` (the words left,
    one space apart).

    Two equal windows share an anchor, a shorter run of words, at a place that
    lies on the difference cover in both, so hashing 4 of 13 places finds every
    repeat.  Windows around a repeated anchor are then extended to their full
    length and compared by hash; the first of each keeps its words.  Texts that equal an earlier one
    are settled as a whole, so their windows are not compared.  Passages that
    meet in one task are settled there, so a passage in very many documents
    sends one row per block of text, not one per copy.

    Null texts have no words; a null id comes before all others; rows that
    repeat an id and its text count as one document.
    """
    texts = docs.select(
        row_key(id_col, text_col).alias("key"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(FIRST_ID)).alias("id"),
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).alias("text"),
    )
    anchors = map_texts(texts.select("key", "text"), _anchors(window), ANCHORS)
    repeated = anchors.repartition("hash").sortWithinPartitions("hash").mapInArrow(_repeated_anchors, "key long, place int")
    places = repeated.groupBy("key").agg(F.collect_list("place").alias("places"))
    copies = checkpointed(later_copies(texts))
    places = places.join(copies, "key", "left_anti")
    windows = texts.join(places.hint("shuffle_hash"), "key").mapInArrow(_windows(window), WINDOWS)
    later = windows.repartition("hash").sortWithinPartitions("hash", "id", "place").mapInArrow(_later_windows, "key long, place int, run int")
    whole = copies.select("key", F.lit(0).alias("place"), F.lit(ALL_WINDOWS).alias("run"))
    runs = later.unionByName(whole).groupBy("key").agg(F.collect_list(F.struct("place", "run")).alias("runs"))
    return texts.join(runs.hint("shuffle_hash"), "key", "left").mapInArrow(
        _kept_text(window), "doc_id long, row_key long, n_words long, n_removed long, kept_text string"
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's word count, how many words repeat earlier passages, and a digest of the text left."""
    return without_repeated_passages(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )
