"""A distributed positional inverted index, and benchmark phrases found in it."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.tables import map_texts, row_key, without_rows
from tollgate.llm.words import ALPHANUMERIC, split_words
from tollgate.session import checkpointed
from tollgate.sources.tables import read_table

WINDOW = 10
#: Text held by one index segment. A longer document has a segment of its own.
SEGMENT_BYTES = 1 << 20
#: Benchmark text searched for in one pass over the index (tasks hold its phrases in memory); more text takes more passes.
PASS_CHARS = 20_000_000
#: Stands for the count of the padding after short phrases: never the rarest.
ABSENT = np.iinfo(np.int64).max

INDEX_SCHEMA = "segment long, term long, positions binary, keys array<long>, ids array<long>"
MATCH_SCHEMA = "doc_id long, row_key long, n_words long, spans array<struct<start:int,end:int>>, item_ids array<long>, near_item_ids array<long>"


@dataclass
class Phrases:
    """Test phrases as rows of term numbers, padded with -1, and the items that hold each."""

    terms: np.ndarray
    rows: np.ndarray
    items: list[list[int | None]]

    @property
    def lengths(self) -> np.ndarray:
        return (self.rows >= 0).sum(axis=1)


def item_phrases(items: pd.DataFrame, window: int = WINDOW) -> Phrases:
    """All runs of ``window`` words of the items' texts; a shorter item is one phrase, one without words none."""
    holders: dict[tuple[int, ...], dict] = {}
    ids = items["item_id"].tolist()
    for words in split_words(pa.array(items["text"], pa.string()), ALPHANUMERIC, lower=True):
        for i in range(words.n_texts):
            own = words.hash[words.first[i] : words.first[i + 1]].tolist()
            item = ids[words.rows.start + i]
            for at in range(max(1, len(own) - window + 1) if own else 0):
                holders.setdefault(tuple(own[at : at + window]), {})[None if pd.isna(item) else int(item)] = True
    terms = np.unique(np.array([t for p in holders for t in p], dtype=np.uint64))
    rows = np.full((len(holders), window), -1, dtype=np.int64)
    for i, phrase in enumerate(holders):
        rows[i, : len(phrase)] = np.searchsorted(terms, np.array(phrase, dtype=np.uint64))
    return Phrases(terms, rows, [list(h) for h in holders.values()])


def build_index(docs: DataFrame, terms: np.ndarray | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Postings of the documents' words: per segment and term, every position of the term.

    A segment lays some megabytes of whole documents end to end.  Its row
    without a term lists the documents' keys and ids and where each begins; the last
    position is the segment's length.  With ``terms`` (sorted word hashes), only
    those are stored.  The index can be written as a table and searched later.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = 0
        for batch in batches:
            for words in split_words(batch["text"], ALPHANUMERIC, lower=True, chunk_bytes=SEGMENT_BYTES):
                segment = (TaskContext.get().partitionId() << 32) + made
                made += 1
                at = np.arange(len(words.hash))
                if terms is not None and len(at):
                    near = np.minimum(np.searchsorted(terms, words.hash), max(len(terms) - 1, 0))
                    at = np.flatnonzero(terms[near] == words.hash) if len(terms) else at[:0]
                order = at[np.argsort(words.hash[at], kind="stable")]
                held, begins = np.unique(words.hash[order], return_index=True)
                ends = np.append(begins[1:], len(order))
                places = order.astype(np.int32)
                postings = [places[b:e].tobytes() for b, e in zip(begins, ends)]
                n = len(held)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(n + 1, segment)),
                        pa.array([None, *held.view(np.int64).tolist()], pa.int64()),
                        pa.array([words.first.astype(np.int32).tobytes(), *postings], pa.binary()),
                        pa.array([batch["key"][words.rows].to_pylist()] + [None] * n, pa.list_(pa.int64())),
                        pa.array([batch["id"][words.rows].to_pylist()] + [None] * n, pa.list_(pa.int64())),
                    ],
                    names=["segment", "term", "positions", "keys", "ids"],
                )

    rows = docs.select(row_key(id_col, text_col).alias("key"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_texts(rows, segments, INDEX_SCHEMA)


class Postings:
    """One segment's positions of all terms, as sorted numbers: the term in the upper half, the position in the lower."""

    def __init__(self, terms: np.ndarray, lists: pa.Array):
        """``lists`` holds each term's positions as 32-bit integers."""
        _, offsets, data = lists.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int32)[lists.offset : lists.offset + len(lists) + 1]
        places = np.frombuffer(data, dtype=np.int32, count=bounds[-1] // 4)[bounds[0] // 4 :] if len(lists) else np.empty(0, np.int32)
        self.at = np.sort((np.repeat(terms, np.diff(bounds) // 4) << 32) | places)

    def of(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All positions of the given terms, with the place in ``terms`` each belongs to."""
        begin, end = np.searchsorted(self.at, terms << 32), np.searchsorted(self.at, (terms + 1) << 32)
        which = np.repeat(np.arange(len(terms)), end - begin)
        inside = np.arange(len(which)) - np.repeat(np.cumsum(end - begin) - (end - begin), end - begin)
        return which, self.at[begin[which] + inside] & 0xFFFFFFFF

    def within(self, terms: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether each term is somewhere from ``low`` to ``high``."""
        found = np.searchsorted(self.at, (terms << 32) | low)
        return (low <= high) & (self.at[np.minimum(found, len(self.at) - 1)] <= ((terms << 32) | high)) & (found < len(self.at))


def search_index(index: DataFrame, phrases: Phrases, reach: int = WINDOW) -> DataFrame:
    """Every indexed document with the words that phrases cover and the items they come from.

    ``spans`` are half-open word ranges covered by exact matches, merged;
    ``item_ids`` are the items with such a match.  ``near_item_ids`` are items
    of which all words of a phrase, in any order, lie within ``reach`` words of
    the phrase's rarest word, in the same document.  Segments are searched independently.
    """
    lengths = phrases.lengths

    def matches(postings: Postings, counts: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Phrase, document and start of every place where a phrase's words are near, and whether they match exactly.

        Each phrase's lists are intersected from its rarest term on, for all phrases at once.
        """
        present = np.flatnonzero(counts[phrases.rows].min(axis=1, initial=ABSENT))
        rows = phrases.rows[present]
        order = np.argsort(counts[rows], axis=1, kind="stable")
        which, at = postings.of(np.take_along_axis(rows, order[:, :1], axis=1)[:, 0])
        doc = np.searchsorted(first, at, side="right") - 1
        start = at - order[which, 0]
        exact = (start >= first[doc]) & (start + lengths[present[which]] <= first[doc + 1])
        for k in range(1, rows.shape[1]):
            offset = order[which, k]
            term = rows[which, offset]
            used = term >= 0
            near = postings.within(term, np.maximum(at - reach, first[doc]), np.minimum(at + reach, first[doc + 1] - 1))
            exact &= ~used | postings.within(term, np.maximum(start + offset, 0), np.maximum(start + offset, 0))
            kept = np.flatnonzero(near | ~used | exact)
            which, at, doc, start, exact = which[kept], at[kept], doc[kept], start[kept], exact[kept]
        return present[which], doc, start, exact

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        head = int(np.flatnonzero(table["term"].is_null().to_numpy())[0])
        first = np.frombuffer(table["positions"][head].as_py(), dtype=np.int32).astype(np.int64)
        keys, ids = table["keys"][head].as_py(), table["ids"][head].as_py()
        raw = table["term"].fill_null(0).to_numpy().view(np.uint64)
        numbers = np.minimum(np.searchsorted(phrases.terms, raw), max(len(phrases.terms) - 1, 0))
        known = np.flatnonzero(phrases.terms[numbers] == raw) if len(phrases.terms) else np.empty(0, np.int64)
        known = known[known != head]
        postings = Postings(numbers[known], table["positions"].take(pa.array(known)).combine_chunks())
        counts = np.append(np.bincount(postings.at >> 32, minlength=len(phrases.terms)), ABSENT)
        cover = np.zeros(int(first[-1]) + 1, dtype=np.int64)
        exact: dict[int, set] = {}
        near: dict[int, set] = {}
        if len(postings.at):
            phrase, doc, start, same = matches(postings, counts, first)
            for p, d, e in set(zip(phrase.tolist(), doc.tolist(), same.tolist())):
                near.setdefault(d, set()).update(phrases.items[p])
                if e:
                    exact.setdefault(d, set()).update(phrases.items[p])
            np.add.at(cover, start[same], 1)
            np.add.at(cover, start[same] + lengths[phrase[same]], -1)
        hit = np.concatenate([[0], (np.cumsum(cover[:-1]) > 0).astype(np.int8), [0]])
        spans: dict[int, list] = {}
        for doc in exact:
            edge = np.diff(np.concatenate([[0], hit[1 + first[doc] : 1 + first[doc + 1]], [0]]))
            spans[doc] = [{"start": s, "end": e} for s, e in zip(np.flatnonzero(edge == 1).tolist(), np.flatnonzero(edge == -1).tolist())]
        every = range(len(ids))
        return pa.table(
            {
                "doc_id": pa.array(ids, pa.int64()),
                "row_key": pa.array(keys, pa.int64()),
                "n_words": pa.array(np.diff(first).astype(np.int64)),
                "spans": pa.array([spans.get(d, []) for d in every], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                "item_ids": pa.array([list(exact.get(d, ())) for d in every], pa.list_(pa.int64())),
                "near_item_ids": pa.array([list(near.get(d, ())) for d in every], pa.list_(pa.int64())),
            }
        )

    return index.groupBy("segment").applyInArrow(search, MATCH_SCHEMA)


def covered_words(spans: Column) -> Column:
    """How many words a list of ranges covers, overlaps counted once."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))

    def add(state: Column, span: Column) -> Column:
        begin = F.greatest(state["upto"], span["start"])
        return F.struct((state["n"] + F.greatest(span["end"] - begin, F.lit(0))).alias("n"), F.greatest(state["upto"], span["end"]).alias("upto"))

    return F.aggregate(F.array_sort(spans), start, add, lambda s: s["n"])


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document with its words that lie in a run of ``window`` words of a benchmark item.

    Returns the columns of :func:`search_index` plus ``n_hit``.  Words are runs of
    letters, digits and characters beyond ASCII, with A to Z in lower case.
    The benchmark is searched for in passes of at most ``PASS_CHARS`` characters; if it takes several, the
    index is stored first and searched each time.  Repeated rows have a result each.  Null texts and texts without words match nothing; an item without an id
    marks words but is not listed.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    passes = max(1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / PASS_CHARS))
    stored = checkpointed(build_index(docs)) if passes > 1 else None
    found = None
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == i).toPandas()
        phrases = item_phrases(part, window)
        matches = search_index(build_index(docs, phrases.terms) if stored is None else stored, phrases)
        found = matches if found is None else found.unionByName(matches)
    if passes > 1:
        lists = [F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "item_ids", "near_item_ids")]
        # Each pass has a row for every row of the documents, so equal rows are counted and come out as often as they went in.
        copies = F.sequence(F.lit(1).cast("long"), (F.count(F.lit(1)) / passes).cast("long"))
        found = found.groupBy("doc_id", "row_key", "n_words").agg(*lists, copies.alias("copies"))
        found = found.withColumn("copies", F.explode("copies"))
    known = [F.array_distinct(F.array_compact(c)).alias(c) for c in ("item_ids", "near_item_ids")]
    return found.select("doc_id", "row_key", "n_words", "spans", covered_words(F.col("spans")).cast("long").alias("n_hit"), *known)


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark phrase."""
    return without_rows(docs, benchmark_overlap(docs, benchmark).where("n_hit > 0").select("row_key"))


def document_benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the number of its words that benchmark phrases cover, and which items they come from."""
    found = benchmark_overlap(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    ids = F.sort_array(F.transform("item_ids", lambda x: x.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids).cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )
