"""Packing tokenised documents into as few training sequences as possible."""

from __future__ import annotations

import gc
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tollgate.llm.bpe import WordTokenizer, plain_text, tokenizer_source
from tollgate.llm.tables import free_name, map_texts, text_or_empty
from tollgate.session import checkpointed
from tollgate.sources.tables import read_table

#: Added after each document's tokens.
END_OF_DOCUMENT = 1
#: Runs between white space whose ids a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
#: Python cuts texts at these characters, but the tokenizer does not.
NOT_CUT = re.compile("[\x1c-\x1f]")
#: Room for a piece's number among all pieces of its length, where both make one key.
RANK_BITS = 48


class _FastTokenizer(WordTokenizer):
    """A tokenizer that remembers whole runs between white space, and leaves new words to the tokenizers library."""

    def __init__(self, source: str):
        super().__init__(source)
        self.library = Tokenizer.from_str(source).model
        self.runs: dict[str, bytes] = {}

    def word_ids(self, letters: str) -> list[int]:
        return [token.id for token in self.library.tokenize(letters)]

    def __missing__(self, word: str) -> bytes:
        """As in the base class, but not remembered: its run is."""
        letters = word if word.isascii() and word.isalpha() else "".join(map(self.letters.__getitem__, word.encode()))
        whole = self.ids.get(letters + self.end)
        return array("I", [whole] if whole is not None else self.word_ids(letters)).tobytes()

    def encode(self, text: str) -> bytes:
        if NOT_CUT.search(text) or any(special in text for special in self.special):
            return super().encode(text)
        known, out = self.runs, []
        for run in plain_text(text).split():
            ids = known.get(run)
            if ids is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                ids = known[run] = b"".join(map(self.__getitem__, self.words.findall(run)))
            out.append(ids)
        return b"".join(out)


@cache
def _tokenizer(source: str) -> _FastTokenizer:
    tokenizer = _FastTokenizer(source)
    # The vocabulary stays for good, so Python need not look through it for garbage time and again.
    gc.freeze()
    return tokenizer


def token_pieces(docs: DataFrame, capacity: int, path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's tokens and an end token, cut into pieces of ``capacity`` (the last may be shorter).

    Returns ``id_col``, ``piece`` (from 0), ``start`` (tokens before it), ``length`` and ``ids``
    (little-endian 32-bit integers).  A null or empty text is one piece that holds the end token alone.
    """
    source = tokenizer_source(docs.sparkSession, path)
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(source.value)
        for batch in batches:
            rows, pieces, ids = [], [], []
            for row, text in enumerate(batch.column(1)):
                tokens = tokenizer.encode(text.as_py()) + end
                cuts = range(0, len(tokens), 4 * capacity)
                rows += [row] * len(cuts)
                pieces += range(len(cuts))
                ids += [tokens[cut : cut + 4 * capacity] for cut in cuts]
            piece = np.array(pieces, dtype=np.int32)
            length = np.array([len(i) // 4 for i in ids], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece), pa.array(piece.astype(np.int64) * capacity),
                 pa.array(length), pa.array(ids, pa.binary())],
                names=[id_col, "piece", "start", "length", "ids"],
            )

    rows = docs.select(id_col, text_or_empty(text_col).alias("ids"))
    schema = rows.select(
        id_col, F.lit(0).alias("piece"), F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("length"), F.col("ids").cast("binary")
    ).schema
    return map_texts(rows, run, schema)


class PackingPlan:
    """Which sequences the pieces of each length go to, from nothing but their number per length.

    Pieces of one length are interchangeable, so a plan says: of the pieces of this length, those
    numbered from ``first`` on fill sequences from ``sequence`` on, ``each`` to a sequence,
    beginning at ``offset``.  Its size depends on the capacity, not on the number of pieces.
    """

    def __init__(self, counts: np.ndarray):
        """``counts[n]`` is the number of pieces of length ``n``, for every length up to the capacity."""
        self.capacity = len(counts) - 1
        self.left = counts.astype(np.int64).copy()
        self.left[0] = 0
        self.taken = np.zeros_like(self.left)
        self.lines: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self.fixed = 0
        while self._fix_dominating():
            pass
        self._best_fit()
        lines = np.array(sorted(self.lines), dtype=np.int64).reshape(-1, 5)
        self.keys = lines[:, 0] << RANK_BITS | lines[:, 1]
        self.first, self.sequence, self.each, self.offset = lines[:, 1:].T

    def _place(self, length: int, n: int, sequence: int, each: int, offset: int) -> None:
        self.lines.append((length, int(self.taken[length]), sequence, each, offset))
        self.taken[length] += n
        self.left[length] -= n

    def _dominating(self, longest: int) -> tuple[int, ...] | None:
        """The pieces that are best put beside one of length ``longest``, whatever else could be; None if unknown.

        A set dominates another if the other's pieces can be grouped so that each group fits into the
        place of one of its pieces.  Some best packing then holds the dominating set.
        """
        room, others = self.capacity - longest, self.left.copy()
        others[longest] -= 1
        fitting = np.flatnonzero(others[: room + 1])
        if not len(fitting):
            return ()
        largest = int(fitting[-1])
        smallest = np.repeat(fitting[:3], np.minimum(others[fitting[:3]], 3))
        if largest == room or smallest[:2].sum() > room or len(smallest) == 1:
            return (largest,)
        if len(smallest) > 2 and smallest[:3].sum() <= room:
            return None
        # At most two more fit. Look for the fullest pair, the larger piece of it in turn being every one that fits.
        upto = np.zeros(room + 1, dtype=np.int64)
        upto[fitting] = fitting
        upto = np.maximum.accumulate(upto)
        second = upto[np.minimum(fitting, room - fitting)]
        alone = (second == fitting) & (others[fitting] < 2)
        second[alone] = upto[fitting[alone] - 1]
        if largest >= (fitting + second)[second > 0].max(initial=0):
            return (largest,)
        partner = int(second[-1])
        larger = fitting[fitting > partner]
        larger = np.repeat(larger[:2], np.minimum(others[larger[:2]], 2))
        # Of any other pair one piece is no longer than the partner, unless two longer ones fit together.
        if partner and (len(larger) < 2 or larger[:2].sum() > room):
            return (largest, partner)
        return None

    def _fix_dominating(self) -> bool:
        """Give every set that dominates all others sequences of its own; whether there were any."""
        before = self.sequences
        for longest in range(self.capacity, 0, -1):
            while self.left[longest]:
                beside = self._dominating(longest)
                if beside is None:
                    break
                lengths, each = np.unique([longest, *beside], return_counts=True)
                # Taking pieces away leaves fewer sets to dominate, so the choice holds while its pieces last.
                n = int((self.left[lengths] // each).min())
                offset = 0
                for length, times in zip(lengths.tolist(), each.tolist()):
                    self._place(length, n * times, self.sequences, times, offset)
                    offset += length * times
                self.sequences += n
        self.fixed = self.sequences
        return self.sequences > before

    def _best_fit(self) -> None:
        """Longest first, put each remaining piece into the fullest sequence that has room for it."""
        #: Sequences by the room left in them, as ranges of sequence numbers.
        by_room: list[list[tuple[int, int]]] = [[] for _ in range(self.capacity + 1)]
        some = np.zeros(self.capacity + 1, dtype=bool)

        def keep(room: int, first: int, n: int) -> None:
            if n and room:
                by_room[room].append((first, n))
                some[room] = True

        for length in range(self.capacity, 0, -1):
            while (n := int(self.left[length])) > 0:
                fits = np.flatnonzero(some[length:])
                if len(fits):
                    room = length + int(fits[0])
                    first, open_ = by_room[room].pop()
                    some[room] = bool(by_room[room])
                else:
                    room, first, open_ = self.capacity, self.sequences, -(-n // (self.capacity // length))
                    self.sequences += open_
                each = room // length
                filled = min(open_, n // each)
                if filled:
                    self._place(length, filled * each, first, each, self.capacity - room)
                    keep(room - each * length, first, filled)
                rest = n - filled * each
                if filled < open_ and rest:
                    self._place(length, rest, first + filled, rest, self.capacity - room)
                    keep(room - rest * length, first + filled, 1)
                    filled += 1
                keep(room, first + filled, open_ - filled)

    def places(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, given by length and number among the pieces of that length."""
        line = np.searchsorted(self.keys, length << RANK_BITS | number, side="right") - 1
        nth = number - self.first[line]
        return self.sequence[line] + nth // self.each[line], self.offset[line] + nth % self.each[line] * length


def pack(pieces: DataFrame, capacity: int, length_col: str = "length", order_by: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with ``sequence_id`` (from 0) and ``offset``: where each lies, so that few sequences of ``capacity`` are used.

    Sets of pieces that some best packing is sure to hold are fixed first; the rest is packed by best
    fit.  Pieces are sorted by length over all tasks, each of which numbers its own; only the number of pieces
    per task and length, and the plan made from it, pass the driver.  Lengths must be from 1 to ``capacity``.
    Repeated rows are packed each time.  Existing columns ``sequence_id`` and ``offset`` are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    task = free_name(pieces, "task")
    # Written once, so that counting and numbering see the same tasks even if an executor is lost in between.
    # Before that, so that finding the ranges does not make the pieces twice.
    ranged = checkpointed(checkpointed(pieces).repartitionByRange(length_col, *order_by).sortWithinPartitions(length_col, *order_by))
    ranged = ranged.withColumn(task, F.spark_partition_id())
    found = ranged.groupBy(task, length_col).count().toPandas().sort_values([length_col, task])
    if len(found) and not (found[length_col].min() >= 1 and found[length_col].max() <= capacity):
        raise ValueError(f"pieces must have lengths from 1 to {capacity}")
    plan = PackingPlan(np.bincount(found[length_col].astype(np.int64), found["count"], capacity + 1).astype(np.int64))
    first = found.groupby(length_col)["count"].cumsum() - found["count"]
    starts = dict(zip(zip(found[task].tolist(), found[length_col].tolist()), first.tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[int, int], int] = {}
        for batch in batches:
            length = batch[length_col].to_numpy(zero_copy_only=False).astype(np.int64)
            number = np.empty_like(length)
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(length)) + 1, [len(length)]]) if len(length) else [0]
            for begin, end in zip(cuts[:-1], cuts[1:]):
                key = (batch[task][int(begin)].as_py(), int(length[begin]))
                upto = seen.get(key, starts[key])
                number[begin:end] = np.arange(upto, upto + end - begin)
                seen[key] = upto + int(end - begin)
            sequence, offset = plan.places(length, number)
            kept = [batch[c] for c in batch.schema.names if c != task]
            names = [c for c in batch.schema.names if c != task]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], names=[*names, "sequence_id", "offset"])

    zero = F.lit(0).cast("long")
    return ranged.mapInArrow(run, pieces.withColumns({"sequence_id": zero, "offset": zero}).schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every packed sequence: ``sequence_id``, ``length``, ``ids`` and ``starts`` (where its pieces begin)."""
    inside = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    whole = packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), inside.alias("inside"))
    joined = F.aggregate("inside", F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return whole.select("sequence_id", "length", joined.alias("ids"), F.col("inside.offset").alias("starts"))


def packed_documents(spark: SparkSession, tables_dir: str, capacity: int = 4096) -> DataFrame:
    """Where every piece of every document lies in sequences of ``capacity`` tokens, with a checksum of its ids."""
    pieces = token_pieces(read_table(spark, tables_dir, "documents"), capacity)
    return pack(pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32"), capacity)
