import itertools
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.samples import docs_frame, with_clashing_columns
from tollgate.llm import packing


def library_ids(texts):
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    t.no_padding(), t.no_truncation()
    return [np.array([*t.encode(x or "", add_special_tokens=False).ids, 1], dtype="<u4") for x in texts]


def sequences_used(lengths, capacity):
    """How many sequences a plan uses, after checking that each is filled without gaps and not too far."""
    plan = packing.PackingPlan(np.bincount(lengths, minlength=capacity + 1))
    lengths = np.sort(np.array(lengths, dtype=np.int64))
    number = np.arange(len(lengths)) - np.searchsorted(lengths, lengths)
    filled = defaultdict(list)
    for s, o, n in zip(*(x.tolist() for x in plan.places(lengths, number)), lengths.tolist()):
        filled[s].append((o, n))
    for parts in filled.values():
        parts.sort()
        ends = list(itertools.accumulate(n for _, n in parts))
        assert [o for o, _ in parts] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert sorted(filled) == list(range(plan.sequences))
    return plan


def fewest(lengths, capacity):
    """The fewest sequences that hold all lengths, by trying every way."""
    best = len(lengths)

    def put(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in sorted(set(rooms)):
            if room >= lengths[i]:
                rest = list(rooms)
                rest[rest.index(room)] -= lengths[i]
                put(i + 1, rest)
        put(i + 1, [*rooms, capacity - lengths[i]])

    lengths = sorted(lengths, reverse=True)
    put(0, [])
    return best


def test_fixed_sets_never_cost_a_sequence():
    rng = np.random.default_rng(5)
    fixed = 0
    for _ in range(300):
        capacity = int(rng.integers(8, 40))
        lengths = rng.integers(max(1, capacity // int(rng.integers(3, 9))), capacity + 1, int(rng.integers(1, 10))).tolist()
        plan = sequences_used(lengths, capacity)
        fixed += plan.fixed
        # Sequences of the fixed sets and the best packing of the rest together are a best packing of all.
        rest = [n for n, times in enumerate(plan.taken - _fixed_pieces(plan)) for _ in range(times)]
        assert plan.fixed + (fewest(rest, capacity) if rest else 0) == fewest(lengths, capacity)
    assert fixed > 300


def _fixed_pieces(plan):
    """How many pieces of each length lie in the fixed sequences."""
    out = np.zeros_like(plan.taken)
    for length, first, sequence, each, _ in plan.lines:
        if sequence < plan.fixed:
            later = [f for n, f, *_ in plan.lines if n == length and f > first]
            out[length] += min(later, default=int(plan.taken[length])) - first
    return out


def test_many_pieces_come_close_to_the_least():
    rng = np.random.default_rng(6)
    lengths = np.minimum(rng.lognormal(6, 1.2, 50_000).astype(int) + 1, 4096)
    assert sequences_used(lengths, 4096).sequences <= -(-int(lengths.sum()) // 4096) + 2
    assert sequences_used([1] * 10_000 + [4096] * 3, 4096).sequences == 6


def check_placement(rows, texts, capacity):
    ids = dict(zip(texts, library_ids(texts.values())))
    filled = defaultdict(list)
    seen = defaultdict(int)
    for r in rows:
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["start"] == r["piece"] * capacity and r["length"] == len(part)
        assert r["ids_crc32"] == zlib.crc32(part.tobytes())
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
        seen[r["doc_id"]] += r["length"]
    assert seen == {k: len(v) for k, v in ids.items()}
    for parts in filled.values():
        parts.sort()
        ends = list(itertools.accumulate(n for _, n in parts))
        assert [o for o, _ in parts] == [0, *ends[:-1]] and ends[-1] <= capacity
    return len(filled), sum(seen.values())


def test_documents_are_packed_whole(spark, sf001):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    used, tokens = check_placement(packing.packed_documents(spark, sf001).collect(), texts, 4096)
    assert used <= -(-tokens // 4096) + 2


def test_odd_rows_and_whole_sequences(spark):
    docs = with_clashing_columns(docs_frame(spark)).where("doc_id is not null").dropDuplicates(["doc_id"])
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    packed = packing.pack(packing.token_pieces(docs, 64).withColumn("task", F.lit("made up")), 64)
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids", "task", "sequence_id", "offset"]
    check_placement(packed.withColumn("ids_crc32", F.crc32("ids")).collect(), texts, 64)
    whole = packing.sequences(packed).collect()
    assert all(len(r["ids"]) == 4 * r["length"] <= 256 for r in whole)
    assert sum(r["length"] for r in whole) == sum(map(len, library_ids(texts.values())))
    assert packing.pack(packing.token_pieces(docs.where(F.lit(False)), 64), 64).count() == 0


def test_repeated_rows_and_wrong_lengths(spark):
    rows = spark.createDataFrame([(None, 0, 3), (None, 0, 3), (1, 0, 4)], "doc_id long, piece int, length long")
    assert packing.pack(rows, 6).select("sequence_id").distinct().count() == 2
    with pytest.raises(ValueError, match="from 1 to 3"):
        packing.pack(rows, 3)
