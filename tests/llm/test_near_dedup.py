import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import docs_frame, with_clashing_columns
from tollgate.llm import near_dedup
from tollgate.llm.components import components
from tollgate.llm.near_dedup import document_near_duplicates, linked_groups, near_duplicates, without_near_duplicates


def shingles(text, size):
    own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1))} if own else set()


def brute_force(docs, size, similarity=80):
    """Set size and smallest linked id per document, over all pairs that share a shingle."""
    sets = {d: shingles(t, size) for d, t in docs}
    holders, group = defaultdict(list), {d: d for d in sets}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    shared = defaultdict(int)
    for d, own in sets.items():
        for s in own:
            for other in holders[s]:
                shared[other, d] += 1
            holders[s].append(d)
    for (a, b), n in shared.items():
        if 100 * n >= similarity * (len(sets[a]) + len(sets[b]) - n):
            low, high = sorted((root(a), root(b)))
            group[high] = low
    return {d: (len(s), root(d)) for d, s in sets.items()}


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_brute_force(spark, sf001, size):
    frame = spark.read.parquet(f"{sf001}/documents.parquet")
    expected = brute_force([(r["doc_id"], r["text"]) for r in frame.collect()], size)
    rows = (document_near_duplicates(spark, sf001) if size == 2 else near_duplicates(frame)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == expected
    assert len(rows) == len(expected) and all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)
    assert sum(not r["kept"] for r in rows) > 20


@pytest.mark.parametrize("block", [4096, 12])
def test_large_group_of_edited_copies(spark, block):
    """Made-up copies of three texts, each with its own share of changed words, some linked only through others."""
    draw = random.Random(5)
    docs = []
    for i in range(240):
        own = [f"w{i % 3}x{k}" for k in range(60)]
        for k in draw.sample(range(60), draw.randrange(0, 9)):
            own[k] = f"new{i}x{k}"
        docs.append((i, " ".join(own)))
    expected = brute_force(docs, 2)
    assert len({c for _, c in expected.values()}) > 5
    rows = near_duplicates(docs_frame(spark, docs), 2, block=block).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == expected


@pytest.mark.parametrize("wide", [1024, 40])
def test_similar_pairs_among_texts_of_one_pool(spark, monkeypatch, wide):
    """Made-up texts that share about 0.43 of their words with every other, and some edited copies."""
    monkeypatch.setattr(near_dedup, "WIDE", wide)
    draw = np.random.default_rng(11)
    held = draw.random((3000, 400)) < 0.6
    copies = held[:300] ^ (draw.random((300, 400)) < 0.04)
    held = np.concatenate([held, copies])
    n = held.sum(axis=1)
    both = held.astype(np.float32) @ held.T.astype(np.float32)
    similar = 100 * both >= 80 * (n[:, None] + n - both)
    expected = similar.argmax(axis=1)
    assert (expected[expected] == expected).all() and (expected != np.arange(len(n))).sum() > 250
    docs = [(i, " ".join(f"w{k}" for k in np.flatnonzero(row))) for i, row in enumerate(held)]
    rows = near_duplicates(docs_frame(spark, docs), 1).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(expected.tolist()))


def test_every_link_is_tested():
    draw = np.random.default_rng(2)
    for _ in range(50):
        sets = [np.unique(draw.integers(0, 12, draw.integers(1, 12)).astype(np.uint64)) for _ in range(14)]
        docs = [(i, " ".join(map(str, s))) for i, s in enumerate(sets)]
        expected = [c for _, c in brute_force(docs, 1).values()]
        label = linked_groups(sets, 80)
        assert len(set(zip(label.tolist(), expected))) == len(set(expected)) == len(set(label.tolist()))


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(200, 260)]
    rows = components(spark.createDataFrame(chain + star + [(7, 7), (8, 9), (9, 8)], "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in rows} == {i: 100 for i in range(101, 161)} | {i: 200 for i in range(201, 260)} | {500: 200, 9: 8}


def test_odd_rows(spark):
    docs = with_clashing_columns(docs_frame(spark))
    rows = near_duplicates(docs, 2).collect()
    assert len(rows) == docs.count()
    groups = {r["doc_id"]: r["component_id"] for r in rows}
    assert groups == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 6, 8: 8, 9: 8, 10: 8, 11: 11, 12: 12, 13: 13, 14: 13, 15: 15, None: None, 16: 16}
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert near_duplicates(docs.where(F.lit(False))).count() == 0
