from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import with_clashing_columns
from tollgate.llm import negatives


def brute_force(rows, is_anchor, k_pos=5, k_neg=10):
    vectors = {}
    for i, v, label in rows:
        if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v):
            vectors[i] = (label, [int(np.floor(256 * float(x))) for x in v])
    out = set()
    for a, (label, v) in vectors.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in vectors.items() if i != a)
        for minus, positive, _ in [s for s in scored if s[2] == label][:k_pos]:
            fits = [s for s in scored if s[2] != label and 30 * -minus <= 100 * -s[0] <= 90 * -minus]
            out |= {(a, positive, rank, n, -minus, -s) for rank, (s, n, _) in enumerate(fits[:k_neg], 1)}
    return out


def found(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_table_equals_brute_force(spark, sf001):
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    expected = brute_force(rows, lambda i: i % 100 == 0)
    assert expected and found(negatives.embedding_negatives(spark, sf001)) == expected


@pytest.mark.parametrize("group_rows", [500_000, 60])
def test_odd_rows_ties_and_a_common_vector(spark, monkeypatch, group_rows):
    monkeypatch.setattr(negatives, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(negatives, "SCORES", 500)
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.integers(-2, 4, 4) / 8], int(rng.integers(0, 3))) for i in range(900)]
    rows += [(1000 + i, [0.25, 0.25, 0.0, 0.25], i % 2) for i in range(300)]
    rows += [(2000, None, 1), (2010, [0.5, None, 1.0, 0.0], 1), (2020, [float("nan")] * 4, 1), (2030, [float("inf")] * 4, 2),
             (2040, [1.0] * 4, None), (2050, [], 1), (2060, [1.0, 1.0], 2), (2070, [0.0] * 4, 7), (2080, [-1.0] * 4, 8), (2090, [-1.0] * 4, 8)]
    table = with_clashing_columns(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    vectors = negatives.usable_vectors(table)
    assert found(negatives.hard_negatives(vectors, F.col("id") % 10 == 0)) == brute_force(rows, lambda i: i % 10 == 0)
    assert negatives.hard_negatives(vectors.where(F.lit(False)), F.col("id") % 10 == 0).count() == 0
