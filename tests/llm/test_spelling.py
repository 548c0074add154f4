from collections import Counter

from pyspark.sql import functions as F

from tests.llm.samples import docs_frame, with_clashing_columns
from tollgate.llm import spelling


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(counts, min_length=6, min_count=5, ratio=5):
    words = {w: n for w, n in counts.items() if w is not None and len(w) >= min_length and n >= min_count}
    near = {w: [v for v in words if abs(len(v) - len(w)) < 2 and one_apart(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= ratio * words[w] else None
    out = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, words[w], len(near[w]), words.get(form[w])))
    return out


def rows_of(df):
    rows = [(r["word"], r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_documents_equal_brute_force(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    counts = Counter(w for r in docs for w in spelling.latin_words(r["doc_id"], r["text"] or ""))
    expected = brute_force(counts)
    assert sum(form is not None for _, form, *_ in expected) > 10
    assert rows_of(spelling.document_spellings(spark, sf0001)) == expected


def test_every_edit_at_every_place(spark):
    # Made-up words, short and long, with repeated letters, accents and one edit at each place.
    bases = ["banana", "aaaaaa", "àéîõüç", "mississippi", "".join(chr(97 + i * 7 % 26) for i in range(60)), "ab" * 400]
    counts = {b: 1000 for b in bases}
    for b in bases:
        for i in range(0, len(b) + 1, max(1, len(b) // 30)):
            counts |= {b[:i] + "x" + b[i:]: 30, b[:i] + "y" + b[i + 1 :]: 20, b[:i] + b[i + 1 :]: 5}
    counts |= {None: 50, "": 50, "rarely": 4}
    frame = with_clashing_columns(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert rows_of(spelling.spelling_forms(frame)) == brute_force(counts)
    assert rows_of(spelling.spelling_forms(frame, min_length=3, ratio=2)) == brute_force(counts, 3, 5, 2)


def test_counts_of_odd_rows(spark, monkeypatch):
    docs = with_clashing_columns(docs_frame(spark))
    expected = Counter(w for r in docs.collect() for w in spelling.latin_words(r["doc_id"], r["text"] or ""))
    monkeypatch.setattr(spelling, "COUNTED", 3)
    assert {r["word"]: r["n"] for r in spelling.word_counts(docs).collect()} == expected
    assert spelling.spelling_forms(spelling.word_counts(docs.where(F.lit(False)))).count() == 0
