import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.samples import docs_frame, with_clashing_columns
from tollgate.llm import bpe

READER = Tokenizer.from_file(bpe.vocabulary_path())
with open(bpe.vocabulary_path(), encoding="utf-8") as f:
    OWN = bpe.WordTokenizer(f.read())


def check(text):
    expected = READER.encode(text, add_special_tokens=False).ids
    ids = OWN.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == expected
    assert OWN.decode(ids) == READER.decode(expected, skip_special_tokens=False)


#: Code points that Unicode has not assigned have no agreed class, so libraries cut them differently.
ASSIGNED = st.characters(exclude_categories=("Cn", "Cs", "Co"))


@settings(max_examples=600, deadline=None)
@given(st.one_of(st.text(alphabet=ASSIGNED, max_size=40), st.text(alphabet="aeinstThr'! 09éσΣçß", max_size=60)))
def test_equals_the_vocabulary_applied_merge_by_merge(text):
    check(text)


@pytest.mark.parametrize(
    "text",
    ["aaaaaaaaaaaaa", "ΑΣ ΟΔΟΣ Σ", "don't we'LL it's", "a<|endoftext|>b <|startoftext|>", "<|EndOfText|>", "é \x1c x\x85y​z", "İstanbul ǅ", "hahahahahaha!!!!!!!!!!?", "  ", ""],
)
def test_odd_texts(text):
    check(text)


def test_documents_equal_the_tokenizers_library(spark, sf001):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = bpe.document_tokens(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = READER.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        text = READER.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(b).hexdigest() for b in (np.array(ids, "<u4").tobytes(), text.encode())]
        assert [r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]] == [len(ids), *digests]


def test_odd_rows(spark):
    docs = with_clashing_columns(docs_frame(spark)).withColumn("decoded_text", F.lit("made up"))
    decoded = bpe.decode(bpe.encode(docs, keep=("doc_id", "decoded_text", "text")))
    assert decoded.columns == ["doc_id", "text", "token_ids", "decoded_text"]
    for r in decoded.collect():
        ids = READER.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["decoded_text"] != "made up"
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == ids
    assert bpe.decode(bpe.encode(docs.where(F.lit(False)))).count() == 0
