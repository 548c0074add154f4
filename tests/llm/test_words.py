import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tollgate.llm.words import ALPHANUMERIC, NOT_SPACE, join_words, split_words

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="aAbé𝒳 \t\n.0", max_size=30)), max_size=8)


@settings(max_examples=200, deadline=None)
@given(TEXTS, st.integers(1, 40), st.integers(1, 4))
def test_words_and_windows_equal_regular_expressions(texts, chunk, size):
    column = pa.array(["skipped", *texts], pa.string()).slice(1)
    for flags, pattern in ((NOT_SPACE, r"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        seen, hash_of = 0, {}
        for words in split_words(column, flags, lower=True, chunk_bytes=chunk):
            at, hashes = words.windows(size)
            for i in range(words.n_texts):
                own = re.findall(pattern, (texts[seen] or "").replace("A", "a"))
                assert words.counts[i] == len(own)
                begin = words.first[i]
                windows = [tuple(own[k : k + size]) for k in range(len(own) - size + 1)]
                mine = (at >= begin) & (at < words.first[i + 1])
                for window, value in zip(windows, hashes[mine].tolist(), strict=True):
                    assert hash_of.setdefault(window, value) == value
                seen += 1
        assert seen == len(texts) and len(set(hash_of.values())) == len(hash_of)


@settings(max_examples=200, deadline=None)
@given(TEXTS, st.randoms())
def test_kept_words_are_joined_by_single_spaces(texts, random):
    for words in split_words(pa.array(texts, pa.string()), NOT_SPACE):
        keep = np.array([random.random() < 0.5 for _ in range(len(words.hash))], dtype=bool)
        flat = [w for t in texts[words.rows] for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
        bounds = words.first.tolist()
        expected = [" ".join(w for w, k in zip(flat[b:e], keep[b:e]) if k) for b, e in zip(bounds, bounds[1:])]
        assert join_words(words, keep).to_pylist() == expected
