"""BPE encoding by one best last token per prefix, and decoding."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.tables import map_texts, text_or_empty
from tollgate.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
#: Words (and, apart from them, token pairs) whose result a worker remembers before it starts afresh.
REMEMBERED = 200_000
#: Stands for a word's end where tokens are looked up; no byte has this letter.
END = "\n"
#: White space as the tokenizer's normaliser sees it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def plain_text(text: str) -> str:
    """A text in the form that is cut into words: NFC and lower case."""
    # Sigma has one lower case here, also at the end of a word.
    return unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()


class WordTokenizer(dict):
    """A BPE vocabulary with word-end tokens, read from a tokenizer file's JSON text.

    Texts are put in NFC and lower case, cut into words, and each word's bytes are
    merged into tokens.  The ids are those that applying the merges in order gives.
    As a dict, it holds the ids of the words it has met.
    """

    def __init__(self, source: str):
        super().__init__()
        spec = json.loads(source)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.names = {i: t for t, i in self.ids.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(pattern.replace(r"^\s", "^" + SPACE))
        self.cuts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.letters = {b: letter for b, letter in enumerate(byte_letters())}
        self.rank: dict[tuple[int, int], int] = {}
        #: The two tokens each token was merged from, and when.
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = (self.ids[left], self.ids[right])
            self.rank[pair] = rank
            self.parts.setdefault(self.ids[left + right], (*pair, rank))
        #: Finds every token that ends at each letter of a word, the longest first. A word-end token ends after ``END``.
        self.matches = ahocorasick.Automaton()
        self.sizes: dict[int, int] = {}
        for token, i in self.ids.items():
            last = len(token) > len(self.end) and token.endswith(self.end)
            letters = token.removesuffix(self.end) + END if last else token
            self.matches.add_word(letters, i)
            self.sizes[i] = len(letters)
        self.matches.make_automaton()
        #: For pairs of tokens met so far, whether they stay apart. The key is both ids in one number.
        self.pairs: dict[int, bool] = {}

    def apart(self, left: int, right: int) -> bool:
        """Whether two tokens side by side stay two tokens.

        Walks the pieces that meet at their border, from the tokens back to single
        letters.  If any two that are there at the same time merge before either is merged into
        its own token, the border is crossed.
        """
        never = len(self.rank)
        inner_left, left_until = left, never
        while True:
            inner_right, right_until = right, never
            while True:
                rank = self.rank.get((inner_left, inner_right))
                # Of equal merges the one further left comes first.
                if rank is not None and rank < left_until and rank <= right_until:
                    return False
                if inner_right not in self.parts:
                    break
                inner_right, _, right_until = self.parts[inner_right]
            if inner_left not in self.parts:
                return True
            _, inner_left, left_until = self.parts[inner_left]

    def word_ids(self, letters: str) -> list[int]:
        """The tokens of one word, given in the vocabulary's letters.

        Each prefix's encoding ends in exactly one token: the one that stays apart from
        the last token of the prefix before it.  It is found for every prefix in turn,
        and the word's tokens are read off backwards.
        """
        sizes, known = self.sizes, self.pairs.get
        last = [0] * (len(letters) + 2)
        done = 0
        for at, token in self.matches.iter(letters + END):
            if at < done:
                continue
            begin = at + 1 - sizes[token]
            if begin:
                before = last[begin]
                apart = known(before << 32 | token)
                if apart is None:
                    apart = self._learn(before, token)
                if not apart:
                    continue
            done = at + 1
            last[done] = token
        out = []
        end = len(letters) + 1
        while end:
            out.append(last[end])
            end -= sizes[last[end]]
        return out[::-1]

    def _learn(self, left: int, right: int) -> bool:
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        apart = self.pairs[left << 32 | right] = self.apart(left, right)
        return apart

    def __missing__(self, word: str) -> bytes:
        """A word met for the first time: its ids as little-endian 32-bit integers."""
        if len(self) >= REMEMBERED:
            self.clear()
        letters = word if word.isascii() and word.isalpha() else "".join(self.letters[b] for b in word.encode())
        whole = self.ids.get(letters + self.end)
        ids = self[word] = np.array([whole] if whole is not None else self.word_ids(letters), dtype="<u4").tobytes()
        return ids

    def pieces(self, text: str) -> Iterator[bytes]:
        """A text's token ids, word by word."""
        for part in self.cuts.split(text) if self.cuts and "<" in text else [text]:
            if part in self.special:
                yield self.special[part].to_bytes(4, "little")
            else:
                yield from map(self.__getitem__, self.words.findall(plain_text(part)))

    def encode(self, text: str) -> bytes:
        return b"".join(self.pieces(text))

    def decode(self, ids: bytes) -> str:
        """The tokens' texts with a space between them, which is what a vocabulary without a decoder gives."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@cache
def _tokenizer(source: str) -> WordTokenizer:
    return WordTokenizer(source)


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def tokenizer_source(spark: SparkSession, path: str | None):
    """The tokenizer file, read once and sent to each executor once; its size doesn't depend on the data."""
    with open(path or vocabulary_path(), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, path: str | None = None, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Every row's columns ``keep`` with ``token_ids``: its whole text's ids as little-endian 32-bit integers.

    Special tokens written out in a text become their ids; none are added.  Null texts
    have no tokens.
    """
    source = tokenizer_source(docs.sparkSession, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(source.value)
        for batch in batches:
            ids = pa.array((tokenizer.encode(t.as_py()) for t in batch.column(batch.num_columns - 1)), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids], names=[*batch.schema.names[:-1], "token_ids"])

    rows = docs.select(*keep, text_or_empty(text_col).alias("token_ids"))
    return map_texts(rows, run, rows.withColumn("token_ids", F.col("token_ids").cast("binary")).schema)


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``encoded`` with the text of its ``token_ids`` as ``decoded_text``, in place of any column of that name."""
    encoded = encoded.drop("decoded_text")
    source = tokenizer_source(encoded.sparkSession, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(source.value)
        for batch in batches:
            texts = pa.array((tokenizer.decode(ids.as_py()) for ids in batch["token_ids"]), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "decoded_text"])

    return map_texts(encoded, run, encoded.withColumn("decoded_text", F.lit("")).schema)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count and digests of its ids and of the text they decode to."""
    texts = decode(encode(read_table(spark, tables_dir, "documents")))
    return texts.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"),
    )
