"""Spelling variants: words one edit apart, grouped under their most frequent form."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.tables import map_texts, text_or_empty
from tollgate.session import checkpointed
from tollgate.sources.tables import read_table

#: Takes a document's id and text and gives its words.
WordsOf = Callable[[object, str], Iterable[str]]
#: Distinct words that a task counts before it passes its counts on.
COUNTED = 500_000
#: Ends every word in the trie; no word has it.
END = "\n"


_RUNS = re.compile("[a-zÀ-ÿ]+")


def latin_words(_: object, text: str) -> list[str]:
    """A text's runs of Latin letters, with A to Z in lower case."""
    return _RUNS.findall(text.encode().lower().decode())


def word_counts(docs: DataFrame, words_of: WordsOf = latin_words, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``word`` and ``n``: how often ``words_of(id, text)`` gives each word over all texts. Null texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
            counts.clear()
            return out

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts.update(words_of(key, text.as_py()))
                if len(counts) >= COUNTED:
                    yield flush()
        yield flush()

    rows = map_texts(docs.select(id_col, text_or_empty(text_col)), run, "word string, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame, min_length: int) -> DataFrame:
    """``word`` and ``near`` for every two of the distinct ``words`` that are one inserted, deleted or replaced character apart.

    All words must have ``min_length`` characters or more (at least two).  They form a trie, once
    from their first letter and once from their last, for two such words share half of
    ``min_length`` letters at one end.  From there a frontier of states (word, position, node, edits) is joined
    with the trie's edges level by level: the step with the edit is found by whichever half of the edge's
    letters is free of it, later steps must match.  Each level's edges hold twice as many letters as the
    last level's, so even very long words take few levels.
    """
    head = min_length // 2
    word = F.col("word")
    both = words.select(F.explode(F.array(F.concat(F.lit(">"), word), F.concat(F.lit("<"), F.reverse(word)))).alias("word"))
    both = checkpointed(both.select(F.concat("word", F.lit(END)).alias("word")))
    longest = both.agg(F.max(F.length("word"))).first()[0] or 0
    depth, step, edited, found = head + 1, max(head, 2), None, []
    while depth < longest:
        moves = _level(both, edited, depth, step)
        edited = checkpointed(moves.distinct())
        done = (F.col("position") == F.length("word")) & F.col("node").endswith(END)
        found.append(edited.where(done).select("word", F.col("node").alias("near")))
        edited = edited.where(~F.col("node").endswith(END))
        depth, step = depth + step, 2 * step
    pairs = found[0] if found else both.select("word", F.col("word").alias("near")).where(F.lit(False))
    for more in found[1:]:
        pairs = pairs.unionByName(more)

    def plain(column: str):
        letters = F.substring(column, F.lit(2), F.length(column) - 2)
        return F.when(F.col(column).startswith("<"), F.reverse(letters)).otherwise(letters).alias(column)

    return pairs.select(plain("word"), plain("near")).distinct()


def _level(words: DataFrame, edited: DataFrame | None, depth: int, step: int) -> DataFrame:
    """States after the trie's edges that lead ``step`` letters on from ``depth``: those edited here, and those edited before."""
    deeper = words.where(F.length("word") > depth)
    edges = deeper.select(F.left("word", F.lit(depth + step)).alias("child")).distinct()
    half = step // 2

    def key(column: str, part: int, begin: int, size: int):
        """Stands for the node at this depth and half an edge's letters. It is short to send; what it brings together is compared again."""
        return F.xxhash64(F.left(column, F.lit(depth)), F.lit(part), F.substring(column, begin, size))

    # An edit spares the first or the second half of an edge's letters. Before it, word and edge run level; after it they may be one letter apart.
    second = depth + half + 1
    of_edge = F.array(key("child", 1, depth + 1, half), key("child", 2, second, step - half))
    of_word = F.array(key("word", 1, depth + 1, half), *[key("word", 2, second + shift, step - half) for shift in (-1, 0, 1)])
    met = deeper.select("word", F.explode(of_word).alias("key")).join(edges.select("child", F.explode(of_edge).alias("key")), "key")
    letters = F.substring("child", F.lit(depth + 1), F.length("child"))
    size = F.length("child") - depth + F.col("shift")
    here = F.substring("word", F.lit(depth + 1), size)
    moves = (
        met.where(F.left("word", F.lit(depth)) == F.left("child", F.lit(depth)))
        .select("word", "child", F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("shift"))
        .where((F.length(here) == size) & (F.levenshtein(letters, here, 1) == 1))
        .select("word", (depth + size).alias("position"), F.col("child").alias("node"))
    )
    if edited is None:
        return moves
    # An edge's child is its parent and its letters, so a state has its only match in the child that its next letters make.
    following = F.substring("word", F.col("position") + 1, F.lit(step))
    onward = edited.select("word", (F.col("position") + F.length(following)).alias("position"), F.concat("node", following).alias("child"))
    return moves.unionByName(onward.join(edges, "child").select("word", "position", F.col("child").alias("node")))


def spelling_forms(counts: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The form each frequent word is a spelling variant of.

    ``counts`` has distinct words and how often they occur (``word``, ``n``).  Those of at least ``min_length``
    characters and ``min_count`` occurrences are returned with ``form``, the most frequent word one edit away (of equals the
    smallest) if it is at least ``ratio`` times as frequent, else null; ``root``, the last word that following forms leads to;
    ``n_near``, the number of words one edit away; and ``form_n``.  Other columns are dropped; null words count as none.
    """
    words = checkpointed(counts.where((F.length("word") >= min_length) & (F.col("n") >= min_count)).select("word", "n"))
    pairs = near_words(words, min_length).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    is_form = -F.col("best.n") >= ratio * F.col("n")
    rows = checkpointed(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n"),
        )
    )
    roots = _roots(rows.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(links: DataFrame) -> DataFrame:
    """``links`` (``word``, ``root``) followed to the end, twice as far in each round; forms grow in frequency, so there are no circles."""
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = checkpointed(links.join(onward, "root", "left"))
        links = further.select("word", F.coalesce("next", "root").alias("root"))
        if not further.where(F.col("next").isNotNull()).limit(1).count():
            return links


def document_spellings(spark: SparkSession, tables_dir: str, words_of: WordsOf = latin_words) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_forms(word_counts(read_table(spark, tables_dir, "documents"), words_of))
