"""Exact deduplication by content-defined chunk recipes, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.tables import free_name, row_key, text_or_empty, without_rows
from tollgate.session import checkpointed
from tollgate.sources.tables import read_table

#: A chunk ends at the first sentence or line end after 512 characters, or after 8192 characters without one.
CHUNK_PATTERN = r"(?s).{511,8190}?[.!?\n]|.{1,8192}"


def text_chunks(text: Column) -> Column:
    """``text`` cut where its own content says, so equal passages are cut alike. The chunks joined give the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK_PATTERN), F.lit(0))


def ambiguous_ids(chunks: DataFrame) -> list[int]:
    """The 64-bit chunk ids that stand for more than one chunk text, found by comparing the texts themselves.

    ``chunks`` has one column, ``chunk``.  Copies are dropped before the shuffle,
    so each distinct chunk moves once however many documents hold it.  The list
    is short by the hash's width: under 300 are expected in 10^11 chunks.
    """
    distinct = chunks.select(F.xxhash64("chunk").alias("id"), "chunk").distinct()
    return [r["id"] for r in distinct.groupBy("id").count().where("count > 1").select("id").collect()]


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which documents have equal texts, and which of each group stays (the one with the largest id).

    Returns one row per input row: the id, ``row_key``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``.  Each text becomes a recipe, the ordered list of its
    chunks' verified ids; two texts are equal if their recipes are.  Documents
    are compared by recipe alone, so whole texts never move.  Null texts count
    as empty; a null id stays only in a group without other ids; rows that
    repeat an id and its text are judged alike.
    """
    text = text_or_empty(text_col)
    chunked = docs.select(
        F.col(id_col).alias("doc_id"),
        row_key(id_col, text_col).alias("row_key"),
        F.sha2(text.cast("binary"), 256).alias("text_sha256"),
        text_chunks(text).alias("chunks"),
    )
    clashing = ambiguous_ids(docs.select(F.explode(text_chunks(text)).alias("chunk")))
    # A chunk whose id is ambiguous is named by its SHA-256 as well.
    extra = F.array().cast("array<string>")
    if clashing:
        doubtful = F.filter("chunks", lambda c: F.xxhash64(c).isin(clashing))
        extra = F.transform(doubtful, lambda c: F.sha2(c.cast("binary"), 256))
    recipes = checkpointed(
        chunked.select("doc_id", "row_key", "text_sha256", F.transform("chunks", lambda c: F.xxhash64(c)).alias("ids"), extra.alias("extra"))
    )
    groups = recipes.groupBy("ids", "extra").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    shared = groups.where("group_size > 1")
    return recipes.join(shared, ["ids", "extra"], "left").select(
        "doc_id",
        "row_key",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts: the one with the largest ``doc_id``.

    Of rows that repeat this id and text, such as a file loaded twice, one stays as well.  Only their texts are moved.
    """
    copies = exact_copies(docs)
    left = without_rows(docs, copies.where(~F.col("kept")).select("row_key"))
    repeated = checkpointed(copies.where("kept and group_size > 1").groupBy("row_key").count().where("count > 1").select("row_key"))
    if repeated.isEmpty():
        return left
    name = free_name(docs, "repeated")
    once = left.join(repeated.toDF(name), row_key("doc_id", "text") == F.col(name), "left_semi").dropDuplicates(["doc_id", "text"])
    return without_rows(left, repeated).unionByName(once)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the id that stays of its group of equal texts."""
    return exact_copies(read_table(spark, tables_dir, "documents")).drop("row_key")
