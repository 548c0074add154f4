"""The text pipeline: from raw documents to token ids, each stage on what the one before it kept.

A stage is a function of ``(spark, docs, tables_dir)``.  All but the last return the documents
they keep, with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgate.llm import bpe, exact_dedup, importance, near_dedup, phrase_index
from tollgate.session import new_work_dir
from tollgate.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn by importance: those more like labelled good text than like the corpus."""
    return importance.without_poor_text(docs, read_table(spark, tables_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.without_exact_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, by runs of five words."""
    return near_dedup.without_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return phrase_index.without_benchmark_text(docs, read_table(spark, tables_dir, "benchmark"))


def encode_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's id, language and source with its token ids."""
    return bpe.encode(docs, keep=("doc_id", "lang", "source"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("encoding", encode_text),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table. Each result is written as Parquet in the shared folder and read again."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
