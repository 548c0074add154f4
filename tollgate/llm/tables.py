"""Small helpers that the operators share: reading tables, cutting lineage and dropping rows by key."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tollgate.session import checkpointed

#: A side of a join is broadcast only up to this many rows of a few numbers each (some tens of MB at most).
SMALL_ROWS = 200_000


#: Rows of text that a Python task takes at once. Texts are far longer than most values, and Spark's default of 10,000 rows can fill a worker.
TEXT_ROWS = 1000


def map_texts(rows: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``rows.mapInArrow`` with batches of at most ``TEXT_ROWS`` rows, set for the session unless it has a lower limit."""
    limit = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(rows.sparkSession.conf.get(limit)) <= TEXT_ROWS:
        rows.sparkSession.conf.set(limit, TEXT_ROWS)
    return rows.mapInArrow(run, schema)


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def row_key(id_col: str, text_col: str) -> Column:
    """A 64-bit key of a row's id and text: never null, and the same in every pass over the table."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores after it as set it apart from the columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without_rows(docs: DataFrame, dropped_keys: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose :func:`row_key` is in ``dropped_keys`` (one column, ``row_key``).

    The keys are counted first: few are broadcast, so the texts stay where they
    are; more are joined by a shuffle.
    """
    name = free_name(docs, "dropped")
    dropped = checkpointed(dropped_keys.toDF(name))
    few = dropped.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS
    return docs.join(F.broadcast(dropped) if few else dropped, row_key(id_col, text_col) == F.col(name), "left_anti")
