"""Per-file profiling of landed rows: repeats, nulls, stray pickups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def copy_classes(rows: DataFrame, file_col: str, columns: Sequence[str]) -> DataFrame:
    """Rows grouped into identical classes per file: ``(file, columns..., copies)``.

    Grouping keys compare nulls as equal and normalise ``-0.0`` to ``0.0`` and
    every NaN to one NaN.  The shuffle is keyed by the whole row, so a class is
    only as big as its copies and no file lands in a single task.
    """
    return rows.groupBy(file_col, *columns).agg(F.count(F.lit(1)).alias("copies"))


def repeated_row_report(rows: DataFrame, file_col: str, columns: Sequence[str]) -> DataFrame:
    classes = copy_classes(rows, file_col, columns)
    return classes.groupBy(file_col).agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.max("copies").cast("bigint").alias("max_copies"),
    )


def null_profile(rows: DataFrame, file_col: str, columns: Sequence[str]) -> DataFrame:
    """Per file and column: rows, nulls (NaN is not null) and their fraction.

    One aggregate with a null count per column, then unpivoted.
    """
    agg = rows.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)],
    )
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count")) for i, c in enumerate(columns)]
    )
    out = agg.select(file_col, "rows", F.inline(pairs))
    return out.select(
        file_col, "column_name", F.col("rows").cast("bigint").alias("rows"),
        F.col("null_count").cast("bigint").alias("null_count"),
        (F.col("null_count") / F.col("rows")).alias("null_fraction"),
    )


def pickup_position(ts: Column, start: Column, end: Column) -> dict[str, Column]:
    """Boolean columns placing ``ts`` against ``[start, end)``."""
    return {
        "in_month": (ts >= start) & (ts < end),
        "before_month": ts < start,
        "after_month": ts >= end,
        "null_pickup": ts.isNull(),
    }
