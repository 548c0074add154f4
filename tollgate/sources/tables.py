"""Reading the flow's input tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRIP_TABLES = ("trip_records", "trip_records_legacy")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def checked_broadcast(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``max_rows`` rows.

    The count runs on the small side only.  Beyond the bound the plain
    DataFrame is returned and Spark plans a shuffle join (adaptive execution
    still splits skewed partitions of that join).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
