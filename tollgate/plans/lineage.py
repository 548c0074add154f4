"""What the published layers hold and where it came from: Gold lineage, data dictionary, metrics history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.functions.time import month_label
from tollgate.operators import quality as Q
from tollgate.operators.conform import RunStamp
from tollgate.plans import taxi
from tollgate.plans.flow import bronze_rows, manifest
from tollgate.plans.stages import METRICS_HISTORY_TABLE, read_inventory
from tollgate.session import new_work_dir
from tollgate.sinks.store import TableStore


def gold_lineage(store: TableStore) -> DataFrame:
    """Every monthly Gold figure with the files, checksums and runs whose trips it sums up.

    Silver is summed once per month and file; the rest joins those few rows.
    """
    parts = (
        store.read(taxi.SILVER_TABLE)
        .groupBy(month_label(taxi.PICKUP).alias("reference_month"), "source_file", "ingestion_run_id", "quality_run_id")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("sum_total_amount"))
    )
    files = read_inventory(store).select(F.col("file_name").alias("source_file"), "ingestion_run_id", "source_url", "sha256_checksum").distinct()
    gold = store.read(taxi.GOLD_MONTHLY_TABLE).select(
        "reference_month", F.col("total_trips").alias("gold_trips"), F.col("avg_total_amount").alias("gold_avg_total_amount")
    )
    return parts.join(files, ["source_file", "ingestion_run_id"], "left").join(gold, "reference_month").select(
        "reference_month", "source_file", "source_url", "sha256_checksum", "ingestion_run_id", "quality_run_id",
        "trips", "sum_total_amount", "gold_trips", "gold_avg_total_amount",
    )


PUBLISHED_TABLES = (
    taxi.INVENTORY_TABLE, taxi.BRONZE_TABLE, taxi.SILVER_TABLE, taxi.REJECTED_TABLE,
    taxi.METRICS_TABLE, taxi.GOLD_MONTHLY_TABLE, taxi.GOLD_HOURLY_TABLE,
)


def data_dictionary(spark: SparkSession, database: str, tables: Sequence[str] = PUBLISHED_TABLES) -> DataFrame:
    """One row per column of the named tables, as the catalog knows them, with row and null counts.

    Each table is read once.
    """
    found = []
    for table in tables:
        columns = spark.catalog.listColumns(f"{database}.{table}")
        # Names are views; they note what the files behind them are partitioned by.
        about = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {database}.{table}").collect()}
        partitioned_by = about.get("partitioned_by", "").split(",")
        nulls = [F.count_if(F.col(f"`{c.name}`").isNull()).alias(f"n{i}") for i, c in enumerate(columns)]
        counted = spark.table(f"{database}.{table}").agg(F.count(F.lit(1)).alias("records"), *nulls)
        rows = [
            F.struct(
                F.lit(i + 1).alias("position"), F.lit(c.name).alias("column_name"), F.lit(c.dataType).alias("data_type"),
                F.lit(c.name in partitioned_by).alias("is_partition"), F.col("records"), F.col(f"n{i}").alias("null_count"),
            )
            for i, c in enumerate(columns)
        ]
        found.append(counted.select(F.lit(table).alias("table_name"), F.explode(F.array(*rows)).alias("c")).select("table_name", "c.*"))
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def compared_with_previous_run(history: DataFrame) -> DataFrame:
    """A metrics history with each rule's share of invalid rows in the run before, and the change since.

    The window holds one row per run.
    """
    runs = Window.partitionBy("quality_rule").orderBy("quality_timestamp", "quality_run_id")
    previous = history.withColumn("previous_invalid_percentage", F.lag("invalid_percentage").over(runs))
    return previous.select(
        "quality_run_id", "quality_timestamp", "quality_rule", "invalid_records", "total_records", "invalid_percentage",
        "previous_invalid_percentage", (F.col("invalid_percentage") - F.col("previous_invalid_percentage")).alias("percentage_change"),
    )


def quality_metrics_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality run after each monthly delivery, over all files delivered so far, and how each rule changed.

    Every run appends its nine rows to the stored history and leaves earlier ones alone.
    """
    store = TableStore(spark, new_work_dir(spark, "metrics-history"))
    bronze = bronze_rows(spark, tables_dir)
    expected = manifest(spark, tables_dir).select("reference_month", "file_name").distinct().collect()
    for month in sorted({r["reference_month"] for r in expected}):
        delivered = bronze.where(F.col("source_file").isin([r["file_name"] for r in expected if r["reference_month"] <= month]))
        run = RunStamp(f"quality-2023-{month:02d}", f"2023-06-{month:02d} 01:00:00")
        metrics = Q.dq_metrics(delivered, taxi.trip_rules(), run, taxi.SILVER_TABLE)
        store.append(metrics, METRICS_HISTORY_TABLE)
    return compared_with_previous_run(store.read_appended(METRICS_HISTORY_TABLE, metrics.schema))
