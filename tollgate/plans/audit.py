"""Queries over the ingestion audit log table ``inventory_history``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgate.operators import audit_log as A
from tollgate.session import use_utc
from tollgate.sources.tables import read_table


def inventory_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "inventory_history")


def latest_file_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.latest_file_status(inventory_history(spark, tables_dir))


def checksum_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.checksum_drift(inventory_history(spark, tables_dir))


def error_message_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.error_message_digest(inventory_history(spark, tables_dir))


def run_gate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.run_gate_history(inventory_history(spark, tables_dir))


def run_outcomes_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.run_outcomes_by_day(inventory_history(spark, tables_dir))


def file_versions_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.file_versions_by_day(read_table(spark, tables_dir, "landing_manifest"), inventory_history(spark, tables_dir))
