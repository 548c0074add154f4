"""Run the whole flow from a landing folder: ``python -m tollgate --help``."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tollgate.operators.conform import RunStamp
from tollgate.plans import stages, taxi
from tollgate.sinks.store import TableStore
from tollgate.sources.landing import expand_periods


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="tollgate", description=__doc__)
    p.add_argument("--landing", required=True, help="folder the monthly trip files land in")
    src = p.add_mutually_exclusive_group(required=True)
    src.add_argument("--manifest", help="Parquet table of expected files (reference_month, file_name, source_url)")
    src.add_argument("--months", help="expected months of --year instead of a manifest, e.g. 1-5")
    p.add_argument("--year", type=int, default=2023, help="year of --months")
    p.add_argument("--url-prefix", default="", help="published location prefix of the expected files (with --months)")
    p.add_argument("--warehouse", required=True, help="folder of the published tables")
    p.add_argument("--database", help="also publish every table by name in this database, which is created if absent")
    p.add_argument("--format", default="parquet", help="file format of the published tables")
    p.add_argument("--ingest-run", required=True, help="ingestion run id")
    p.add_argument("--quality-run", required=True, help="quality run id")
    p.add_argument("--run-time", required=True, help="run time, 'yyyy-MM-dd HH:mm:ss' in UTC")
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName("tollgate").getOrCreate()
    store = TableStore(spark, a.warehouse, a.format, a.database)
    if a.manifest:
        manifest = spark.read.parquet(a.manifest)
    else:
        first, _, last = a.months.partition("-")
        months = range(int(first), int(last or first) + 1)
        manifest = expand_periods(spark, a.year, months, taxi.FILE_NAME_TEMPLATE, a.url_prefix)
    counts = stages.medallion_refresh(
        spark, store, manifest, a.landing, RunStamp(a.ingest_run, a.run_time), RunStamp(a.quality_run, a.run_time)
    )
    counts.show(truncate=False)
    store.read(taxi.GOLD_MONTHLY_TABLE).orderBy("reference_month").show(truncate=False)


if __name__ == "__main__":
    main()
