"""Releases that are tried in staging first, and rows that a withdrawn rule sets free."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.functions.rules import Rule
from tollgate.operators import quality as Q
from tollgate.operators.conform import RunStamp, stamp_quality_run
from tollgate.plans import taxi
from tollgate.plans.gold import may_hourly_passengers, monthly_amount
from tollgate.plans.stages import (
    BY_DELIVERY, PUBLISHED_LAYERS, IncompleteLandingError, by_delivery, in_partitions, medallion_refresh,
)
from tollgate.session import use_utc
from tollgate.sinks.store import TableStore

RELEASES_TABLE = "releases"
RELEASES_SCHEMA = (
    "reference_month int, file_name string, file_records bigint, rejected_rate double, alert string, promoted boolean, "
    "production_bronze bigint, production_silver bigint"
)
#: The run that made a layer's rows is in this column.
RUN_COLUMNS = {"bronze": "ingestion_run_id", "silver": "quality_run_id", "rejected": "quality_run_id", "dq_metrics": "quality_run_id"}


def layer_runs(store: TableStore) -> DataFrame:
    """Each published layer's row count and the one run on its rows (null if it has none, or several)."""
    out = None
    for layer, table in PUBLISHED_LAYERS.items():
        run = F.col(RUN_COLUMNS[layer]) if layer in RUN_COLUMNS else F.lit(None).cast("string")
        row = store.read(table).agg(
            F.lit(layer).alias("layer"), F.count(F.lit(1)).alias("records"), F.when(F.min(run) == F.max(run), F.min(run)).alias("run_id")
        )
        out = row if out is None else out.unionByName(row)
    return out


def release_report(production: TableStore) -> DataFrame:
    """Every release tried so far, with its alert if it had one."""
    return production.read_appended(RELEASES_TABLE, RELEASES_SCHEMA)


def release(
    staging: TableStore, production: TableStore, expected: DataFrame, landing_dir: str, month: int, run: RunStamp,
    least_volume: float = 0.5, most_rejected: float = 0.2,
) -> str | None:
    """Try the file of ``month`` together with all files released before; returns the alert that stopped it, if any.

    All layers are built in staging.  ``ingestion_failure``: the file can't be read.  ``volume_drop``: it has less than ``least_volume``
    of the rows of the release before.  ``high_rejection``: more than ``most_rejected`` of its rows break a rule.
    A release without an alert replaces all production tables in one commit that points to the files already written, so
    nothing is copied.  Every attempt is recorded.
    """
    spark = staging.spark
    tried = release_report(production).where("promoted").orderBy("reference_month").collect() if production.exists_appended(RELEASES_TABLE) else []
    file_name = expected.where(F.col("reference_month") == month).first()["file_name"]
    files = expected.where(F.col("file_name").isin([file_name, *[r["file_name"] for r in tried]]))
    records = rate = alert = None
    try:
        medallion_refresh(spark, staging, files, landing_dir, run, run)
    except IncompleteLandingError:
        alert = "ingestion_failure"
    else:
        own = F.col("source_file") == file_name
        records = staging.read(taxi.BRONZE_TABLE).where(own).count()
        rejected = staging.read(taxi.REJECTED_TABLE).where(own).count()
        rate = rejected / records if records else None
        if tried and records < least_volume * tried[-1]["file_records"]:
            alert = "volume_drop"
        elif rate is not None and rate > most_rejected:
            alert = "high_rejection"
    if alert is None:
        production.commit([staging.current(table) for table in PUBLISHED_LAYERS.values()])
    held = [production.read(t).count() if production.exists(t) else 0 for t in (taxi.BRONZE_TABLE, taxi.SILVER_TABLE)]
    row = (month, file_name, records, rate, alert, alert is None, *held)
    production.append(spark.createDataFrame([row], RELEASES_SCHEMA).coalesce(1), RELEASES_TABLE)
    return alert


def replay_quarantine(store: TableStore, run: RunStamp, rules: Sequence[Rule]) -> int:
    """Check the rejected rows again under the ``rules`` still in force; returns how many move to Silver.

    Rows that break none join Silver with this run's values; the others stay, with new reasons.  Silver's own rows are not
    checked again.  Metrics are renewed over all of Bronze, and Gold over Silver.  One commit makes all of it current, so no
    row is ever lost or in both tables.
    """
    use_utc(store.spark)
    rejected = store.read(taxi.REJECTED_TABLE).select(*taxi.BRONZE_COLUMNS)
    approved = Q.approved_filter(rules)
    freed = stamp_quality_run(rejected.where(approved), run, before=taxi.PARTITION_COLUMNS).select(*taxi.SILVER_COLUMNS)
    per_month = freed.groupBy(*taxi.PARTITION_COLUMNS).count().collect()
    if not per_month:
        return 0
    months = [tuple(r[c] for c in taxi.PARTITION_COLUMNS) for r in per_month]
    stay = by_delivery(Q.rejected_rows(stamp_quality_run(Q.validate(rejected, rules), run)))
    joined = store.read(taxi.SILVER_TABLE).where(in_partitions(months)).unionByName(freed)
    entries = [
        store.write_partitions(joined, taxi.SILVER_TABLE, run.run_id, months),
        store.write_version(stay, taxi.REJECTED_TABLE, run.run_id, (BY_DELIVERY,)),
        store.write_version(Q.dq_metrics(store.read(taxi.BRONZE_TABLE), rules, run, taxi.SILVER_TABLE), taxi.METRICS_TABLE, run.run_id),
    ]
    silver = store.read_written(entries[0])
    entries.append(store.write_version(monthly_amount(silver), taxi.GOLD_MONTHLY_TABLE, run.run_id))
    entries.append(store.write_version(may_hourly_passengers(silver), taxi.GOLD_HOURLY_TABLE, run.run_id))
    store.commit(entries)
    return sum(r["count"] for r in per_month)
