"""The three stages of the flow, from landed files to published Gold tables.

* ingestion: audit every expected file, append the audit rows, refuse to
  publish unless all succeeded, then read each file by its own layout and
  publish Bronze partitioned by pickup year and month;
* quality: validate Bronze and publish Silver, the rejected rows and the
  per-rule metrics together, in two passes over Bronze (the Silver write
  also counts every rule; the rejected-row write is the second pass);
* Gold: one aggregate pass over Silver per Gold table, published together.

Each stage reads only what the previous one published.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.rules import Rule
from tollgate.operators import audit_log as A
from tollgate.operators import quality as Q
from tollgate.operators.conform import Contract, RunStamp, derive_partitions, stamp_lineage, stamp_quality_run
from tollgate.operators.summaries import layer_counts
from tollgate.plans import taxi
from tollgate.plans.gold import may_hourly_passengers, monthly_amount
from tollgate.session import checkpointed, use_utc
from tollgate.sinks.store import TableStore, Version
from tollgate.sources import landing as L
from tollgate.sources.tables import checked_broadcast

INVENTORY_SCHEMA = (
    "ingestion_run_id string, ingestion_timestamp timestamp, reference_month int, file_name string, "
    "source_url string, status string, file_size_bytes bigint, sha256_checksum string, error_message string"
)


METRICS_HISTORY_TABLE = "dq_metrics_history"


class IncompleteLandingError(RuntimeError):
    """The completeness gate refused to publish: some expected file failed."""


class ReusedRunError(RuntimeError):
    """The audit log already holds this run id with another outcome."""


def audit_landing(
    spark: SparkSession, expected: DataFrame, landing_dir: str, run: RunStamp, contract: Contract = taxi.TRIP_CONTRACT
) -> tuple[DataFrame, DataFrame]:
    """This run's inventory rows and the per-file checks behind them."""
    use_utc(spark)
    names = checked_broadcast(expected.select("file_name").distinct())
    listing = L.list_landing(spark, landing_dir).join(names, "file_name", "left_semi")
    checks = checkpointed(L.file_checks(listing, contract))
    return checkpointed(L.file_inventory(expected, checks, run)), checks


def read_inventory(store: TableStore) -> DataFrame:
    if not store.exists_appended(taxi.INVENTORY_TABLE):
        return store.spark.createDataFrame([], INVENTORY_SCHEMA)
    return store.read_appended(taxi.INVENTORY_TABLE, INVENTORY_SCHEMA)


def merge_inventory(store: TableStore, new_rows: DataFrame) -> int:
    """Append only the (run, file) pairs the audit log does not hold yet."""
    fresh = checkpointed(A.merge_new_runs(read_inventory(store), new_rows))
    n = fresh.count()
    if n:
        store.append(fresh, taxi.INVENTORY_TABLE)
    return n


def bronze_from_landing(
    spark: SparkSession,
    expected: DataFrame,
    checks: DataFrame,
    run: RunStamp,
    contract: Contract = taxi.TRIP_CONTRACT,
    safe_cast: bool = False,
) -> DataFrame:
    """Bronze rows of the expected files, each file read with its own layout."""
    listed = checks.join(
        checked_broadcast(expected.select(F.col("file_name").alias("__n"))), checks["file_name"] == F.col("__n")
    )
    # One row per expected file: paths and their layout key (metadata only).
    files = [(r["path"], str(r["layout"])) for r in listed.select("path", "layout").collect()]
    rows = L.scan_by_layout(spark, files, contract, safe_cast)
    urls = checked_broadcast(expected.select(F.col("file_name").alias("__f"), "source_url"))
    with_url = rows.join(urls, rows["source_file"] == urls["__f"], "inner").drop("__f")
    return derive_partitions(stamp_lineage(with_url, run), taxi.PICKUP).select(*taxi.BRONZE_COLUMNS)


def record_attempt(store: TableStore, inventory: DataFrame, run: RunStamp) -> None:
    """Log this run's inventory rows, then refuse to go on unless every expected file succeeded.

    One aggregate over this run's rows compares them with what the log holds and judges the gate.
    """
    outcome = ["file_name", "status", "sha256_checksum"]
    now = inventory.dropDuplicates(["file_name"])
    logged = read_inventory(store).where(F.col("ingestion_run_id") == run.run_id).select(outcome).distinct()
    same = F.col("l.status").eqNullSafe(F.col("n.status")) & F.col("l.sha256_checksum").eqNullSafe(F.col("n.sha256_checksum"))
    found = now.alias("n").join(logged.alias("l"), "file_name", "full").agg(
        F.count("l.status").alias("logged"), F.count_if(~same).alias("different"),
        F.count("n.status").alias("expected"), F.count_if(F.col("n.status") == A.SUCCESS).alias("succeeded"),
    ).first()
    if found["logged"] and found["different"]:
        raise ReusedRunError(f"run {run.run_id} was audited before with another outcome; use a new run id")
    if not found["logged"]:
        store.append(now.select(*inventory.columns), taxi.INVENTORY_TABLE)
    if found["succeeded"] != found["expected"]:
        raise IncompleteLandingError(
            f"run {run.run_id}: {found['succeeded']} of {found['expected']} expected files succeeded; Bronze not published"
        )


def delivered(inventory: DataFrame) -> dict[str, str]:
    """The checksum of each expected file of a run (one row of metadata per file)."""
    return {r["file_name"]: r["sha256_checksum"] for r in inventory.select("file_name", "sha256_checksum").collect()}


def ingest(
    spark: SparkSession,
    store: TableStore,
    expected: DataFrame,
    landing_dir: str,
    run: RunStamp,
    safe_cast: bool = False,
) -> DataFrame:
    """Audit, gate and publish Bronze; returns this run's inventory rows.

    The inventory is appended before the gate, so a refused run is audited
    and the previously published Bronze stays current.  The gate judges the
    files as they are now.  A run id may be used again only with the same
    outcome; otherwise the log would not say what was published.
    """
    inventory, checks = audit_landing(spark, expected, landing_dir, run)
    record_attempt(store, inventory, run)
    bronze = bronze_from_landing(spark, expected, checks, run, safe_cast=safe_cast)
    store.commit([store.write_version(bronze, taxi.BRONZE_TABLE, run.run_id, taxi.PARTITION_COLUMNS, delivered(inventory))])
    return read_inventory(store).where(F.col("ingestion_run_id") == run.run_id)


#: Keeps the rejected rows of each delivered file in a folder of their own, so that a file can be replaced alone.
BY_DELIVERY = "_delivery"


def by_delivery(rejected: DataFrame) -> DataFrame:
    return rejected.withColumn(BY_DELIVERY, F.col("source_file"))


def quality_outputs(
    bronze: DataFrame, run: RunStamp, rules: Sequence[Rule] | None = None
) -> dict[str, tuple[DataFrame, Sequence[str]]]:
    """The three quality tables as lazy DataFrames (metrics as a separate aggregate)."""
    rules = taxi.trip_rules() if rules is None else rules
    validated = stamp_quality_run(Q.validate(bronze, rules), run)
    silver = stamp_quality_run(bronze.where(Q.approved_filter(rules)), run, before=taxi.PARTITION_COLUMNS)
    return {
        taxi.SILVER_TABLE: (silver.select(*taxi.SILVER_COLUMNS), taxi.PARTITION_COLUMNS),
        taxi.REJECTED_TABLE: (by_delivery(Q.rejected_rows(validated)), (BY_DELIVERY,)),
        taxi.METRICS_TABLE: (Q.dq_metrics(bronze, rules, run, taxi.SILVER_TABLE), ()),
    }


def observed_silver(bronze: DataFrame, rules: Sequence[Rule], run: RunStamp):
    """Silver rows of ``bronze`` and an observation counting every rule over all of Bronze.

    The ``observe`` node sits below the approval filter, so writing the
    returned Silver counts rules over every Bronze row in the same pass.
    """
    from pyspark.sql import Observation

    obs = Observation(f"quality_{run.run_id}")
    observed = bronze.observe(
        obs, F.count(F.lit(1)).alias("total"), *[F.count_if(r.violation).alias(f"v{i}") for i, r in enumerate(rules)]
    )
    silver = stamp_quality_run(observed.where(Q.approved_filter(rules)), run, before=taxi.PARTITION_COLUMNS)
    return silver.select(*taxi.SILVER_COLUMNS), obs


def run_quality(
    store: TableStore,
    run: RunStamp,
    rules: Sequence[Rule] | None = None,
    bronze: DataFrame | None = None,
    keep_metrics_history: bool = False,
) -> None:
    """Validate Bronze (by default the published one); publish Silver, rejected rows
    and metrics together.

    Two passes over Bronze: the Silver write carries an ``observe`` node placed
    before the approval filter, which counts every rule over all Bronze rows
    while the write runs (the node sits in the write's result stage, whose
    task metrics Spark merges once per partition, so retried tasks do not
    double-count); the rejected-row write is the second pass.  The metrics
    table is then built from those nine counts.
    """
    use_utc(store.spark)
    rules = taxi.trip_rules() if rules is None else rules
    bronze = store.read(taxi.BRONZE_TABLE) if bronze is None else bronze
    silver, obs = observed_silver(bronze, rules, run)
    entries = [store.write_version(silver, taxi.SILVER_TABLE, run.run_id, taxi.PARTITION_COLUMNS)]
    counts = obs.get
    validated = stamp_quality_run(Q.validate(bronze, rules), run)
    # Rejected rows are a few percent of Bronze, spread over every input
    # split; a rebalance (only of those rows) lets adaptive execution write
    # them as files of the advisory size instead of one small file per task.
    rejected = by_delivery(Q.rejected_rows(validated)).hint("rebalance", BY_DELIVERY)
    entries.append(store.write_version(rejected, taxi.REJECTED_TABLE, run.run_id, (BY_DELIVERY,)))
    total = int(counts["total"])
    rows = [
        (run.run_id, r.name, int(counts[f"v{i}"]), total, (counts[f"v{i}"] / total) if total else 0.0)
        for i, r in enumerate(rules)
    ]
    m = store.spark.createDataFrame(
        rows, "quality_run_id string, quality_rule string, invalid_records bigint, total_records bigint, invalid_percentage double"
    )
    metrics = m.select(
        "quality_run_id", run.time_column().alias("quality_timestamp"), F.lit(taxi.SILVER_TABLE).alias("target_table"),
        "quality_rule", "invalid_records", "total_records", "invalid_percentage",
    )
    entries.append(store.write_version(metrics, taxi.METRICS_TABLE, run.run_id))
    store.commit(entries)
    if keep_metrics_history:
        # Metrics of every run, appended after the run's tables are current.
        store.append(metrics, METRICS_HISTORY_TABLE)


def refresh_gold(store: TableStore, version: str) -> None:
    """Publish the monthly and the May hourly summaries of the published Silver."""
    use_utc(store.spark)
    silver = store.read(taxi.SILVER_TABLE)
    store.publish(
        {
            taxi.GOLD_MONTHLY_TABLE: (monthly_amount(silver), ()),
            taxi.GOLD_HOURLY_TABLE: (may_hourly_passengers(silver), ()),
        },
        version=version,
    )


def in_partitions(partitions: Iterable[Sequence]) -> Column:
    """True for rows of the given pickup years and months. Only their folders are read."""
    each = [reduce(and_, [F.col(c).eqNullSafe(v) for c, v in zip(taxi.PARTITION_COLUMNS, p)]) for p in partitions]
    return reduce(or_, each, F.lit(False))


def backfill(
    spark: SparkSession, store: TableStore, expected: DataFrame, landing_dir: str, ingest_run: RunStamp, quality_run: RunStamp
) -> list[str]:
    """Take in files that were delivered again with new content; returns their names.

    New is a file whose checksum is not the one that the published Bronze was made from.  Only those files are read and checked
    against the rules.  Of Bronze and Silver, only partitions that hold or get rows of theirs are written anew, with all other rows in
    them as they were; the rejected rows of a file have a partition of their own.  All other partitions keep their
    data files.  Metrics and Gold are renewed over everything.  All layers become current in one commit, so a file that
    can't be read changes none of them.
    """
    inventory, checks = audit_landing(spark, expected, landing_dir, ingest_run)
    record_attempt(store, inventory, ingest_run)
    published = store.current(taxi.BRONZE_TABLE).sources or {}
    arrived = delivered(inventory)
    changed = sorted(name for name, checksum in arrived.items() if published.get(name) != checksum)
    if not changed:
        return changed
    new = F.col("source_file").isin(changed)
    version, rules = quality_run.run_id, taxi.trip_rules()
    rows = bronze_from_landing(spark, expected.where(F.col("file_name").isin(changed)), checks, ingest_run)
    before = store.read(taxi.BRONZE_TABLE)
    touched = [tuple(r) for r in before.where(new).unionByName(rows).select(*taxi.PARTITION_COLUMNS).distinct().collect()]
    within = in_partitions(touched)

    def renewed(table: str, arriving: DataFrame, sources: dict[str, str] | None = None) -> Version:
        return store.write_partitions(store.read(table).where(within & ~new).unionByName(arriving), table, version, touched, sources)

    entries = [renewed(taxi.BRONZE_TABLE, rows, arrived)]
    bronze = store.read_written(entries[0])
    fresh = quality_outputs(bronze.where(within & new), quality_run, rules)
    entries.append(renewed(taxi.SILVER_TABLE, fresh[taxi.SILVER_TABLE][0]))
    silver = store.read_written(entries[1])
    entries.append(store.write_partitions(fresh[taxi.REJECTED_TABLE][0], taxi.REJECTED_TABLE, version, [(name,) for name in changed]))
    summaries = {
        taxi.METRICS_TABLE: Q.dq_metrics(bronze, rules, quality_run, taxi.SILVER_TABLE),
        taxi.GOLD_MONTHLY_TABLE: monthly_amount(silver),
        taxi.GOLD_HOURLY_TABLE: may_hourly_passengers(silver),
    }
    entries += [store.write_version(df, table, version) for table, df in summaries.items()]
    store.commit(entries)
    return changed


PUBLISHED_LAYERS = {
    "bronze": taxi.BRONZE_TABLE,
    "silver": taxi.SILVER_TABLE,
    "rejected": taxi.REJECTED_TABLE,
    "dq_metrics": taxi.METRICS_TABLE,
    "gold_monthly": taxi.GOLD_MONTHLY_TABLE,
    "gold_hourly_may": taxi.GOLD_HOURLY_TABLE,
}


def medallion_refresh(
    spark: SparkSession,
    store: TableStore,
    expected: DataFrame,
    landing_dir: str,
    ingest_run: RunStamp = taxi.INGEST_RUN,
    quality_run: RunStamp = taxi.QUALITY_RUN,
) -> DataFrame:
    """Run ingestion, quality and Gold in order; row count of every published layer.

    A failed stage raises and the later stages do not run.
    """
    ingest(spark, store, expected, landing_dir, ingest_run)
    run_quality(store, quality_run)
    refresh_gold(store, quality_run.run_id)
    return layer_counts({layer: store.read(t) for layer, t in PUBLISHED_LAYERS.items()})


def roll_back(store: TableStore) -> None:
    """Bring every published layer back to what the last refresh before the current one had published, all together.

    A refresh ends with Gold.  If some layer is newer than Gold, the refresh that made it never
    ended, and only that one is undone.  The audit log is not touched.
    """
    complete = store.commit_times(taxi.GOLD_MONTHLY_TABLE)
    unfinished = any(store.commit_times(t)[-1] > complete[-1] for t in PUBLISHED_LAYERS.values())
    if not unfinished and len(complete) < 2:
        raise LookupError("there is no earlier refresh to go back to")
    store.restore(list(PUBLISHED_LAYERS.values()), complete[-1] if unfinished else complete[-2])


def silver_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the quality stage over Bronze derived from the landed-row tables.

    Publishes Silver (partitioned by pickup year and month), the rejected rows
    and the metrics together under a fresh folder of the shared checkpoint
    location, and returns Silver as published.
    """
    from tollgate.plans.flow import bronze_rows
    from tollgate.session import new_work_dir

    store = TableStore(spark, new_work_dir(spark, "quality"))
    run_quality(store, taxi.QUALITY_RUN, bronze=bronze_rows(spark, tables_dir))
    return store.read(taxi.SILVER_TABLE)


def gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish both Gold tables from Silver and return the monthly one, by month."""
    from tollgate.plans.flow import silver_rows
    from tollgate.session import new_work_dir

    store = TableStore(spark, new_work_dir(spark, "gold"))
    silver = silver_rows(spark, tables_dir)
    store.publish(
        {
            taxi.GOLD_MONTHLY_TABLE: (monthly_amount(silver), ()),
            taxi.GOLD_HOURLY_TABLE: (may_hourly_passengers(silver), ()),
        },
        version=taxi.QUALITY_RUN.run_id,
    )
    return store.read(taxi.GOLD_MONTHLY_TABLE).orderBy("reference_month")


def silver_period_slice(
    spark: SparkSession, tables_dir: str, start: str = taxi.MAY_START, end: str = taxi.MAY_END
) -> DataFrame:
    """Silver rows of ``[start, end)`` read from the partitioned table.

    The period filter is also expressed on ``pickup_year``/``pickup_month``,
    so the scan lists only the partitions of the period's months.
    """
    from tollgate.operators.summaries import filter_period
    from tollgate.plans.flow import silver_rows
    from tollgate.session import new_work_dir

    store = TableStore(spark, new_work_dir(spark, "silver"))
    store.publish({taxi.SILVER_TABLE: (silver_rows(spark, tables_dir), taxi.PARTITION_COLUMNS)}, taxi.QUALITY_RUN.run_id)
    return filter_period(store.read(taxi.SILVER_TABLE), taxi.PICKUP, start, end, ("pickup_year", "pickup_month"))


QUALITY_LAYERS = {"silver": taxi.SILVER_TABLE, "rejected": taxi.REJECTED_TABLE, "dq_metrics": taxi.METRICS_TABLE}


def quality_table_runs(store: TableStore) -> DataFrame:
    """Per published quality table: its row count and the one quality run on its rows.

    ``quality_run_id`` is null when a table mixes runs (or has no rows).
    """
    frames = []
    for label, name in QUALITY_LAYERS.items():
        frames.append(
            store.read(name).agg(
                F.lit(label).alias("table_name"),
                F.when(F.min("quality_run_id") == F.max("quality_run_id"), F.min("quality_run_id")).alias("quality_run_id"),
                F.count(F.lit(1)).alias("records"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
