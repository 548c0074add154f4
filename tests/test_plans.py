"""Physical plans: pushdown, pruning, single scans and no Python on trip rows."""

from tollgate.plans import flow, gold, landed, quality, stages, zones


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_null_checks_reach_the_parquet_scan(spark, sf001):
    plan = _plan(flow.silver_rows(spark, sf001))
    pushed = [line.split("PushedFilters: [")[1] for line in plan.splitlines() if "PushedFilters: [" in line and "trip_records" in line]
    assert len(pushed) == 2 and all("IsNotNull(" in p for p in pushed)


def test_only_needed_columns_are_read(spark, sf001):
    plan = _plan(gold.gold_monthly_from_tables(spark, sf001))
    assert "trip_distance" not in plan and "tip_amount" not in plan


def test_manifest_and_zones_are_broadcast(spark, sf001):
    plan = _plan(zones.trips_by_pickup_borough_month(spark, sf001))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_metrics_scan_each_table_once(spark, sf001):
    plan = _plan(quality.dq_metrics(spark, sf001))
    assert plan.count("FileScan parquet") == 3  # two trip layouts and the manifest
    assert plan.count("trip_records_legacy.parquet") == 1


def test_period_slice_prunes_partitions(spark, sf001):
    df = stages.silver_period_slice(spark, sf001)
    plan = _plan(df)
    assert "PartitionFilters: [" in plan and "pickup_month" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_no_python_evaluation_on_trip_rows(spark, sf001):
    for df in (flow.validated_rows(spark, sf001), zones.zone_flow_matrix(spark, sf001), gold.trip_duration_percentiles(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_rule_counts_ride_on_the_silver_write(spark, sf001):
    from tollgate.plans import taxi

    silver, _ = stages.observed_silver(flow.bronze_rows(spark, sf001), taxi.trip_rules(), taxi.QUALITY_RUN)
    plan = _plan(silver)
    assert "CollectMetrics" in plan
    below = plan.split("CollectMetrics", 1)[1]
    # Only the manifest broadcast lies below the observed node: no shuffle, so
    # the counts are merged once per task of the write.
    assert "Exchange hashpartitioning" not in below and "Exchange rangepartitioning" not in below
    assert below.count("FileScan parquet") == 3


def test_repeats_are_dropped_without_sorting(spark, sf001):
    assert "SortAggregate" not in _plan(landed.deduplicated_bronze(spark, sf001))
