"""The quality stage over a published Bronze equals the table-derived queries."""

from tests.compare import bag
from tollgate.plans import flow, quality, stages, taxi
from tollgate.sinks.store import TableStore


def test_quality_stage_outputs(spark, sf0001, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    store.publish({taxi.BRONZE_TABLE: (flow.bronze_rows(spark, sf0001), taxi.PARTITION_COLUMNS)}, "ingest-0001")
    stages.run_quality(store, taxi.QUALITY_RUN)
    metrics = store.read(taxi.METRICS_TABLE)
    assert metrics.columns == quality.dq_metrics(spark, sf0001).columns
    assert bag(metrics.collect()) == bag(quality.dq_metrics(spark, sf0001).collect())
    assert bag(store.read(taxi.SILVER_TABLE).collect()) == bag(flow.silver_rows(spark, sf0001).collect())
    assert bag(store.read(taxi.REJECTED_TABLE).collect()) == bag(quality.rejected_rows(spark, sf0001).collect())
    stages.refresh_gold(store, "gold-1")
    assert store.read(taxi.GOLD_MONTHLY_TABLE).count() == 5
    assert store.read(taxi.GOLD_HOURLY_TABLE).count() == 24


def test_empty_bronze_gives_nine_zero_metrics(spark, sf0001, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    empty = flow.bronze_rows(spark, sf0001).limit(0)
    store.publish({taxi.BRONZE_TABLE: (empty, taxi.PARTITION_COLUMNS)}, "ingest-0001")
    stages.run_quality(store, taxi.QUALITY_RUN)
    m = store.read(taxi.METRICS_TABLE).collect()
    assert len(m) == 9 and all(r["invalid_records"] == 0 and r["invalid_percentage"] == 0.0 for r in m)
    assert store.read(taxi.SILVER_TABLE).count() == 0


def test_metrics_history_appends_per_run(spark, sf0001, tmp_path):
    from tollgate.operators.conform import RunStamp

    store = TableStore(spark, str(tmp_path / "tables"))
    store.publish({taxi.BRONZE_TABLE: (flow.bronze_rows(spark, sf0001), taxi.PARTITION_COLUMNS)}, "ingest-0001")
    stages.run_quality(store, taxi.QUALITY_RUN, keep_metrics_history=True)
    stages.run_quality(store, RunStamp("quality-0002", "2023-06-03 01:00:00"), keep_metrics_history=True)
    hist = spark.read.parquet(str(tmp_path / "tables" / stages.METRICS_HISTORY_TABLE / "log"))
    assert hist.count() == 18 and hist.select("quality_run_id").distinct().count() == 2
    assert store.read(taxi.METRICS_TABLE).select("quality_run_id").distinct().first()[0] == "quality-0002"


def test_expected_files_from_periods(spark, sf0001):
    from tollgate.sources import landing as L
    from tollgate.sources.tables import read_table

    manifest = read_table(spark, sf0001, "landing_manifest")
    prefix = manifest.first()["source_url"].rsplit("/", 1)[0] + "/"
    expected = L.expand_periods(spark, 2023, range(1, 6), taxi.FILE_NAME_TEMPLATE, prefix)
    assert sorted(map(tuple, expected.collect())) == sorted(map(tuple, manifest.select(*expected.columns).collect()))


def test_published_tables_answer_sql(spark, sf0001, tmp_path):
    from tollgate.plans.gold import MONTHLY_AMOUNT_SQL, HOURLY_PASSENGERS_SQL

    store = TableStore(spark, str(tmp_path / "tables"))
    store.publish({taxi.BRONZE_TABLE: (flow.bronze_rows(spark, sf0001), taxi.PARTITION_COLUMNS)}, "ingest-0001")
    stages.run_quality(store, taxi.QUALITY_RUN)
    stages.refresh_gold(store, "gold-1")
    names = [r["table_name"] for r in store.tables().collect()]
    assert names == sorted([taxi.BRONZE_TABLE, taxi.SILVER_TABLE, taxi.REJECTED_TABLE, taxi.METRICS_TABLE,
                            taxi.GOLD_MONTHLY_TABLE, taxi.GOLD_HOURLY_TABLE])
    store.register_views([taxi.SILVER_TABLE, taxi.GOLD_MONTHLY_TABLE])
    by_sql = spark.sql(MONTHLY_AMOUNT_SQL.format(silver=taxi.SILVER_TABLE)).collect()
    assert [tuple(r) for r in by_sql] == [tuple(r) for r in store.read(taxi.GOLD_MONTHLY_TABLE).orderBy("reference_month").collect()]
    hourly = spark.sql(HOURLY_PASSENGERS_SQL.format(silver=taxi.SILVER_TABLE)).collect()
    assert [tuple(r) for r in hourly] == [tuple(r) for r in store.read(taxi.GOLD_HOURLY_TABLE).orderBy("pickup_hour").collect()]
