"""Partitioned tables are written without holding all rows of a task."""

from pyspark.sql import functions as F

from tests.compare import bag
from tollgate import session
from tollgate.sinks.store import TableStore


def test_rows_are_not_sorted_by_partition_first(spark, tmp_path):
    TableStore(spark, str(tmp_path / "store"))
    spark.sql(f"CREATE TABLE written_by_part (id bigint, part bigint) USING parquet PARTITIONED BY (part) LOCATION '{tmp_path}/table'")
    try:
        plan = spark.sql("EXPLAIN INSERT INTO written_by_part SELECT id, id % 3 FROM range(10)").first()[0]
    finally:
        spark.sql("DROP TABLE written_by_part")
    assert "Range" in plan and "Sort" not in plan


def test_more_partitions_than_are_open_at_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = spark.range(2000).withColumn("part", F.col("id") % (3 * session.OPEN_PARTITIONS)).coalesce(1)
    store.publish({"t": (rows, ("part",))}, "1")
    assert bag(store.read("t").collect()) == bag(rows.collect())
