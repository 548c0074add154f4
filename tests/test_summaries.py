"""Period filters and bucket helpers."""

from datetime import datetime

from pyspark.sql import functions as F

from tollgate.operators.summaries import filter_period, months_between


def test_months_between_spans_year_end():
    assert months_between("2022-11-15 00:00:00", "2023-02-01 00:00:00") == [(2022, 11), (2022, 12), (2023, 1)]
    assert months_between("2023-05-01 00:00:00", "2023-06-01 00:00:00") == [(2023, 5)]
    assert months_between("2023-05-01 00:00:00", "2023-05-01 00:00:00") == []


def test_filter_period_is_half_open_and_prunes_by_partition(spark):
    rows = [
        (datetime(2023, 4, 30, 23, 59, 59), 2023, 4),
        (datetime(2023, 5, 1, 0, 0, 0), 2023, 5),
        (datetime(2023, 5, 31, 23, 59, 59), 2023, 5),
        (datetime(2023, 6, 1, 0, 0, 0), 2023, 6),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "t timestamp_ntz, y int, m int").withColumn("t", F.col("t").cast("timestamp"))
    kept = filter_period(df, "t", "2023-05-01 00:00:00", "2023-06-01 00:00:00", ("y", "m")).collect()
    assert sorted(r.t for r in kept) == [datetime(2023, 5, 1), datetime(2023, 5, 31, 23, 59, 59)]
    plain = filter_period(df, "t", "2023-05-01 00:00:00", "2023-06-01 00:00:00").count()
    assert plain == len(kept)
