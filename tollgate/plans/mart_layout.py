"""The trip mart stored so that reads by day and reads by pickup zone both skip most of it."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.plans import taxi
from tollgate.plans.zones import trip_mart
from tollgate.session import new_work_dir
from tollgate.sinks.store import TableStore
from tollgate.sources.landing import filesystem
from tollgate.sources.tables import checked_broadcast

MART_TABLE = "trip_mart"
ZONE = "PULocationID"
PIECE = "_piece"


def _band(order: Column, within: list[str], bands: int) -> Column:
    """Which of ``bands`` equal parts of the rows a group lies in, by the rows before it."""
    window = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    before = F.sum("records").over(window.orderBy(order)) - F.col("records")
    return F.floor(before * bands / F.sum("records").over(window)).cast("int")


def in_pieces(trips: DataFrame, bands: int) -> DataFrame:
    """``trips`` with the number of their piece: ``bands`` ranges of days, each cut into ``bands`` ranges of zones.

    Cuts are made by counting trips per day and zone, so pieces are about equally large; only a zone that holds more
    than a piece's share makes a larger one.  The windows run over these counts, at most one row per day and zone.
    """
    day = F.to_date(taxi.PICKUP)
    counts = trips.groupBy(day.alias("day"), F.col(ZONE).alias("zone")).agg(F.count(F.lit(1)).alias("records"))
    days = counts.groupBy("day").agg(F.sum("records").alias("records")).select("day", _band(F.col("day"), [], bands).alias("days"))
    cells = counts.join(days, "day").groupBy("days", "zone").agg(F.sum("records").alias("records"))
    cells = cells.select("days", "zone", (F.col("days") * bands + _band(F.col("zone"), ["days"], bands)).alias(PIECE))
    placed = trips.join(checked_broadcast(days.withColumnRenamed("day", "_day")), day == F.col("_day"))
    cells = checked_broadcast(cells.withColumnRenamed("days", "_days"))
    return placed.join(cells, (F.col("days") == F.col("_days")) & F.col(ZONE).eqNullSafe(F.col("zone"))).select(*trips.columns, PIECE)


def stored_ranges(files: DataFrame, columns: list[str]) -> DataFrame:
    """Rows, and the least and greatest value of ``columns``, that each Parquet file of ``path`` has noted in its footer."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path in batch["path"]:
                fs, inside = filesystem(path)
                with fs.open_input_file(inside) as f:
                    footer = pq.read_metadata(f)
                groups = [footer.row_group(i) for i in range(footer.num_row_groups)]
                place = {footer.schema.column(i).name: i for i in range(footer.num_columns)}
                row = [path, footer.num_rows]
                for c in columns:
                    noted = [s for g in groups if (s := g.column(place[c]).statistics) is not None and s.has_min_max]
                    row += [str(min(s.min for s in noted)), str(max(s.max for s in noted))] if noted else [None, None]
                out.append(row)
            yield pd.DataFrame(out, columns=names)

    names = ["path", "records", *[f"{end}_{c}" for c in columns for end in ("least", "greatest")]]
    schema = ", ".join(f"{n} {'bigint' if n == 'records' else 'string'}" for n in names)
    return files.mapInPandas(read, schema)


def store_trip_mart(store: TableStore, trips: DataFrame, version: str, bands: int = 11) -> None:
    """Publish the mart with one file per piece, ``bands`` squared at most."""
    pieces = in_pieces(trips, bands).repartition(bands * bands, PIECE)
    store.commit([store.write_version(pieces, MART_TABLE, version, (PIECE,))])


def mart_reads(store: TableStore) -> DataFrame:
    """For every day and every pickup zone: the trips asked for, and the rows of all pieces that a reader can't skip."""
    mart = store.read(MART_TABLE)
    files = store.spark.createDataFrame([(f,) for f in mart.inputFiles()], "path string")
    ranges = stored_ranges(files, [taxi.PICKUP, ZONE])
    day = [F.to_date(F.substring(f"{end}_{taxi.PICKUP}", 1, 10)) for end in ("least", "greatest")]
    zone = [F.col(f"{end}_{ZONE}").cast("long") for end in ("least", "greatest")]
    pieces = ranges.select("records", day[0].alias("d0"), day[1].alias("d1"), zone[0].alias("z0"), zone[1].alias("z1"))
    total = F.lit(mart.count())

    def reads(name: str, value: Column, least: str, greatest: str) -> DataFrame:
        asked = mart.where(value.isNotNull()).groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("matching_rows"))
        opened = asked.join(F.broadcast(pieces), F.col("value").between(F.col(least), F.col(greatest)))
        return opened.groupBy("value", "matching_rows").agg(F.sum("records").alias("opened_rows")).select(
            F.lit(name).alias("read_column"), F.col("value").cast("string").alias("asked_value"), "matching_rows", "opened_rows", total.alias("table_rows")
        )

    return reads("pickup_date", F.to_date(taxi.PICKUP), "d0", "d1").unionByName(reads(ZONE, F.col(ZONE), "z0", "z1"))


def trip_mart_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the trip mart in pieces and report what each read opens."""
    store = TableStore(spark, new_work_dir(spark, "mart"))
    store_trip_mart(store, trip_mart(spark, tables_dir), "1")
    return mart_reads(store)
