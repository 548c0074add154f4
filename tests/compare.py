"""Comparing a Spark result with a DuckDB reference answer as bags of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("trip_records", "trip_records_legacy", "landing_manifest", "inventory_history", "zone_lookup")


def run_reference(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "__float__") and not isinstance(v, str):
        return _norm(float(v), digits)
    return v


def bag(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, tables_dir: str, sql: str, digits: int = 9) -> str | None:
    """None when the Spark result equals the reference as a bag of rows, else a report."""
    scols, srows = spark_rows(spark_df)
    rcols, rrows = run_reference(tables_dir, sql)
    if [c.lower() for c in scols] != [c.lower() for c in rcols]:
        return f"columns differ: {scols} vs {rcols}"
    a, b = bag(srows, digits), bag(rrows, digits)
    if a == b:
        return None
    only_s = list((a - b).elements())[:3]
    only_r = list((b - a).elements())[:3]
    return f"{len(srows)} vs {len(rrows)} rows; only in Spark: {only_s}; only in reference: {only_r}"
