"""Time bucketing helpers shared by the summaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tollgate.functions.rules import timestamp_literal


def month_label(ts: str | Column) -> Column:
    """``yyyy-MM`` of a timestamp; null stays null."""
    return F.date_format(ts, "yyyy-MM")


def in_period(ts: str | Column, start: str, end: str) -> Column:
    """``start <= ts < end`` with timestamp literals in the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= timestamp_literal(start)) & (c < timestamp_literal(end))


def duration_seconds(later: str | Column, earlier: str | Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (timestamps or wall times)."""
    lc = F.col(later) if isinstance(later, str) else later
    ec = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.unix_seconds(lc.cast("timestamp")) - F.unix_seconds(ec.cast("timestamp"))


def duration_micros(later: str | Column, earlier: str | Column) -> Column:
    lc = F.col(later) if isinstance(later, str) else later
    ec = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.unix_micros(lc.cast("timestamp")) - F.unix_micros(ec.cast("timestamp"))
