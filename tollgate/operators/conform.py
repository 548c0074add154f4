"""Bring rows of drifting physical layouts to one typed contract and stamp lineage."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class SchemaContractError(ValueError):
    """A contract column could not be found in a source schema."""


@dataclass(frozen=True)
class Contract:
    """Ordered ``(name, spark type)`` pairs that every conformed row carries."""

    columns: tuple[tuple[str, str], ...]

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    def types(self) -> dict[str, str]:
        return dict(self.columns)


def resolve_columns(available: Iterable[str], wanted: Iterable[str]) -> dict[str, str | None]:
    """Match wanted names to available ones regardless of letter case.

    An exact match wins; otherwise a single case-insensitive match is used.
    Returns ``None`` for a name that is absent.
    """
    available = list(available)
    by_lower: dict[str, list[str]] = {}
    for a in available:
        by_lower.setdefault(a.lower(), []).append(a)
    out: dict[str, str | None] = {}
    for w in wanted:
        if w in available:
            out[w] = w
            continue
        hits = by_lower.get(w.lower(), [])
        if len(hits) > 1:
            raise SchemaContractError(f"column {w!r} is ambiguous: {hits}")
        out[w] = hits[0] if hits else None
    return out


def conform_schema(
    df: DataFrame,
    contract: Contract,
    keep: Sequence[str] = (),
    safe_cast: bool = False,
) -> DataFrame:
    """Select the contract's columns by name (any letter case) and cast them.

    ``keep`` columns pass through unchanged in front.  Extra columns are
    dropped; a missing contract column raises :class:`SchemaContractError`.
    With ``safe_cast`` a value that cannot be cast becomes null (``try_cast``)
    so that the null rules see it instead of the job failing.
    """
    found = resolve_columns(df.columns, contract.names)
    missing = [n for n, src in found.items() if src is None]
    if missing:
        raise SchemaContractError(f"missing contract columns: {missing}")
    exprs: list[Column] = [F.col(k) for k in keep]
    for name, typ in contract.columns:
        src = F.col(f"`{found[name]}`")
        exprs.append((src.try_cast(typ) if safe_cast else src.cast(typ)).alias(name))
    return df.select(*exprs)


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate conformed inputs by column name, keeping duplicates."""
    if not frames:
        raise ValueError("nothing to union")
    return reduce(lambda a, b: a.unionByName(b), frames)


@dataclass(frozen=True)
class RunStamp:
    """Identity of one stage execution: one id and one UTC instant on every row."""

    run_id: str
    run_time: str  # 'yyyy-MM-dd HH:mm:ss' in UTC

    def time_column(self) -> Column:
        # An explicit UTC offset keeps the instant independent of the session zone.
        return F.to_timestamp(F.lit(self.run_time + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")


def stamp_lineage(
    df: DataFrame,
    run: RunStamp,
    file_col: str = "source_file",
    url_col: str = "source_url",
) -> DataFrame:
    """Add the ingestion run id and time after the file and URL columns.

    ``df`` already carries ``file_col`` and ``url_col`` (from the scan's file
    metadata and the manifest); this fixes their position and adds the run.
    """
    data = [c for c in df.columns if c not in (file_col, url_col)]
    return df.select(
        *data,
        F.col(file_col).alias("source_file"),
        F.col(url_col).alias("source_url"),
        F.lit(run.run_id).alias("ingestion_run_id"),
        run.time_column().alias("ingestion_timestamp"),
    )


def derive_partitions(df: DataFrame, ts_col: str, prefix: str = "pickup") -> DataFrame:
    """Add ``<prefix>_year`` and ``<prefix>_month`` (null when the time is null)."""
    return df.withColumns(
        {
            f"{prefix}_year": F.year(ts_col).cast("int"),
            f"{prefix}_month": F.month(ts_col).cast("int"),
        }
    )


def stamp_quality_run(df: DataFrame, run: RunStamp, before: Sequence[str] = ()) -> DataFrame:
    """Add the quality run id and time, placed before the ``before`` columns."""
    head = [c for c in df.columns if c not in before]
    return df.select(
        *head,
        F.lit(run.run_id).alias("quality_run_id"),
        run.time_column().alias("quality_timestamp"),
        *before,
    )

