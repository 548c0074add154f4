"""Quality rules: a name plus a predicate that is true when a row is bad.

A rule's violation column follows SQL three-valued logic: a comparison with a
null yields null, and a null predicate is *not* a violation.  Every helper that
turns rules into counts or reasons relies on that, so ``NaN``, ``+Infinity`` and
``-0.0`` pass the "at least zero" checks (none of them is ``< 0`` in Spark) and
a null amount only fails the rule that tests for nulls.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """One named row check; ``violation`` is true for a bad row."""

    name: str
    violation: Column
    dimension: str = "validity"

    def flag(self) -> Column:
        """Violation as a non-null boolean (null predicates count as passing)."""
        return F.coalesce(self.violation, F.lit(False))


def timestamp_literal(value: str) -> Column:
    """A ``TIMESTAMP`` literal read in the session time zone (constant-folded)."""
    return F.lit(value).cast("timestamp")


def _col(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def not_null(name: str, column: str | Column) -> Rule:
    """Row is bad when ``column`` is null."""
    return Rule(name, _col(column).isNull(), "completeness")


def at_least(name: str, column: str | Column, bound: float) -> Rule:
    """Row is bad when ``column < bound``; the bound itself passes."""
    return Rule(name, _col(column) < F.lit(bound), "validity")


def strictly_after(name: str, later: str | Column, earlier: str | Column) -> Rule:
    """Row is bad when ``later <= earlier`` (equal values fail)."""
    return Rule(name, _col(later) <= _col(earlier), "consistency")


def within(name: str, column: str | Column, start: str, end: str) -> Rule:
    """Row is bad when ``column`` lies outside the half-open range ``[start, end)``.

    ``start`` and ``end`` are timestamp strings read in the session zone.
    """
    c = _col(column)
    return Rule(
        name,
        (c < timestamp_literal(start)) | (c >= timestamp_literal(end)),
        "temporal conformity",
    )


def equal_to(name: str, column: str | Column, value: float) -> Rule:
    """Row is bad when ``column == value`` (``-0.0`` equals ``0``)."""
    return Rule(name, _col(column) == F.lit(value), "validity")


def rule_names(rules: Sequence[Rule]) -> list[str]:
    return [r.name for r in rules]


def check_unique_names(rules: Sequence[Rule]) -> None:
    names = rule_names(rules)
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"rule names must be unique, repeated: {dupes}")
    for n in names:
        if not n or "|" in n:
            raise ValueError(f"rule name {n!r} must be non-empty and free of '|'")
