"""Rule-based validation: reasons, status, the approved/rejected split and metrics.

Everything here is a single projection or a single aggregate over the input,
so the counts for any number of rules cost one scan, and the split into
approved and rejected rows is exact: every row gets one status.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.functions.rules import Rule, check_unique_names

APPROVED = "APPROVED"
REJECTED = "REJECTED"
REASON = "dq_reject_reason"
STATUS = "dq_status"


def reject_reason(rules: Sequence[Rule]) -> Column:
    """Names of all violated rules joined by ``|`` in rule order, ``''`` if none.

    ``when`` without ``otherwise`` yields null for a passing (or null) check,
    and ``concat_ws`` skips nulls, so a clean row gets the empty string.
    """
    check_unique_names(rules)
    return F.concat_ws("|", *[F.when(r.violation, F.lit(r.name)) for r in rules])


def quality_status(reason: Column) -> Column:
    return F.when(F.length(reason) == 0, F.lit(APPROVED)).otherwise(F.lit(REJECTED))


def validate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Append ``dq_reject_reason`` and ``dq_status`` to every row."""
    return df.withColumn(REASON, reject_reason(rules)).withColumn(
        STATUS, quality_status(F.col(REASON))
    )


def approved_filter(rules: Sequence[Rule]) -> Column:
    """True for rows violating no rule.

    Written as a conjunction of negated checks so that the optimizer can push
    the null checks down to the Parquet scan.
    """
    return reduce(lambda a, b: a & b, [~r.flag() for r in rules])


def rejected_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.col(STATUS) == REJECTED)


def violation_rows(df: DataFrame, rules: Sequence[Rule], columns: Sequence[str]) -> DataFrame:
    """One row per (input row, violated rule), carrying ``columns`` and ``quality_rule``.

    Built as an ``explode`` of the array of violated names, so it is a narrow
    transformation: no shuffle, and clean rows produce nothing.
    """
    names = F.filter(
        F.array(*[F.when(r.violation, F.lit(r.name)) for r in rules]),
        lambda x: x.isNotNull(),
    )
    return df.select(*columns, F.explode(names).alias("quality_rule"))


def _rule_counts(rules: Sequence[Rule]) -> list[Column]:
    return [F.count_if(r.violation).alias(f"v{i}") for i, r in enumerate(rules)]


def _unpivot_counts(agg: DataFrame, rules: Sequence[Rule], keys: Sequence[str]) -> DataFrame:
    """Turn one wide row of rule counts (per key) into one row per rule."""
    pairs = F.array(
        *[
            F.struct(F.lit(i).alias("rule_order"), F.lit(r.name).alias("quality_rule"),
                     F.col(f"v{i}").alias("invalid_records"))
            for i, r in enumerate(rules)
        ]
    )
    return agg.select(*keys, "total_records", F.inline(pairs))


def ratio(numerator: Column, denominator: Column, empty_value: float | None = 0.0) -> Column:
    """Unrounded ``numerator / denominator``; ``empty_value`` when the denominator is 0."""
    r = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return r if empty_value is None else F.coalesce(r, F.lit(float(empty_value)))


def rule_metrics(
    df: DataFrame,
    rules: Sequence[Rule],
    by: Sequence[str] = (),
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Per rule (and per ``by`` group): violations, total rows and their ratio.

    One aggregate with a ``count_if`` per rule, partially aggregated on the
    map side, then unpivoted.  Rules without violations still get a row.
    Without ``by`` the global aggregate also yields a row for empty input.
    ``extra`` maps names to further aggregates computed in the same pass and
    repeated on every rule's row.
    """
    check_unique_names(rules)
    extra = dict(extra or {})
    extra_names = list(extra)
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_records"), *_rule_counts(rules), *[c.alias(n) for n, c in extra.items()]
    )
    out = _unpivot_counts(agg, rules, [*by, *extra_names])
    return out.select(
        *by,
        *extra_names,
        "rule_order",
        "quality_rule",
        F.col("invalid_records").cast("bigint").alias("invalid_records"),
        F.col("total_records").cast("bigint").alias("total_records"),
        ratio(F.col("invalid_records"), F.col("total_records")).alias("invalid_percentage"),
    )


def dq_metrics(df: DataFrame, rules: Sequence[Rule], run, target_table: str) -> DataFrame:
    """The stored metrics table: run columns, target table and one row per rule."""
    m = rule_metrics(df, rules)
    return m.orderBy("rule_order").select(
        F.lit(run.run_id).alias("quality_run_id"),
        run.time_column().alias("quality_timestamp"),
        F.lit(target_table).alias("target_table"),
        "quality_rule",
        "invalid_records",
        "total_records",
        "invalid_percentage",
    )


def quality_summary(validated: DataFrame) -> DataFrame:
    """Total, approved and rejected counts and rates (rates null for no rows)."""
    agg = validated.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col(STATUS) == APPROVED).alias("approved_records"),
        F.count_if(F.col(STATUS) == REJECTED).alias("rejected_records"),
    )
    return agg.select(
        "total_records",
        "approved_records",
        "rejected_records",
        ratio(F.col("approved_records"), F.col("total_records"), None).alias("approved_rate"),
        ratio(F.col("rejected_records"), F.col("total_records"), None).alias("rejected_rate"),
    )


def rank_rules(metrics: DataFrame) -> DataFrame:
    """Rules by violations, most first, ties by name; distinct ranks 1..n.

    The metrics table has one row per rule, so the global window is bounded
    by the number of rules, not by the data.
    """
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("invalid_records"), F.asc("quality_rule"))
    return metrics.select(
        F.row_number().over(w).cast("int").alias("rule_rank"),
        "quality_rule",
        "invalid_records",
        "invalid_percentage",
    ).orderBy("rule_rank")


def reason_combinations(rejected: DataFrame) -> DataFrame:
    """Rejected rows per exact combination of failed rules."""
    return rejected.groupBy(REASON).agg(F.count(F.lit(1)).alias("records")).select(
        REASON,
        (F.size(F.split(F.col(REASON), r"\|"))).cast("int").alias("rules_violated"),
        "records",
    )


def status_counts(validated: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Rows, approved and rejected counts per group."""
    return validated.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col(STATUS) == APPROVED).alias("approved_records"),
        F.count_if(F.col(STATUS) == REJECTED).alias("rejected_records"),
    )


def dimension_metrics(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per quality dimension: its rules, rows violating at least one of them, and their share.

    One aggregate over the input; dimensions come from the rules themselves.
    """
    dims: dict[str, list[Rule]] = {}
    for r in rules:
        dims.setdefault(r.dimension, []).append(r)
    order = list(dims)
    agg = df.agg(
        F.count(F.lit(1)).alias("total_records"),
        *[F.count_if(~approved_filter(rs)).alias(f"d{i}") for i, rs in enumerate(dims.values())],
    )
    pairs = F.array(
        *[
            F.struct(
                F.lit(d).alias("dimension"),
                F.lit(",".join(r.name for r in dims[d])).alias("rules"),
                F.col(f"d{i}").alias("invalid_records"),
            )
            for i, d in enumerate(order)
        ]
    )
    out = agg.select("total_records", F.inline(pairs))
    return out.select(
        "dimension", "rules",
        F.col("invalid_records").cast("bigint").alias("invalid_records"),
        F.col("total_records").cast("bigint").alias("total_records"),
        ratio(F.col("invalid_records"), F.col("total_records")).alias("invalid_percentage"),
    )
