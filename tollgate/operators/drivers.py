"""Which values, alone or together, go with unusually many flagged rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.session import checkpointed


def flag_drivers(
    rows: DataFrame, attributes: Sequence[str], flag: str, size: int = 3, least_rows: int = 30, least_share: float = 0.01, lift: float = 2.0
) -> DataFrame:
    """Combinations of up to ``size`` attribute values whose rows are flagged at least ``lift`` times as often as all rows.

    They have at least ``least_rows`` flagged rows and ``least_share`` of all flagged ones, and a higher rate than every
    combination left when some of their attributes are dropped.  Null is a value like any other.

    Rows are first counted per distinct set of values.  A combination can only be frequent among the flagged rows if each of its
    values is, and of those there are at most ``1 / least_share`` an attribute; others are never combined.
    """
    flagged = F.sum(F.col(flag).cast("long"))
    counts = checkpointed(rows.groupBy(*attributes).agg(F.count(F.lit(1)).alias("records"), flagged.alias("hits")))
    total = counts.agg(F.sum("records").alias("records"), F.sum("hits").alias("hits")).first()
    needed = max(least_rows, least_share * (total["hits"] or 0))

    def frequent(name: str):
        values = [r[0] for r in counts.groupBy(name).agg(F.sum("hits").alias("hits")).where(F.col("hits") >= needed).select(name).collect()]
        return reduce(lambda a, b: a | b, [F.col(name).eqNullSafe(F.lit(v)) for v in values], F.lit(False))

    sets = [s for k in range(1, size + 1) for s in combinations(attributes, k)]
    types = dict(counts.dtypes)

    def fixed(names: Sequence[str], source: str = "") -> Column:
        values = [(F.col(source + a) if a in names else F.lit(None).cast(types[a])).alias(a) for a in attributes]
        return F.struct(F.lit("|".join(names)).alias("attributes"), *values)

    marked = counts.withColumns({f"{a}_is_frequent": frequent(a) for a in attributes})
    tried = [F.when(reduce(lambda a, b: a & b, [F.col(f"{a}_is_frequent") for a in s]), fixed(s)) for s in sets]
    found = (
        marked.select("records", "hits", F.explode(F.array_compact(F.array(*tried))).alias("c"))
        .groupBy("c").agg(F.sum("records").alias("records"), F.sum("hits").alias("hits")).where(F.col("hits") >= needed)
        .withColumn("rate", F.col("hits") / F.col("records"))
    )
    found = checkpointed(found)
    parts = reduce(
        lambda other, s: F.when(F.col("c.attributes") == "|".join(s), F.array(*[fixed(p, "c.") for k in range(1, len(s)) for p in combinations(s, k)])).otherwise(other),
        [s for s in sets if len(s) > 1], F.array().cast(f"array<{found.schema['c'].dataType.simpleString()}>"),
    )
    # A part has all rows of the whole, so it is frequent too and has a rate of its own here.
    outdone = (
        found.select("c", "rate", F.explode(parts).alias("part"))
        .join(found.select(F.col("c").alias("part"), F.col("rate").alias("part_rate")), "part").where("part_rate >= rate").select("c").distinct()
    )
    least = lift * (total["hits"] or 0) / (total["records"] or 1)
    return found.where(F.col("rate") >= least).join(outdone, "c", "left_anti").select(
        "c.*", "records", F.col("hits").alias("rejected_records"), F.col("rate").alias("rejected_rate")
    )
