"""Preference pairs: one prompt and two completions from a chosen and a rejected conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is written out. What it says stands between the two.
OPENING = "<|{role}|>\n"
CLOSING = "<|end|>\n"
#: The role whose turns a model learns to write.
LEARNED = "assistant"


def conversation_turns(rows: DataFrame, name: str) -> DataFrame:
    """One row per conversation with its turns in order.

    Turns with equal numbers are ordered by role and text, repeated turns count once, and a null role or text is empty.
    """
    said = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.groupBy("conv_id").agg(F.array_sort(F.collect_set(said)).alias(name))


def common_turns(a: Column, b: Column) -> Column:
    """How many turns two conversations have in common from the start, by role and text."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce((x["role"] == y["role"]) & (x["text"] == y["text"]), F.lit(False)))
    differs = F.array_position(same, False)
    return F.when(differs > 0, differs - 1).otherwise(F.size(same)).cast("int")


def _opening(role: Column) -> Column:
    before, after = OPENING.split("{role}")
    return F.concat(F.lit(before), role, F.lit(after))


def rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t["role"]), t["text"], F.lit(CLOSING))), "")


def learned_spans(turns: Column) -> Column:
    """Half-open character ranges of the rendered turns that count in training: what the assistant says, with its end mark."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.char_length(_opening(turn["role"]))
        end = begin + F.char_length(turn["text"]) + len(CLOSING)
        span = F.struct(begin.alias("start"), end.alias("end"))
        spans = F.when(turn["role"] == LEARNED, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state["spans"])


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One training row per conversation that has both a chosen and a rejected version.

    Both tables hold turns (``conv_id``, ``turn``, ``role``, ``text``).  The turns that both versions start with are
    rendered once, as ``prompt``.  What follows in each is its completion, with the character ranges (``chosen_spans``,
    ``rejected_spans``) on which a model is trained; all else is masked.  Pairs are left out if the versions are equal, if either has no
    assistant turn left to learn, or if the id is null.  A version that only goes on further than the other has nothing to compare and is left out too.
    """
    both = conversation_turns(chosen, "chosen").join(conversation_turns(rejected, "rejected"), "conv_id")
    both = both.withColumn("common", common_turns(F.col("chosen"), F.col("rejected")))
    rest = {name: F.slice(name, F.col("common") + 1, F.greatest(F.size(name), F.lit(1))) for name in ("chosen", "rejected")}
    parted = both.select("conv_id", F.slice("chosen", F.lit(1), F.col("common")).alias("shared"), *[r.alias(n) for n, r in rest.items()])
    pairs = parted.select(
        "conv_id",
        F.size("shared").alias("prompt_turns"),
        rendered(F.col("shared")).alias("prompt"),
        rendered(F.col("chosen")).alias("chosen"),
        learned_spans(F.col("chosen")).alias("chosen_spans"),
        rendered(F.col("rejected")).alias("rejected"),
        learned_spans(F.col("rejected")).alias("rejected_spans"),
    )
    return pairs.where((F.size("chosen_spans") > 0) & (F.size("rejected_spans") > 0))
