"""Weighted rendezvous hashing of records over shards."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.llm.tables import free_name
from tollgate.sources.tables import read_table

#: Slots are numbered in this many hash ranges per shard, so no task numbers a whole shard.
SLOT_RANGES = 4096


def rendezvous_shard(key: Sequence[str], weights: Mapping[int, float]) -> Column:
    """The shard with the highest score for a record's key.

    Each shard draws a number from (0, 1) by hashing the key with the shard's
    id and scores ``weight / -ln(draw)``, so it wins a share of the keys equal to
    its share of the weights.  Adding a shard only moves the records it wins;
    removing one only moves the records it had.  Shards with no weight get
    nothing; ties go to the larger id.  A null in the key hashes like any value.
    """
    usable = {int(s): float(w) for s, w in weights.items() if w > 0}
    if not usable:
        raise ValueError("at least one shard needs a positive weight")
    scores = []
    for shard, weight in sorted(usable.items()):
        bits = F.shiftrightunsigned(F.xxhash64(*[F.col(k) for k in key], F.lit(shard)), 11)
        draw = (bits.cast("double") + 0.5) * F.lit(2.0**-53)
        scores.append(F.struct((F.lit(weight) / -F.log(draw)).alias("score"), F.lit(shard).alias("shard")))
    return F.array_max(F.array(*scores))["shard"]


def with_slots(records: DataFrame, key: Sequence[str], shard: str = "shard", slot: str = "slot") -> DataFrame:
    """``records`` with a place in their shard: 0, 1, 2 and so on without gaps.

    Records are numbered within hash ranges of the key, by key order; each
    range starts where the ones before it end.  The table of starts has at most
    ``SLOT_RANGES`` rows per shard, so it can be broadcast.  Equal keys share a
    range and follow each other in no set order.  Other columns stay as they are; one named ``slot`` is replaced.
    """
    place = F.pmod(F.xxhash64(*[F.col(k) for k in key], F.lit("slot")), F.lit(SLOT_RANGES))
    part, number, start = (free_name(records, name) for name in ("_range", "_number", "_start"))
    ranged = records.withColumn(part, place)
    sizes = ranged.groupBy(shard, part).agg(F.count(F.lit(1)).alias(start))
    before = F.sum(start).over(Window.partitionBy(shard).orderBy(part)) - F.col(start)
    order = Window.partitionBy(shard, part).orderBy(*key)
    return (
        ranged.withColumn(number, F.row_number().over(order))
        .join(F.broadcast(sizes.withColumn(start, before)), [shard, part])
        .withColumn(slot, (F.col(start) + F.col(number) - 1).cast("long"))
        .drop(part, number, start)
        .select(*records.columns, *([] if slot in records.columns else [slot]))
    )


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Every document's shard of ``shards`` equal ones, its slot there, and its shard if one more were added.

    A null text counts as empty (size 1, checksum 0).
    """
    weights = {s: 1.0 for s in range(shards)}
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(["doc_id"], weights).alias("shard"),
        rendezvous_shard(["doc_id"], weights | {shards: 1.0}).alias("grown_shard"),
    )
    return with_slots(docs, ["doc_id"]).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
