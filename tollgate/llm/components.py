"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.session import checkpointed


def _towards_smallest(links: DataFrame) -> DataFrame:
    """One round: larger neighbours, then smaller ones, are linked to the smallest neighbour instead."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = larger.groupBy("a").agg(F.min("b").alias("m"))
    smaller = larger.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
    return smaller.select("l.a", "l.b").where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``) that isn't the smallest itself.

    Links are redirected until every node hangs on its component's smallest one.  The number of rounds grows with the
    logarithm of the longest chain.  Each round only groups and joins rows of two numbers, so a node
    with very many links is combined before the shuffle or split by adaptive execution.
    """
    links = checkpointed(links.where("a <> b").select("a", "b").distinct())
    before = None
    while True:
        state = tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        links = checkpointed(_towards_smallest(links))
