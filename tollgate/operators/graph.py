"""Damped random-walk ranking (PageRank) over a weighted edge DataFrame.

The power iteration stays in Spark: each step joins the rank vector to the
normalised edges and sums contributions per target node.  Steps are chained
in blocks; after each block the ranks are written with ``checkpoint()`` to the
shared checkpoint folder, which cuts the lineage and makes the block
restartable if an executor is lost, and one small aggregate measures the
change since the previous block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.session import checkpointed

#: Up to this many nodes the ranks are broadcast into the edge join; more are joined by a shuffle.
BROADCAST_NODES = 200_000


class NotConvergedError(RuntimeError):
    """The ranks still changed by more than the tolerance after the last step."""


def flow_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-12,
    max_iter: int = 400,
    block: int = 10,
    broadcast_nodes: int = BROADCAST_NODES,
) -> DataFrame:
    """Rank per node for edges ``(src, dst, weight)``.

    Solves ``r(v) = (1 - d) / N + d * (sum_u r(u) w(u, v) / W(u) + D / N)``
    where ``W(u)`` is ``u``'s outgoing weight and ``D`` the rank held by nodes
    without outgoing weight.  ``D`` only adds the same amount to every node's base, so
    the steps leave it out and the ranks are scaled to sum to 1 at the end.
    Iterates until the relative L1 change over a block falls below ``tol``;
    raises :class:`NotConvergedError` after ``max_iter`` steps.  Returns ``(node, rank)``.
    """
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("W")).where("W > 0")
    ids = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    # Normalised edges, and a row of no weight per node so that every node keeps its base.
    trans = checkpointed(
        edges.join(out_w, "src")
        .select("src", "dst", (F.col("weight") / F.col("W")).alias("p"))
        .unionByName(ids.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p")))
    )
    ranks = trans.where("src = dst").select(F.col("src").alias("node")).distinct().select("node", F.lit(1.0).alias("rank"))
    few = ranks.limit(broadcast_nodes + 1).count() <= broadcast_nodes
    for _ in range(0, max_iter, block):
        previous = ranks
        for _ in range(block):
            source = ranks.select(F.col("node").alias("src"), F.col("rank").alias("r"))
            flow = trans.join(F.broadcast(source) if few else source, "src").groupBy(F.col("dst").alias("node"))
            ranks = flow.agg((F.lit(1.0) + F.lit(damping) * F.sum(F.col("r") * F.col("p"))).alias("rank"))
        ranks = checkpointed(ranks)
        both = ranks.join(previous.select("node", F.col("rank").alias("old")), "node")
        change, total = both.agg(F.sum(F.abs(F.col("rank") - F.col("old"))), F.sum("rank")).first()
        if change is None or change < tol * total:
            return ranks.select("node", (F.col("rank") / F.lit(total or 1.0)).alias("rank"))
    raise NotConvergedError(f"the ranks still change by {change / total:.1e} after {max_iter} steps")
