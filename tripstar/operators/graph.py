"""PageRank of taxi zones over the directed zone-to-zone trip graph.

Nodes are every zone seen as a pickup or a dropoff; edges are pickup-to-
dropoff zone pairs weighted by trip counts.  One aggregation with map-side
combining reduces the trips to (pickup, dropoff) pairs, so the iterations
never touch the trips again.  Each iteration joins the current ranks to the
edges, sends rank along edges in proportion to their weight and sums the
contributions per destination; rank held by zones without outgoing trips is
spread evenly.  Iteration stops when the ranks no longer change (L1 distance
below ``TOLERANCE``), which reaches the unique fixed point to double
precision.  Lineage is cut every few iterations with ``checkpoint()`` in the
session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85
TOLERANCE = 1e-13
MAX_ITERATIONS = 500
CHECKPOINT_EVERY = 5
# The rank table has one row per zone; it is broadcast only below this size.
BROADCAST_NODES = 1_000_000


def zone_pairs(trips: DataFrame) -> DataFrame:
    """(src, dst, weight): trips per pickup and dropoff zone, NULL zones kept."""
    return trips.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )


def zone_edges(trips: DataFrame) -> DataFrame:
    """(src, dst, weight): trips from each pickup zone to each dropoff zone."""
    return zone_pairs(trips).where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def zone_pagerank(
    trips: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """One row per zone seen in any trip: ``zone`` and its PageRank ``rank`` (ranks sum to 1)."""
    pairs = zone_pairs(trips).checkpoint()
    edges = pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    norm = edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p")).checkpoint()
    zones = (
        pairs.select(F.col("src").alias("node"))
        .union(pairs.select(F.col("dst").alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )
    senders = out_weight.select(F.col("src").alias("node"), F.lit(False).alias("dangling"))
    nodes = (
        zones.join(senders, "node", "left")
        .select("node", F.coalesce("dangling", F.lit(True)).alias("dangling"))
        .checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").cast("int").alias("zone"), F.lit(0.0).alias("rank"))
    small = n <= BROADCAST_NODES

    def _b(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    ranks = nodes.withColumn("rank", F.lit(1.0 / n)).persist()
    dangling = ranks.where("dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for i in range(max_iterations):
        contrib = (
            norm.join(_b(ranks.select(F.col("node").alias("src"), "rank")), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("p") * F.col("rank")).alias("incoming"))
        )
        new = nodes.join(_b(contrib), "node", "left").select(
            "node",
            "dangling",
            (
                F.lit((1.0 - damping) / n)
                + F.lit(damping) * (F.coalesce(F.col("incoming"), F.lit(0.0)) + F.lit(dangling / n))
            ).alias("rank"),
        )
        new = (new.checkpoint() if (i + 1) % CHECKPOINT_EVERY == 0 else new).persist()
        # One small job per iteration: the change since the last step and the next dangling mass.
        delta, dangling = (
            new.join(_b(ranks.select("node", F.col("rank").alias("old"))), "node")
            .agg(
                F.sum(F.abs(F.col("rank") - F.col("old"))),
                F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)),
            )
            .first()
        )
        ranks.unpersist()
        ranks = new
        if delta < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change by {delta} after {max_iterations} steps")
    return ranks.select(F.col("node").cast("int").alias("zone"), F.col("rank").cast("double").alias("rank"))
