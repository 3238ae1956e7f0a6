"""PageRank of a weighted directed graph, iterated as DataFrame joins.

Nodes are bigint ids, so each iteration joins and shuffles numbers only.
Edges are kept partitioned by source; ranks are partitioned the same way, so
each step joins without moving the edges again. The rank mass of dangling
nodes (no out-edges) is spread evenly. Each iteration's ranks are cached, and
every few iterations checkpointed to the shared checkpoint folder, which cuts
the lineage: a lost executor costs at most a few iterations of recomputation.
Iteration stops when no rank moves by more than ``tolerance`` relative to its
value.

Groups of nodes that no edge leaves approach their final mass slowest: what is
missing shrinks only by the damping factor in a step. As that factor is known,
one step early on goes straight to the limit of this part of the ranks. The
iterations after it are plain again, and so is the test that ends them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import work_dir

log = logging.getLogger(__name__)


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85,
             tolerance: float = 1e-4, max_iterations: int = 300,
             checkpoint_every: int = 5, leap_after: int = 8) -> DataFrame:
    """Stationary ``rank`` of every node ``id``; ranks sum to 1.

    ``nodes`` holds each ``id`` once; ``edges`` holds ``src``, ``dst`` and a
    weight ``w``, each pair once. With the default tolerance the result is
    within about 0.06% of the fixed point (the remaining error is about
    tolerance * damping / (1 - damping)).
    """
    spark = nodes.sparkSession
    work_dir(spark)  # make sure a checkpoint folder is set
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("rank"))
    # the same partition count as the per-iteration aggregation, so ranks,
    # edges and contributions line up without another shuffle
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out_edges = edges.select("src", "dst", "w").repartition(parts, "src").checkpoint()
    out = out_edges.groupBy("src").agg(F.sum("w").alias("out"))
    start = F.lit(1.0 / n)
    ranks = (nodes.select(F.col("id").alias("src")).repartition(parts, "src").join(out, "src", "left")
             .select("src", "out", start.alias("rank"), start.alias("_old"), start.alias("_older")).checkpoint())
    dangling = F.sum(F.when(F.col("out").isNull(), F.col("rank")))
    dangling_mass = ranks.agg(dangling).first()[0] or 0.0
    base = (1.0 - damping) / n
    held = ranks
    for i in range(1, max_iterations + 1):
        contrib = (out_edges.join(ranks.select("src", (F.col("rank") / F.col("out")).alias("_share")), "src")
                   .groupBy(F.col("dst").alias("src"))
                   .agg(F.sum(F.col("w") * F.col("_share")).alias("_in")))
        new_rank = F.lit(base) + F.lit(damping) * (
            F.coalesce("_in", F.lit(0.0)) + F.lit(dangling_mass / n))
        step = (ranks.join(contrib, "src", "left")
                .select("src", "out", new_rank.alias("rank"), F.col("rank").alias("_old"),
                        F.col("_old").alias("_older"))
                .persist())
        # two steps shrink the slow part by damping ** 2, also where it swings to and fro
        leap = F.greatest(F.lit(base), (F.col("rank") - damping ** 2 * F.col("_older")) / (1 - damping ** 2))
        moved, dangling_mass, leap_sum, leap_dangling = step.agg(
            F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank")), dangling,
            F.sum(leap), F.sum(F.when(F.col("out").isNull(), leap))).first()
        ranks, done = step, moved is not None and moved < tolerance
        if i == leap_after and not done:
            ranks = step.withColumn("rank", leap / leap_sum)
            dangling_mass = (leap_dangling or 0.0) / leap_sum
        if i % checkpoint_every == 0:
            ranks = ranks.checkpoint()
            step.unpersist()
        # what was cached is the step, not a projection of it
        held.unpersist()
        held = step
        dangling_mass = dangling_mass or 0.0
        if done:
            break
    else:
        held.unpersist()
        raise RuntimeError(f"ranks still move after {max_iterations} iterations")
    log.info("pagerank of %d nodes: %d iterations", n, i)
    ranks = ranks.select(F.col("src").alias("id"), "rank").checkpoint()
    held.unpersist()
    return ranks
