"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.scratch import Scratch

#: Up to so many links, the smallest neighbours (16 bytes for each node, two nodes
#: for each link) are broadcast; beyond, they are joined by a shuffle.
BROADCAST_LINKS = 1_000_000


def connected_components(edges: DataFrame, scratch: Scratch, label: str) -> DataFrame:
    """Smallest reachable node of every node that reaches a smaller one.

    ``edges`` has two columns of node ids, in any direction, repeats allowed.
    Returns ``node``, ``root``; a node that is missing is its own root. Every
    step links each node's neighbours to the smallest of them (first those
    that are larger than the node, then those that are smaller), which needs
    a number of steps that grows with the logarithm of the longest path. Each
    step is a written table; the last one is the result.
    """
    a, b = edges.columns

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    links = scratch.keep(edges.where(F.col(a) != F.col(b))
                         .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(),
                         f"{label}-0")
    before, now, step = None, state(links), 0
    while now != before:
        small = F.broadcast if now[0] <= BROADCAST_LINKS else lambda t: t
        # every larger neighbour, and the node itself, moves to the smallest neighbour
        both = links.union(links.select("v", "u"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        up = (both.where("v > u").join(small(low), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
              .union(low.where("m < u").select("u", "m")))
        # then every smaller neighbour, and the node itself, moves to the smallest one
        low = up.groupBy("u").agg(F.min("v").alias("m"))
        down = (up.join(small(low), "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                .union(low.select("u", "m")).distinct())
        step += 1
        links = scratch.keep(down, f"{label}-{step}")
        before, now = now, state(links)
        scratch.drop(f"{label}-{step - 1}")
    return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
