"""Connected components of a graph kept as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import fits_broadcast
from starmart.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` of every linked node; nodes share a root if they are connected.

    ``links`` has two columns of node keys of one type, in any direction,
    repeats allowed. In each step every node joins whichever of its
    neighbours and itself comes first in an order drawn anew for the step,
    and links between nodes that joined the same one vanish. A fixed share of
    the nodes is expected to vanish each time, so the number of steps grows
    with the logarithm of their number, however long the chains. Links and
    roots are checkpointed after each step. The root is the smallest key of
    its component.
    """
    work_dir(links.sparkSession)  # make sure a checkpoint folder is set
    a, b = links.columns
    both = links.union(links.select(b, a)).toDF("u", "v").where("u is not null and v is not null")
    roots = both.select("u").distinct().select(F.col("u").alias("node"), F.col("u").alias("root")).checkpoint()
    both, step = both.where("u != v").distinct().checkpoint(), 0
    while not both.isEmpty():
        place = lambda node: F.struct(F.xxhash64(F.lit(step), node).alias("h"), F.col(node).alias("node"))
        first = both.groupBy("u").agg(F.least(F.min(place("v")), place("u"))["node"].alias("to")).checkpoint()
        small = F.broadcast(first) if fits_broadcast(first) else first
        end = lambda name: small.select(F.col("u").alias(name), F.col("to").alias(f"{name}_to"))
        roots = (roots.join(end("root"), "root", "left")
                 .select("node", F.coalesce("root_to", "root").alias("root")).checkpoint())
        both = (both.join(end("u"), "u").join(end("v"), "v").where("u_to != v_to")
                .select(F.col("u_to").alias("u"), F.col("v_to").alias("v")).distinct().checkpoint())
        step += 1
    least = roots.groupBy("root").agg(F.min("node").alias("least"))
    return roots.join(least, "root").select("node", F.col("least").alias("root"))
