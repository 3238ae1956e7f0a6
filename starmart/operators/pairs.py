"""Exact top-n co-occurring item pairs, without enumerating every pair.

Counting all pairs of items inside every basket is quadratic in the basket
size. The top n pairs are found exactly with the a-priori bound instead:

1. each item's support (baskets holding it) is counted;
2. pairs among the ``probe_items`` best-supported items are counted; the
   n-th best of those counts, L, is a lower bound of the final n-th count;
3. a pair can reach L only if both items have support >= L, so baskets are
   reduced to those frequent items, and only their pairs are counted; when
   the frequent items all lie in the probe, step 2 already counted them.

Each basket is first reduced to distinct items, so a basket contributes at
most (frequent items in it)^2 / 2 pairs however many rows it had.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.topk import top_k
from starmart.session import work_dir


def _pairs(baskets: DataFrame, basket: list[str], item: list[str]) -> DataFrame:
    """Count, per unordered item pair (a < b), the baskets holding both."""
    a = baskets.select(*[F.col(c).alias(f"_a_{c}") for c in basket],
                       *[F.col(c).alias(f"{c}_a") for c in item])
    b = baskets.select(*[F.col(c).alias(f"_b_{c}") for c in basket],
                       *[F.col(c).alias(f"{c}_b") for c in item])
    same = reduce(lambda x, y: x & y, [F.col(f"_a_{c}") == F.col(f"_b_{c}") for c in basket])
    before = F.struct(*[F.col(f"{c}_a") for c in item]) < F.struct(
        *[F.col(f"{c}_b") for c in item])
    return (a.join(b, same & before, "inner")
            .groupBy(*[f"{c}_a" for c in item], *[f"{c}_b" for c in item])
            .agg(F.count(F.lit(1)).alias("baskets")))


def top_pairs(rows: DataFrame, basket: list[str], item: list[str], n: int = 20,
              probe_items: int = 64, count_name: str = "baskets") -> DataFrame:
    """The ``n`` item pairs found together in the most baskets, exactly.

    ``rows`` has one row per (basket, item) occurrence, repeats allowed.
    Pairs are written item a before item b in ascending item order; ties
    are broken by the item columns ascending. Item columns must not be NULL.
    """
    work_dir(rows.sparkSession)  # make sure a checkpoint folder is set
    order: list[Column] = [F.desc("baskets")] + [F.asc(f"{c}_{s}") for s in "ab" for c in item]
    baskets = rows.select(*basket, *item).distinct()
    support = baskets.groupBy(*item).agg(F.count(F.lit(1)).alias("_support"))
    probe = top_k(support, probe_items, [F.desc("_support")] + [F.asc(c) for c in item])
    # at most probe_items^2 / 2 rows: stored once, read twice
    probe_pairs = _pairs(baskets.join(probe.select(*item), item, "left_semi"),
                         basket, item).checkpoint()
    nth = (probe_pairs.orderBy(F.desc("baskets")).select("baskets")
           .limit(n).agg(F.min("baskets"), F.count(F.lit(1))).first())
    bound = int(nth[0]) if nth[1] == n else 1
    frequent = support.where(F.col("_support") >= bound).select(*item)
    if frequent.count() <= probe_items:
        # the frequent items are the best-supported ones, so all lie in the
        # probe, whose pair counts are then already complete
        pairs = probe_pairs
    else:
        pairs = _pairs(baskets.join(frequent, item, "left_semi"), basket, item)
    return top_k(pairs, n, order).withColumnRenamed("baskets", count_name)
