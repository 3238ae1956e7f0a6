"""Each user's items with the largest factor products, without trying every pair.

A product of two factors is at most the product of their lengths, so items
are taken by falling length, in blocks. All users meet the first block. A user
goes on only to blocks whose longest item could still reach the user's
``k``-th best product; few do. The result is that of trying every pair.

Lengths say little when factors point mostly one way. So they are measured
after a change of coordinates that leaves every product as it is and brings
the spread of the users' and the items' directions closer together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import with_dense_key

#: Products are rounded to floats; lengths allow for that.
_ROUNDING = 1 + 1e-5
_FOUND = "user int, item int, score float"


def _coordinates(users: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Matrices for the users' and the items' factors; each is the other's inverse."""
    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                factors = np.stack(batch["features"]).astype(float)
                total = total + factors.T @ factors
        if np.ndim(total):
            yield pd.DataFrame({"moment": [total.ravel()]})

    sums = users.select("features").mapInPandas(moments, "moment array<double>").collect()
    total = np.sum([row["moment"] for row in sums], axis=0)
    rank = int(len(total) ** 0.5)
    spread, axes = np.linalg.eigh(total.reshape(rank, rank))
    spread = np.maximum(spread, max(spread.max(), 1e-30) * 1e-9) ** 0.25
    return (axes / spread) @ axes.T, (axes * spread) @ axes.T


def _length(matrix: np.ndarray) -> Column:
    """The length of ``features`` after ``matrix``."""
    parts = [F.aggregate(F.zip_with("features", F.lit([float(v) for v in column]), lambda x, m: x * m),
                         F.lit(0.0), lambda a, b: a + b) for column in matrix.T]
    return F.sqrt(sum((p * p for p in parts), F.lit(0.0)))


def _best(users: pd.DataFrame, ids: np.ndarray, factors: np.ndarray, k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` best of a block's items for each user, ties to the smaller id, without those in ``skip``."""
    for start in range(0, len(users), 500):
        some = users.iloc[start:start + 500]
        scores = (np.stack(some["features"]).astype(float) @ factors.T).astype("float32")
        for row, skip in zip(scores, some["skip"]):
            if skip is not None:
                row[skip] = -np.inf
        least = -np.partition(-scores, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        who, what = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        order = np.lexsort((ids[what], -scores[who, what], who))
        who, what = who[order], what[order]
        first = np.arange(len(who)) - np.searchsorted(who, who) < k
        who, what = who[first], what[first]
        yield pd.DataFrame({"user": some["user"].to_numpy()[who], "item": ids[what], "score": scores[who, what]})


def largest_products(users: DataFrame, items: DataFrame, excluded: DataFrame, k: int,
                     block_size: int = 4096, users_per_task: int = 10_000) -> DataFrame:
    """``(user, item, score)`` with at least each user's ``k`` best items that are not ``excluded``.

    ``users`` and ``items`` hold ``id`` and ``features``, ``excluded`` holds
    pairs ``(user, item)``. Further rows may follow for a user, from blocks
    searched beyond the first.
    """
    for_users, for_items = _coordinates(users)
    placed = with_dense_key(items.select(F.col("id").alias("item"), "features", (-_length(for_items)).alias("_short")),
                            "place", ["_short", "item"])
    placed = placed.select("item", "features", (-F.col("_short")).alias("length"),
                           F.expr(f"place div {block_size}").alias("block"), (F.col("place") % block_size).alias("at"))
    placed = placed.checkpoint()
    skipped = (excluded.join(placed.select("item", "block", "at"), "item")
               .groupBy("user", "block").agg(F.collect_list("at").alias("skip")))
    users = users.select(F.col("id").alias("user"), "features", _length(for_users).alias("length"))

    head = placed.where("block = 0").orderBy("at").toPandas()
    ids, factors = head["item"].to_numpy(), np.stack(head["features"]).astype(float)

    def first_block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from _best(batch, ids, factors, k)

    found = (users.join(skipped.where("block = 0").drop("block"), "user", "left")
             .select("user", "features", "skip").mapInPandas(first_block, _FOUND).checkpoint())
    blocks = placed.where("block > 0").groupBy("block").agg(F.max("length").alias("longest"))
    longest = blocks.agg(F.max("longest")).first()[0]
    if longest is None:
        return found

    least = found.groupBy("user").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    reaches = lambda length: F.col("least").isNull() | (F.col("length") * length * _ROUNDING >= F.col("least"))
    searching = users.join(least, "user", "left").where(reaches(F.lit(longest))).checkpoint()
    groups = searching.count() // users_per_task + 1
    wanted = (searching.join(F.broadcast(blocks), reaches(F.col("longest")))
              .join(skipped, ["user", "block"], "left")
              .select("user", "features", "skip", F.col("block").alias("of"), F.pmod("user", F.lit(groups)).alias("part")))
    offered = placed.select("item", "features", "at", "block", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"))

    def one_block(some: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(some):
            return pd.DataFrame({"user": [], "item": [], "score": []})
        block = block.sort_values("at")
        return pd.concat(_best(some, block["item"].to_numpy(), np.stack(block["features"]).astype(float), k))

    more = wanted.groupBy("of", "part").cogroup(offered.groupBy("block", "part")).applyInPandas(one_block, _FOUND)
    return found.union(more)
