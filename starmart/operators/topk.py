"""Top-k overall and per group.

The overall form plans as a single ``TakeOrderedAndProject`` (each task keeps
its own k best rows). The per-group form is a ``row_number`` filter that
Spark turns into a partial per-group limit before the shuffle, so a group
never ships more than k rows from a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` (which must be total)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, groups: list[str], k: int,
                    order: list[Column], rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group, numbered without gaps or ties."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(rank, F.row_number().over(w))
            .where(F.col(rank) <= k)
            .withColumn(rank, F.col(rank).cast("int")))
