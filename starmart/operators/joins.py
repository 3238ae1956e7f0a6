"""Equi-joins of a large table against a lookup table, safe under skew.

A lookup side is broadcast only after its row count is checked against a
bound. Beyond that bound both sides are shuffled on the key; keys of the
large side that are hot (estimated from a sample) are salted: their rows are
spread over several buckets by their position in the input (so even
identical rows spread) and the lookup rows of those keys are copied into
every bucket. No row is dropped or sampled away; sampling only decides which
keys get salted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
DEFAULT_MAX_BROADCAST_BYTES = 128 * 1024 * 1024


def _row_bytes(df: DataFrame) -> Column:
    sizes = [F.coalesce(F.octet_length(F.col(f.name)), F.lit(0))
             if isinstance(f.dataType, T.StringType) else F.lit(8)
             for f in df.schema.fields]
    return reduce(lambda a, b: a + b, sizes, F.lit(16))


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                   max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows totalling ``max_bytes``.

    Every task adds up its own rows, so the check moves one row per task.
    """
    n, size = df.agg(F.count(F.lit(1)), F.sum(_row_bytes(df))).first()
    return n <= max_rows and (size or 0) <= max_bytes


def _cond(left_keys: list[str], right_keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b,
                  [F.col(lk) == F.col(rk) for lk, rk in zip(left_keys, right_keys)])


def hot_keys(df: DataFrame, keys: list[str], *, rows_per_task: int,
             sample_fraction: float, seed: int = 7) -> DataFrame:
    """Keys of ``df`` estimated to hold more than ``rows_per_task`` rows.

    Returns ``keys`` plus ``_buckets``, the number of salt buckets to spread
    each hot key over. A key needs at least ``rows_per_task *
    sample_fraction`` sampled rows to qualify, so there are at most
    ``rows(df) / rows_per_task`` hot keys: the result is small by
    construction and can be broadcast.
    """
    min_sampled = max(1, int(rows_per_task * sample_fraction))
    return (df.select(*keys)
            .where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
            .sample(fraction=sample_fraction, seed=seed)
            .groupBy(*keys).count()
            .where(F.col("count") >= min_sampled)
            .select(*keys, F.ceil(F.col("count") / F.lit(min_sampled))
                    .cast("int").alias("_buckets")))


def lookup_join(left: DataFrame, right: DataFrame, left_keys: list[str],
                right_keys: list[str], how: str = "left", *,
                max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
                rows_per_task: int = 2_000_000, sample_fraction: float = 0.01
                ) -> DataFrame:
    """Join ``left`` (large) to ``right`` (lookup) on equal keys.

    Column names of the two sides must be disjoint. NULL keys never match.
    ``how`` is ``left`` or ``inner``. The right side is broadcast when it has
    at most ``max_broadcast_rows`` rows and ``max_broadcast_bytes`` bytes
    (string bytes plus a fixed width per other value); otherwise hot left
    keys are salted
    so no task receives more than about ``rows_per_task`` rows of one key.
    """
    if how not in ("left", "inner"):
        raise ValueError("lookup_join supports 'left' and 'inner'")
    if fits_broadcast(right, max_broadcast_rows, max_broadcast_bytes):
        return left.join(F.broadcast(right), _cond(left_keys, right_keys), how)

    hot = hot_keys(left, left_keys, rows_per_task=rows_per_task,
                   sample_fraction=sample_fraction)
    position = F.monotonically_increasing_id()
    salted_left = (left.join(F.broadcast(hot), left_keys, "left")
                   .withColumn("_salt", F.when(F.col("_buckets").isNull(), F.lit(0))
                               .otherwise(F.pmod(position, F.col("_buckets")).cast("int")))
                   .drop("_buckets"))
    hot_r = hot.select(*[F.col(lk).alias(rk) for lk, rk in zip(left_keys, right_keys)],
                       "_buckets")
    salted_right = (right.join(F.broadcast(hot_r), right_keys, "left")
                    .withColumn("_rsalt", F.explode(F.sequence(
                        F.lit(0), F.coalesce(F.col("_buckets"), F.lit(1)) - 1)))
                    .drop("_buckets"))
    cond = _cond(left_keys, right_keys) & (F.col("_salt") == F.col("_rsalt"))
    return salted_left.join(salted_right, cond, how).drop("_salt", "_rsalt")
