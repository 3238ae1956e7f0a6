"""Order-dependent scans within a key, split so no key goes to one task whole.

A window ``PARTITION BY user ORDER BY ts`` sends all rows of a user to one
task, so one very active user (or a bot) becomes one huge task. Here each
key's rows are cut into consecutive buckets of the order (by default whole
hours of the event time):

1. rows are shuffled once, by (key, bucket), and scanned within each bucket
   by an ordinary window;
2. each (key, bucket) is summarised by an aggregation over that same
   partitioning (no further shuffle of rows);
3. a window over the small summaries, partitioned by key, carries state
   from bucket to bucket;
4. the summaries are joined back on (key, bucket); the rows are already
   partitioned that way, so only the summaries move.

The largest unit of work is one key's rows within one bucket. Keys and the
order column must not be NULL; callers filter them. The bucket expression
must be non-decreasing in the order (e.g. ``ts div 3_600_000`` by ts).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def ts_bucket(ts: str | Column = "ts", width_ms: int = HOUR_MS) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.call_function("div", c, F.lit(width_ms))


def with_previous(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                  bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + v`` for each ``v`` in ``values``: the previous row's value.

    The previous row is the one before in ``order`` within the same ``keys``;
    the first row of a key gets NULLs. Rows equal in ``order`` keep an
    arbitrary but consistent order among themselves.
    """
    part = keys + ["_bucket"]
    w = Window.partitionBy(*part).orderBy(*order)
    local = (df.withColumn("_bucket", bucket)
             .select(*df.columns, "_bucket", F.row_number().over(w).alias("_rn"),
                     *[F.lag(v).over(w).alias(f"_lag_{v}") for v in values]))
    # last row of every (key, bucket), then the last row of the bucket before
    last = (local.groupBy(*part)
            .agg(F.max(F.struct(*[F.col(o) for o in order],
                                *[F.col(v).alias(f"_v_{v}") for v in values])).alias("_last")))
    carry = last.select(*part, F.lag("_last").over(
        Window.partitionBy(*keys).orderBy("_bucket")).alias("_before"))
    joined = local.join(carry, part, "left")
    return joined.select(
        *df.columns,
        *[F.when(F.col("_rn") == 1, F.col("_before")[f"_v_{v}"])
          .otherwise(F.col(f"_lag_{v}")).alias(prefix + v) for v in values])


def with_gap_session(df: DataFrame, keys: list[str], ts: str, gap: int, bucket: Column,
                     name: str = "session") -> DataFrame:
    """Number each key's sessions: a new one starts after a gap above ``gap``.

    Rows of a key ordered by ``ts`` belong to one session while each row is
    at most ``gap`` after the one before. ``name`` is a session number,
    increasing with time within the key.
    """
    part = keys + ["_bucket"]
    w = Window.partitionBy(*part).orderBy(ts)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag(ts).over(w)
    local = (df.withColumn("_bucket", bucket)
             .withColumn("_inner", F.when(prev.isNotNull() & (F.col(ts) - prev > gap), 1)
                         .otherwise(0)))
    local = local.withColumn("_inner_run", F.sum("_inner").over(running))
    summary = local.groupBy(*part).agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"),
                                       F.sum("_inner").alias("_inner_total"))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    before = F.lag("_last").over(wb)
    carry = (summary
             .withColumn("_opens", F.when(before.isNull() | (F.col("_first") - before > gap), 1)
                         .otherwise(0))
             .withColumn("_total", F.col("_opens") + F.col("_inner_total"))
             .withColumn("_offset", F.coalesce(F.sum("_total").over(
                 wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .select(*part, "_opens", "_offset"))
    joined = local.join(carry, part, "left")
    return joined.select(*df.columns, (F.col("_offset") + F.col("_opens")
                                       + F.col("_inner_run")).alias(name))
