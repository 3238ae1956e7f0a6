"""Approximate answers that stay cheap at any scale.

* distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which merge
  map-side: a group never ships more than one sketch per task, and a
  sketch's size does not grow with the data;
* quantiles of per-user play counts use ``percentile_approx`` with a
  rank-accuracy far inside the 1% allowed;
* heavy hitters (pairs with at least 1% of plays) are counted with a
  map-side combined aggregation, which is exact and already cheap: the
  shuffle carries one row per (task, pair).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.timeparts import epoch_ms_to_date
from starmart.plans.star import plays

# log2 of the HLL register count: 2^14 registers give a relative standard
# error near 0.8%, so 5% is more than six standard errors.
HLL_LG_K = 14


def _hll_estimate(col: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K)).cast("double")


def approx_daily_active_users(events: DataFrame) -> DataFrame:
    """Estimated distinct signed-in users per UTC day."""
    return (events.where(F.col("userId").isNotNull())
            .groupBy(epoch_ms_to_date("ts").alias("day"))
            .agg(_hll_estimate("userId").alias("active_users_estimate")))


def approx_distinct_listeners_per_song(events: DataFrame) -> DataFrame:
    """Estimated distinct signed-in listeners per played (song, artist)."""
    return (plays(events).where(F.col("song").isNotNull())
            .groupBy("song", "artist")
            .agg(_hll_estimate("userId").alias("listeners_estimate")))


QUANTILES = (0.5, 0.9, 0.99)


def approx_plays_per_user_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of plays per signed-in user.

    The value returned for each q is a real per-user count whose rank is
    within 1/accuracy of q.
    """
    per_user = (plays(events).where(F.col("userId").isNotNull())
                .groupBy("userId").agg(F.count(F.lit(1)).alias("c")))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    est = per_user.agg(F.percentile_approx("c", qs, accuracy).alias("v"))
    return est.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("plays_at_q")))
                      .alias("z")).select(F.col("z.q").cast("double").alias("q"),
                                          F.col("z.plays_at_q").cast("bigint")
                                          .alias("plays_at_q"))


APPROX_TOP_SONGS_SQL = """
WITH p AS (SELECT song, artist FROM listen_events WHERE artist IS NOT NULL)
SELECT song, artist, CAST(COUNT(*) AS DOUBLE) AS play_count_estimate FROM p
GROUP BY song, artist HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM p)
"""


def approx_top_songs(events: DataFrame, share: float = 0.01) -> DataFrame:
    """(song, artist) pairs with at least ``share`` of all plays, with counts."""
    p = plays(events)
    total = p.agg(F.count(F.lit(1))).scalar()
    counts = p.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("n"))
    return (counts.where(F.col("n") >= F.lit(share) * total)
            .select("song", "artist", F.col("n").cast("double").alias("play_count_estimate")))
