"""Listener activity over time: level changes and gap-based sessions.

Both need each user's events in time order; they use the bucketed scans of
:mod:`starmart.operators.ordered`, so an extremely active user is processed
hour by hour instead of in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.timeparts import epoch_ms_to_timestamp
from starmart.operators.ordered import HOUR_MS, ts_bucket, with_gap_session, with_previous

SESSION_GAP_MS = 1_800_000

USER_LEVEL_CHANGES_SQL = """
SELECT user_id, make_timestamp(ts * 1000) AS changed_at, from_level, to_level FROM (
    SELECT userId AS user_id, ts, level AS to_level,
           lag(level) OVER (PARTITION BY userId ORDER BY ts, itemInSession, level)
               AS from_level
    FROM listen_events WHERE userId IS NOT NULL AND level IS NOT NULL)
WHERE from_level IS NOT NULL AND from_level <> to_level
"""


def user_level_changes(events: DataFrame, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Every change of a user's level from one event to the next, in time order.

    Events are ordered by ts, then itemInSession, then level; a change is an
    event whose level differs from the one before.
    """
    # repeated rows never change the level: keep one of each first, which
    # also keeps a flood of copies from filling one task
    rows = (events.where(F.col("userId").isNotNull() & F.col("level").isNotNull())
            .select("userId", "ts", "itemInSession", "level").distinct())
    prev = with_previous(rows, ["userId"], ["ts", "itemInSession", "level"], ["level"],
                         ts_bucket("ts", bucket_ms))
    changes = prev.where(F.col("prev_level").isNotNull()
                         & (F.col("prev_level") != F.col("level")))
    return changes.select(F.col("userId").alias("user_id"),
                          epoch_ms_to_timestamp("ts").alias("changed_at"),
                          F.col("prev_level").alias("from_level"),
                          F.col("level").alias("to_level"))


GAP_SESSIONS_SQL = """
WITH t AS (
    SELECT userId, ts, COUNT(*) AS n FROM listen_events
    WHERE userId IS NOT NULL GROUP BY userId, ts),
o AS (
    SELECT userId, ts, n,
           CASE WHEN ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) <= 1800000
                THEN 0 ELSE 1 END AS new_session
    FROM t),
s AS (SELECT userId, ts, n, SUM(new_session) OVER (PARTITION BY userId ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM o)
SELECT userId AS user_id, make_timestamp(MIN(ts) * 1000) AS session_start,
       make_timestamp(MAX(ts) * 1000) AS session_end, CAST(SUM(n) AS BIGINT) AS events
FROM s GROUP BY userId, session_no
"""


def gap_sessions(events: DataFrame, gap_ms: int = SESSION_GAP_MS,
                 bucket_ms: int = HOUR_MS) -> DataFrame:
    """Sessions inferred from gaps: a new session starts after more than ``gap_ms``.

    Independent of the logged session id. One row per session with its
    first and last event time (milliseconds kept) and its events.
    """
    # events at the same instant share a session: count them once per instant
    rows = (events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())
            .groupBy("userId", "ts").agg(F.count(F.lit(1)).alias("_n")))
    numbered = with_gap_session(rows, ["userId"], "ts", gap_ms,
                                ts_bucket("ts", bucket_ms), "_session")
    agg = (numbered.groupBy("userId", "_session")
           .agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"),
                F.sum("_n").alias("events")))
    return agg.select(F.col("userId").alias("user_id"),
                      epoch_ms_to_timestamp("lo").alias("session_start"),
                      epoch_ms_to_timestamp("hi").alias("session_end"), "events")


SONG_SKIP_RATES_SQL = """
WITH e AS (
    SELECT artist, song, length, ts,
           lead(ts) OVER (PARTITION BY userId, sessionId ORDER BY ts, itemInSession,
                          artist DESC NULLS LAST, song DESC NULLS LAST,
                          length DESC NULLS LAST) AS next_ts
    FROM (SELECT DISTINCT * FROM listen_events) WHERE userId IS NOT NULL AND artist IS NOT NULL),
p AS (SELECT * FROM e WHERE song IS NOT NULL)
SELECT song, artist, COUNT(*) AS plays,
       COUNT(*) FILTER (WHERE next_ts IS NOT NULL AND length IS NOT NULL) AS judged,
       COUNT(*) FILTER (WHERE next_ts - ts < length * 500) AS skipped,
       COUNT(*) FILTER (WHERE next_ts - ts < length * 500)
         / NULLIF(COUNT(*) FILTER (WHERE next_ts IS NOT NULL AND length IS NOT NULL), 0)
         AS skip_share
FROM p GROUP BY song, artist
"""


def song_skip_rates(events: DataFrame, bucket_ms: int = HOUR_MS) -> DataFrame:
    """How often each song is skipped: cut off before half its length.

    Copies of an event count once. A signed-in play is judged when the listener's next play in the same
    session is known (by ts, then itemInSession; events tied on both are
    ordered by artist, song and length, descending, so the order is total)
    and the song has a length;
    it is skipped when that next play comes before half the length has
    played. One row per played (song, artist): plays, judged, skipped and
    skip_share (NULL when no play could be judged).
    """
    rows = (events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull()
                         & F.col("itemInSession").isNotNull() & F.col("artist").isNotNull())
            .dropDuplicates()
            .select("userId", "sessionId", "ts", "itemInSession", "artist", "song", "length",
                    (-F.col("ts")).alias("_back_ts"),
                    (-F.col("itemInSession")).alias("_back_item")))
    # the previous row in reverse time order is the next event in time
    nxt = with_previous(rows, ["userId", "sessionId"],
                        ["_back_ts", "_back_item", "artist", "song", "length"], ["ts"],
                        ts_bucket("_back_ts", bucket_ms), prefix="next_")
    p = nxt.where(F.col("artist").isNotNull() & F.col("song").isNotNull())
    judged = F.col("next_ts").isNotNull() & F.col("length").isNotNull()
    skipped = judged & ((F.col("next_ts") - F.col("ts")) < F.col("length") * 500)
    agg = p.groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"), F.count_if(judged).alias("judged"),
        F.count_if(skipped).alias("skipped"))
    return agg.withColumn("skip_share", F.when(F.col("judged") > 0,
                                               F.col("skipped") / F.col("judged")))
