"""Reports over the staged event log: when, what and how people listen.

Every report is a grouped aggregation, planned with a map-side partial
aggregate, so hot keys (one song holding a tenth of all plays, one very
active listener) shrink to one row per task before the shuffle. Distinct
counts run as two aggregation stages keyed first by (group, user), which
splits a hot group across tasks. Top-k reports keep k rows per task.

A play is an event with a non-NULL ``artist``, whatever its page; repeated
rows count each time unless stated otherwise. Times are epoch milliseconds
in UTC, converted without any session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.timeparts import (
    epoch_ms_to_date,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    iso_week_monday,
)
from starmart.operators.joins import lookup_join
from starmart.operators.topk import top_k, top_k_per_group
from starmart.plans.star import plays

# DuckDB expressions equal to the Spark conversions above
_SEC = "make_timestamp((ts // 1000) * 1000000)"
_DAY = f"CAST({_SEC} AS DATE)"
_PLAYS = "(SELECT * FROM listen_events WHERE artist IS NOT NULL)"


def _signed_in(events: DataFrame) -> DataFrame:
    return events.where(F.col("userId").isNotNull())


# ---------------------------------------------------------------- time of day

PLAYS_BY_HOUR_SQL = f"""
SELECT CAST(hour({_SEC}) AS INTEGER) AS hour, COUNT(*) AS play_count
FROM {_PLAYS} p GROUP BY 1
"""


def plays_by_hour(events: DataFrame) -> DataFrame:
    """Plays per UTC hour of day (0-23), over all dates."""
    return (plays(events).groupBy(F.hour(epoch_ms_to_second("ts")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("play_count")))


PLAYS_BY_WEEKDAY_SQL = f"""
SELECT CAST(dayofweek({_SEC}) AS INTEGER) AS weekday, COUNT(*) AS play_count
FROM {_PLAYS} p GROUP BY 1
"""


def plays_by_weekday(events: DataFrame) -> DataFrame:
    """Plays per weekday, 0 for Sunday through 6 for Saturday."""
    return (plays(events)
            .groupBy((F.dayofweek(epoch_ms_to_second("ts")) - 1).alias("weekday"))
            .agg(F.count(F.lit(1)).alias("play_count")))


HOURLY_PLAYS_BY_LEVEL_SQL = f"""
SELECT CAST(hour({_SEC}) AS INTEGER) AS hour, level, COUNT(*) AS play_count
FROM {_PLAYS} p GROUP BY 1, 2
"""


def hourly_plays_by_level(events: DataFrame) -> DataFrame:
    """Plays per (UTC hour of day, level at play time)."""
    return (plays(events)
            .groupBy(F.hour(epoch_ms_to_second("ts")).alias("hour"), "level")
            .agg(F.count(F.lit(1)).alias("play_count")))


# ---------------------------------------------------------------------- daily

DAILY_PLAYS_SQL = f"""
SELECT {_DAY} AS day, COUNT(*) AS play_count, COUNT(DISTINCT userId) AS listener_count
FROM {_PLAYS} p GROUP BY 1
"""


def daily_plays(events: DataFrame) -> DataFrame:
    """Plays and distinct listeners per UTC calendar day."""
    return (plays(events).groupBy(epoch_ms_to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("play_count"),
                 F.count_distinct("userId").alias("listener_count")))


DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_DAY} AS day, COUNT(DISTINCT userId) AS active_users
FROM listen_events WHERE userId IS NOT NULL GROUP BY 1
"""


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct signed-in users with any event per UTC day."""
    return (_signed_in(events).groupBy(epoch_ms_to_date("ts").alias("day"))
            .agg(F.count_distinct("userId").alias("active_users")))


NEW_LISTENERS_PER_DAY_SQL = f"""
SELECT day, COUNT(*) AS new_users FROM (
    SELECT userId, CAST(make_timestamp((MIN(ts) // 1000) * 1000000) AS DATE) AS day
    FROM listen_events WHERE userId IS NOT NULL GROUP BY userId) GROUP BY day
"""


def new_listeners_per_day(events: DataFrame) -> DataFrame:
    """Signed-in users counted on the UTC day of their first event."""
    first = _signed_in(events).groupBy("userId").agg(F.min("ts").alias("first_ts"))
    return (first.groupBy(epoch_ms_to_date("first_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("new_users")))


TOP_SONGS_PER_DAY_SQL = f"""
SELECT day, CAST(rank AS INTEGER) AS rank, song, artist, play_count FROM (
    SELECT day, song, artist, play_count,
           row_number() OVER (PARTITION BY day ORDER BY play_count DESC,
                              song ASC NULLS LAST, artist ASC NULLS LAST) AS rank
    FROM (SELECT {_DAY} AS day, song, artist, COUNT(*) AS play_count
          FROM {_PLAYS} p GROUP BY 1, 2, 3))
WHERE rank <= 3
"""


def top_songs_per_day(events: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most played (song, artist) pairs of every UTC day."""
    counts = (plays(events)
              .groupBy(epoch_ms_to_date("ts").alias("day"), "song", "artist")
              .agg(F.count(F.lit(1)).alias("play_count")))
    ranked = top_k_per_group(counts, ["day"], k,
                             [F.desc("play_count"), F.asc_nulls_last("song"),
                              F.asc_nulls_last("artist")])
    return ranked.select("day", "rank", "song", "artist", "play_count")


# -------------------------------------------------------------- what is played

TOP_ARTISTS_SQL = f"""
SELECT artist, COUNT(*) AS play_count FROM {_PLAYS} p GROUP BY artist
ORDER BY play_count DESC, artist ASC LIMIT 10
"""


def top_artists(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` artist names with most plays, as named in the log."""
    counts = plays(events).groupBy("artist").agg(F.count(F.lit(1)).alias("play_count"))
    return top_k(counts, k, [F.desc("play_count"), F.asc("artist")])


TOP_SONGS_PER_LEVEL_SQL = f"""
SELECT level, CAST(rank AS INTEGER) AS rank, song, artist, play_count FROM (
    SELECT level, song, artist, play_count,
           row_number() OVER (PARTITION BY level ORDER BY play_count DESC,
                              song ASC NULLS LAST, artist ASC NULLS LAST) AS rank
    FROM (SELECT level, song, artist, COUNT(*) AS play_count
          FROM {_PLAYS} p GROUP BY 1, 2, 3))
WHERE rank <= 5
"""


def top_songs_per_level(events: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most played (song, artist) pairs per subscription level."""
    counts = (plays(events).groupBy("level", "song", "artist")
              .agg(F.count(F.lit(1)).alias("play_count")))
    ranked = top_k_per_group(counts, ["level"], k,
                             [F.desc("play_count"), F.asc_nulls_last("song"),
                              F.asc_nulls_last("artist")])
    return ranked.select("level", "rank", "song", "artist", "play_count")


PLAYS_PER_LEVEL_SQL = f"""
SELECT level, COUNT(*) AS play_count, COUNT(DISTINCT userId) AS listener_count
FROM {_PLAYS} p GROUP BY level
"""


def plays_per_level(events: DataFrame) -> DataFrame:
    """Plays and distinct listeners per level logged on the play."""
    return (plays(events).groupBy("level")
            .agg(F.count(F.lit(1)).alias("play_count"),
                 F.count_distinct("userId").alias("listener_count")))


PLAYS_BY_LISTENER_LOCATION_SQL = f"""
SELECT location, COUNT(*) AS play_count, COUNT(DISTINCT userId) AS listener_count
FROM {_PLAYS} p GROUP BY location
"""


def plays_by_listener_location(events: DataFrame) -> DataFrame:
    """Plays and distinct listeners per listener location logged on the play."""
    return (plays(events).groupBy("location")
            .agg(F.count(F.lit(1)).alias("play_count"),
                 F.count_distinct("userId").alias("listener_count")))


USER_AGENT_SHARE_SQL = f"""
SELECT userAgent AS user_agent, COUNT(*) AS play_count,
       COUNT(DISTINCT userId) AS listeners,
       COUNT(*) / (SELECT COUNT(*) FROM {_PLAYS} q) AS share
FROM {_PLAYS} p GROUP BY userAgent
"""


def user_agent_share(events: DataFrame) -> DataFrame:
    """Plays, distinct listeners and share of all plays per user-agent string."""
    p = plays(events)
    total = p.agg(F.count(F.lit(1))).scalar()
    return (p.groupBy(F.col("userAgent").alias("user_agent"))
            .agg(F.count(F.lit(1)).alias("play_count"),
                 F.count_distinct("userId").alias("listeners"))
            .withColumn("share", F.col("play_count") / total))


PAGE_EVENT_COUNTS_SQL = """
SELECT page, COUNT(*) AS events, COUNT(DISTINCT userId) AS users,
       COUNT(*) FILTER (WHERE userId IS NULL) AS anonymous_events
FROM listen_events GROUP BY page
"""


def page_event_counts(events: DataFrame) -> DataFrame:
    """Events, distinct signed-in users and logged-out events per page."""
    return (events.groupBy("page")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("userId").alias("users"),
                 F.count_if(F.col("userId").isNull()).alias("anonymous_events")))


# ------------------------------------------------------------------ listeners

TOP_LISTENERS_SQL = f"""
SELECT userId AS user_id, COUNT(*) AS play_count FROM {_PLAYS} p
WHERE userId IS NOT NULL GROUP BY userId ORDER BY play_count DESC, user_id ASC LIMIT 10
"""


def top_listeners(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` signed-in users with the most plays."""
    counts = (_signed_in(plays(events)).groupBy(F.col("userId").alias("user_id"))
              .agg(F.count(F.lit(1)).alias("play_count")))
    return top_k(counts, k, [F.desc("play_count"), F.asc("user_id")])


USER_PLAY_COUNTS_SQL = f"""
SELECT userId AS user_id, COUNT(*) AS play_count,
       COUNT(DISTINCT (song, artist)) FILTER (WHERE song IS NOT NULL) AS distinct_songs,
       MIN({_SEC}) AS first_play, MAX({_SEC}) AS last_play
FROM {_PLAYS} p WHERE userId IS NOT NULL GROUP BY userId
"""


def user_play_counts(events: DataFrame) -> DataFrame:
    """Per listener: plays, distinct (song, artist) pairs, first and last play."""
    p = _signed_in(plays(events)).withColumn("t", epoch_ms_to_second("ts"))
    return (p.groupBy(F.col("userId").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("play_count"),
                 F.count_distinct("song", "artist").alias("distinct_songs"),
                 F.min("t").alias("first_play"), F.max("t").alias("last_play")))


LISTENING_TIME_PER_USER_SQL = f"""
SELECT userId AS user_id, COUNT(*) AS plays, SUM(length) AS listened_seconds
FROM {_PLAYS} p WHERE userId IS NOT NULL GROUP BY userId
"""


def listening_time_per_user(events: DataFrame) -> DataFrame:
    """Per listener: plays and the summed song length of those plays."""
    return (_signed_in(plays(events)).groupBy(F.col("userId").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.sum("length").alias("listened_seconds")))


REPEAT_LISTENS_SQL = f"""
SELECT userId AS user_id, song, artist, COUNT(*) AS plays FROM {_PLAYS} p
WHERE userId IS NOT NULL AND song IS NOT NULL GROUP BY 1, 2, 3 HAVING COUNT(*) >= 3
"""


def repeat_listens(events: DataFrame, min_plays: int = 3) -> DataFrame:
    """(user, song, artist) groups played at least ``min_plays`` times."""
    return (_signed_in(plays(events)).where(F.col("song").isNotNull())
            .groupBy(F.col("userId").alias("user_id"), "song", "artist")
            .agg(F.count(F.lit(1)).alias("plays"))
            .where(F.col("plays") >= min_plays))


SESSION_SUMMARY_SQL = """
SELECT userId AS user_id, sessionId AS session_id,
       make_timestamp(MIN(ts) * 1000) AS first_event,
       make_timestamp(MAX(ts) * 1000) AS last_event,
       COUNT(*) AS events, COUNT(artist) AS plays,
       (MAX(ts) - MIN(ts)) // 1000 AS duration_seconds
FROM listen_events WHERE userId IS NOT NULL GROUP BY userId, sessionId
"""


def session_summary(events: DataFrame) -> DataFrame:
    """Per signed-in (user, session): first and last event, events, plays, length."""
    agg = (_signed_in(events)
           .groupBy(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"))
           .agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"),
                F.count(F.lit(1)).alias("events"), F.count("artist").alias("plays")))
    return agg.select("user_id", "session_id",
                      epoch_ms_to_timestamp("lo").alias("first_event"),
                      epoch_ms_to_timestamp("hi").alias("last_event"),
                      "events", "plays",
                      F.call_function("div", F.col("hi") - F.col("lo"), F.lit(1000))
                      .alias("duration_seconds"))


CHURNED_USERS_SQL = """
WITH c AS (
    SELECT userId, MIN(ts) AS cts FROM listen_events
    WHERE userId IS NOT NULL AND page = 'Cancellation Confirmation' GROUP BY userId)
SELECT c.userId AS user_id, make_timestamp(c.cts * 1000) AS cancelled_at,
       (SELECT COUNT(*) FROM listen_events e
        WHERE e.userId = c.userId AND e.artist IS NOT NULL AND e.ts < c.cts) AS plays_before
FROM c
"""


def churned_users(events: DataFrame) -> DataFrame:
    """Users who cancelled: first cancellation time and plays made before it.

    The cancellations (one row per churned user) meet the plays through a
    size-checked lookup join; a very active listener is salted, not sent to
    one task.
    """
    cancels = (_signed_in(events).where(F.col("page") == "Cancellation Confirmation")
               .groupBy(F.col("userId").alias("c_user")).agg(F.min("ts").alias("c_ts")))
    # plays counted per (user, instant) first, so repeated rows travel once
    p = (_signed_in(plays(events))
         .groupBy(F.col("userId").alias("p_user"), F.col("ts").alias("p_ts"))
         .agg(F.count(F.lit(1)).alias("_n")))
    before = (lookup_join(p, cancels, ["p_user"], ["c_user"], "inner")
              .where(F.col("p_ts") < F.col("c_ts"))
              .groupBy("c_user").agg(F.sum("_n").alias("plays_before")))
    return (cancels.join(before, "c_user", "left")
            .select(F.col("c_user").alias("user_id"),
                    epoch_ms_to_timestamp("c_ts").alias("cancelled_at"),
                    F.coalesce("plays_before", F.lit(0)).cast("bigint")
                    .alias("plays_before")))


WEEKLY_RETENTION_COHORTS_SQL = f"""
WITH a AS (
    SELECT DISTINCT userId, date_trunc('week', {_DAY}) AS wk
    FROM listen_events WHERE userId IS NOT NULL),
c AS (SELECT userId, wk, MIN(wk) OVER (PARTITION BY userId) AS cohort FROM a)
SELECT CAST(cohort AS DATE) AS cohort_week,
       CAST(datediff('day', cohort, wk) // 7 AS INTEGER) AS weeks_after,
       COUNT(*) AS active_users
FROM c GROUP BY 1, 2
"""


def weekly_retention_cohorts(events: DataFrame) -> DataFrame:
    """Of users first seen in a week, how many are active n weeks later.

    Activity is first reduced to distinct (user, ISO week); the cohort week
    is the minimum over a user's few weekly rows.
    """
    weeks = (_signed_in(events)
             .select("userId", iso_week_monday(epoch_ms_to_date("ts")).alias("week"))
             .distinct())
    w = Window.partitionBy("userId")
    with_cohort = weeks.withColumn("cohort_week", F.min("week").over(w))
    return (with_cohort
            .groupBy("cohort_week",
                     (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after"))
            .agg(F.count(F.lit(1)).alias("active_users")))


# ------------------------------------------------------------------ cleaning

DEDUPE_EVENTS_SQL = "SELECT DISTINCT * FROM listen_events"


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per distinct event over all columns (NULLs equal)."""
    return events.distinct()
