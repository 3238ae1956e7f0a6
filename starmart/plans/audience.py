"""Who listens, for how long, and to what: profiles, charts and session lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.timeparts import epoch_ms_to_date, epoch_ms_to_timestamp, iso_week_monday
from starmart.operators.ordered import ts_bucket, with_gap_session, with_previous
from starmart.plans.activity import SESSION_GAP_MS
from starmart.plans.star import plays

USER_PROFILE_HISTORY_SQL = """
WITH r AS (
    SELECT DISTINCT userId, ts, itemInSession, level, firstName, lastName, gender,
           {'f': firstName, 'l': lastName, 'g': gender, 'v': level} AS profile
    FROM listen_events WHERE userId IS NOT NULL),
o AS (
    SELECT *, row_number() OVER w AS n, lag(profile) OVER w IS DISTINCT FROM profile AS starts FROM r
    WINDOW w AS (PARTITION BY userId ORDER BY ts NULLS LAST, itemInSession NULLS LAST, level NULLS LAST,
                 firstName NULLS LAST, lastName NULLS LAST, gender NULLS LAST))
SELECT userId AS user_id, CAST(row_number() OVER p AS INTEGER) AS period_no, firstName AS first_name,
       lastName AS last_name, gender, level, make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(lead(ts) OVER p * 1000) AS valid_to
FROM o WHERE starts OR n = 1 WINDOW p AS (PARTITION BY userId ORDER BY n)
"""


def user_profile_history(events: DataFrame) -> DataFrame:
    """Each user's profiles (names, gender, level) with the period each was valid.

    A period is a run of events with the same profile; the last one has no
    end. Only the first event of each period reaches the window per user.
    """
    order = ["ts", "itemInSession", "level", "firstName", "lastName", "gender"]
    place = F.struct(*[F.struct(F.col(c).isNull(), F.col(c)) for c in order])  # NULLs last
    rows = (events.where(F.col("userId").isNotNull()).select("userId", *order).distinct()
            .select("userId", "ts", place.alias("place"),
                    F.struct("firstName", "lastName", "gender", "level").alias("profile")))
    after_all = F.lit(2 ** 62)
    before = with_previous(rows, ["userId"], ["place"], ["profile"], F.coalesce(ts_bucket("ts"), after_all))
    starts = before.where(~F.col("profile").eqNullSafe(F.col("prev_profile")))
    by_user = Window.partitionBy("userId").orderBy("place")
    return starts.select(
        F.col("userId").alias("user_id"), F.row_number().over(by_user).alias("period_no"),
        F.col("profile.firstName").alias("first_name"), F.col("profile.lastName").alias("last_name"),
        "profile.gender", "profile.level", epoch_ms_to_timestamp("ts").alias("valid_from"),
        epoch_ms_to_timestamp(F.lead("ts").over(by_user)).alias("valid_to"))


WEEKLY_SONG_CHART_SQL = """
WITH c AS (
    SELECT CAST(date_trunc('week', make_timestamp((ts // 1000) * 1000000)) AS DATE) AS week_start,
           song, artist, COUNT(*) AS play_count
    FROM listen_events WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY ALL),
p AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY play_count DESC, song, artist)
                   AS INTEGER) AS position FROM c QUALIFY position <= 100)
SELECT p.week_start, p.position, p.song, p.artist, p.play_count, b.position AS previous_position,
       CAST((SELECT COUNT(*) FROM p q WHERE q.song = p.song AND q.artist = p.artist
             AND q.week_start <= p.week_start) AS INTEGER) AS weeks_on_chart
FROM p LEFT JOIN p b ON b.song = p.song AND b.artist = p.artist AND b.week_start + 7 = p.week_start
"""


def weekly_song_chart(events: DataFrame, size: int = 100) -> DataFrame:
    """The most played songs of each week (from Monday), with their chart history."""
    week = iso_week_monday(epoch_ms_to_date("ts")).alias("week_start")
    counts = (plays(events).where(F.col("song").isNotNull()).groupBy(week, "song", "artist")
              .agg(F.count("*").alias("play_count")))
    by_week = Window.partitionBy("week_start").orderBy(F.desc("play_count"), "song", "artist")
    chart = counts.withColumn("position", F.row_number().over(by_week)).where(F.col("position") <= size)
    by_song = Window.partitionBy("song", "artist").orderBy("week_start")
    last_week = F.lag("week_start").over(by_song) == F.date_sub("week_start", 7)
    return chart.select("week_start", "position", "song", "artist", "play_count",
                        F.when(last_week, F.lag("position").over(by_song)).alias("previous_position"),
                        F.row_number().over(by_song).alias("weeks_on_chart"))


SESSION_LENGTH_DISTRIBUTION_SQL = """
WITH o AS (
    SELECT userId, ts, artist, CAST(round(coalesce(length, 0) * 1000000) AS BIGINT) AS us,
           CASE WHEN ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) <= 1800000 THEN 0 ELSE 1 END AS opens
    FROM listen_events WHERE userId IS NOT NULL),
n AS (SELECT *, SUM(opens) OVER (PARTITION BY userId ORDER BY ts RANGE UNBOUNDED PRECEDING) AS session FROM o),
s AS (SELECT COUNT(*) AS plays, SUM(us) AS us FROM n WHERE artist IS NOT NULL GROUP BY userId, session)
SELECT CAST(us // 600000000 * 10 AS INTEGER) AS from_minute, COUNT(*) AS sessions,
       CAST(SUM(plays) AS BIGINT) AS plays, SUM(us) / 1000000 AS listening_seconds
FROM s GROUP BY 1
"""


def session_length_distribution(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions, plays and listening time by listening time in steps of ten minutes.

    Sessions are inferred from gaps, as in ``activity.gap_sessions``; those
    without plays are left out. Lengths are added up in whole microseconds.
    """
    play = F.col("artist").isNotNull()
    length = F.round(F.coalesce("length", F.lit(0.0)) * 1_000_000).cast("long")
    instants = (events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull()).groupBy("userId", "ts")
                .agg(F.count_if(play).alias("plays"), F.sum(F.when(play, length).otherwise(0)).alias("us")))
    sessions = (with_gap_session(instants, ["userId"], "ts", gap_ms, ts_bucket("ts"))
                .groupBy("userId", "session").agg(F.sum("plays").alias("plays"), F.sum("us").alias("us"))
                .where("plays > 0"))
    return (sessions.groupBy(F.expr("cast(us div 600000000 * 10 as int)").alias("from_minute"))
            .agg(F.count("*").alias("sessions"), F.sum("plays").alias("plays"),
                 (F.sum("us") / 1_000_000).alias("listening_seconds")))


ARTIST_PLAYS_PER_LEVEL_SQL = """
SELECT artist, COUNT(*) AS play_count, COUNT(*) FILTER (level = 'paid') AS paid_count,
       paid_count / play_count AS paid_share
FROM listen_events WHERE artist IS NOT NULL GROUP BY artist
"""


def artist_plays_per_level(events: DataFrame) -> DataFrame:
    """Plays of each artist, as logged, and the share made by paid listeners."""
    return (plays(events).groupBy("artist")
            .agg(F.count("*").alias("play_count"), F.count_if(F.col("level") == "paid").alias("paid_count"))
            .withColumn("paid_share", F.col("paid_count") / F.col("play_count")))
