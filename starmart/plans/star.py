"""Builders of the star schema from the staged catalog and events.

* ``users``    - distinct listener profiles from every event with a user id
* ``songs``    - distinct song records of the catalog that carry a song id
* ``artists``  - distinct artist descriptions that carry an artist id
* ``time``     - calendar parts of every distinct second with a play
* ``songplays``- every play, with the catalog ids found by exact lookup

A play is an event with a non-NULL ``artist``; the page is not tested.
Dimensions are whole-row distinct, so declared keys are not unique: a user
seen with two levels has two rows. All builders read staging only, so their
order does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.checks import fail_if_null
from starmart.functions.timeparts import calendar_parts, epoch_ms_to_second
from starmart.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, lookup_join
from starmart.operators.keys import with_content_key
from starmart.schemas import SONGPLAYS

PLAY_REQUIRED = ["userId", "ts"]
LAYOUT_ORDER = ["start_time", "_seq", "song_id", "artist_id"]
PLAY_CONTEXT = ["sessionId", "itemInSession", "ts", "userId"]


def is_play() -> Column:
    return F.col("artist").isNotNull()


def plays(events: DataFrame) -> DataFrame:
    """Events that are plays: non-NULL ``artist``, whatever the page."""
    return events.where(is_play())


def complete_plays(events: DataFrame, required: list[str] = PLAY_REQUIRED) -> DataFrame:
    """Plays, failing the job on the first play lacking a ``required`` value.

    The check is a filter, which column pruning never removes, so it holds
    whatever a consumer reads from the plays (even a bare row count).
    """
    gate = fail_if_null(F.lit(True), required, "play without a required value",
                        PLAY_CONTEXT, applies=is_play())
    return plays(events).where(gate)


def users(events: DataFrame) -> DataFrame:
    return (events.where(F.col("userId").isNotNull())
            .select(F.col("userId").alias("user_id"),
                    F.col("firstName").alias("first_name"),
                    F.col("lastName").alias("last_name"),
                    "gender", "level")
            .distinct())


def songs(catalog: DataFrame) -> DataFrame:
    return (catalog.where(F.col("song_id").isNotNull())
            .select("song_id", "title", "artist_id", "year", "duration")
            .distinct())


def artists(catalog: DataFrame) -> DataFrame:
    return (catalog.where(F.col("artist_id").isNotNull())
            .select("artist_id",
                    F.col("artist_name").alias("name"),
                    F.col("artist_location").alias("location"),
                    F.col("artist_latitude").alias("latitude"),
                    F.col("artist_longitude").alias("longitude"))
            .distinct())


def time(events: DataFrame) -> DataFrame:
    """One row per distinct second holding a play, with its calendar parts.

    The conversion happens once per row, the distinct runs on the single
    timestamp column, and the parts are derived from the few distinct values.
    """
    seconds = (complete_plays(events, ["ts"])
               .select(epoch_ms_to_second("ts").alias("start_time"))
               .distinct())
    return seconds.select("start_time", *calendar_parts("start_time"))


def catalog_keys(catalog: DataFrame) -> DataFrame:
    """The lookup side of the play-to-catalog join: one row per record."""
    return (catalog.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
            .select(F.col("title").alias("_title"),
                    F.col("artist_name").alias("_artist_name"),
                    "song_id", "artist_id"))


def songplays(events: DataFrame, catalog: DataFrame, *, with_ids: bool = True,
              id_start: int = 0,
              max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
              rows_per_task: int = 2_000_000, sample_fraction: float = 0.01) -> DataFrame:
    """The fact table: one row per (play, matching catalog record).

    A play matches every record whose ``title`` equals its ``song`` and whose
    ``artist_name`` equals its ``artist`` exactly; an unmatched play keeps one
    row with NULL ids. Duplicate records and repeated events both multiply
    rows. A play without ``userId`` or ``ts`` fails the job, naming the column.

    With ``with_ids`` the rows are laid out by ``start_time`` and numbered
    from ``id_start``, which runs the lookup at once; without, the id column is left out, which is what
    reports that only count rows want. The catalog is broadcast when it has
    at most ``max_broadcast_rows`` rows; otherwise plays of hot (song,
    artist) pairs are salted so one task gets about ``rows_per_task`` rows.
    """
    cols = [epoch_ms_to_second("ts").alias("start_time"),
            F.col("userId").alias("user_id"),
            "level", F.col("sessionId").alias("session_id"), "location",
            F.col("userAgent").alias("user_agent"), "song", "artist"]
    p = complete_plays(events).select(*cols)
    joined = lookup_join(p, catalog_keys(catalog), ["song", "artist"],
                         ["_title", "_artist_name"], "left",
                         max_broadcast_rows=max_broadcast_rows,
                         rows_per_task=rows_per_task, sample_fraction=sample_fraction)
    fact_cols = [c for c in SONGPLAYS.columns if c != "songplay_id"]
    if not with_ids:
        return joined.select(*fact_cols)
    return with_content_key(joined.select(*fact_cols), "songplay_id", start=id_start)


_SEC = "make_timestamp((ts // 1000) * 1000000)"

DIM_USERS_SQL = """
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name,
       gender, level
FROM listen_events WHERE userId IS NOT NULL
"""

DIM_SONGS_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration
FROM song_catalog WHERE song_id IS NOT NULL
"""

DIM_ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_catalog WHERE artist_id IS NOT NULL
"""

DIM_TIME_SQL = f"""
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(day(start_time) AS INTEGER) AS day, CAST(week(start_time) AS INTEGER) AS week,
       CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year,
       CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM (SELECT DISTINCT {_SEC} AS start_time FROM listen_events WHERE artist IS NOT NULL)
"""

# The fact without its generated id, for comparisons that ignore the id.
FACT_SONGPLAYS_WITHOUT_ID_SQL = f"""
SELECT {_SEC} AS start_time, e.userId AS user_id, e.level, c.song_id, c.artist_id,
       e.sessionId AS session_id, e.location, e.userAgent AS user_agent
FROM listen_events e
LEFT JOIN song_catalog c ON e.song = c.title AND e.artist = c.artist_name
WHERE e.artist IS NOT NULL
"""
