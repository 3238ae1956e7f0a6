"""The two reports over the star schema, plus other fact-based counts.

Reports that only count fact rows never materialize the fact table. Plays
are first reduced to one row per (song, artist) with a map-side combined
count, so a song holding a large share of all plays becomes one row per task
before any shuffle; only those counts meet the catalog and the dimensions.
The count of joined rows is the same as joining every fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, lookup_join
from starmart.operators.topk import top_k
from starmart.plans import star

_STAR_CTES = """
plays AS (SELECT * FROM listen_events WHERE artist IS NOT NULL),
fact AS (
    SELECT c.song_id, c.artist_id
    FROM plays p LEFT JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name),
songs AS (
    SELECT DISTINCT song_id, title, artist_id, year, duration
    FROM song_catalog WHERE song_id IS NOT NULL),
artists AS (
    SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
           artist_latitude AS latitude, artist_longitude AS longitude
    FROM song_catalog WHERE artist_id IS NOT NULL)
"""

TOP_PLAYED_SONGS_SQL = f"""
WITH {_STAR_CTES}
SELECT s.title AS song_title, a.name AS artist_name, COUNT(*) AS play_count
FROM fact f
JOIN songs s ON f.song_id = s.song_id
JOIN artists a ON f.artist_id = a.artist_id
GROUP BY s.title, a.name
ORDER BY play_count DESC, song_title ASC NULLS LAST, artist_name ASC NULLS LAST
LIMIT 10
"""

USER_LEVEL_DISTRIBUTION_SQL = """
WITH users AS (
    SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name,
           gender, level
    FROM listen_events WHERE userId IS NOT NULL)
SELECT level, COUNT(DISTINCT user_id) AS user_count
FROM users GROUP BY level
ORDER BY user_count DESC, level ASC NULLS LAST
"""

PLAYS_BY_RELEASE_YEAR_SQL = f"""
WITH {_STAR_CTES}
SELECT s.year, COUNT(*) AS play_count
FROM fact f JOIN songs s ON f.song_id = s.song_id
GROUP BY s.year
"""

PLAYS_BY_ARTIST_LOCATION_SQL = f"""
WITH {_STAR_CTES}
SELECT a.location, COUNT(*) AS play_count, COUNT(DISTINCT a.artist_id) AS artists
FROM fact f JOIN artists a ON f.artist_id = a.artist_id
GROUP BY a.location
"""


def fact_id_counts(events: DataFrame, catalog: DataFrame, *,
                   max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``(song_id, artist_id, plays)``: how many fact rows carry each id pair.

    Equal to grouping the songplays fact by its two ids, computed from one
    row per played (song, artist) instead of one row per play.
    """
    pairs = (star.complete_plays(events)
             .groupBy("song", "artist")
             .agg(F.count(F.lit(1)).alias("plays")))
    joined = lookup_join(pairs, star.catalog_keys(catalog), ["song", "artist"],
                         ["_title", "_artist_name"], "left",
                         max_broadcast_rows=max_broadcast_rows)
    return joined.groupBy("song_id", "artist_id").agg(F.sum("plays").alias("plays"))


def top_played_songs(events: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played (song title, artist name) pairs over the star schema.

    Joins the fact to every songs row with its song_id and every artists row
    with its artist_id, so an artist id with two names lists its songs twice
    and different ids with equal title and name merge. Ties are broken by
    title and name, ascending with NULLs last.
    """
    counts = fact_id_counts(events, catalog)
    joined = (counts.join(star.songs(catalog), "song_id")
              .join(star.artists(catalog), "artist_id"))
    agg = (joined.groupBy(F.col("title").alias("song_title"),
                          F.col("name").alias("artist_name"))
           .agg(F.sum("plays").cast("bigint").alias("play_count")))
    return top_k(agg, k, [F.desc("play_count"), F.asc_nulls_last("song_title"),
                          F.asc_nulls_last("artist_name")])


def user_level_distribution(events: DataFrame) -> DataFrame:
    """Distinct users of the users dimension per level, largest first.

    Every (user id, level) of the dimension comes from an event with that
    user id and level, so the distinct user ids per level are counted on the
    events directly, without building the whole-row distinct first.
    """
    return (events.where(F.col("userId").isNotNull()).groupBy("level")
            .agg(F.count_distinct("userId").alias("user_count"))
            .orderBy(F.desc("user_count"), F.asc_nulls_last("level")))


def plays_by_release_year(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fact plays per release year of the songs rows they join (0 = unknown)."""
    counts = fact_id_counts(events, catalog).groupBy("song_id").agg(
        F.sum("plays").alias("plays"))
    return (counts.join(star.songs(catalog), "song_id")
            .groupBy("year").agg(F.sum("plays").cast("bigint").alias("play_count")))


def plays_by_artist_location(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fact plays and distinct artists per artist location ('' and NULL apart)."""
    counts = fact_id_counts(events, catalog).groupBy("artist_id").agg(
        F.sum("plays").alias("plays"))
    return (counts.join(star.artists(catalog), "artist_id")
            .groupBy("location")
            .agg(F.sum("plays").cast("bigint").alias("play_count"),
                 F.count_distinct("artist_id").alias("artists")))
