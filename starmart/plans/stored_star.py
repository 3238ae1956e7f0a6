"""Reports on and checks of star tables that an earlier load stored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.topk import top_k

STORED_STAR_REPORTS_SQL = """
WITH top AS (
    SELECT s.title AS song_title, a.name AS artist_name, COUNT(*) AS total
    FROM play_history p JOIN star_songs s ON p.song_id = s.song_id
    JOIN star_artists a ON p.artist_id = a.artist_id
    GROUP BY s.title, a.name
    ORDER BY total DESC, song_title ASC NULLS LAST, artist_name ASC NULLS LAST LIMIT 10)
SELECT 'top_played_songs' AS report, song_title, artist_name, NULL::VARCHAR AS level, total FROM top
UNION ALL
SELECT 'user_level_distribution', NULL, NULL, level, COUNT(DISTINCT user_id) FROM star_users GROUP BY level
ORDER BY report, total DESC, song_title ASC NULLS LAST, artist_name ASC NULLS LAST, level ASC NULLS LAST
"""


def stored_star_reports(songplays: DataFrame, songs: DataFrame, artists: DataFrame,
                        users: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played songs, then distinct users per level, from stored tables.

    Rows are used as stored, repeated ones included. Plays, songs and artists
    are counted before they are joined, and the counts multiplied, so neither
    a popular song nor a repeated dimension row multiplies joined rows.
    """
    plays = songplays.groupBy("song_id", "artist_id").agg(F.count("*").alias("plays"))
    titles = songs.groupBy("song_id", "title").agg(F.count("*").alias("songs"))
    names = artists.groupBy("artist_id", "name").agg(F.count("*").alias("artists"))
    total = F.sum(F.col("plays") * F.col("songs") * F.col("artists"))
    played = (plays.join(titles, "song_id").join(names, "artist_id")
              .groupBy(F.col("title").alias("song_title"), F.col("name").alias("artist_name"))
              .agg(total.alias("total")))
    order = [F.desc("total"), F.asc_nulls_last("song_title"), F.asc_nulls_last("artist_name")]
    none = F.lit(None).cast("string")
    top = top_k(played, k, order).select(
        F.lit("top_played_songs").alias("report"), "song_title", "artist_name",
        none.alias("level"), "total")
    levels = users.groupBy("level").agg(F.count_distinct("user_id").alias("total")).select(
        F.lit("user_level_distribution").alias("report"), none.alias("song_title"),
        none.alias("artist_name"), "level", "total")
    return top.union(levels).orderBy("report", *order, F.asc_nulls_last("level"))


_KEY_SQL = "SELECT '{0}_key' AS rule, COUNT(*) AS violations FROM (SELECT {1} FROM star_{0} WHERE {1} IS NOT NULL GROUP BY {1} HAVING COUNT(*) > 1)"
_REFERENCE_SQL = "SELECT '{0}', COUNT(*) FROM {1} t WHERE {2} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {3} r WHERE r.{2} = t.{2})"

VALIDATE_STAR_TABLES_SQL = " UNION ALL ".join([
    _KEY_SQL.format("users", "user_id"), _KEY_SQL.format("songs", "song_id"),
    _KEY_SQL.format("artists", "artist_id"),
    _REFERENCE_SQL.format("play_user", "play_history", "user_id", "star_users"),
    _REFERENCE_SQL.format("play_song", "play_history", "song_id", "star_songs"),
    _REFERENCE_SQL.format("play_artist", "play_history", "artist_id", "star_artists"),
    _REFERENCE_SQL.format("song_artist", "star_songs", "artist_id", "star_artists")])


def _repeated(table: DataFrame, key: str) -> DataFrame:
    return (table.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1")
            .agg(F.count("*").alias("violations")))


def _dangling(table: DataFrame, key: str, target: DataFrame) -> DataFrame:
    return (table.where(F.col(key).isNotNull()).groupBy(key).count()
            .join(target.select(key).distinct(), key, "left_anti")
            .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("violations")))


def validate_star_tables(songplays: DataFrame, songs: DataFrame, artists: DataFrame,
                         users: DataFrame) -> DataFrame:
    """Per rule: repeated dimension keys, and rows whose reference leads nowhere.

    Keys are counted once each, references once per row. NULL breaks no rule.
    """
    rules = {
        "users_key": _repeated(users, "user_id"),
        "songs_key": _repeated(songs, "song_id"),
        "artists_key": _repeated(artists, "artist_id"),
        "play_user": _dangling(songplays, "user_id", users),
        "play_song": _dangling(songplays, "song_id", songs),
        "play_artist": _dangling(songplays, "artist_id", artists),
        "song_artist": _dangling(songs, "artist_id", artists),
    }
    return reduce(DataFrame.union, [found.select(F.lit(rule).alias("rule"), "violations")
                                    for rule, found in rules.items()])
