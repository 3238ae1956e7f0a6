"""Data-quality reports on the catalog and on the play-to-catalog lookup.

The lookup matches a play's (song, artist) to catalog (title, artist_name)
exactly; these reports show where it multiplies rows (duplicate records,
conflicting artist descriptions), where it misses, and why.

Plays are always reduced to one row per distinct (song, artist) with a count
before they meet the catalog, so the joins are between two tables of the
size of the catalog, whatever the size of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import fold_col
from starmart.functions.timeparts import epoch_ms_to_date
from starmart.operators.joins import lookup_join
from starmart.operators.topk import top_k
from starmart.plans.star import plays
from starmart.schemas import SONGPLAYS
from starmart.sources.json_load import parse_song_files

_PLAYS = "(SELECT * FROM listen_events WHERE artist IS NOT NULL)"
_DAY = "CAST(make_timestamp((ts // 1000) * 1000000) AS DATE)"


def _catalog_key_counts(catalog: DataFrame) -> DataFrame:
    """(title, artist_name) -> number of catalog records, NULL keys left out."""
    return (catalog.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
            .groupBy(F.col("title").alias("_title"), F.col("artist_name").alias("_name"))
            .agg(F.count(F.lit(1)).alias("_records")))


def _pair_counts(events: DataFrame, *extra) -> DataFrame:
    return (plays(events).groupBy(*extra, "song", "artist")
            .agg(F.count(F.lit(1)).alias("plays")))


def _with_matches(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    joined = lookup_join(pairs, _catalog_key_counts(catalog), ["song", "artist"],
                         ["_title", "_name"], "left")
    return (joined.withColumn("matches", F.coalesce("_records", F.lit(0)).cast("bigint"))
            .drop("_title", "_name", "_records"))


CATALOG_MATCH_FANOUT_SQL = f"""
WITH k AS (SELECT title, artist_name, COUNT(*) AS n FROM song_catalog GROUP BY 1, 2)
SELECT COALESCE(k.n, 0) AS matches, COUNT(*) AS play_count
FROM {_PLAYS} p LEFT JOIN k ON p.song = k.title AND p.artist = k.artist_name
GROUP BY 1
"""


def catalog_match_fanout(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """How many plays match 0, 1, 2, ... catalog records."""
    return (_with_matches(_pair_counts(events), catalog)
            .groupBy("matches").agg(F.sum("plays").cast("bigint").alias("play_count")))


UNMATCHED_PLAY_SHARE_DAILY_SQL = f"""
WITH k AS (SELECT DISTINCT title, artist_name FROM song_catalog),
p AS (SELECT {_DAY} AS day, (k.title IS NULL) AS unmatched
      FROM {_PLAYS} e LEFT JOIN k ON e.song = k.title AND e.artist = k.artist_name)
SELECT day, COUNT(*) AS play_count, COUNT(*) FILTER (WHERE unmatched) AS unmatched_count,
       COUNT(*) FILTER (WHERE unmatched) / COUNT(*) AS unmatched_share
FROM p GROUP BY day
"""


def unmatched_play_share_daily(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per UTC day: plays, plays matching no catalog record, and their share."""
    pairs = _with_matches(_pair_counts(events, epoch_ms_to_date("ts").alias("day")),
                          catalog)
    agg = pairs.groupBy("day").agg(
        F.sum("plays").cast("bigint").alias("play_count"),
        F.sum(F.when(F.col("matches") == 0, F.col("plays")).otherwise(0))
        .cast("bigint").alias("unmatched_count"))
    return agg.withColumn("unmatched_share", F.col("unmatched_count") / F.col("play_count"))


TOP_UNMATCHED_SONGS_SQL = f"""
WITH k AS (SELECT DISTINCT title, artist_name FROM song_catalog)
SELECT song, artist, COUNT(*) AS play_count
FROM {_PLAYS} e LEFT JOIN k ON e.song = k.title AND e.artist = k.artist_name
WHERE k.title IS NULL GROUP BY song, artist
ORDER BY play_count DESC, song ASC NULLS LAST, artist ASC NULLS LAST LIMIT 20
"""


def top_unmatched_songs(events: DataFrame, catalog: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most played (song, artist) pairs that the lookup cannot match."""
    missed = (_with_matches(_pair_counts(events), catalog)
              .where(F.col("matches") == 0)
              .select("song", "artist", F.col("plays").cast("bigint").alias("play_count")))
    return top_k(missed, k, [F.desc("play_count"), F.asc_nulls_last("song"),
                             F.asc_nulls_last("artist")])


SONGS_NEVER_PLAYED_SQL = f"""
SELECT DISTINCT c.song_id, c.title, c.artist_name FROM song_catalog c
WHERE c.song_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM {_PLAYS} p WHERE p.song = c.title AND p.artist = c.artist_name)
"""


def songs_never_played(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_name) that no play matches exactly."""
    played = (plays(events).where(F.col("song").isNotNull())
              .select(F.col("song").alias("_song"), F.col("artist").alias("_artist"))
              .distinct())
    records = (catalog.where(F.col("song_id").isNotNull())
               .select("song_id", "title", "artist_name").distinct())
    cond = (F.col("title") == F.col("_song")) & (F.col("artist_name") == F.col("_artist"))
    return records.join(played, cond, "left_anti")


CATALOG_SONGS_BY_DECADE_SQL = """
SELECT CASE WHEN year > 0 THEN CAST(year - year % 10 AS INTEGER) END AS decade,
       COUNT(DISTINCT song_id) AS songs
FROM song_catalog WHERE song_id IS NOT NULL GROUP BY 1
"""


def catalog_songs_by_decade(catalog: DataFrame) -> DataFrame:
    """Distinct song ids per release decade; unknown years (0 or NULL) as NULL."""
    decade = F.when(F.col("year") > 0, F.col("year") - F.col("year") % 10)
    return (catalog.where(F.col("song_id").isNotNull())
            .groupBy(decade.cast("int").alias("decade"))
            .agg(F.count_distinct("song_id").alias("songs")))


CATALOG_DUPLICATE_SONGS_SQL = """
WITH v AS (
    SELECT song_id, COUNT(*) AS n FROM song_catalog WHERE song_id IS NOT NULL
    GROUP BY num_songs, artist_id, artist_latitude, artist_longitude, artist_location,
             artist_name, song_id, title, duration, year)
SELECT song_id, SUM(n) AS records, COUNT(*) AS versions FROM v
GROUP BY song_id HAVING SUM(n) >= 2
"""


def catalog_duplicate_songs(catalog: DataFrame) -> DataFrame:
    """Song ids with two or more records, and how many distinct versions."""
    versions = (catalog.where(F.col("song_id").isNotNull())
                .groupBy(*catalog.columns).agg(F.count(F.lit(1)).alias("n")))
    return (versions.groupBy("song_id")
            .agg(F.sum("n").cast("bigint").alias("records"),
                 F.count(F.lit(1)).alias("versions"))
            .where(F.col("records") >= 2))


ARTIST_IDENTITY_CONFLICTS_SQL = """
SELECT artist_id, COUNT(DISTINCT ROW(artist_name)) AS names,
       COUNT(DISTINCT ROW(artist_location, artist_latitude, artist_longitude)) AS places
FROM song_catalog WHERE artist_id IS NOT NULL GROUP BY artist_id
HAVING names > 1 OR places > 1
"""


def artist_identity_conflicts(catalog: DataFrame) -> DataFrame:
    """Artist ids with several names or several (location, lat, lon) places.

    NULL counts as a value of its own, and '' differs from NULL.
    """
    return (catalog.where(F.col("artist_id").isNotNull())
            .groupBy("artist_id")
            .agg(F.count_distinct(F.struct("artist_name")).alias("names"),
                 F.count_distinct(F.struct("artist_location", "artist_latitude",
                                           "artist_longitude")).alias("places"))
            .where((F.col("names") > 1) | (F.col("places") > 1)))


NEAR_MISS_MATCHES_SQL = """
WITH pairs AS (
    SELECT song, artist, COUNT(*) AS plays FROM listen_events
    WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY song, artist),
missed AS (
    SELECT * FROM pairs p WHERE NOT EXISTS (
        SELECT 1 FROM song_catalog c WHERE c.title = p.song AND c.artist_name = p.artist)),
folded AS (
    SELECT lower(trim(nfc_normalize(title))) AS ft,
           lower(trim(nfc_normalize(artist_name))) AS fa, COUNT(*) AS candidates
    FROM song_catalog WHERE title IS NOT NULL AND artist_name IS NOT NULL GROUP BY 1, 2)
SELECT m.song, m.artist, m.plays, f.candidates FROM missed m
JOIN folded f ON lower(trim(nfc_normalize(m.song))) = f.ft
             AND lower(trim(nfc_normalize(m.artist))) = f.fa
"""


def near_miss_matches(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Played pairs that miss the exact lookup but match after folding.

    Folding is Unicode NFC, trimming surrounding white space and lower case.
    ``candidates`` counts the catalog records that match after folding.
    """
    pairs = _with_matches(
        _pair_counts(events.where(F.col("song").isNotNull())), catalog)
    missed = (pairs.where(F.col("matches") == 0)
              .select("song", "artist", "plays",
                      fold_col("song").alias("_fs"), fold_col("artist").alias("_fa")))
    folded = (catalog.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
              .groupBy("title", "artist_name").agg(F.count(F.lit(1)).alias("n"))
              .select(fold_col("title").alias("_ft"), fold_col("artist_name").alias("_fn"),
                      "n")
              .groupBy("_ft", "_fn").agg(F.sum("n").alias("candidates")))
    cond = (F.col("_fs") == F.col("_ft")) & (F.col("_fa") == F.col("_fn"))
    return (missed.join(folded, cond, "inner")
            .select("song", "artist", F.col("plays").cast("bigint").alias("plays"),
                    F.col("candidates").cast("bigint").alias("candidates")))


DOUBLE_LOADED_PLAYS_SQL = """
SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent,
       COUNT(*) AS copies, MIN(songplay_id) AS first_id
FROM play_history GROUP BY ALL HAVING COUNT(*) >= 2
"""


def double_loaded_plays(fact: DataFrame) -> DataFrame:
    """Fact rows equal in every column but the id: copies and smallest id."""
    shared = [c for c in SONGPLAYS.columns if c != "songplay_id"]
    return (fact.groupBy(*shared)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("songplay_id").alias("first_id"))
            .where(F.col("copies") >= 2))


def song_files_closing_gaps(events: DataFrame, catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Song files whose loading would match plays that match no catalog record.

    Blank files and files that a strict load would reject are left out.
    """
    missed = (_with_matches(_pair_counts(events), catalog).where(F.col("matches") == 0)
              .select("song", "artist", F.col("plays").cast("bigint").alias("plays_gained")))
    readable = parse_song_files(files).where(F.col("_reason").isNull())
    return (readable.join(missed, (F.col("title") == F.col("song")) & (F.col("artist_name") == F.col("artist")))
            .select("file_path", "song_id", "title", "artist_name", "plays_gained"))
