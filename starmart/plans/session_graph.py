"""What sessions play together and in what order.

* co-played pairs: song pairs found in the most listening sessions
* transition rank: PageRank of the song-to-next-song graph of sessions
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.graph import pagerank
from starmart.operators.joins import lookup_join
from starmart.operators.keys import with_surrogate_key
from starmart.operators.ordered import HOUR_MS, ts_bucket, with_previous
from starmart.operators.pairs import top_pairs
from starmart.session import work_dir

CO_PLAYED_SONG_PAIRS_SQL = """
WITH s AS (SELECT DISTINCT userId, sessionId, song, artist FROM listen_events
           WHERE artist IS NOT NULL AND song IS NOT NULL AND userId IS NOT NULL)
SELECT a.song AS song_a, a.artist AS artist_a, b.song AS song_b, b.artist AS artist_b,
       COUNT(*) AS sessions
FROM s a JOIN s b ON a.userId = b.userId AND a.sessionId = b.sessionId
 AND (a.song < b.song OR (a.song = b.song AND a.artist < b.artist))
GROUP BY 1, 2, 3, 4
ORDER BY sessions DESC, song_a, artist_a, song_b, artist_b LIMIT 20
"""


def _session_plays(events: DataFrame) -> DataFrame:
    return events.where(F.col("artist").isNotNull() & F.col("song").isNotNull()
                        & F.col("userId").isNotNull())


def co_played_song_pairs(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` (song, artist) pairs played together in the most sessions."""
    best = top_pairs(_session_plays(events), ["userId", "sessionId"], ["song", "artist"],
                     n=n, count_name="sessions")
    return best.select(F.col("song_a"), F.col("artist_a"), F.col("song_b"),
                       F.col("artist_b"), F.col("sessions"))


def _transitions(plays: DataFrame, song: list[str], bucket_ms: int) -> DataFrame:
    """(src_*, dst_*, w) of consecutive plays, for songs told apart by the columns ``song``.

    Within each (user, session), plays are ordered by ts then itemInSession;
    each play and the next form an edge, self-loops included. Repeated
    identical plays are counted first: n copies in a row are n - 1
    self-loops, and the run is one step in the order.
    """
    order = ["ts", "itemInSession"]
    p = plays.groupBy("userId", "sessionId", *order, *song).agg(F.count(F.lit(1)).alias("_n"))
    prev = with_previous(p, ["userId", "sessionId"], order + song, song, ts_bucket("ts", bucket_ms))
    edge = lambda before: [*[F.col(before + c).alias(f"src_{c}") for c in song],
                           *[F.col(c).alias(f"dst_{c}") for c in song]]
    steps = (prev.where(F.col(f"prev_{song[0]}").isNotNull())
             .select(*edge("prev_"), F.lit(1).cast("bigint").alias("_w")))
    loops = p.where(F.col("_n") > 1).select(*edge(""), (F.col("_n") - 1).alias("_w"))
    return (steps.unionByName(loops)
            .groupBy(*[f"src_{c}" for c in song], *[f"dst_{c}" for c in song])
            .agg(F.sum("_w").alias("w")))


def song_transitions(events: DataFrame, bucket_ms: int = HOUR_MS) -> DataFrame:
    """(src_song, src_artist, dst_song, dst_artist, w): consecutive plays of a session."""
    return _transitions(_session_plays(events), ["song", "artist"], bucket_ms)


def song_transition_rank(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of songs over session transitions; ranks sum to 1.

    Songs are numbered in the order of their names first, so the plays are put
    in order, and their transitions counted, by numbers instead of texts.
    """
    work_dir(events.sparkSession)  # make sure a checkpoint folder is set
    plays = _session_plays(events)
    songs = with_surrogate_key(plays.select("song", "artist").distinct(), "id", ["song", "artist"]).checkpoint()
    numbered = lookup_join(plays.select("userId", "sessionId", "ts", "itemInSession", "song", "artist"),
                           songs.select("id", F.col("song").alias("_song"), F.col("artist").alias("_artist")),
                           ["song", "artist"], ["_song", "_artist"], "inner").drop("song", "artist", "_song", "_artist")
    edges = _transitions(numbered, ["id"], HOUR_MS).select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), "w")
    return songs.join(pagerank(edges, songs.select("id"), damping=damping), "id").select("song", "artist", "rank")
