"""Artists as one: ids that share a name, and artists that share listeners."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.components import connected_components
from starmart.operators.joins import lookup_join
from starmart.operators.keys import with_dense_key
from starmart.operators.overlap import most_alike

UNIFIED_ARTISTS_SQL = """
WITH RECURSIVE r AS (SELECT DISTINCT artist_id, artist_name FROM song_catalog WHERE artist_id IS NOT NULL),
l AS (SELECT DISTINCT a.artist_id AS x, b.artist_id AS y FROM r a JOIN r b USING (artist_name) WHERE artist_name <> ''),
c AS (SELECT artist_id AS x, artist_id AS y FROM r UNION SELECT c.x, l.y FROM c JOIN l ON c.y = l.x),
u AS (SELECT x AS artist_id, min(y) AS unified_id FROM c GROUP BY x),
n AS (SELECT unified_id, artist_name, count(*) AS n FROM song_catalog JOIN u USING (artist_id) GROUP BY ALL)
SELECT artist_id, unified_id, unified_name FROM u JOIN (
    SELECT unified_id, artist_name AS unified_name FROM n
    QUALIFY row_number() OVER (PARTITION BY unified_id ORDER BY n DESC, artist_name) = 1) USING (unified_id)
"""


def unified_artists(catalog: DataFrame) -> DataFrame:
    """One common id, the smallest, for catalog artist ids linked by equal names, over any number of steps.

    ``unified_name`` is the name on most records of the artist. An empty or
    missing name links nothing. Each id of a name is linked to the smallest
    one of that name, so a name on many ids gives as many links, not pairs.
    """
    named = catalog.where("artist_id is not null").groupBy("artist_id", "artist_name").agg(F.count("*").alias("n"))
    hubs = named.where("artist_name != ''").groupBy("artist_name").agg(F.min("artist_id").alias("hub"))
    links = named.join(hubs, "artist_name").where("artist_id != hub").select("artist_id", "hub")
    roots = connected_components(links).withColumnRenamed("node", "artist_id")
    ids = named.join(roots, "artist_id", "left").select(
        "artist_id", F.coalesce("root", "artist_id").alias("unified_id"), "artist_name", "n")
    names = (ids.where("artist_name is not null").groupBy("unified_id", "artist_name").agg(F.sum("n").alias("n"))
             .groupBy("unified_id").agg(F.min_by("artist_name", F.struct(-F.col("n"), "artist_name")).alias("unified_name")))
    return ids.select("artist_id", "unified_id").distinct().join(names, "unified_id", "left").select(
        "artist_id", "unified_id", "unified_name")


SIMILAR_ARTISTS_SQL = """
WITH l AS (SELECT DISTINCT userId, artist FROM listen_events WHERE userId IS NOT NULL AND artist IS NOT NULL),
n AS (SELECT artist, count(*) AS n FROM l GROUP BY artist),
p AS (SELECT a.artist, b.artist AS similar_artist, count(*) AS common_listeners
      FROM l a JOIN l b ON a.userId = b.userId AND a.artist <> b.artist GROUP BY ALL HAVING count(*) >= 3),
s AS (SELECT p.*, common_listeners / (x.n + y.n - common_listeners) AS similarity
      FROM p JOIN n x ON x.artist = p.artist JOIN n y ON y.artist = p.similar_artist)
SELECT artist, CAST(row_number() OVER w AS INTEGER) AS position, similar_artist, common_listeners, similarity FROM s
WINDOW w AS (PARTITION BY artist ORDER BY similarity DESC, common_listeners DESC, similar_artist)
QUALIFY position <= 10
"""


def similar_artists(events: DataFrame, k: int = 10, min_common: int = 3,
                    cell_rows: int = 4_000_000) -> DataFrame:
    """The ``k`` artists whose listeners overlap most with each artist's own.

    Similarity is the share of common listeners among all listeners of the
    two. Pairs with fewer than ``min_common`` common listeners don't count, so
    artists with fewer listeners than that are left out before pairs are
    made; every other pair is counted exactly. Artists are dealt into blocks,
    so that about ``cell_rows`` pairs of listener and artist make one.
    """
    heard = events.where("userId is not null and artist is not null").select("userId", "artist")
    sizes = heard.distinct().groupBy("artist").agg(F.count("*").alias("n")).where(F.col("n") >= min_common)
    known = with_dense_key(sizes, "id", ["artist"])  # ids in the order of names, which decides ties
    blocks = max(8, -(-(known.agg(F.sum("n")).first()[0] or 0) // cell_rows))
    names = known.select("id", F.col("artist").alias("name"))
    baskets = (lookup_join(heard, names, ["artist"], ["name"], "inner")
               .groupBy(F.col("userId").cast("long").alias("member"), (F.col("id") % blocks).alias("block"))
               .agg(F.collect_set("id").alias("sets")))
    return (most_alike(baskets, blocks, k, min_common)
            .join(names.withColumnRenamed("name", "artist"), "id")
            .join(names.select(F.col("id").alias("other"), F.col("name").alias("similar_artist")), "other")
            .select("artist", "position", "similar_artist", F.col("common").alias("common_listeners"), "similarity"))
