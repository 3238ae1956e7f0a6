"""Keeping the staged catalog up to date from a feed of numbered changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.warehouse import write_frame, write_table
from starmart.schemas import STAGING_SONGS

APPLY_CATALOG_CHANGES_SQL = """
WITH last AS (
    SELECT * FROM catalog_changes WHERE song_id IS NOT NULL AND operation IN ('put', 'delete')
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY change_no DESC) = 1)
SELECT c.* FROM song_catalog c WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.song_id = c.song_id)
UNION ALL
SELECT num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name,
       song_id, title, duration, year FROM last WHERE operation = 'put'
"""

_VALID = "(song_id is not null and coalesce(operation in ('put', 'delete'), false))"


def changed_catalog(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """The catalog after all changes; the last change of a song decides alone.

    A ``put`` replaces all records of its song by one, a ``delete`` removes
    them. Records without a song id, or whose song has no valid change, stay
    as they are. Applying the same changes again alters nothing.
    """
    columns = STAGING_SONGS.columns
    last = (changes.where(_VALID).groupBy(F.col("song_id").alias("changed"))
            .agg(F.max(F.struct("change_no", "operation", *columns)).alias("last")))
    # records without an id need no join, where they would all meet in one task
    kept = (catalog.where(F.col("song_id").isNotNull())
            .join(last, F.col("song_id") == F.col("changed"), "left_anti").select(columns))
    return (kept.union(catalog.where(F.col("song_id").isNull()).select(columns))
            .union(last.where("last.operation = 'put'").select("last.*").select(columns)))


def rejected_changes(changes: DataFrame) -> DataFrame:
    """Changes that can't be applied: without a song id, or with an unknown operation."""
    return changes.where(f"not {_VALID}")


def apply_catalog_changes(catalog: DataFrame, changes: DataFrame, database: str) -> DataFrame:
    """Store the changed catalog as ``staging_songs`` and return it.

    Changes without a song id or with an unknown operation go to
    ``rejected_catalog_changes``. The table is switched once it is complete,
    so a failed job leaves the old catalog in place.
    """
    write_frame(rejected_changes(changes), database, "rejected_catalog_changes")
    return write_table(changed_catalog(catalog, changes), database, STAGING_SONGS)


CATALOG_LOCATION_CLEANUP_SQL = """
WITH r AS (
    SELECT artist_id, artist_location AS l, artist_latitude AS x, artist_longitude AS y FROM song_catalog
    UNION ALL
    SELECT artist_id, artist_location, artist_latitude, artist_longitude
    FROM catalog_changes WHERE operation = 'put')
SELECT artist_id, COUNT(*) FILTER (l IS NULL) AS null_records, COUNT(*) FILTER (l = '') AS empty_records
FROM r WHERE artist_id IS NOT NULL GROUP BY artist_id
HAVING null_records > 0 AND empty_records > 0 AND null_records + empty_records = COUNT(*)
   AND COUNT(DISTINCT concat_ws('/', coalesce(x::VARCHAR, '-'), coalesce(y::VARCHAR, '-'))) = 1
"""


def catalog_location_cleanup(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Artists whose places differ only by an empty against a missing location.

    Counts the records of either kind, in the catalog and in all ``put``
    changes. Artists with a real location or several coordinates are left out.
    """
    columns = ["artist_id", "artist_location", "artist_latitude", "artist_longitude"]
    records = catalog.select(columns).union(changes.where("operation = 'put'").select(columns))
    place, location = F.struct("artist_latitude", "artist_longitude"), F.col("artist_location")
    return (records.where(F.col("artist_id").isNotNull()).groupBy("artist_id")
            .agg(F.count_if(location.isNull()).alias("null_records"),
                 F.count_if(location == "").alias("empty_records"), F.count("*").alias("n"),
                 F.min(place).alias("low"), F.max(place).alias("high"))
            .where("null_records > 0 and empty_records > 0 and null_records + empty_records = n and low <=> high")
            .select("artist_id", "null_records", "empty_records"))
