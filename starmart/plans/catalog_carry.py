"""Carrying catalog changes through to the stored star tables.

Only plays whose title and artist have other catalog records than before are
looked up again. All other fact rows, and their ids, stay as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.joins import fits_broadcast
from starmart.operators.keys import with_content_key
from starmart.plans import star
from starmart.plans.catalog_changes import APPLY_CATALOG_CHANGES_SQL, changed_catalog, rejected_changes
from starmart.plans.versions import publish
from starmart.plans.warehouse import conform, enforce, laid_out, qualified, write_frame
from starmart.schemas import ARTISTS, SONGPLAYS, SONGS, STAGING_SONGS

PLAY = [c for c in SONGPLAYS.columns if c != "songplay_id"]

CATALOG_CHANGES_TO_SONGPLAYS_SQL = f"""
WITH new_catalog AS ({APPLY_CATALOG_CHANGES_SQL}),
both_facts AS (
    SELECT *, -1 AS n FROM ({star.FACT_SONGPLAYS_WITHOUT_ID_SQL})
    UNION ALL
    SELECT *, 1 AS n FROM ({star.FACT_SONGPLAYS_WITHOUT_ID_SQL.replace("JOIN song_catalog c", "JOIN new_catalog c")}))
SELECT {', '.join(PLAY)}, CAST(SUM(n) AS BIGINT) AS row_change FROM both_facts GROUP BY ALL HAVING SUM(n) <> 0
"""


def _same(left: DataFrame, right: DataFrame, columns: list[str]):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def _difference(old: DataFrame, new: DataFrame, name: str) -> DataFrame:
    """Rows that occur a different number of times in the two, and by how many more in ``new``."""
    count = lambda df, sign: df.groupBy(*df.columns).agg((F.count("*") * sign).alias(name))
    columns = old.columns
    return (count(old, -1).union(count(new, 1)).groupBy(*columns).agg(F.sum(name).alias(name))
            .where(F.col(name) != 0))


def songplay_changes(events: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Fact rows that come (positive ``row_change``) or go when catalog ``old`` becomes ``new``."""
    keys = _difference(star.catalog_keys(old), star.catalog_keys(new), "n").select("_title", "_artist_name").distinct()
    keys = F.broadcast(keys) if fits_broadcast(keys) else keys
    # the check of incomplete plays covers all of them, not only those looked up again
    hit = star.complete_plays(events).join(
        keys, (F.col("song") == F.col("_title")) & (F.col("artist") == F.col("_artist_name")), "left_semi")
    touched = lambda catalog: catalog.join(
        keys, (F.col("title") == F.col("_title")) & (F.col("artist_name") == F.col("_artist_name")), "left_semi")
    fact = lambda catalog: star.songplays(hit, touched(catalog), with_ids=False)
    return _difference(fact(old), fact(new), "row_change")


def _changed_fact(fact: DataFrame, changes: DataFrame) -> DataFrame:
    """Fact rows after ``changes``: of equal rows those with the lowest ids stay, new ones get higher ids."""
    gone = changes.where("row_change < 0")
    # few rows are equal to one that goes; only they are numbered
    side = F.broadcast(gone) if fits_broadcast(gone) else gone
    stay = fact.join(side, _same(fact, gone, PLAY), "left_anti")
    some = fact.join(side, _same(fact, gone, PLAY)).select(*[fact[c] for c in SONGPLAYS.columns], "row_change")
    last = F.row_number().over(Window.partitionBy(*PLAY).orderBy(F.desc("songplay_id")))
    some = some.withColumn("nth", last).where("nth > -row_change").select(*SONGPLAYS.columns)
    top = fact.agg(F.max("songplay_id")).first()[0]
    come = changes.where("row_change > 0").select(*PLAY, F.explode(F.sequence(F.lit(1), "row_change"))).select(*PLAY)
    added = with_content_key(come, "songplay_id", 0 if top is None else top + 1)
    return stay.select(*SONGPLAYS.columns).union(some).union(added.select(*SONGPLAYS.columns))


def carry_catalog_changes(spark: SparkSession, events: DataFrame, catalog: DataFrame, changes: DataFrame,
                          database: str) -> DataFrame:
    """Apply ``changes`` to ``catalog`` and to the star tables built from it; return the fact rows that changed.

    ``database`` holds the star tables of ``events`` and ``catalog``. Its
    songplays, songs and artists become what a full rebuild gives, and the
    changed catalog is stored beside them as ``catalog``, all at the same
    moment. Rows that stay keep their ``songplay_id``. Changes without a song
    id or with an unknown operation go to ``rejected_catalog_changes``. A play
    without userId or ts fails the job, which leaves the tables as they were.
    """
    write_frame(rejected_changes(changes), database, "rejected_catalog_changes")
    new = changed_catalog(catalog, changes)
    found = write_frame(songplay_changes(events, catalog, new), database, "songplay_changes")
    fact = _changed_fact(spark.table(qualified(database, SONGPLAYS.name)), found)
    ready = {spec.name: laid_out(enforce(conform(df, spec), spec, lengths=False), spec)
             for spec, df in ((SONGPLAYS, fact), (SONGS, star.songs(new)), (ARTISTS, star.artists(new)))}
    publish(spark, database, replace=ready | {"catalog": conform(new, STAGING_SONGS)})
    return found
