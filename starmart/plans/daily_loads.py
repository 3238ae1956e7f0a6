"""Raw logs loaded day by day, with both standard reports as they stood after each day.

A load takes all days that are not loaded yet, one or a backlog of many, and
adds them to the star tables in a single step. The reports come from stored
partial counts, so a new day reads its own lines and those counts, not the
plays of earlier days.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.plans import star
from starmart.plans.refresh import added_rows
from starmart.plans.versions import publish
from starmart.plans.warehouse import conform, enforce, laid_out, qualified, write_frame
from starmart.schemas import ARTISTS, SONGPLAYS, SONGS, STAGING_LOGS, STAGING_SONGS, TIME, USERS
from starmart.sources.json_load import file_date, is_blank, parse_log_lines, parse_song_files

REPORTS = "report string, song_title string, artist_name string, level string, total bigint"
REJECTS = "file_path string, line_no int, reason string, column_name string"
SONG = ["song_title", "artist_name"]


def load_catalog(spark: SparkSession, song_files: DataFrame, database: str) -> bool:
    """Store the catalog, its songs and artists, and empty tables for what the logs bring.

    Song files that a strict load rejects go to ``song_file_rejects``. Done
    once for a database; repeated, it changes nothing and gives False.
    """
    parsed = parse_song_files(song_files)
    catalog, empty = parsed.where("_reason is null"), lambda schema: spark.createDataFrame([], schema)
    ready = lambda df, spec: laid_out(enforce(conform(df, spec), spec, lengths=False), spec)
    return publish(spark, database, batch="catalog", replace={
        "song_file_rejects": parsed.where("_reason is not null").select(
            "file_path", F.col("_reason").alias("reason"), F.col("_column").alias("column_name")),
        "catalog": conform(catalog, STAGING_SONGS),
        SONGS.name: ready(star.songs(catalog), SONGS), ARTISTS.name: ready(star.artists(catalog), ARTISTS),
        **{spec.name: empty(spec.schema) for spec in (SONGPLAYS, USERS, TIME)},
        "log_line_rejects": empty(REJECTS), "loaded_days": empty("load_day date"),
        "song_play_counts": empty("load_day date, song_title string, artist_name string, n bigint"),
        "daily_reports": empty(f"load_day date, {REPORTS}")})


def _reported_plays(events: DataFrame, catalog: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """How often each load day's fact rows count for each song title and artist name."""
    plays = star.plays(events).groupBy("load_day", "song", "artist").agg(F.count("*").alias("plays"))
    found = (lookup_join(plays, star.catalog_keys(catalog), ["song", "artist"], ["_title", "_artist_name"], "inner")
             .groupBy("load_day", "song_id", "artist_id").agg(F.sum("plays").alias("plays")))
    titles = songs.groupBy("song_id", F.col("title").alias("song_title")).agg(F.count("*").alias("songs"))
    names = artists.groupBy("artist_id", F.col("name").alias("artist_name")).agg(F.count("*").alias("artists"))
    return (found.join(titles, "song_id").join(names, "artist_id").groupBy("load_day", *SONG)
            .agg(F.sum(F.col("plays") * F.col("songs") * F.col("artists")).alias("n")))


def standings(counts: DataFrame, keys: list[str], days: list[datetime.date], k: int | None = None) -> DataFrame:
    """Running totals of ``keys`` at the end of each of ``days``, or only the ``k`` highest of each day.

    ``counts`` has ``load_day``, ``keys`` and ``n``; what lies before the
    first of the days counts on all of them. A total stands until its key
    counts again. Totals never fall, so the k-th highest of those that
    changed on a day is a lower bound for that day and all later ones, and
    only totals that reach it are carried to the days on which they stand.
    """
    first = F.greatest("load_day", F.lit(days[0]))
    by_key = Window.partitionBy(*keys).orderBy("since")
    totals = (counts.groupBy(first.alias("since"), *keys).agg(F.sum("n").alias("n"))
              .select("since", *keys, F.sum("n").over(by_key).alias("total"), F.lead("since").over(by_key).alias("until")))
    order = [F.desc("total"), *[F.asc_nulls_last(c) for c in keys]]
    least = {}
    if k is not None:
        totals = totals.checkpoint()  # one row for each key and day on which it counts
        place = F.row_number().over(Window.partitionBy("since").orderBy(*order))
        least = {r.since: r.total for r in totals.withColumn("place", place).where(F.col("place") == k).collect()}
    bound, marks = 0, []
    for day in days:
        bound = max(bound, least.get(day, 0))
        marks.append(F.struct(F.lit(day).alias("day"), F.lit(bound).cast("long").alias("bound")))
    stands = lambda m: ((m["day"] >= F.col("since")) & (F.col("until").isNull() | (m["day"] < F.col("until")))
                        & (m["bound"] <= F.col("total")))
    daily = (totals.select(F.explode(F.filter(F.array(*marks), stands)).alias("at"), *keys, "total")
             .select(F.col("at.day").alias("load_day"), *keys, "total"))
    if k is None:
        return daily
    place = F.row_number().over(Window.partitionBy("load_day").orderBy(*order))
    return daily.withColumn("place", place).where(F.col("place") <= k).drop("place")


def load_new_days(spark: SparkSession, log_lines: DataFrame, paths: list[str], database: str) -> bool:
    """Add all days of ``log_lines`` that are not loaded yet to the tables that :func:`load_catalog` made.

    A line's day is the ``log_data/YYYY/MM/DD/`` part of its path. Rejected
    lines and those without a day go to ``log_line_rejects``. Star tables,
    rejects, counts and ``daily_reports`` change together or, if the load
    fails, not at all. Days must arrive in order: one before the last loaded
    day is an error. Without a new day nothing changes and False is given.
    """
    stored = lambda name: spark.table(qualified(database, name))
    dated = log_lines.withColumn("load_day", file_date(F.col("file_path")))
    # one row for each day
    loaded = {r[0] for r in stored("loaded_days").collect()}
    days = sorted({r[0] for r in dated.select("load_day").distinct().collect()} - loaded - {None})
    if not days:
        return False
    if loaded and days[0] < max(loaded):
        raise ValueError(f"log lines of {days[0]} arrived after {max(loaded)} was loaded")
    undated = dated.where("load_day is null").where(~is_blank(F.col("line"))).select(
        "file_path", "line_no", F.lit("no_load_day").alias("reason"), F.lit(None).cast("string").alias("column_name"))
    undated = undated.exceptAll(stored("log_line_rejects").where("reason = 'no_load_day'"))
    parsed = write_frame(parse_log_lines(dated.where(F.col("load_day").isin(days)), paths), database, "incoming_lines")
    rejects = parsed.where("_reason is not null").select(
        "file_path", "line_no", F.col("_reason").alias("reason"), F.col("_column").alias("column_name"))
    events = parsed.where("_reason is null").select("load_day", *STAGING_LOGS.columns)

    counts = write_frame(_reported_plays(events, stored("catalog"), stored(SONGS.name), stored(ARTISTS.name)),
                         database, "incoming_counts")
    top = standings(stored("song_play_counts").select(*counts.columns).union(counts), SONG, days, k=10)
    before = stored(USERS.name).select(F.lit(days[0]).alias("load_day"), "user_id", "level")
    users = (before.union(events.where("userId is not null").select("load_day", "userId", "level"))
             .groupBy("user_id", "level").agg(F.min("load_day").alias("load_day"))
             .groupBy("load_day", "level").agg(F.count("*").alias("n")))
    none = F.lit(None).cast("string")
    reports = top.select("load_day", F.lit("top_played_songs").alias("report"), *SONG, none.alias("level"), "total").union(
        standings(users, ["level"], days).select(
            "load_day", F.lit("user_level_distribution"), none, none, "level", "total"))
    return publish(spark, database, append=added_rows(spark, events, stored("catalog"), database) | {
        "log_line_rejects": rejects.union(undated), "song_play_counts": counts, "daily_reports": reports,
        "loaded_days": spark.createDataFrame([(day,) for day in days], "load_day date")})


def daily_loads_to_reports(spark: SparkSession, song_files: DataFrame, log_lines: DataFrame, paths: list[str],
                           database: str) -> DataFrame:
    """Load the catalog if ``database`` lacks it, then all new days; return both reports after each day's load."""
    load_catalog(spark, song_files, database)
    load_new_days(spark, log_lines, paths, database)
    return spark.table(qualified(database, "daily_reports"))
