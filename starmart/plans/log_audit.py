"""What became of every raw log line, and erasing listeners from logs and tables."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.joins import fits_broadcast, lookup_join
from starmart.plans.star import catalog_keys
from starmart.plans.versions import publish
from starmart.plans.warehouse import qualified
from starmart.schemas import STAGING_LOGS
from starmart.sources.json_load import dealt_out, is_blank, parse_log_lines, parse_records


def audit_log_load(lines: DataFrame, paths: list[str], catalog: DataFrame) -> DataFrame:
    """For each raw log file, how many lines were blank, rejected, loaded, delivered before, plays and matched plays.

    A line is delivered before if its exact text stands in an earlier file by
    name, or earlier in its own. Texts are compared by SHA-256, so the log
    itself isn't shuffled. ``lines`` holds each line of a file once.
    """
    blank = is_blank(F.col("line"))
    files = lines.groupBy("file_path").agg(F.count("*").alias("lines"), F.count_if(blank).alias("blank_lines"))
    firsts = (lines.where(~blank).groupBy(F.unhex(F.sha2("line", 256)).alias("text"))
              .agg(F.min(F.struct("file_path", "line_no"))["file_path"].alias("file_path"))
              .groupBy("file_path").agg(F.count("*").alias("firsts")))
    loaded = F.col("_reason").isNull()
    play = loaded & F.col("artist").isNotNull()
    # plays of one song in one file are counted before they meet the catalog
    counts = (parse_log_lines(dealt_out(lines), paths)
              .groupBy("file_path", loaded.alias("loaded"), play.alias("play"),
                       F.when(play, F.col("song")).alias("song"), F.when(play, F.col("artist")).alias("artist"))
              .agg(F.count("*").alias("n")))
    matched = lookup_join(counts, catalog_keys(catalog).select("_title", "_artist_name").distinct(),
                          ["song", "artist"], ["_title", "_artist_name"])
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    loads = matched.groupBy("file_path").agg(
        total(~F.col("loaded")).alias("rejected_lines"), total(F.col("loaded")).alias("loaded_lines"),
        total(F.col("play")).alias("plays"), total(F.col("_title").isNotNull()).alias("matched_plays"))
    known = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    redelivered = F.col("lines") - F.col("blank_lines") - F.coalesce("firsts", F.lit(0))
    return (files.join(loads, "file_path", "left").join(firsts, "file_path", "left")
            .select("file_path", "lines", "blank_lines", known("rejected_lines"), known("loaded_lines"),
                    redelivered.alias("redelivered_lines"), known("plays"), known("matched_plays")))


def _lines_with_user(lines: DataFrame, paths: list[str]) -> DataFrame:
    """Non-blank ``lines`` with their ``userId`` and whether it could be read (``assigned``)."""
    at = STAGING_LOGS.columns.index("userId")
    only_user = replace(STAGING_LOGS, schema=T.StructType([STAGING_LOGS.schema[at]]), max_lengths={})
    read = parse_records(lines.withColumn("_text", F.col("line")), "_text", only_user, [paths[at]])
    return read.select(*lines.columns, "userId", F.col("_reason").isNull().alias("assigned"))


def erase_cancelled_users(spark: SparkSession, events: DataFrame, lines: DataFrame, paths: list[str],
                          songplays: DataFrame, users: DataFrame, database: str) -> DataFrame:
    """Remove every listener who ever confirmed a cancellation, with all their rows, from logs and tables.

    The rest is written to ``database`` as ``listen_events``, ``log_lines``,
    ``play_history`` and ``star_users``. Log lines whose listener can't be
    read go to ``unassigned_log_lines`` for review. All five change at the
    same moment, or none if the job fails. Rows without a listener stay.
    Returns for each table how many rows were removed, set aside and kept.
    """
    gone = (events.where((F.col("page") == "Cancellation Confirmation") & F.col("userId").isNotNull())
            .select(F.col("userId").cast("long").alias("_gone")).distinct())
    gone = F.broadcast(gone) if fits_broadcast(gone) else gone
    stay = lambda df, user: df.join(gone, F.col(user).cast("long") == F.col("_gone"), "left_anti")
    read = _lines_with_user(lines, paths)
    given = {"listen_events": events, "log_lines": lines, "play_history": songplays, "star_users": users}
    publish(spark, database, replace={
        "listen_events": stay(events, "userId"),
        "log_lines": lines.where(is_blank(F.col("line"))).union(
            stay(read.where("assigned"), "userId").select(*lines.columns)),
        "unassigned_log_lines": read.where("not assigned").select(*lines.columns),
        "play_history": stay(songplays, "user_id"),
        "star_users": stay(users, "user_id")})
    stored = lambda name: spark.table(qualified(database, name))
    count = lambda df, table, kind: df.groupBy().count().select(
        F.lit(table).alias("table_name"), F.lit(kind).alias("kind"), F.col("count").alias("n"))
    counts = [count(df, name, "all") for name, df in given.items()]
    counts += [count(stored(name), name, "kept") for name in given]
    counts.append(count(stored("unassigned_log_lines"), "log_lines", "unassigned"))
    rows = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0))
    return (reduce(DataFrame.union, counts).groupBy("table_name")
            .agg((rows("all") - rows("unassigned") - rows("kept")).alias("removed_rows"),
                 rows("unassigned").alias("unassigned_rows"), rows("kept").alias("kept_rows")))
