"""Reading delivered tables from a data folder (one Parquet file or folder each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def listen_events(spark: SparkSession, folder: str) -> DataFrame:
    """The staged application events (typed copy of the log lines)."""
    return read_table(spark, folder, "listen_events")


def song_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The staged song catalog (typed copy of the song files)."""
    return read_table(spark, folder, "song_catalog")
