"""Edges of loading, streaming and refreshing."""

import os

import pytest
from pyspark.sql.types import LongType

from starmart import queries
from starmart.plans import star
from tests.conftest import sf_dir


def test_fact_ids_repeat_without_partition_merging(spark):
    folder = sf_dir("sf0.01")
    events = spark.read.parquet(f"{folder}/listen_events.parquet")
    catalog = spark.read.parquet(f"{folder}/song_catalog.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        one = star.songplays(events, catalog).toPandas()
        two = star.songplays(events.repartition(5), catalog).toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    key = lambda t: t.sort_values("songplay_id").reset_index(drop=True)
    assert key(one).equals(key(two)) and one["songplay_id"].is_unique
