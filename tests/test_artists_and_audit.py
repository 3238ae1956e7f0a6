"""Linked artist ids, the account of raw log lines, and erased listeners."""

import json
import random

from pyspark.sql import functions as F

from starmart.operators.components import connected_components
from starmart.plans import artists
from starmart.sources.tables import  song_catalog


def test_components_of_chains_and_random_links(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(300)] + [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)]
    links += [(5000, 5000), (7, 7), (3, 2)]
    root = {n: n for link in links for n in link}
    for _ in root:  # smaller roots spread along the links until none changes
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.root for r in got.collect()} == root


def test_artist_ids_without_links_and_missing_names(spark):
    rows = [("B", "x"), ("A", "x"), ("A", "y"), ("C", "y"), ("D", ""), ("E", ""), ("F", None), (None, "x"), ("C", "y")]
    got = artists.unified_artists(spark.createDataFrame(rows, "artist_id string, artist_name string"))
    assert {tuple(r) for r in got.collect()} == {
        ("A", "A", "y"), ("B", "A", "y"), ("C", "A", "y"), ("D", "D", ""), ("E", "E", ""), ("F", "F", None)}
    assert artists.unified_artists(got.select("artist_id", F.col("unified_name").alias("artist_name")).limit(0)).isEmpty()


def _line(**values):
    return json.dumps(values)
