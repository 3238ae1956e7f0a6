"""Reports from raw files through stored tables, and song files that close gaps."""

import pytest

from starmart import queries
from starmart.plans import catalog_quality


def test_song_files_closing_gaps(spark):
    plays = spark.createDataFrame(
        [("a", "x"), ("a", "x"), ("b", "x"), (None, "x"), ("c", None), ("A", "x")], "song string, artist string")
    catalog = spark.createDataFrame([("b", "x")], "title string, artist_name string")
    body = '{{"song_id": "{}", "title": "{}", "artist_name": "x"}}'
    files = spark.createDataFrame(
        [("1", body.format("s1", "a")), ("2", body.format("s2", "a")), ("3", body.format("s3", "b")),
         ("4", body.format("s4", "a") * 2), ("5", ""), ("6", body.format("s6", "z"))], "file_path string, body string")
    got = catalog_quality.song_files_closing_gaps(plays, catalog, files).collect()
    assert sorted(map(tuple, got)) == [("1", "s1", "a", "x", 2), ("2", "s2", "a", "x", 2)]
