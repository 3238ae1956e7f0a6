"""Full and staged refreshes: repeatable, validated first, stored sorted."""

import json

import pytest

from starmart.plans import star
from starmart.plans.warehouse import new_database, qualified
from starmart.sources.tables import listen_events, song_catalog
from tests.conftest import sf_dir


def _raw(spark, bad_line=False):
    # made-up raw catalog files and log lines for the test
    songs = [
        ("song_data/A/B/C/1.json", json.dumps({"num_songs": 1, "artist_id": "AR1",
                                               "artist_name": "Ana", "song_id": "SO1",
                                               "title": "Alpha", "duration": 200.5,
                                               "year": 2001}, indent=2)),
        ("song_data/A/B/D/2.json", '{"artist_id": "AR2", "artist_name": "Bo", '
                                   '"song_id": "SO2", "title": "Beta", "year": "0"}'),
        ("song_data/A/B/D/3.json", "  "),
    ]
    events = [
        {"artist": "Ana", "song": "Alpha", "userId": "1", "level": "free", "ts": 1541289600100,
         "sessionId": 10, "firstName": "Kim"},
        {"artist": "Bo", "song": "Beta", "userId": "2", "level": "paid",
         "ts": "1.5412896009E12", "sessionId": 20},
        {"artist": None, "page": "Home", "userId": "", "level": "free", "ts": 1541289700000,
         "sessionId": 30},
        {"artist": "Cy", "song": "Gone", "userId": 3, "level": "free", "ts": 1546214400000.0,
         "sessionId": 40},
    ]
    lines = [("log_data/2018/11/04/e-1.json", i + 1, json.dumps(e))
             for i, e in enumerate(events)]
    lines.append(("log_data/2018/11/04/e-1.json", len(lines) + 1, ""))
    if bad_line:
        lines.append(("log_data/2018/11/05/e-2.json", 1, '{"artist": "X", "ts": 5'))
    return (spark.createDataFrame(songs, "file_path string, body string"),
            spark.createDataFrame(lines, "file_path string, line_no int, line string"))


def test_empty_catalog_keeps_every_play(spark):
    from starmart.plans import star_reports
    events = listen_events(spark, sf_dir("sf0.001"))
    empty = song_catalog(spark, sf_dir("sf0.001")).limit(0)
    fact = star.songplays(events, empty)
    assert fact.count() == star.plays(events).count()
    assert fact.where("song_id is not null or artist_id is not null").count() == 0
    assert star_reports.top_played_songs(events, empty).count() == 0
