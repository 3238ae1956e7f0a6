"""Results stay exact when one key, one song or one group of copies is huge.

The made-up log below gives one listener about a third of all events, one
song about a third of all plays and one event thousands of copies; the
salted join, bucketed scans and pair counting must still agree with plain
SQL over the same rows.
"""

import os
import random
import tempfile

import pandas as pd
import pytest

from starmart.plans import activity, session_graph, star
from starmart.plans.listening import churned_users, CHURNED_USERS_SQL
from tests.oracle import assert_same, duckdb_result

COLUMNS = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
           "level", "location", "method", "page", "registration", "sessionId", "song",
           "status", "ts", "userAgent", "userId"]


@pytest.fixture(scope="module")
def skewed(tmp_path_factory):
    # made-up events and catalog for the test
    rnd = random.Random(11)
    songs = [(f"Song {i}", f"Artist {i % 7}") for i in range(40)]
    rows = []
    t0 = 1_800_000_000_000
    for i in range(6000):
        hot_user = i % 3 == 0
        user = 7 if hot_user else rnd.randint(1, 60)
        session = (user * 1000) + (i // 500 if hot_user else rnd.randint(0, 5))
        song, artist = songs[0] if rnd.random() < 0.33 else rnd.choice(songs)
        ts = t0 + i * rnd.randint(1_000, 900_000) // 3
        page = ("NextSong" if rnd.random() < 0.8
                else rnd.choice(["Home", "Cancellation Confirmation"]))
        play = page == "NextSong"
        rows.append([artist if play else None, "Logged In", "F", "F", i % 50, "L",
                     200.0, rnd.choice(["free", "paid"]), "X", "PUT", page, 1, session,
                     song if play else None, 200, ts, "UA", user])
    copy = rows[10]
    rows += [list(copy) for _ in range(3000)]
    events = pd.DataFrame(rows, columns=COLUMNS).astype(
        {"itemInSession": "int32", "sessionId": "int32", "status": "int32", "userId": "int32"})
    catalog = pd.DataFrame(
        [(1, f"AR{j}", None, None, None, a, f"SO{j}", s, 200.0, 2000)
         for j, (s, a) in enumerate(songs)] + [(1, "AR0", None, None, None, songs[0][1], "SO0",
                                                songs[0][0], 200.0, 2000)],
        columns=["num_songs", "artist_id", "artist_latitude", "artist_longitude",
                 "artist_location", "artist_name", "song_id", "title", "duration", "year"])
    folder = str(tmp_path_factory.mktemp("skewed"))
    events.to_parquet(os.path.join(folder, "listen_events.parquet"), index=False)
    catalog.to_parquet(os.path.join(folder, "song_catalog.parquet"), index=False)
    return folder


def _tables(spark, folder):
    return (spark.read.parquet(os.path.join(folder, "listen_events.parquet")),
            spark.read.parquet(os.path.join(folder, "song_catalog.parquet")))


def test_salted_fact_matches_sql(spark, skewed):
    ev, cat = _tables(spark, skewed)
    fact = star.songplays(ev, cat, with_ids=True, max_broadcast_rows=1, rows_per_task=100,
                          sample_fraction=0.2)
    ids = fact.select("songplay_id").distinct().count()
    assert ids == fact.count()
    assert_same(fact.drop("songplay_id"), duckdb_result(skewed, star.FACT_SONGPLAYS_WITHOUT_ID_SQL))


@pytest.mark.parametrize("bucket_ms", [60_000, 3_600_000])
def test_bucketed_scans_match_sql(spark, skewed, bucket_ms):
    ev, _ = _tables(spark, skewed)
    assert_same(activity.user_level_changes(ev, bucket_ms=bucket_ms),
                duckdb_result(skewed, activity.USER_LEVEL_CHANGES_SQL))
    assert_same(activity.gap_sessions(ev, bucket_ms=bucket_ms),
                duckdb_result(skewed, activity.GAP_SESSIONS_SQL))
    assert_same(activity.song_skip_rates(ev, bucket_ms=bucket_ms),
                duckdb_result(skewed, activity.SONG_SKIP_RATES_SQL))


def test_pairs_and_churn_match_sql(spark, skewed):
    ev, _ = _tables(spark, skewed)
    assert_same(session_graph.co_played_song_pairs(ev),
                duckdb_result(skewed, session_graph.CO_PLAYED_SONG_PAIRS_SQL), ordered=True)
    assert_same(churned_users(ev), duckdb_result(skewed, CHURNED_USERS_SQL))


def test_transitions_count_copies_as_self_loops(spark, skewed):
    ev, _ = _tables(spark, skewed)
    edges = session_graph.song_transitions(ev, bucket_ms=60_000).toPandas()
    p = ev.where("artist is not null and song is not null and userId is not null").toPandas()
    p = p.sort_values(["userId", "sessionId", "ts", "itemInSession", "song", "artist"],
                      kind="stable")
    want = {}
    for _, g in p.groupby(["userId", "sessionId"]):
        seq = list(zip(g.song, g.artist))
        for u, v in zip(seq, seq[1:]):
            want[u + v] = want.get(u + v, 0) + 1
    got = {(r.src_song, r.src_artist, r.dst_song, r.dst_artist): r.w
           for r in edges.itertuples()}
    assert got == want


