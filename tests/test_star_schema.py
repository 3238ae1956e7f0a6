"""Star-schema builders on hand-made golden rows and on the delivered tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.operators.joins import hot_keys
from starmart.plans import star, star_reports
from starmart.sources.tables import listen_events, song_catalog
from tests.conftest import sf_dir
from tests.oracle import assert_same, duckdb_result

CATALOG_DDL = ("num_songs int, artist_id string, artist_latitude double, "
               "artist_longitude double, artist_location string, artist_name string, "
               "song_id string, title string, duration double, year int")
EVENTS_DDL = ("artist string, auth string, firstName string, gender string, "
              "itemInSession int, lastName string, length double, level string, "
              "location string, method string, page string, registration bigint, "
              "sessionId int, song string, status int, ts bigint, userAgent string, "
              "userId int")


@pytest.fixture(scope="module")
def golden(spark):
    # made-up catalog and events covering duplicates, NULL ids, one artist id
    # with two names, case mismatches, a daylight-saving gap and ISO weeks
    cat = [
        ("SO1", "Alpha", "AR1", "Ana", "Oslo", 59.5, 10.75, 200.5, 2001),
        ("SO1", "Alpha", "AR1", "Ana", "Oslo", 59.5, 10.75, 200.5, 2001),
        ("SO2", "Beta", "AR2", "Bo", None, None, None, 180.25, 0),
        ("SO3", "Gamma", "AR2", "Bo & Co", None, None, None, 240.0, 1999),
        ("SO4", "Delta", "AR3", "Cy", "", None, None, 99.0, 2010),
        (None, "Echo", "AR4", "Di", "Rome", 41.75, 12.5, 120.0, 2015),
        ("SO5", "Fox", None, "Ed", None, None, None, 150.0, 2016),
    ]
    catalog = spark.createDataFrame(
        [(1, a, lat, lon, loc, name, sid, t, d, y)
         for sid, t, a, name, loc, lat, lon, d, y in cat], CATALOG_DDL)
    ev = [
        ("Ana", "Alpha", 1, "Kim", "Lee", "F", "free", 10, 1541289600100),
        ("Bo", "Beta", 1, "Kim", "Lee", "F", "paid", 10, 1541289600999),
        ("Bo", "Beta", 2, "Max", "Roy", "M", "free", 20, 1546214400000),
        ("Bo", "Beta", 2, "Max", "Roy", "M", "free", 20, 1546214400000),
        ("ana", "Alpha", 2, "Max", "Roy", "M", "free", 21, 1609459200000),
        ("Di", "Echo", 3, "Sam", "Poe", "M", "free", 30, 1520735400000),
        ("Ed", "Fox", 3, "Sam", "Poe", "M", "free", 30, 1520735401000),
        (None, None, 4, "Uma", "Fay", "F", "paid", 40, 1541289700000),
        (None, None, None, None, None, None, "free", 50, 1541289800000),
    ]
    events = spark.createDataFrame(
        [(a, None, fn, g, None, ln, None, lv, "Town", None, None, None, sid, s, None, ts,
          "UA", u) for a, s, u, fn, ln, g, lv, sid, ts in ev], EVENTS_DDL)
    return events, catalog


def test_golden_songplays(golden):
    events, catalog = golden
    fact = star.songplays(events, catalog).orderBy("songplay_id").collect()
    got = sorted((r.start_time, r.user_id, r.level, r.song_id, r.artist_id, r.session_id)
                 for r in fact)
    t = dt.datetime
    want = sorted([
        (t(2018, 3, 11, 2, 30, 0), 3, "free", None, "AR4", 30),
        (t(2018, 3, 11, 2, 30, 1), 3, "free", "SO5", None, 30),
        (t(2018, 11, 4), 1, "free", "SO1", "AR1", 10),
        (t(2018, 11, 4), 1, "free", "SO1", "AR1", 10),
        (t(2018, 11, 4), 1, "paid", "SO2", "AR2", 10),
        (t(2018, 12, 31), 2, "free", "SO2", "AR2", 20),
        (t(2018, 12, 31), 2, "free", "SO2", "AR2", 20),
        (t(2021, 1, 1), 2, "free", None, None, 21),
    ], key=lambda r: tuple((x is None, x) for x in r))
    assert sorted(got, key=lambda r: tuple((x is None, x) for x in r)) == want
    ids = [r.songplay_id for r in fact]
    assert len(set(ids)) == len(ids) and min(ids) >= 0
    # ids follow the layout: ordered by start time
    assert [r.start_time for r in fact] == sorted(r.start_time for r in fact)


def test_golden_time_dimension(golden):
    events, _ = golden
    got = sorted(tuple(r) for r in star.time(events).collect())
    t = dt.datetime
    assert got == [
        (t(2018, 3, 11, 2, 30, 0), 2, 11, 10, 3, 2018, 0),
        (t(2018, 3, 11, 2, 30, 1), 2, 11, 10, 3, 2018, 0),
        (t(2018, 11, 4), 0, 4, 44, 11, 2018, 0),
        (t(2018, 12, 31), 0, 31, 1, 12, 2018, 1),
        (t(2021, 1, 1), 0, 1, 53, 1, 2021, 5),
    ]


def test_golden_dimensions_and_reports(golden):
    events, catalog = golden
    users = sorted((r.user_id, r.level) for r in star.users(events).collect())
    assert users == [(1, "free"), (1, "paid"), (2, "free"), (3, "free"), (4, "paid")]
    assert sorted(r.song_id for r in star.songs(catalog).collect()) == [
        "SO1", "SO2", "SO3", "SO4", "SO5"]
    assert sorted((r.artist_id, r.name) for r in star.artists(catalog).collect()) == [
        ("AR1", "Ana"), ("AR2", "Bo"), ("AR2", "Bo & Co"), ("AR3", "Cy"), ("AR4", "Di")]
    top = [tuple(r) for r in star_reports.top_played_songs(events, catalog).collect()]
    assert top == [("Beta", "Bo", 3), ("Beta", "Bo & Co", 3), ("Alpha", "Ana", 2)]
    levels = [tuple(r) for r in star_reports.user_level_distribution(events).collect()]
    assert levels == [("free", 3), ("paid", 2)]


def test_results_do_not_depend_on_session_time_zone(spark, golden):
    events, catalog = golden
    before = sorted(tuple(r) for r in star.time(events).collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        after = sorted(tuple(r) for r in star.time(events).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_fact_matches_sql_apart_from_ids(spark):
    folder = sf_dir("sf0.01")
    fact = star.songplays(listen_events(spark, folder), song_catalog(spark, folder))
    ids = fact.agg(F.count("songplay_id"), F.count_distinct("songplay_id"),
                   F.min("songplay_id")).first()
    assert ids[0] == ids[1] and ids[2] >= 0
    assert_same(fact.drop("songplay_id"),
                duckdb_result(folder, star.FACT_SONGPLAYS_WITHOUT_ID_SQL))


def test_fact_ids_repeat_across_runs(spark):
    folder = sf_dir("sf0.01")
    ev, cat = listen_events(spark, folder), song_catalog(spark, folder)
    a = star.songplays(ev, cat).collect()
    b = star.songplays(ev, cat).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_fact_fails_on_play_without_user(spark):
    folder = sf_dir("odd")
    with pytest.raises(Exception, match="column userId is NULL"):
        star.songplays(listen_events(spark, folder), song_catalog(spark, folder)).count()
    with pytest.raises(Exception, match="column userId is NULL"):
        star_reports.top_played_songs(listen_events(spark, folder),
                                      song_catalog(spark, folder)).collect()


def test_salted_lookup_equals_broadcast_lookup(spark):
    folder = sf_dir("sf0.01")
    ev, cat = listen_events(spark, folder), song_catalog(spark, folder)
    broadcast = star.songplays(ev, cat, with_ids=False)
    salted = star.songplays(ev, cat, with_ids=False, max_broadcast_rows=10,
                            rows_per_task=200, sample_fraction=0.5)
    hot = hot_keys(star.plays(ev), ["song", "artist"], rows_per_task=200,
                   sample_fraction=0.5).collect()
    assert ("Velvet Static Harbor", "Glass Orchard Collective") in [
        (r.song, r.artist) for r in hot]
    assert sorted(map(tuple, broadcast.collect()), key=str) == sorted(
        map(tuple, salted.collect()), key=str)


def test_broadcast_check_bounds_rows_and_bytes(spark):
    from starmart.operators.joins import fits_broadcast
    # made-up lookup rows with long text
    df = spark.createDataFrame([("x" * 1000, i) for i in range(100)], "t string, n int")
    assert fits_broadcast(df, max_rows=100, max_bytes=10 ** 6)
    assert not fits_broadcast(df, max_rows=99, max_bytes=10 ** 6)
    assert not fits_broadcast(df, max_rows=100, max_bytes=50_000)
