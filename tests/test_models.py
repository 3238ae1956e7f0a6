"""Models: held-out accuracy on planted signals, and the shape of their output."""

import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from starmart.plans import models
from starmart.sources.tables import listen_events, song_catalog
from tests.conftest import sf_dir

EVENTS_DDL = ("artist string, auth string, firstName string, gender string, "
              "itemInSession int, lastName string, length double, level string, "
              "location string, method string, page string, registration bigint, "
              "sessionId int, song string, status int, ts bigint, userAgent string, "
              "userId int")


def _event(user, session, ts, page, level="free", artist=None, song=None):
    return (artist, "Logged In", "F", "M", 0, "L", 200.0 if artist else None, level, "X",
            "PUT", page, 1, session, song, 200, ts, "UA", user)


def _planted_churn(spark, users=400, seed=3):
    # made-up log: users who will cancel give many thumbs down first
    rnd = random.Random(seed)
    rows = []
    for u in range(users):
        churner = u % 4 == 0
        t = 1_700_000_000_000 + u
        for i in range(30):
            t += 60_000
            bad = rnd.random() < (0.5 if churner else 0.05)
            page = "Thumbs Down" if bad else ("NextSong" if i % 2 else "Thumbs Up")
            rows.append(_event(u, u, t, page, artist="A" if page == "NextSong" else None,
                               song="S" if page == "NextSong" else None))
        if churner:
            rows.append(_event(u, u, t + 1, "Cancel"))
            rows.append(_event(u, u, t + 2, models.CANCELLED))
    return spark.createDataFrame(rows, EVENTS_DDL)


def test_churn_model_holds_up_on_unseen_users(spark):
    data = models.churn_training_set(_planted_churn(spark))
    train = data.where(F.col("userId") % 5 != 0)
    test = data.where(F.col("userId") % 5 == 0)
    model = models.train_classifier(train)
    scored = models.score(model, test, "s").withColumn("label", F.col("label").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="label").evaluate(scored)
    assert auc > 0.9


def test_churn_features_stop_before_cancelling(spark):
    data = models.churn_training_set(_planted_churn(spark, users=8)).collect()
    churner = [r for r in data if r.userId == 0][0]
    assert churner.label == 1.0 and churner.n_events == 30


def test_churn_output_on_event_log(spark):
    folder = sf_dir("sf0.01")
    ev = listen_events(spark, folder)
    out = models.predict_churn(ev).collect()
    users = ev.where("userId is not null").select("userId").distinct().count()
    assert len(out) == users == len({r.user_id for r in out})
    assert all(0.0 <= r.churn_score <= 1.0 for r in out)
    cancelled = {r.userId for r in ev.where(F.col("page") == models.CANCELLED).collect()}
    assert {r.user_id for r in out if r.churned == 1} == cancelled


def test_upgrade_output_on_event_log(spark):
    ev = listen_events(spark, sf_dir("sf0.01"))
    out = models.predict_paid_upgrade(ev).collect()
    free = ev.where("userId is not null and level = 'free'").select("userId").distinct().count()
    assert len(out) == free
    assert all(0.0 <= r.upgrade_score <= 1.0 for r in out)
    assert sum(r.upgraded for r in out) > 0


def _planted_tastes(spark, seed=5):
    # made-up catalog and plays: two groups of listeners with disjoint tastes
    rnd = random.Random(seed)
    songs = [(f"G{g}S{i}", f"Song {g}-{i}", f"Artist {g}") for g in range(2) for i in range(20)]
    catalog = spark.createDataFrame(
        [(1, f"AR{a[-1]}", None, None, None, a, sid, t, 200.0, 2000) for sid, t, a in songs],
        "num_songs int, artist_id string, artist_latitude double, artist_longitude double, "
        "artist_location string, artist_name string, song_id string, title string, "
        "duration double, year int")
    rows = []
    for u in range(60):
        g = u % 2
        mine = [s for s in songs if s[0].startswith(f"G{g}")]
        for sid, title, artist in rnd.sample(mine, 12):
            for _ in range(rnd.randint(1, 4)):
                rows.append(_event(u, u, 1_700_000_000_000 + len(rows), "NextSong",
                                   artist=artist, song=title))
    return spark.createDataFrame(rows, EVENTS_DDL), catalog


def test_recommendations_follow_taste_and_skip_played(spark):
    events, catalog = _planted_tastes(spark)
    recs = models.recommend_songs(events, catalog, k=5).collect()
    played = {(r.userId, r.song) for r in events.collect()}
    titles = {r.song_id: r.title for r in catalog.collect()}
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append(r)
    assert len(by_user) == 60
    in_group = 0
    for u, rs in by_user.items():
        assert sorted(r.rank for r in rs) == [1, 2, 3, 4, 5]
        assert all((u, titles[r.song_id]) not in played for r in rs)
        in_group += sum(r.song_id.startswith(f"G{u % 2}") for r in rs)
    assert in_group / (5 * 60) > 0.9


def test_recommendations_on_event_log(spark):
    folder = sf_dir("sf0.01")
    recs = models.recommend_songs(listen_events(spark, folder), song_catalog(spark, folder))
    rows = recs.collect()
    assert rows and all(1 <= r.rank <= 10 for r in rows)
    per_user = {}
    for r in rows:
        per_user.setdefault(r.user_id, []).append(r.score)
    for scores in per_user.values():
        assert len(scores) <= 10


def test_listeners_outside_the_catalog_get_popular_songs(spark):
    events, catalog = _planted_tastes(spark)
    # made-up newcomer whose only play is a song missing from the catalog
    extra = spark.createDataFrame([_event(999, 999, 1_800_000_000_000, "NextSong",
                                          artist="Nobody", song="Unknown")], EVENTS_DDL)
    recs = models.recommend_songs(events.unionByName(extra), catalog, k=5)
    mine = [r for r in recs.collect() if r.user_id == 999]
    assert sorted(r.rank for r in mine) == [1, 2, 3, 4, 5]
    counts = models.play_counts(events, catalog).groupBy("song_id").agg(F.sum("plays").alias("n"))
    top = [r.song_id for r in counts.orderBy(F.desc("n"), F.asc("song_id")).limit(5).collect()]
    assert [r.song_id for r in sorted(mine, key=lambda r: r.rank)] == top
