"""Approximate queries stay within their stated error of exact answers."""

import pandas as pd
import pytest

from starmart.plans import approximate as ap
from starmart.sources.tables import listen_events
from tests.conftest import sf_dir
from tests.oracle import assert_same, duckdb_result

SCALES = ["sf0.01", "odd"]


def _exact(folder, sql):
    return duckdb_result(folder, sql)


@pytest.mark.parametrize("sf", SCALES)
def test_daily_active_users_within_5_percent(spark, sf):
    folder = sf_dir(sf)
    got = ap.approx_daily_active_users(listen_events(spark, folder)).toPandas()
    exact = _exact(folder, """
        SELECT CAST(make_timestamp((ts // 1000) * 1000000) AS DATE) AS day,
               COUNT(DISTINCT userId) AS n FROM listen_events WHERE userId IS NOT NULL
        GROUP BY 1""")
    m = exact.assign(day=pd.to_datetime(exact.day)).merge(
        got.assign(day=pd.to_datetime(got.day)), on="day", how="outer")
    assert len(m) == len(exact) == len(got)
    assert ((m.active_users_estimate - m.n).abs() <= 0.05 * m.n).all()


@pytest.mark.parametrize("sf", SCALES)
def test_distinct_listeners_within_5_percent(spark, sf):
    folder = sf_dir(sf)
    got = ap.approx_distinct_listeners_per_song(listen_events(spark, folder)).toPandas()
    exact = _exact(folder, """
        SELECT song, artist, COUNT(DISTINCT userId) AS n FROM listen_events
        WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY 1, 2""")
    m = exact.merge(got, on=["song", "artist"], how="outer")
    assert len(m) == len(exact) == len(got)
    assert ((m.listeners_estimate - m.n).abs() <= 0.05 * m.n).all()


@pytest.mark.parametrize("sf", SCALES)
def test_quantiles_rank_within_one_percent(spark, sf):
    folder = sf_dir(sf)
    got = ap.approx_plays_per_user_quantiles(listen_events(spark, folder)).toPandas()
    counts = _exact(folder, """
        SELECT COUNT(*) AS c FROM listen_events
        WHERE artist IS NOT NULL AND userId IS NOT NULL GROUP BY userId""").c
    n = len(counts)
    assert sorted(got.q) == [0.5, 0.9, 0.99]
    for q, v in zip(got.q, got.plays_at_q):
        assert v in set(counts)
        at_most, below = (counts <= v).sum(), (counts < v).sum()
        assert below - 0.01 * n <= q * n <= at_most + 0.01 * n


@pytest.mark.parametrize("sf", SCALES)
def test_heavy_hitters(spark, sf):
    folder = sf_dir(sf)
    got = ap.approx_top_songs(listen_events(spark, folder))
    assert_same(got, _exact(folder, ap.APPROX_TOP_SONGS_SQL))
