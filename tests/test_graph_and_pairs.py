"""Transition rank against a brute-force power iteration; pairs against SQL."""

import numpy as np
import pandas as pd
import pytest

from starmart.operators.graph import pagerank
from starmart.plans import session_graph as sg
from starmart.sources.tables import listen_events
from tests.conftest import sf_dir
from tests.oracle import assert_same, duckdb_result


def brute_force_rank(events: pd.DataFrame, damping=0.85):
    p = events[events.artist.notna() & events.song.notna() & events.userId.notna()]
    nodes = sorted(set(zip(p.song, p.artist)))
    idx = {k: i for i, k in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for _, g in p.sort_values(["ts", "itemInSession"], kind="stable").groupby(
            ["userId", "sessionId"]):
        seq = [idx[(s, a)] for s, a in zip(g.song, g.artist)]
        for u, v in zip(seq, seq[1:]):
            w[u, v] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        flow = (r[out > 0] / out[out > 0]) @ w[out > 0]
        nr = (1 - damping) / n + damping * (flow + dangling / n)
        if np.abs(nr - r).max() < 1e-15:
            r = nr
            break
        r = nr
    return {k: r[i] for k, i in idx.items()}


def _events_with_ties(spark):
    # made-up events for the test: ties in ts broken by itemInSession, a
    # dangling song, self-loops, a NULL song and an anonymous play
    rows = [
        ("A", "x", 1, 10, 1000, 0), ("B", "x", 1, 10, 1000, 1), ("A", "x", 1, 10, 2000, 2),
        ("A", "x", 1, 10, 3000, 3), ("C", "y", 1, 10, 9000, 4), ("B", "x", 2, 20, 5, 0),
        ("D", "z", 2, 20, 6, 1), (None, "z", 2, 20, 7, 2), ("A", "x", None, 30, 8, 0),
        ("C", "y", 3, 40, 1, 0), ("A", "x", 3, 40, 1, 1), ("E", "q", 4, 50, 1, 0),
    ]
    return spark.createDataFrame(
        rows, "song string, artist string, userId int, sessionId int, ts bigint, "
              "itemInSession int")


def test_rank_small_graph_matches_brute_force(spark):
    ev = _events_with_ties(spark)
    got = {(r.song, r.artist): r["rank"] for r in sg.song_transition_rank(ev).collect()}
    want = brute_force_rank(ev.toPandas())
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-3)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-9)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_rank_on_event_log_matches_brute_force(spark, sf):
    ev = listen_events(spark, sf_dir(sf))
    got = {(r.song, r.artist): r["rank"] for r in sg.song_transition_rank(ev).collect()}
    want = brute_force_rank(ev.toPandas())
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-3)


def test_ranks_of_closed_groups_settle_soon(spark):
    # made-up graph: a loop apart from the rest, and a hub whose neighbours partly lead nowhere
    edges = [(0, 0, 1)] + [(i, 1, 1) for i in range(2, 10)] + [(1, i, 1) for i in range(2, 13)]
    n = 13
    flow = np.zeros((n, n))
    for a, b, w in edges:
        flow[b, a] = w
    out = flow.sum(axis=0)
    flow = np.where(out > 0, flow / np.where(out > 0, out, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))
    got = pagerank(spark.createDataFrame(edges, "src long, dst long, w long"), spark.range(n), max_iterations=27)
    assert {r.id: r["rank"] for r in got.collect()} == pytest.approx(dict(enumerate(want)), rel=1e-3)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_co_played_pairs_match_sql(spark, sf):
    folder = sf_dir(sf)
    got = sg.co_played_song_pairs(listen_events(spark, folder))
    assert_same(got, duckdb_result(folder, sg.CO_PLAYED_SONG_PAIRS_SQL), ordered=True)


def test_top_pairs_with_small_probe_matches_brute_force(spark):
    # made-up baskets: a probe of two items forces the second counting pass
    rows = [(b, it) for b, items in enumerate(
        [["a", "b", "c"], ["a", "b"], ["b", "c", "d"], ["c", "d"], ["a", "d"], ["d", "e", "a"],
         ["e", "b"], ["a", "a", "b"]]) for it in items]
    df = spark.createDataFrame(rows, "basket int, item string")
    from itertools import combinations
    from collections import Counter
    counts = Counter()
    by_basket = {}
    for b, it in rows:
        by_basket.setdefault(b, set()).add(it)
    for items in by_basket.values():
        counts.update(combinations(sorted(items), 2))
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    from starmart.operators.pairs import top_pairs
    for probe in (1, 2, 64):
        got = [((r.item_a, r.item_b), r.baskets)
               for r in top_pairs(df, ["basket"], ["item"], n=3, probe_items=probe).collect()]
        assert got == want
