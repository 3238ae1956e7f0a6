"""Artists that share listeners: exact over any dealing into blocks, and bounded for very active listeners."""

import random
from collections import defaultdict

from starmart.plans.artists import similar_artists


def test_every_dealing_into_blocks_gives_the_exact_ranking(spark):
    rng = random.Random(3)
    heard = {(u, f"a{int(rng.paretovariate(0.7)) % 60}") for u in range(90) for _ in range(12)}
    heard |= {(u, f"a{n}") for u in (1000, 1001, 1002) for n in range(60)}
    rows = [*heard, *list(heard)[:50], (None, "a1"), (5, None)]
    listeners = defaultdict(set)
    for user, artist in heard:
        listeners[artist].add(user)
    expected = set()
    for a, mine in listeners.items():
        near = []
        for b, theirs in listeners.items():
            common = len(mine & theirs)
            if a != b and common >= 3:
                near.append((-common / len(mine | theirs), -common, b))
        expected |= {(a, n, b, -common, -share) for n, (share, common, b) in enumerate(sorted(near)[:10], 1)}
    events = spark.createDataFrame(rows, "userId int, artist string")
    for cell_rows in (4_000_000, 100):
        assert {tuple(r) for r in similar_artists(events, cell_rows=cell_rows).collect()} == expected


def test_a_listener_of_very_many_artists_makes_no_row_for_each_pair(spark):
    events = spark.range(30_000).selectExpr(
        "explode(array(0, 1 + id div 2, 100000 + id div 2)) as userId", "cast(id as string) as artist")
    got = similar_artists(events)
    assert got.count() == 30_000
    assert got.where("position != 1 or similarity != 1 or common_listeners != 3 "
                     "or cast(artist as int) div 2 != cast(similar_artist as int) div 2").isEmpty()
