"""Largest factor products against trying every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.operators import products


@pytest.mark.parametrize("k,block_size", [(3, 16), (10, 64), (5, 1000)])
def test_best_products_are_those_of_all_pairs(spark, k, block_size):
    # made-up factors: few long items, most of them short, and repeated ones
    rng = np.random.default_rng(4)
    users = (rng.normal(1, 1, (60, 4))).astype("float32")
    items = (rng.normal(0.5, 1, (300, 4)) / np.arange(1, 301)[:, None] ** 0.5).astype("float32")
    items[200:220] = items[3]
    played = {(u, int(i)) for u in range(60) for i in rng.choice(300, 5 * u, replace=False)}
    frame = lambda rows: spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "id int, features array<float>")
    got = products.largest_products(frame(users), frame(items), spark.createDataFrame(sorted(played), "user int, item int"),
                                    k, block_size, users_per_task=7).collect()
    scores = (users.astype(float) @ items.astype(float).T).astype("float32")
    for u in range(60):
        best = lambda pairs: sorted((-float(s), i) for i, s in pairs)[:k]
        want = best((i, s) for i, s in enumerate(scores[u]) if (u, i) not in played)
        assert best((r.item, r.score) for r in got if r.user == u) == want


def test_short_items_are_not_tried_for_every_user(spark):
    # made-up factors: the first ten items are far longer than the other 990
    rng = np.random.default_rng(5)
    users, items = rng.uniform(0.5, 1, (200, 4)), rng.uniform(0.5, 1, (1000, 4))
    items[10:] /= 1000
    frame = lambda rows: spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "id int, features array<float>")
    # only user 0 has played the long ones
    played = spark.range(10).select(F.lit(0).alias("user"), F.col("id").cast("int").alias("item"))
    got = products.largest_products(frame(users), frame(items), played, k=5, block_size=20)
    assert {r.user for r in got.groupBy("user").count().where("count > 5").collect()} <= {0}
