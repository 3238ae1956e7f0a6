"""The sets that share most with each set, exactly, without a row for every pair.

Members are given as baskets: the sets that one member is in. Sets are dealt
into blocks, and each pair of blocks is a cell that gets its part of every
basket. A cell counts its pairs in memory and gives only the best of each set,
so what is shuffled grows with the baskets and the number of blocks, not with
the square of a basket's size.

A pair that counts shares at least ``min_common`` members, so one of them is
not among the ``min_common - 1`` members that would make the most pairs of a
cell. Those make no pairs: they are only added where other members make one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.topk import top_k_per_group

#: Pairs that a task makes at once.
PAIRS = 4_000_000


def _entries(baskets: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Member and size of each basket, and the sets of all of them in a row."""
    sets = baskets["sets"]
    return baskets["member"].to_numpy(), pc.list_value_length(sets).to_numpy(), pc.list_flatten(sets).to_numpy()


def _pairs_of_cell(cell: pa.Table, k: int, min_common: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Set, other set, common members and similarity of the ``k`` best others of each set in a cell."""
    (member, size, sets), (other_member, other_size, others) = (
        _entries(cell.filter(side)) for side in (cell["first"], pc.invert(cell["first"])))
    if not len(sets) or not len(others):
        return
    members, place = np.unique(np.concatenate([member, other_member]), return_inverse=True)
    place, other_place = place[:len(member)], place[len(member):]
    start, width, made = (np.zeros(len(members), np.int64) for _ in range(3))
    start[other_place], width[other_place] = np.cumsum(other_size) - other_size, other_size
    made[place] = size * width[place]
    of, (ids, a, a_size), (other_ids, b, b_size) = np.repeat(place, size), *(
        np.unique(x, return_inverse=True, return_counts=True) for x in (sets, others))

    busiest = np.argsort(-made, kind="stable")[:min_common - 1]
    in_a, in_b = np.zeros((len(busiest), len(ids)), bool), np.zeros((len(busiest), len(other_ids)), bool)
    for n, m in enumerate(busiest):
        in_a[n, a[of == m]] = in_b[n, b[start[m]:start[m] + width[m]]] = True
    width[busiest] = 0

    by = np.argsort(a, kind="stable")
    of, a = of[by], a[by]
    wide = width[of]
    made = np.cumsum(wide)
    last = np.flatnonzero(np.diff(a, append=-1))  # a set's pairs are made together
    stops = np.unique([*last[np.searchsorted(made[last], np.arange(PAIRS, made[-1], PAIRS))], last[-1]]) + 1
    for lo, hi in zip([0, *stops], stops):
        w = wide[lo:hi]
        at = np.arange(w.sum()) + np.repeat(start[of[lo:hi]] - np.cumsum(w) + w, w)
        pair, common = np.unique(np.repeat(a[lo:hi], w) * len(other_ids) + b[at], return_counts=True)
        x, y = np.divmod(pair, len(other_ids))
        for here, there in zip(in_a, in_b):
            common += here[x] & there[y]
        kept = (common >= min_common) & (ids[x] != other_ids[y])
        x, y, common = x[kept], y[kept], common[kept]
        share = common / (a_size[x] + b_size[y] - common)
        order = np.lexsort((-common, -share, x))  # stable, so equal ones stay by id
        best = order[np.arange(len(x)) - np.searchsorted(x, x) < k]
        yield ids[x[best]], other_ids[y[best]], common[best], share[best]


def most_alike(baskets: DataFrame, blocks: int, k: int, min_common: int) -> DataFrame:
    """The ``k`` sets most alike to each set: ``id``, ``position``, ``other``, ``common``, ``similarity``.

    ``baskets`` has one row for each ``member`` (a long) and ``block``, with
    the ids of the member's ``sets`` of that block; a block is any fixed part
    of the sets, numbered below ``blocks``. Similarity is the share of common
    members among all members of both. Ties go to more common members, then to
    the smaller id. Pairs with fewer than ``min_common`` don't count.
    """
    def best(cell: pa.Table) -> pa.Table:
        names, found = ["id", "other", "common", "similarity"], list(_pairs_of_cell(cell, k, min_common))
        types = [pa.int32(), pa.int32(), pa.int64(), pa.float64()]
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names)

    all_blocks = F.sequence(F.lit(0), F.lit(blocks - 1))
    cells = F.concat(
        F.transform(all_blocks, lambda n: F.struct(F.col("block").alias("x"), n.alias("y"), F.lit(True).alias("first"))),
        F.transform(all_blocks, lambda n: F.struct(n.alias("x"), F.col("block").alias("y"), F.lit(False).alias("first"))))
    found = (baskets.select("member", "sets", F.inline(cells)).groupBy("x", "y")
             .applyInArrow(best, "id int, other int, common long, similarity double"))
    order = [F.desc("similarity"), F.desc("common"), F.asc("other")]
    return top_k_per_group(found, ["id"], k, order, rank="position")
