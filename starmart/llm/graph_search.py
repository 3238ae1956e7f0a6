"""Approximate nearest neighbours by a robust-pruned directed graph.

Vectors are spread over shards by hash. Each shard gets a graph: a greedy
search over what is built so far proposes neighbours for a vector, and relaxed
distance pruning keeps those that no kept one is much closer to, so edges lead
in diverse directions. Queries run a beam search in every shard, and the best
of all shards are ranked by exact distance.

Equal vectors are one node of a graph, whatever their number.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.scratch import Scratch

#: Edges of a node, width of the beam, how much closer a kept neighbour must be
#: to replace another, and nodes added at once.
DEGREE, BEAM, RELAXED, BATCH = 32, 80, 1.2, 512


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of a[i] to each b[i, j]."""
    d = b - a[:, None, :]
    return np.einsum("ijk,ijk->ij", d, d)


def beam_search(x: np.ndarray, graph: np.ndarray, starts: np.ndarray, queries: np.ndarray,
                beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """Nodes near each query and their squared distances, nearest first; -1 pads."""
    n, rows = len(queries), np.arange(len(queries))
    ids = np.full((n, beam), -1)
    far = np.full((n, beam), np.inf, np.float32)
    k = min(beam, len(starts))
    first = _squares(queries, np.broadcast_to(x[starts], (n, len(starts), x.shape[1])))
    order = np.argsort(first, axis=1)[:, :k]
    ids[:, :k], far[:, :k] = starts[order], np.take_along_axis(first, order, 1)
    done = ids < 0
    seen = np.zeros((n, len(x)), bool)
    seen[:, starts] = True
    while True:
        live = rows[~done.all(axis=1)]
        if not len(live):
            return ids, far
        pick = np.argmin(np.where(done[live], np.inf, far[live]), axis=1)
        done[live, pick] = True
        near = graph[ids[live, pick]]
        fresh = (near >= 0) & ~seen[live[:, None], near]
        seen[live[:, None], np.where(near >= 0, near, near.max(axis=1, keepdims=True))] |= True
        dist = np.where(fresh, _squares(queries[live], x[near]), np.inf)
        all_far = np.concatenate([far[live], dist], axis=1)
        all_ids = np.concatenate([ids[live], np.where(fresh, near, -1)], axis=1)
        all_done = np.concatenate([done[live], ~fresh], axis=1)
        best = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        far[live] = np.take_along_axis(all_far, best, 1)
        ids[live] = np.take_along_axis(all_ids, best, 1)
        done[live] = np.take_along_axis(all_done, best, 1)


def _pruned(x: np.ndarray, nodes: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Diverse neighbours of each node out of its candidates (-1 pads)."""
    far = np.where((near >= 0) & (near != nodes[:, None]), _squares(x[nodes], x[near]), np.inf)
    order = np.argsort(far, axis=1, kind="stable")[:, :3 * DEGREE]
    near, far = np.take_along_axis(near, order, 1), np.take_along_axis(far, order, 1)
    out, rows = np.full((len(nodes), DEGREE), -1), np.arange(len(nodes))
    for k in range(DEGREE):
        pick = np.argmin(far, axis=1)
        ok = np.isfinite(far[rows, pick])
        if not ok.any():
            break
        chosen = near[rows, pick]
        out[:, k] = np.where(ok, chosen, -1)
        covered = RELAXED ** 2 * _squares(x[chosen], x[near]) <= far
        far = np.where(covered | (near == chosen[:, None]), np.inf, far)
    return out


def build_graph(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours of every row of ``x`` and the rows where searches start."""
    graph = np.full((len(x), DEGREE), -1)
    order = np.random.default_rng(7).permutation(len(x))
    starts = order[:16]
    graph[starts] = _pruned(x, starts, np.tile(starts, (len(starts), 1)))
    at = len(starts)
    while at < len(x):
        new = order[at:at + min(at, BATCH)]
        at += len(new)
        ids, _ = beam_search(x, graph, starts, x[new])
        graph[new] = _pruned(x, new, ids)
        # edges back; nodes that get too many are pruned again
        source, target = np.repeat(new, DEGREE), graph[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by = np.argsort(target, kind="stable")
        source, target = source[by], target[by]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        wide = np.full((len(nodes), DEGREE + int(count.max())), -1)
        wide[:, :DEGREE] = graph[nodes]
        nth = np.arange(len(target)) - np.repeat(first, count)
        wide[np.repeat(np.arange(len(nodes)), count), DEGREE + nth] = source
        degree = (wide >= 0).sum(axis=1)
        few = degree <= DEGREE
        graph[nodes[few]] = -np.sort(-wide[few], axis=1)[:, :DEGREE]
        if not few.all():
            graph[nodes[~few]] = _pruned(x, nodes[~few], wide[~few])
    return graph, starts


def usable(vector: str) -> str:
    """SQL condition: not null, not zero, and all components are finite."""
    return (f"exists({vector}, x -> x != 0) and "
            f"forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")


def build_index(vectors: DataFrame, scratch: Scratch, *, k: int, shard_rows: int) -> DataFrame:
    """Write one graph for each shard; return it as a table.

    A node has a vector and the ``k + 1`` smallest ids that hold it.
    """
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    nodes = (vectors.withColumn("nth", first).where(F.col("nth") <= k + 1)
             .groupBy("vector").agg(F.collect_list("vec_id").alias("ids")))
    nodes = scratch.keep(nodes, "nodes")
    shards = 1 + nodes.count() // shard_rows
    nodes = nodes.select(F.size("vector").alias("dim"), F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("shard"),
                         "vector", "ids")

    def graph(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.reset_index(drop=True)
        near, starts = build_graph(np.stack(rows["vector"]).astype(np.float32))
        return rows.assign(node=rows.index, start=rows.index.isin(starts), near=list(near))

    kind = nodes.schema["vector"].dataType.simpleString()
    return scratch.keep(nodes.groupBy("dim", "shard").applyInPandas(
        graph, f"dim int, shard long, vector {kind}, ids array<long>, node int, start boolean, near array<int>"),
        "index")


def nearest(vectors: DataFrame, queries: DataFrame, *, k: int = 10, shard_rows: int = 4096,
            query_rows: int = 16384) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by Euclidean distance.

    Both tables have ``vec_id`` and ``vector``. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, the distance in double precision; ties
    go to the smaller id. A query's own id is no candidate. Vectors that are
    null, empty, zero or hold null or non-finite components take no part, nor
    do rows without an id. Vectors of different length are never compared.
    Repeated rows of a vector and id are candidates of their own. Queries are
    searched in blocks of about ``query_rows``.
    """
    scratch = Scratch(vectors.sparkSession, "graph-search")
    index = build_index(vectors.where(f"vec_id is not null and {usable('vector')}"), scratch,
                        k=k, shard_rows=shard_rows)
    queries = queries.where(f"vec_id is not null and {usable('vector')}").select("vec_id", "vector").distinct()
    blocks = 1 + queries.count() // query_rows
    shards = index.select(F.col("dim").alias("dim"), F.col("shard").alias("shard")).distinct()
    asked = (queries.select(F.size("vector").alias("dim"), F.col("vec_id").alias("query_id"), "vector",
                            F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")).join(shards, "dim"))
    parts = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(nodes: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found: list[pd.DataFrame] = []
        if len(nodes) and len(asked):
            nodes = nodes.sort_values("node")
            exact = np.stack(nodes["vector"]).astype(np.float64)
            graph, members = np.stack(nodes["near"]), nodes["ids"].to_numpy()
            starts = np.flatnonzero(nodes["start"])
            for at in range(0, len(asked), BATCH):
                part = asked.iloc[at:at + BATCH]
                q = np.stack(part["vector"]).astype(np.float64)
                ids, _ = beam_search(exact.astype(np.float32), graph, starts, q.astype(np.float32))
                for own, vector, near in zip(part["query_id"], q, ids[:, :2 * k + 2]):
                    near = near[near >= 0]
                    score = np.sqrt(((exact[near] - vector) ** 2).sum(axis=1))
                    hits = pd.DataFrame({"query_id": own, "vec_id": np.concatenate(members[near]),
                                         "score": np.repeat(score, [len(members[i]) for i in near])})
                    found.append(hits[hits["vec_id"] != own].sort_values(["score", "vec_id"]).head(k))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    key = ["dim", "shard", "block"]
    hits = parts.groupBy(*key).cogroup(asked.groupBy(*key)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
