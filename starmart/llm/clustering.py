"""Exact k-means that looks again only at vectors whose cluster may have changed.

A vector's gap is how much nearer its own centroid is than any other. While
the centroids have moved less than that since the gap was taken, the vector
stays where it is. Each block of vectors keeps a heap of gaps for each
cluster, offset by the drift accumulated when they were taken: only vectors
whose gap has expired are popped, and compared with all centroids again.

Vectors are integers, so distances and means are exact. They are stored once,
bucketed by block; a round reads them beside the blocks' heaps without a
shuffle and writes the heaps anew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.scratch import Scratch
from starmart.plans.warehouse import new_database

BLOCKS = "block long, vec_ids array<long>, vectors binary"
STATE = ("block long, owners binary, gaps array<binary>, members array<binary>, "
         "sums array<long>, counts array<long>")
ASSIGNED = "vec_id long, cluster int, distance long"
#: Components stay below it, so that squared distances fit 64 bits.
LIMIT = 1 << 27
#: Vectors in a block, about, and the most buckets they are stored in.
BLOCK, BUCKETS = 10_000, 50_000


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        vectors = batch.column(1).flatten().to_numpy()
        if len(vectors) and np.abs(vectors).max() >= LIMIT:
            raise ValueError(f"a vector has a component of {LIMIT} or more after scaling")
        ids = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column(0))
        yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), ids,
                                          pa.array([vectors.astype("<i4").tobytes()])],
                                         ["block", "vec_ids", "vectors"])
        number += 1


def _advance(batches: Iterable[pa.RecordBatch], centroids: np.ndarray, drift: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Assign the vectors of each block; ``sums`` and ``counts`` say what changed for each cluster."""
    k, dims = centroids.shape
    for row in (r for batch in batches for r in batch.to_pylist()):
        vectors = np.frombuffer(row["vectors"], "<i4").reshape(-1, dims).astype(np.int64)
        sums, counts = np.zeros((k, dims), np.int64), np.zeros(k, np.int64)
        if row.get("owners") is None:
            owners, heaps, due = np.full(len(vectors), -1, "<i4"), [[] for _ in range(k)], np.arange(len(vectors))
        else:
            owners, due = np.frombuffer(row["owners"], "<i4").copy(), []
            heaps = [list(zip(np.frombuffer(g, "<f8").tolist(), np.frombuffer(m, "<i4").tolist()))
                     for g, m in zip(row["gaps"], row["members"])]
            for heap, moved in zip(heaps, drift.tolist()):
                while heap and heap[0][0] <= moved:
                    due.append(heappop(heap)[1])
            due = np.array(due, np.int64)
        if len(due):
            again = vectors[due]
            squares = np.stack([((again - c) ** 2).sum(1) for c in centroids])
            new, old = squares.argmin(0), owners[due]
            near = np.sqrt(np.partition(squares, 1, axis=0)[:2]) if k > 1 else np.array([[0.0], [np.inf]])
            # less what rounding can add, so that a tie always expires
            gaps = near[1] - near[0] - 1e-9 * (1 + near[0] + drift[new])
            for gap, cluster, member in zip(np.broadcast_to(gaps + drift[new], len(due)).tolist(),
                                            new.tolist(), due.tolist()):
                if old[0] < 0:
                    heaps[cluster].append((gap, member))
                else:
                    heappush(heaps[cluster], (gap, member))
            if old[0] < 0:
                for heap in heaps:
                    heapify(heap)
            owners[due], changed = new, new != old
            np.add.at(sums, new[changed], again[changed])
            np.add.at(counts, new[changed], 1)
            left = changed & (old >= 0)
            np.subtract.at(sums, old[left], again[left])
            np.subtract.at(counts, old[left], 1)
        values = [row["block"], owners.tobytes(), [np.array([g for g, _ in h], "<f8").tobytes() for h in heaps],
                  [np.array([m for _, m in h], "<i4").tobytes() for h in heaps], sums.ravel().tolist(), counts.tolist()]
        kinds = [pa.int64(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.binary()), pa.list_(pa.int64()),
                 pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kinds)],
                                         [f.split()[0] for f in STATE.split(", ")])


def _distances(batches: Iterable[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for row in (r for batch in batches for r in batch.to_pylist()):
        vectors = np.frombuffer(row["vectors"], "<i4").reshape(-1, centroids.shape[1]).astype(np.int64)
        owners = np.frombuffer(row["owners"], "<i4")
        yield pa.RecordBatch.from_arrays(
            [pa.array(row["vec_ids"], pa.int64()), pa.array(owners), pa.array(((vectors - centroids[owners]) ** 2).sum(1))],
            ["vec_id", "cluster", "distance"])


def _changes(state: DataFrame, column: str) -> np.ndarray:
    """A changed total for each place in the lists of all blocks; there are no more than those of all centroids."""
    rows = state.select(F.posexplode(column).alias("at", "n")).groupBy("at").agg(F.sum("n")).collect()
    return np.array([n for _, n in sorted(rows)], np.int64)


def cluster(vectors: DataFrame, *, k: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024, seed: int = 3,
            id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Assign every vector of ``dims`` finite components to one of ``k`` clusters.

    Components are multiplied by ``scale`` and rounded down; after that they
    must be below ``LIMIT``, or the job fails. The vectors whose ids have the
    smallest seeded hashes are the first centroids. Each round assigns vectors
    to the nearest centroid (on a tie the one with the smaller number) and
    moves centroids to the means, rounded down; those without vectors stay.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (its sums over the cluster and over all) and
    ``centroid_sha256`` (of the centroid's components, joined by commas).
    Vectors of other lengths, null ones, and those with null or non-finite
    components are left out. Repeated rows are vectors of their own. Rows
    without an id are first centroids only if too few have one. With fewer
    than ``k`` vectors there are fewer clusters, and none without vectors.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "clustering")
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    whole = scratch.keep(
        vectors.where((F.size(vector_col) == dims) & finite)
        .select(F.col(id_col).cast("long").alias("vec_id"), F.transform(
            vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector")), "vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(F.asc_nulls_last(order), "vector").limit(k).collect()
    if not first:
        return whole.select("vec_id", *[F.lit(0).cast(t).alias(n) for n, t in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"))],
            F.lit("").alias("centroid_sha256"))
    centroids = np.array([r["vector"] for r in first], np.int64)
    k = len(centroids)

    database = new_database(spark, "clustering")
    n_buckets = min(BUCKETS, 1 + whole.count() // BLOCK)

    def bucketed(df: DataFrame, name: str) -> DataFrame:
        df.write.bucketBy(n_buckets, "block").format("parquet").saveAsTable(f"`{database}`.`{name}`")
        return spark.table(f"`{database}`.`{name}`")

    blocks = bucketed(whole.mapInArrow(_blocks, BLOCKS).repartition(n_buckets, "block"), "blocks")
    drift, total, count = np.zeros(k), np.zeros(k * dims, np.int64), np.zeros(k, np.int64)
    known = blocks
    for step in range(rounds + 1):
        state = bucketed(known.mapInArrow(
            lambda it, c=centroids, d=drift: _advance(it, c, d), STATE), f"round_{step}")
        if step:
            spark.sql(f"DROP TABLE `{database}`.`round_{step - 1}`")
        known = blocks.join(state.drop("sums", "counts"), "block")
        if step < rounds:
            total, count = total + _changes(state, "sums"), count + _changes(state, "counts")
            means = total.reshape(k, dims) // np.maximum(count, 1)[:, None]
            moved = np.where(count[:, None] > 0, means, centroids)
            by = np.sqrt(((moved - centroids) ** 2).sum(1))
            others = np.array([np.delete(by, c).max(initial=0) for c in range(k)])
            centroids, drift = moved, drift + by + others

    assigned = scratch.keep(known.mapInArrow(lambda it: _distances(it, centroids), ASSIGNED), "assigned")
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    sums = {r[0]: r[1] for r in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    clusters = spark.createDataFrame(
        [(c, sums.get(c, 0), sum(sums.values()), names[c]) for c in range(k)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", *clusters.columns[1:])
