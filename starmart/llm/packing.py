"""Pack documents into as few training sequences of a fixed length as best fit can.

The plan is made from a histogram: how many pieces there are of each length.
It says which sequences take pieces of a length, from which rank on, so it is
as small for a billion documents as for a thousand. Every piece then takes its
planned slot by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.encoding import encoder_of
from starmart.llm.scratch import Scratch
from starmart.operators.joins import fits_broadcast

PIECES = "doc_id long, piece int, start long, length int, part int, nth long, id_bytes int, ids binary"
#: Columns of a plan, see :func:`best_fit`.
PLAN = ["length", "rank", "sequences", "each", "first", "offset"]
READ = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def best_fit(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Plan sequences for ``counts`` pieces of each length, long ones first.

    A piece goes where the least room remains after it. A row of the plan
    places pieces of one ``length``, from ``rank`` on, into ``sequences``
    sequences from number ``first`` on: ``each`` pieces a sequence, one after
    the other from ``offset``. Sequences with equal room are handled together.
    """
    plan, free, used = [], defaultdict(list), 0  # free: room -> ranges of sequences that have it
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            room = min((r for r in free if r >= length), default=None)
            if room is None:
                room, n = capacity, -(-left // (capacity // length))
                free[room].append((used, n))
                used += n
            first, n = free[room].pop()
            each = min(room // length, left)
            filled = min(n, left // each)
            plan.append((length, rank, filled, each, first, capacity - room))
            free[room - each * length].append((first, filled))
            if n > filled:
                free[room].append((first + filled, n - filled))
            if not free[room]:
                del free[room]
            left, rank = left - filled * each, rank + filled * each
    return pd.DataFrame(plan, columns=PLAN, dtype="int64")


def _pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, special_as_text: bool
            ) -> DataFrame:
    """Encoded documents, cut where they exceed ``capacity``, numbered by length within each task."""
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(definition.value, special_as_text)
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, found in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                ids = np.append(found, np.array(end_id, encoder.dtype))
                # only the first piece may be shorter
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                if edges[-1] != len(ids):
                    edges.append(len(ids))
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append((doc_id, piece, a, b - a, part, seen[b - a], ids.itemsize, ids[a:b].tobytes()))
                    seen[b - a] += 1
            columns = zip(*rows) if rows else [[]] * 8
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             [f.split()[0] for f in PIECES.split(", ")])

    return docs.mapInArrow(cut, PIECES)


def pack(docs: DataFrame, tokenizer_file: str, *, capacity: int = 1024, end_id: int = 2,
         special_as_text: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and pack the ids, ``end_id`` after each document.

    Returns written sequences: ``sequence_id``, ``id_bytes``, ``ids`` (the ids
    end to end, little-endian) and ``pieces`` (document, number of the piece,
    ids of the document before it, length, and place in the sequence). Only
    documents of more than ``capacity`` ids are cut; all their pieces but the
    first are full. A null or empty text is an end id alone. Rows without an
    id and repeated rows are documents like others; other columns are ignored.
    An empty table gives no sequences.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = scratch.keep(_pieces(docs, tokenizer_file, capacity, end_id, special_as_text), "pieces")

    # a task knows its own ranks; those of a length go on from one task to the next
    sizes = pieces.groupBy("part", "length").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    sizes = scratch.keep(sizes.withColumn("before", before), "sizes")
    # at most one row for each length up to the capacity
    plan = best_fit(dict(sizes.groupBy("length").agg(F.sum("count")).collect()), capacity)
    plan = plan.sort_values(["length", "rank"])
    shared = docs.sparkSession.sparkContext.broadcast({c: plan[c].to_numpy() for c in PLAN})

    @F.pandas_udf("sequence_id long, offset int")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        p = shared.value
        at = np.searchsorted((p["length"] << 44) + p["rank"], (length.to_numpy("int64") << 44) + rank, "right") - 1
        nth = rank.to_numpy() - p["rank"][at]
        return pd.DataFrame({"sequence_id": p["first"][at] + nth // p["each"][at],
                             "offset": p["offset"][at] + nth % p["each"][at] * p["length"][at]})

    sizes = sizes.select("part", "length", "before")
    placed = (pieces.join(F.broadcast(sizes) if fits_broadcast(sizes) else sizes, ["part", "length"])
              .withColumn("slot", slot("length", F.col("before") + F.col("nth")))
              .select("slot.sequence_id", "id_bytes", "ids", F.struct(
                  "slot.offset", "doc_id", "piece", "start", "length").alias("piece")))
    full = F.col("piece.length") == capacity  # these are sequences as they are
    shared_ones = (placed.where(~full).groupBy("sequence_id", "id_bytes")
                   .agg(F.expr("listagg(ids) within group (order by piece.offset)").alias("ids"),
                        F.array_sort(F.collect_list("piece")).alias("pieces")))
    packed = scratch.keep(placed.where(full).select("sequence_id", "id_bytes", "ids", F.array("piece").alias("pieces"))
                          .union(shared_ones), "sequences")
    scratch.drop("pieces", "sizes")
    return packed


def read_pieces(packed: DataFrame) -> DataFrame:
    """Every piece of packed sequences, with its place and the checksum of its ids.

    ``ids_crc32`` is that of the ids as little-endian unsigned 32-bit integers.
    """
    names = [f.split()[0] for f in READ.split(", ")]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for s in batch.to_pylist():
                ids = np.frombuffer(s["ids"], f"<u{s['id_bytes']}").astype("<u4")
                for p in s["pieces"]:
                    own = ids[p["offset"]:p["offset"] + p["length"]]
                    rows.append({**p, "ids_crc32": zlib.crc32(own.tobytes()), "sequence_id": s["sequence_id"]})
            kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 5]
            yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds)], names)

    return packed.mapInArrow(read, READ)
