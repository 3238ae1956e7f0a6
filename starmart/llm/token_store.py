"""Token ids of a corpus in a compact file format with random access.

A store is a Parquet table of segments. A segment holds the token ids of
consecutive documents, end to end, in the fewest bytes that fit the
vocabulary, and the end of each document as an Elias-Fano sequence: about two
bits a document more than the logarithm of its mean length, instead of a
64-bit offset. Segments are ordered by ``part`` and ``seq``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.encoding import encoder_of

SEGMENT_TOKENS = 1 << 20
SEGMENTS = ("part int, seq int, n_docs long, n_tokens long, id_bytes int, ids binary, "
            "low_bits int, low binary, high binary, samples binary, doc_ids array<long>")
#: Every so many documents, a segment notes where the upper bits of their ends lie.
SAMPLE = 256


class EliasFano:
    """A non-decreasing sequence of non-negative integers."""

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes, samples: bytes) -> None:
        self.n, self.low_bits, self.low, self.high = n, low_bits, low, high
        self.samples = samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        low = (values[:, None] >> np.arange(bits)) & 1
        ones = (values >> bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes(),
                   ones[::SAMPLE].astype("<u4").tobytes())

    def _lower(self, first: int, n: int) -> np.ndarray:
        bits, start = self.low_bits, first * self.low_bits
        raw = np.frombuffer(self.low, np.uint8)[start // 8:(start + n * bits + 7) // 8]
        flat = np.unpackbits(raw, bitorder="little")[start % 8:start % 8 + n * bits]
        return flat.reshape(n, bits).astype(np.int64) @ (1 << np.arange(bits, dtype=np.int64))

    def select(self, i: int) -> int:
        """The i-th value; reads from the last sample before it."""
        at = int(np.frombuffer(self.samples, "<u4")[i // SAMPLE])
        left, byte = i % SAMPLE, at // 8
        word = self.high[byte] >> (at % 8) << (at % 8)
        while left >= word.bit_count():
            left -= word.bit_count()
            byte += 1
            word = self.high[byte]
        for _ in range(left):
            word &= word - 1
        place = byte * 8 + (word & -word).bit_length() - 1
        return int((place - i) << self.low_bits) + int(self._lower(i, 1)[0])

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        return ((ones - np.arange(self.n)) << self.low_bits) + self._lower(0, self.n)


def _segment(part: int, seq: int, width: int, doc_ids: list, coded: list[bytes]) -> pa.RecordBatch:
    ends = np.cumsum([len(c) // width for c in coded])
    ef = EliasFano.of(ends)
    row = [part, seq, len(coded), int(ends[-1]), width, b"".join(coded), ef.low_bits, ef.low,
           ef.high, ef.samples, doc_ids]
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int32(),
             pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
    names = [x.split()[0] for x in SEGMENTS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)


def write_store(docs: DataFrame, path: str, tokenizer_file: str, *, end_id: int = 0,
                special_as_text: bool = False, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write the ids in ascending order of document ids.

    ``end_id`` follows each document. A null text is empty. Rows without an
    id come first; rows with the same id stay apart, in any order. Other
    columns are not stored. ``tokenizer_file`` is read on the driver. Strings
    of special tokens in a text become those tokens, unless ``special_as_text``.
    An empty table gives an empty store.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_text())

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(definition.value, special_as_text)
        width, end = encoder.dtype.itemsize, np.array([end_id], encoder.dtype).tobytes()
        part, seq, size = TaskContext.get().partitionId(), 0, 0
        ids: list = []
        coded: list[bytes] = []
        for batch in batches:
            for doc_id, found in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                coded.append(found.tobytes() + end)
                ids.append(doc_id)
                size += len(coded[-1])
                if size >= SEGMENT_TOKENS * width:
                    yield _segment(part, seq, width, ids, coded)
                    seq, size, ids, coded = seq + 1, 0, [], []
        if ids:
            yield _segment(part, seq, width, ids, coded)

    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, SEGMENTS)
     .write.option("compression", "zstd").parquet(path))


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for s in batch.to_pylist():
            ends = EliasFano(s["n_docs"], s["low_bits"], s["low"], s["high"], s["samples"]).values()
            starts = np.concatenate([[0], ends[:-1]])
            ids = np.frombuffer(s["ids"], f"<u{s['id_bytes']}").astype("<u4")
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)]
            n = len(ends)
            yield pa.RecordBatch.from_arrays(
                [pa.array(s["doc_ids"], pa.int64()), pa.array([s["part"]] * n, pa.int32()),
                 pa.array([s["seq"]] * n, pa.int32()), pa.array(starts), pa.array(ends - starts),
                 pa.array(sums, pa.int64())],
                ["doc_id", "part", "seq", "within", "n_tokens", "ids_crc32"])


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Place, length and checksum of every document of a store, read from its ids.

    ``start`` counts the ids of all documents before it. ``ids_crc32`` is
    that of the ids as little-endian unsigned 32-bit integers.
    """
    store = spark.read.schema(SEGMENTS).parquet(path)
    sizes = store.select("part", "seq", "n_tokens")
    # one row for each task that wrote the store
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("seq")) - F.col("n_tokens")
    offsets = (sizes.select("part", "seq", inside.alias("inside"))
               .join(parts.select("part", before.alias("before")), "part"))
    docs = store.drop("n_tokens").mapInArrow(
        _documents, "doc_id long, part int, seq int, within long, n_tokens long, ids_crc32 long")
    return (docs.join(offsets, ["part", "seq"])
            .select("doc_id", (F.col("before") + F.col("inside") + F.col("within")).alias("start"),
                    "n_tokens", "ids_crc32"))


def read_tokens(spark: SparkSession, path: str, doc_id: int | None) -> list[np.ndarray]:
    """Token ids of one document, its end id included; one array for each row with that id.

    Only the segments that hold the document are read whole, and of their
    document ends only the two around it are decoded.
    """
    store = spark.read.schema(SEGMENTS).parquet(path)
    places = (store.select("part", "seq", F.posexplode("doc_ids").alias("place", "doc_id"))
              .where(F.col("doc_id").eqNullSafe(F.lit(doc_id).cast("long"))).orderBy("part", "seq", "place"))
    out, segment, at = [], None, None
    for part, seq, place, _ in places.toLocalIterator():
        if at != (part, seq):
            segment = store.where((F.col("part") == part) & (F.col("seq") == seq)).drop("doc_ids").first()
            at = part, seq
        ends = EliasFano(segment.n_docs, segment.low_bits, segment.low, segment.high, segment.samples)
        start, end = ends.select(place - 1) if place else 0, ends.select(place)
        out.append(np.frombuffer(segment.ids, f"<u{segment.id_bytes}", end - start, start * segment.id_bytes))
    return out
