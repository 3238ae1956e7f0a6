"""Shuffle a corpus of any size into training shards, in two passes.

The first pass scatters rows by seeded hashes into buckets that fit in
memory. The second reads one bucket a task, puts its rows in a random order
(a Fisher-Yates shuffle) and writes them. Everything is done by DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from starmart.operators.joins import fits_broadcast

BUCKET_BYTES = 64 * 1024 * 1024


def text_size(text: Column) -> Column:
    """Bytes a row counts for: those of its text, and 16 for what surrounds it."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16


def shard_of(key: Column, n_shards: int, seed: int) -> Column:
    """The shard with the highest hash of key and number.

    A further shard takes rows from all others and moves none between them.
    """
    return F.array_max(F.transform(
        F.sequence(F.lit(0), F.lit(n_shards - 1)),
        lambda k: F.struct(F.xxhash64(key, k, F.lit(seed)).alias("hash"), k.alias("shard"))
    )).getField("shard")


def write_shards(docs: DataFrame, path: str, n_shards: int, *, seed: int = 7,
                 bucket_bytes: int = BUCKET_BYTES, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Write all rows and columns of ``docs`` to ``shard=N`` folders in random order.

    The id and the number of shards decide a row's shard; rows without an id
    share one. A shard has as many buckets as its own bytes need, and rows go to
    them by their position in the input, so many rows of one id don't meet in
    one task. Texts may be null or empty. The columns lie in a struct, ``row``,
    so none of their names can clash. Without rows no file is written, which
    ``read_shards`` takes for an empty table.
    """
    shard = shard_of(F.col(id_col), n_shards, seed)
    used = dict(docs.groupBy(shard.alias("shard")).agg(F.sum(text_size(F.col(text_col)))).collect())
    parts = [1 + used.get(k, 0) // bucket_bytes for k in range(n_shards)]
    firsts = [sum(parts[:k]) for k in range(n_shards)]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), shard.alias("shard"),
                       F.monotonically_increasing_id().alias("place"))
    bucket = F.lit(firsts)[F.col("shard")] + F.pmod(F.xxhash64("place", F.lit(seed)), F.lit(parts)[F.col("shard")])
    rows = (rows.withColumn("bucket", bucket.cast("int"))
            .repartitionById(sum(parts), F.col("bucket")))
    # sorted before it is shuffled: a task that runs again gives the same order
    full = F.array_sort(F.collect_list(F.struct("place", "row")))
    (rows.groupBy("bucket", "shard").agg(full.alias("rows"))
     .select("shard", "bucket", F.posexplode(F.shuffle("rows", F.lit(seed))).alias("nth", "item"))
     .select("shard", "bucket", "nth", "item.row")
     .write.partitionBy("shard").parquet(path))


def read_shards(spark: SparkSession, path: str, columns: StructType) -> DataFrame:
    """Rows of written shards: ``shard``, ``slot`` (from 0, without gaps) and ``row``.

    ``columns`` is the schema of the table that was written. A table without
    rows gives none.
    """
    stored = (StructType().add("bucket", IntegerType()).add("nth", IntegerType()).add("row", columns)
              .add("shard", IntegerType()))
    rows = spark.read.schema(stored).parquet(path)
    sizes = rows.groupBy("shard", "bucket").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("count")
    sizes = sizes.select("bucket", before.alias("before"))
    return (rows.join(F.broadcast(sizes) if fits_broadcast(sizes) else sizes, "bucket")
            .select(F.col("shard").cast("int"), (F.col("before") + F.col("nth")).alias("slot"), "row"))
