"""Readers of raw JSON files in nested folders.

* song files: one JSON object per file, possibly pretty-printed over many
  lines -> ``(file_path, body)``
* log files: JSON Lines -> ``(file_path, line_no, line)``

Files are found at any depth below the root (``recursiveFileLookup``), so
date-partitioned layouts such as ``log_data/YYYY/MM/DD/`` load without
listing folders by hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.joins import fits_broadcast


def _whole_files(spark: SparkSession, root: str, glob: str) -> DataFrame:
    return (spark.read.format("text").option("wholetext", True)
            .option("recursiveFileLookup", True).option("pathGlobFilter", glob).load(root)
            .select(F.col("_metadata.file_path").alias("file_path"),
                    F.col("value").alias("body")))


def read_song_files(spark: SparkSession, root: str, glob: str = "*.json") -> DataFrame:
    """One row per file below ``root``: ``file_path`` and its whole text."""
    return _whole_files(spark, root, glob)


def read_log_files(spark: SparkSession, root: str, glob: str = "*.json") -> DataFrame:
    """One row per line of every file below ``root``, numbered from 1.

    Large files are read in blocks by many tasks. A first pass counts the
    lines of each block; a line's number is its place in the block after all
    lines of the blocks before it. If files change between the passes, the job
    fails instead of numbering lines wrongly. Lines end with a line feed, or a
    carriage return and one; what follows the last of them is a line too, if
    only an empty one.
    """
    lines = (spark.read.format("text").option("lineSep", "\n")
             .option("recursiveFileLookup", True).option("pathGlobFilter", glob).load(root)
             .select(F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_block_start").alias("block"),
                     F.col("_metadata.file_size").alias("size"),
                     F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")))
    blocks = lines.groupBy("file_path", "block").agg(
        F.min("place").alias("first"), F.count("*").alias("n"), F.max("size").alias("size"),
        F.sum(F.octet_length("line") + 1).alias("bytes"))
    before = F.sum("n").over(Window.partitionBy("file_path").orderBy("block")) - F.col("n")
    blocks = blocks.withColumn("before", before)  # one row for each block
    nth = F.col("place") - F.col("first")
    number = F.when((nth >= 0) & (nth < F.col("n")), F.col("before") + nth + 1).otherwise(
        F.raise_error(F.concat(F.lit("file changed while it was read: "), "file_path")))
    # with a line feed for each line, a file without a closing one would be longer than it is
    closing = (blocks.groupBy("file_path")
               .agg(F.sum("n").alias("n"), F.sum("bytes").alias("bytes"), F.max("size").alias("size"))
               .where("bytes <= size").select("file_path", (F.col("n") + 1).cast("int"), F.lit("")))
    blocks = blocks.drop("size", "bytes")
    return (lines.join(F.broadcast(blocks) if fits_broadcast(blocks) else blocks, ["file_path", "block"], "left")
            .select("file_path", number.cast("int").alias("line_no"), F.regexp_replace("line", "\r$", "").alias("line"))
            .union(closing))
