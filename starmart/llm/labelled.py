"""Labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.pmod(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")), F.lit(folds))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, *, folds: int, held_out: int,
                  max_rows: int) -> DataFrame:
    """``text`` and ``label`` of up to ``max_rows`` labelled documents outside the held-out fold.

    The sample is the same for the same labels: those with the lowest hashes
    of their ids. Null ids and labels are left out.
    """
    ids = (labels.where(F.col(label).isNotNull() & (fold(F.col("doc_id"), folds) != held_out))
           .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    # at most max_rows short rows
    return (docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
            .select(F.coalesce("text", F.lit("")).alias("text"), "label"))
