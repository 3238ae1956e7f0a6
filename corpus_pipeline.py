"""From raw documents to shuffled training shards.

Each stage takes (spark, docs, folder) and returns a table; it is written
before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontaminate, mixing, near_duplicates, sharding, toxicity
from starmart.llm.scratch import Scratch
from starmart.session import fresh_location
from starmart.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity model scores 0.3 or more."""
    model = toxicity.toxicity_model(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity_score(model)(F.col("text")) < 0.3)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return near_duplicates.one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which 5% or more is benchmark text."""
    return decontaminate.without_benchmark(docs, read_table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source up to its budget; small sources repeat."""
    return mixing.mixed(docs)


def shuffled_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write 40 shuffled shards and return their rows with ``shard`` and ``slot``."""
    path = fresh_location(spark, "corpus")
    sharding.write_shards(docs, path, 40)
    return sharding.read_shards(spark, path, docs.schema).select("row.*", "shard", "slot")


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("mixing", mixed_sources),
    ("sharding", shuffled_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    scratch = Scratch(spark, "pipeline")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
