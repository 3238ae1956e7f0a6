"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    chat, clustering, decontaminate, filter_audit, graph_search, labelled, mixing, near_duplicates, packing,
    quality, secret_scan, sharding, token_store, toxicity)
from starmart.llm.scratch import Scratch
from starmart.session import fresh_location
from starmart.sources.tables import read_table


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 90% of their three-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), width=3, percent=90)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text."""
    found = decontaminate.overlap(read_table(spark, folder, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("o.items", lambda i: i.cast("string"))), ",")
    return (read_table(spark, folder, "documents").select("doc_id", found(F.col("text")).alias("o"))
            .select("doc_id", "o.n_words", "o.n_hit", F.size("o.items").cast("long").alias("n_items"),
                    F.sha2(ids, 256).alias("items_sha256"), "o.contaminated", "o.passages"))


def _tokenizer_file(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def stored_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents and read their places back."""
    path = fresh_location(spark, "tokens")
    token_store.write_store(read_table(spark, folder, "documents"), path, _tokenizer_file(tokenizer_dir))
    return token_store.read_index(spark, path)


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens and list where each piece lies."""
    packed = packing.pack(read_table(spark, folder, "documents"), _tokenizer_file(tokenizer_dir))
    return packing.read_pieces(packed)


def chat_digest(turns: DataFrame) -> DataFrame:
    """Format conversations, write the examples, and sum up what they hold when read back."""
    examples = Scratch(turns.sparkSession, "chat").keep(chat.reply_examples(turns), "examples")
    mask = chat.masked_text(F.col("text"), F.col("loss_start"), F.col("loss_end"))
    per = examples.groupBy("conv_id").agg(
        F.max_by("text", "n_turns").alias("longest"), F.sum(F.length("text")).alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("n_turns", mask.alias("text")))).alias("replies"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join("replies.text", "")
    return (per.withColumn("turns", chat.read_turns(F.col("longest")))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                    F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                    F.col("formatted_chars").cast("long")))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to 40 shuffled shards and list where each one lies."""
    path, seed, n = fresh_location(spark, "shards"), 7, 40
    docs = read_table(spark, folder, "documents")
    sharding.write_shards(docs, path, n, seed=seed)
    text = F.coalesce("row.text", F.lit(""))
    return sharding.read_shards(spark, path, docs.schema).select(
        "row.doc_id", sharding.text_size(F.col("row.text")).alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot",
        sharding.shard_of(F.col("row.doc_id"), n + 1, seed).alias("grown_shard"))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, secret_scan.STRONG + secret_scan.WEAK))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts and places."""
    found = secret_scan.scan_secrets(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    strong = F.filter("spans", lambda s: s["kind"] < len(secret_scan.STRONG))
    return found.select("doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(secret_scan.STRONG)],
                        F.sha2(_listed(strong), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that a mixture of all sources takes."""
    sized, plan = mixing.mix(read_table(spark, folder, "documents"))
    taken = mixing.copies_taken(F.col("key")).alias("copies")
    return (mixing.with_plan(sized, plan, F.col("source")).select("*", taken)
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))


def neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return graph_search.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def _scored(docs: DataFrame, score: Callable[[Column], Column], folds: int, held_out: int) -> DataFrame:
    return (docs.select("doc_id", (labelled.fold(F.col("doc_id"), folds) == held_out).alias("held_out"),
                        score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents; one fold of labels is held out."""
    docs = read_table(spark, folder, "documents")
    model = quality.quality_model(docs, read_table(spark, folder, "labels"))
    return _scored(docs, quality.quality_score(model), 5, 0)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents; one fold of labels is held out."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.toxicity_model(docs, read_table(spark, folder, "labels"))
    return _scored(docs, toxicity.toxicity_score(model), 4, 2)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove, by language and by the order in which they run."""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of all embeddings."""
    return clustering.cluster(read_table(spark, folder, "embeddings"), vector_col="embedding")
