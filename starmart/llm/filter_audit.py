"""How five quality filters interact, in every order in which they could run.

Words are counted by a sparse document-term matrix. Tasks cut texts into
shards and number the words of each; one dictionary then gives every word of
the corpus a column number of its own. A shard holds its part of the matrix as
compressed sparse rows: the sum of a row is the number of words of a document,
the number of its entries that of different words.

The filters remove a document that

* A has fewer than ``min_words`` words,
* B repeats words: fewer than ``distinct_percent`` of them are different,
* C shouts: more than ``capital_percent`` of its characters are A to Z,
* D holds one of ``marks``,
* E is a copy: a smaller id has the same text, whether or not that one stays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.scratch import Scratch
from starmart.operators.joins import lookup_join

FILTERS = "ABCDE"
#: Text that goes into one shard; a longer text has its own.
SHARD_BYTES = 16 << 20

FACTS = "doc_id:long,part:string,chars:long,capitals:long,marked:boolean,digest:binary"
SHARDS = (f"shard long, docs array<struct<{FACTS}>>, row_ends array<int>, terms array<int>, "
          "counts array<int>, words array<string>")
REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
          "unique_fails long, good_lost long, toxic_lost long, shapley long")


def _sums(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many flags are set between consecutive edges."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[edges])


def _list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _shard(number: int, doc_ids: pa.Array, parts: pa.Array, texts: pa.StringArray, marks: str) -> pa.RecordBatch:
    _, offsets, raw = texts.buffers()
    edges = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(raw or b"", np.uint8)[edges[0]:edges[-1]]
    edges = edges - edges[0]
    inside = (data != 32) & ((data < 9) | (data > 13))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    starts = edges[edges < len(data)]
    begins[starts] = inside[starts]
    # the words end to end, without what separates them
    word_ends = np.append((np.cumsum(inside, dtype=np.int32) - 1)[begins], inside.sum()).astype(np.int32)
    words = pa.StringArray.from_buffers(len(word_ends) - 1, pa.py_buffer(word_ends),
                                        pa.py_buffer(data[inside])).dictionary_encode()
    width = max(1, len(words.dictionary))
    row = np.repeat(np.arange(len(texts)), _sums(begins, edges))
    entries, counts = np.unique(row * width + words.indices.to_numpy(), return_counts=True)
    facts = pa.StructArray.from_arrays([
        doc_ids, parts, pa.array(_sums((data & 0xC0) != 0x80, edges)),
        pa.array(_sums((data >= 65) & (data <= 90), edges)),
        pa.array(_sums(np.isin(data, np.frombuffer(marks.encode(), np.uint8)), edges) > 0),
        pa.array([xxhash.xxh3_128_digest(data[a:b].data) for a, b in zip(edges, edges[1:])], pa.binary())],
        [f.split(":")[0] for f in FACTS.split(",")])
    row_ends = np.searchsorted(entries, np.arange(1, len(texts) + 1) * width)
    columns = [pa.array(v.astype(np.int32)) for v in (row_ends, entries % width, counts)]
    return pa.RecordBatch.from_arrays(
        [pa.array([number], pa.int64()), _list(facts), *map(_list, columns), _list(words.dictionary)],
        [f.split()[0] for f in SHARDS.split(", ")])


def term_matrix(docs: DataFrame, scratch: Scratch, marks: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The document-term matrix of ``doc_id``, ``part`` and ``text``, in three written tables.

    A row of the first is a shard: ``docs`` (facts of each text), ``row_ends``,
    ``terms`` and ``counts`` (its compressed sparse rows). The second gives,
    for each shard, the ``columns`` of its terms in the whole matrix, so
    entries need not be moved to number them. The third is the dictionary,
    ``word`` and ``column``, from 0 without gaps.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, parts, texts = batch.columns
            step = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // SHARD_BYTES
            edges = [*np.flatnonzero(np.diff(step, prepend=-1)).tolist(), len(texts)]
            for a, b in zip(edges, edges[1:]):
                yield _shard(number, ids.slice(a, b - a), parts.slice(a, b - a), texts.slice(a, b - a), marks)
                number += 1

    shards = scratch.keep(docs.mapInArrow(cut, SHARDS), "shards")
    found = scratch.keep(shards.select(F.explode("words").alias("word")).distinct()
                         .withColumn("at", F.monotonically_increasing_id()), "words")
    # the number of a task, and that of the word within it
    task, nth = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    sizes = found.groupBy(task.alias("task")).count()
    sizes = sizes.select("task", (F.sum("count").over(Window.orderBy("task")) - F.col("count")).alias("before"))
    dictionary = (found.withColumn("task", task).join(F.broadcast(sizes), "task")  # one row for each task
                  .select("word", (F.col("before") + nth).alias("column")))
    columns = (shards.select("shard", F.posexplode("words").alias("term", "word")).join(dictionary, "word")
               .groupBy("shard").agg(F.array_sort(F.collect_list(F.struct("term", "column"))).alias("named"))
               .select("shard", F.col("named.column").alias("columns")))
    return shards.drop("words"), scratch.keep(columns, "columns"), dictionary


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Facts of each document with its row sum and number of entries."""
    for batch in batches:
        for k in range(len(batch)):
            docs, ends, counts = [batch.column(c)[k].values for c in ("docs", "row_ends", "counts")]
            ends = np.concatenate([[0], ends.to_numpy()])
            total = np.concatenate([[0], np.cumsum(counts.to_numpy(), dtype=np.int64)])
            yield pa.RecordBatch.from_arrays(
                [*docs.flatten(), pa.array(np.diff(total[ends])), pa.array(np.diff(ends))],
                [*[f.split(":")[0] for f in FACTS.split(",")], "n_words", "n_distinct"])


def _report(counts: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps of one part, from its rows by failed filters."""
    fails = counts["fails"].to_numpy()
    total = lambda rows, column="n": int(counts[column].to_numpy()[rows].sum())
    out, shapley = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            hit, gone = fails & bit > 0, fails & before > 0
            before |= bit
            out.append((counts["part"].iloc[0], "".join(order), step, total(fails & before == 0),
                        total(hit & ~gone), total(hit & gone), total(fails == bit),
                        total(hit & ~gone, "good"), total(hit & ~gone, "toxic")))
            shapley[name] += out[-1][4]
    report = pd.DataFrame(out, columns=[f.split()[0] for f in REPORT.split(", ")][:-1])
    return report.assign(shapley=[shapley[order[step - 1]] for order, step in zip(report.filter_order, report.step)])


def audit_filters(docs: DataFrame, labels: DataFrame, *, min_words: int = 100, distinct_percent: int = 80,
                  capital_percent: int = 10, marks: str = "#$%&*|", id_col: str = "doc_id",
                  text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """What each filter removes at each step of each order, for each value of ``part_col``.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``, 1 for yes. Returns 600
    rows for each part, zeros included: ``filter_order``, ``step``, and the
    numbers of documents ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing, but gone already), ``unique_fails`` (failing this
    filter alone), ``good_lost`` and ``toxic_lost`` (removed and labelled), and
    ``shapley`` (what the filter removes, summed over all orders).

    Null parts and texts are empty. A row without an id is no copy of another
    and has no labels. If an id has several labels, one yes is enough. Repeated
    rows are documents of their own and no copies of each other, as no id is
    smaller. An empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "filter-audit")
    shards, *_ = term_matrix(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(part_col, F.lit("")).alias("part"),
        F.coalesce(text_col, F.lit("")).alias("text")), scratch, marks)
    fields = [f.replace(":", " ") for f in FACTS.split(",")]
    rows = scratch.keep(shards.select("docs", "row_ends", "counts").mapInArrow(
        _rows, ", ".join([*fields, "n_words long", "n_distinct long"])), "rows")

    firsts = (rows.groupBy(F.col("digest").alias("same")).agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    marked = labels.groupBy(F.col("doc_id").alias("labelled")).agg(*[
        F.max((F.col(c) == 1).cast("int")).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    failed = [F.col("n_words") < min_words, F.col("n_distinct") * 100 < F.col("n_words") * distinct_percent,
              F.col("capitals") * 100 > F.col("chars") * capital_percent, F.col("marked"),
              F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))]
    fails = sum((f.cast("int") * (1 << k) for k, f in enumerate(failed)), F.lit(0))
    joined = lookup_join(lookup_join(rows, firsts, ["digest"], ["same"]), marked, ["doc_id"], ["labelled"])
    # at most 32 rows for each part
    counts = joined.groupBy("part", fails.alias("fails")).agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    return counts.groupBy("part").applyInPandas(_report, REPORT)
