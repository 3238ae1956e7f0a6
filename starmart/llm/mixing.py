"""Mix the sources of a corpus to target weights, measured in words.

Every document gets a random key from a seeded hash. Within a source,
documents are taken in the order of their keys until the source's budget is
met; a source whose budget exceeds its size is repeated. Prefix sums find the
key at the cut: first over ranges of keys, then over the documents of the one
range that holds the cut, so no source is ever sorted in one task. Everything
is done by DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.scratch import Scratch
from starmart.operators.joins import fits_broadcast

#: Keys are cut into 2^12 equal ranges.
RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   most: float) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Weights go to sources in ascending order, null last, and repeat. Together
    the targets are ``share`` times all sizes. None exceeds ``most`` times its
    source's size; what is left over goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    w = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int"))
    s = (sizes.withColumn("weight", w).withColumn("cap", F.col("source_size") * F.lit(float(most)))
         .withColumn("ratio", F.col("cap") / F.col("weight")))
    # by rising cap per weight, the sources that reach their cap come first; what
    # one unit of weight gets is then the largest level that any cut gives
    up = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    rest = up.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(Window.partitionBy()) * share
              - (F.sum("cap").over(up.rowsBetween(Window.unboundedPreceding, 0)) - F.col("cap")))
             / F.sum("weight").over(rest))
    s = s.withColumn("level", level)
    s = s.withColumn("level", F.max("level").over(Window.partitionBy()))
    return s.select("source", "source_size",
                    F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def mixture_plan(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Where each source is cut: whole ``epochs``, then keys below ``cut``.

    ``sized`` has ``source``, ``key`` and ``size``. Of the rows whose key is
    ``cut`` itself, the share ``part`` is taken: 0 or 1 for one document, a
    fraction for repeated rows.
    """
    t = targets.withColumn("epochs", F.floor(
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0)))
    t = t.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    span = F.shiftright("key", 64 - RANGE_BITS).alias("span")
    ranges = sized.groupBy("source", span).agg(F.sum("size").alias("words"))
    total = F.sum("words").over(Window.partitionBy("source").orderBy("span"))
    ranges = ranges.select("source", "span", "words", (total - F.col("words")).alias("before"))
    r = ranges.withColumnRenamed("source", "r_source")
    edge = (r.join(t, F.col("r_source").eqNullSafe(F.col("source")))
            .where("before <= rest and rest < before + words")
            .select("r_source", F.col("span").alias("r_span"), "before", "rest"))
    rows = (sized.join(edge, F.col("r_source").eqNullSafe(F.col("source"))
                       & (F.shiftright("key", 64 - RANGE_BITS) == F.col("r_span")))
            .groupBy("source", "key", "before", "rest")
            .agg(F.sum("size").alias("words"), F.count("*").alias("copies")))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("key")) + F.col("before")
    share = (F.col("rest") - F.col("upto") + F.col("words")) / F.col("words")
    cut = (rows.withColumn("upto", upto).where("rest < upto and words > 0")
           .withColumn("part", F.when(F.col("copies") > 1, share).otherwise(F.round(share)))
           .groupBy("source").agg(F.min_by(F.struct("key", "part"), "key").alias("at"))
           .select(F.col("source").alias("c_source"), "at"))
    return (t.join(cut, F.col("c_source").eqNullSafe(F.col("source")), "left")
            .select("source", "source_size", "target", "epochs", F.col("at.key").alias("cut"), "at.part"))


def random_key(doc_id: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), doc_id)


def copies_taken(key: Column) -> Column:
    """Times that the plan joined to a row takes it."""
    luck = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << 30)) / float(1 << 30)
    more = (key < F.col("cut")) | ((key == F.col("cut")) & (luck < F.col("part")))
    return (F.col("epochs") + F.coalesce(more, F.lit(False)).cast("long")).cast("int")


def mix(docs: DataFrame, *, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
        most: float = 2.0, seed: int = 7, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """Plan a mixture of all ``docs``; return the sized rows and the plan.

    The sized rows have ``doc_id``, ``source``, ``size`` in words and
    ``key``. Null and empty texts count 0 words. A null source is a source,
    the last one. An empty table gives an empty plan.
    """
    doc_id = F.col(id_col)
    sized = docs.select(doc_id.alias("doc_id"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size"),
                        random_key(doc_id, seed).alias("key"))
    sized = Scratch(docs.sparkSession, "mixing").keep(sized, "sized")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return sized, mixture_plan(sized, source_targets(totals, weights, share, most))


def with_plan(rows: DataFrame, plan: DataFrame, source: Column) -> DataFrame:
    """Join each row to the plan of its source (``plan`` has a row for each source)."""
    plan = plan.withColumnRenamed("source", "planned")
    return rows.join(F.broadcast(plan) if fits_broadcast(plan) else plan,
                     source.eqNullSafe(F.col("planned"))).drop("planned")


def mixed(docs: DataFrame, *, seed: int = 7, id_col: str = "doc_id", source_col: str = "source",
          **rule: float) -> DataFrame:
    """The mixture itself: rows of ``docs``, all columns, as often as the plan takes them."""
    _, plan = mix(docs, seed=seed, id_col=id_col, source_col=source_col, **rule)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row, F.col(source_col).alias("row_source"), random_key(F.col(id_col), seed).alias("key"))
    copies = F.array_repeat(F.lit(0), copies_taken(F.col("key")))
    return (with_plan(rows, plan, F.col("row_source")).select("row", F.explode(copies).alias("copy"))
            .select("row.*"))
