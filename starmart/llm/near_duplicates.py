"""Documents that share most of their word shingles, by a grouped prefix join.

Two documents link when the Jaccard similarity of their shingle sets reaches
a threshold. If all shingles are put in one global order, two linked sets
share a shingle among their first ``n - ceil(threshold * n) + 1`` ones (the
prefix). The order puts rare shingles first, so most documents have prefixes
of shingles found nowhere else and take no further part. How rare a shingle is
comes from a table of counts over the whole corpus, of a fixed size: shingles
whose hashes meet in it are counted together, which makes the order no less
right.

* Documents with equal sets are one class, whatever their number.
* Classes with the same prefix and set size form a group.
* Members of a group, and groups that share a prefix shingle, are first
  compared with a few hubs only. Real clusters of near copies merge there, so
  the exact pass that follows only needs the pairs that still lie in
  different components. No link between components is lost, and a cluster
  of n copies never makes n * n pairs.
* The exact pass pairs groups, not members (of a group whose members are in
  several components, one part for each). Sizes, and the places of the shared
  shingle in both prefixes, bound how much two groups can share; pairs below
  the threshold go. The others are expanded to their members.
* A pair is only verified if small parity sketches allow it. Each shingle
  flips one bit of a sketch, so two sketches differ in no more bits than the
  sets differ in shingles: the filter never rejects a true link. Pairs that
  pass meet a wider sketch, and only then are texts moved to be compared.

Shingles and sets are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.scratch import Scratch
from starmart.operators.joins import fits_broadcast

#: Counters of shingle frequencies. Each task sends them in so many slices.
COUNTERS, SLICES = 1 << 20, 64


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of ``width`` consecutive words; of all words if fewer."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(h))
    out = h[:len(h) - width + 1].copy()
    for k in range(1, width):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += h[k:len(h) - width + 1 + k]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return np.unique(out)


def prefix_length(n: int, percent: int) -> int:
    return n + (-percent * n) // 100 + 1


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(20)).astype(np.int64) & (COUNTERS - 1)


def shingle_ranks(texts: DataFrame, width: int) -> np.ndarray:
    """For each counter, about four times the logarithm of how many sets hold its shingles."""
    slices = "slice int, counts binary"

    def row(number: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([counts.tobytes()])],
                                          ["slice", "counts"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, "<i8")
        for batch in batches:
            for text in batch.column(0):
                total[_counter(shingle_set(text.as_py(), width))] += 1
        for number, part in enumerate(np.split(total, SLICES) if total.any() else ()):
            yield row(number, part)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for number, counts in ((n.as_py(), c.as_py()) for b in batches for n, c in zip(*b.columns)):
            sums[number] = sums.get(number, 0) + np.frombuffer(counts, "<i8")
        yield from (row(number, counts) for number, counts in sums.items())

    total = np.zeros((SLICES, COUNTERS // SLICES))
    for number, counts in (texts.mapInArrow(count, slices).repartition(SLICES, "slice")
                           .mapInArrow(add, slices).collect()):
        total[number] += np.frombuffer(counts, "<i8")
    return np.floor(4 * np.log2(np.maximum(total.ravel(), 1))).astype(np.uint8)


#: Bits of a parity sketch, in 64-bit columns, and of the wider one that texts get before they are moved.
SKETCH, WIDE = 256, 4096
PARTS = [f"s{k}" for k in range(SKETCH // 64)]


def _sketch(shingles: np.ndarray, bits: int = SKETCH) -> np.ndarray:
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    flat = np.concatenate([np.empty(0, np.uint64), *values]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def _summaries(batches: Iterable[pa.RecordBatch], width: int, percent: int, ranks: np.ndarray
               ) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for batch in batches:
        sizes, nodes, counted, listed, sketches = [], [], [], [], []
        for text in batch.column(1):
            s = shingle_set(text.as_py(), width)
            node = xxhash.xxh3_64_intdigest(s.tobytes())
            take = prefix_length(len(s), percent) if len(s) else 0
            sizes.append(len(s))
            nodes.append(node)
            counted.append(take)
            # rarest first, then by hash
            listed.append(s[:0] if node in seen else
                          s[np.argsort(ranks[_counter(s)], kind="stable")[:take]])
            seen.add(node)
            sketches.append(_sketch(s))
        bits = np.array(sketches, np.int64).reshape(-1, len(PARTS)).T
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()),
             pa.array(np.array(nodes, np.uint64).view(np.int64)), pa.array(counted, pa.int64()),
             _lists(listed), *[pa.array(np.ascontiguousarray(b)) for b in bits]],
            ["doc_id", "n_shingles", "node", "n_listed", "listed", *PARTS])


def _sketched(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(t.as_py(), width) for t in batch.column(0)]
        nodes = np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes.view(np.int64)), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([_sketch(s, WIDE).tolist() for s in sets], pa.list_(pa.int64())), batch.column(0)],
            ["node", "n", "wide", "text"])


def _linking(batches: Iterable[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) of texts that link; pairs of one ``a`` mostly follow each other."""
    last, left = None, np.empty(0, np.uint64)
    for batch in batches:
        links = []
        for a, text_a, text_b in zip(batch["a"].to_pylist(), batch["text_a"], batch["text_b"]):
            if a != last:
                last, left = a, shingle_set(text_a.as_py(), width)
            right = shingle_set(text_b.as_py(), width)
            both = len(np.intersect1d(left, right, assume_unique=True))
            links.append(both * 100 >= (len(left) + len(right) - both) * percent)
        yield batch.select(["a", "b"]).filter(pa.array(links, pa.bool_()))


def _possible(other: str, percent: int) -> Column:
    """Whether sizes and sketches let two sets link; the other's columns have a prefix."""
    n, m = F.col("n"), F.col(f"{other}n")
    differ = sum((F.bit_count(F.col(p).bitwiseXOR(F.col(other + p))) for p in PARTS), F.lit(0))
    return ((F.least(n, m) * 100 >= F.greatest(n, m) * percent)
            & (differ * (100 + percent) <= (n + m) * (100 - percent)))


def _shares_enough(other: str, percent: int) -> Column:
    """Whether two sets can link if the first shingle they share is at ``pos`` in each prefix."""
    n, m = F.col("n"), F.col(f"{other}n")
    return F.least(n - F.col("pos"), m - F.col(f"{other}pos")) * (100 + percent) >= (n + m) * percent


def _prefixes(rows: DataFrame) -> DataFrame:
    """Classes whose prefix holds a shingle of another class's prefix.

    Returns node, doc (one document of the class), n, unique (number of
    prefix shingles found in no other) and prefix (the others, with places).
    """
    postings = rows.select("node", F.posexplode("listed").alias("pos", "shingle"))
    common = (postings.groupBy("shingle").agg(F.min("node").alias("low"), F.max("node").alias("high"))
              .where("low != high").select("shingle"))
    per_node = postings.join(common, "shingle").groupBy("node").agg(
        F.array_sort(F.collect_set(F.struct("pos", "shingle"))).alias("prefix"))
    sizes = (rows.where(F.size("listed") > 0).groupBy("node", "n_shingles", "n_listed", *PARTS)
             .agg(F.min("doc_id").alias("doc")))
    return per_node.join(sizes, "node").select(
        "node", "doc", F.col("n_shingles").alias("n"), *PARTS,
        (F.col("n_listed") - F.size("prefix")).alias("unique"), "prefix")


def _small(side: DataFrame) -> DataFrame:
    return F.broadcast(side) if fits_broadcast(side) else side


def _plausible(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose wide sketches let them link."""
    left, right = (texts.select(F.col("node").alias(s), F.col("n").alias(f"n_{s}"), F.col("wide").alias(f"wide_{s}"))
                   for s in "ab")
    differ = F.aggregate(F.zip_with("wide_a", "wide_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                         F.lit(0), lambda total, bits: total + bits)
    return (pairs.join(right, "b").join(left, "a")
            .where(differ * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)).select("a", "b"))


def _verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of classes that really link."""
    # the texts of b meet the pairs where they lie, if these are few, and move once, to those of a
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")).join(_small(pairs), "b")
    left = (texts.join(_small(pairs.select(F.col("a").alias("node")).distinct()), "node", "left_semi")
            .select(F.col("node").alias("a"), F.col("text").alias("text_a")))
    return (right.join(left, "a").select("a", "b", "text_a", "text_b")
            .mapInArrow(lambda it: _linking(it, width, percent), "a long, b long"))


def _hub_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Each member with its group's first one, each group with two hubs per shared shingle."""
    band = F.floor(F.log("n") / float(-np.log(percent / 100))).alias("band")
    named = F.struct("node", "n", *PARTS)
    firsts = members.where("node = grp")
    p = firsts.select("node", "n", *PARTS, band, F.explode("prefix.shingle").alias("shingle"))
    hubs = p.groupBy("shingle", "band").agg(
        F.min_by(named, "node").alias("h0"), F.min_by(named, F.xxhash64("node")).alias("h1"))
    across = (p.join(hubs, ["shingle", "band"])
              .select("node", "n", *PARTS, F.explode(F.array("h0", "h1")).alias("hub")))
    within = (members.where("node != grp")
              .join(firsts.select(F.col("grp").alias("first"), named.alias("hub")), F.col("grp") == F.col("first"))
              .select("node", "n", *PARTS, "hub"))
    both = across.union(within).where("node != hub.node")
    return (both.select("node", "n", *PARTS, *[F.col(f"hub.{c}").alias(f"x_{c}") for c in ("node", "n", *PARTS)])
            .where(_possible("x_", percent))
            .select(F.least("node", "x_node").alias("a"), F.greatest("node", "x_node").alias("b")).distinct())


def _open_pairs(members: DataFrame, roots: DataFrame, scratch: Scratch, percent: int) -> DataFrame:
    """All possible pairs of members whose two classes are still in different components."""
    columns = ["node", "n", *PARTS, "root", "alone", "pos"]
    members = (members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    # the members of a group in one component are paired as one unit, named after its first member
    named = scratch.keep(members.groupBy("grp", "root").agg(
        F.min("node").alias("unit"), (F.count("*") == 1).alias("alone")), "units")
    units = members.join(named.select(F.col("unit").alias("node"), "alone"), "node")
    p = units.select(*columns[:-1], F.inline("prefix"))
    main = (p.groupBy("shingle", "root").count()
            .groupBy("shingle").agg(F.max_by("root", F.struct("count", "root")).alias("main"),
                                    F.count("*").alias("roots")).where("roots > 1"))
    p = p.join(main.drop("roots"), "shingle")
    x = p.where("root != main").select("shingle", *[F.col(c).alias(f"x_{c}") for c in columns])
    n, m = F.col("n"), F.col("x_n")
    near = F.least(n, m) * 100 >= F.greatest(n, m) * percent
    pairs = (x.join(p, "shingle")
             .where((F.col("root") == F.col("main")) | (F.col("x_root") < F.col("root")))
             .where((F.col("x_root") != F.col("root")) & near & _shares_enough("x_", percent)
                    & (~(F.col("alone") & F.col("x_alone")) | _possible("x_", percent)))
             .select(F.col("x_node").alias("x_unit"), F.col("node").alias("unit")).distinct())
    inside = (members.join(named.drop("alone"), ["grp", "root"]).select("unit", "node", "n", *PARTS))
    others = inside.select(*[F.col(c).alias(f"x_{c}") for c in inside.columns])
    return (pairs.join(inside, "unit").join(others, "x_unit").where(_possible("x_", percent))
            .select(F.col("x_node").alias("a"), F.col("node").alias("b")).distinct())


def _texts_of(wanted: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """Texts of the documents whose ids are ``wanted``, with their classes, sizes and wide sketches."""
    texts = docs.join(_small(wanted), F.col("doc_id").eqNullSafe(F.col("doc")), "left_semi").select("text")
    return (texts.mapInArrow(lambda it: _sketched(it, width), "node long, n long, wide array<long>, text string")
            .withColumn("place", F.monotonically_increasing_id()))


def _one_each(texts: DataFrame) -> DataFrame:
    """One text of each class; there are more only if ids repeat."""
    repeated = (texts.groupBy("node").agg(F.min("place").alias("first"), F.count("*").alias("copies"))
                .where("copies > 1").drop("copies"))
    return texts.join(_small(repeated), "node", "left").where("first is null or first = place").drop("first")


def near_duplicates(docs: DataFrame, *, width: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of
    its set of ``width``-word shingles; words are lower-cased in A-Z and
    separated by ASCII white space) and ``component_id`` (smallest id
    reachable by links, its own included). A text of fewer words is a single
    shingle; a null, empty or blank text has no shingles and links with
    nothing. Rows with a null id count as documents and never name a
    component unless all its rows lack an id. Repeated rows are equal
    documents. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ranks = spark.sparkContext.broadcast(shingle_ranks(docs.select("text"), width))
    rows = scratch.keep(docs.mapInArrow(
        lambda it: _summaries(it, width, percent, ranks.value),
        "doc_id long, n_shingles long, node long, n_listed long, listed array<long>, "
        + ", ".join(f"{p} long" for p in PARTS)), "rows")
    found = scratch.keep(_prefixes(rows), "prefixes")
    own = F.when(F.col("unique") > 0, F.col("node"))
    found = found.withColumn("alike", F.xxhash64("n", "prefix", own))
    firsts = found.groupBy("alike").agg(F.min("node").alias("grp"), F.count("*").alias("size")).where("size > 1")
    members = scratch.keep(found.join(firsts, "alike", "left").withColumn("grp", F.coalesce("grp", "node"))
                           .drop("unique", "alike", "size"), "members")

    def links(pairs: DataFrame, name: str) -> DataFrame:
        pairs = scratch.keep(pairs, f"{name}-pairs")
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node"))
        wanted = scratch.keep(members.join(nodes, "node", "left_semi").select("doc"), f"{name}-docs")
        texts = _one_each(scratch.keep(_texts_of(wanted, docs, width), f"{name}-texts"))
        plausible = scratch.keep(_plausible(pairs, texts, percent), f"{name}-plausible")
        linked = scratch.keep(_verified(plausible, texts, width, percent), name)
        scratch.drop(*(f"{name}-{part}" for part in ("pairs", "docs", "texts", "plausible")))
        return linked

    first = links(_hub_pairs(members, percent), "first")
    roots = connected_components(first, scratch, "first-roots")
    more = links(_open_pairs(members, roots, scratch, percent), "more")
    if more.isEmpty():
        final = roots
    else:
        final = connected_components(first.union(more), scratch, "all-roots")

    named = (rows.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("low"))
             .join(final, "node", "left").withColumn("root", F.coalesce("root", "node")))
    lowest = named.groupBy("root").agg(F.min("low").alias("component"))
    names = named.join(lowest, "root").select("node", "component")
    result = (rows.select("doc_id", "n_shingles", "node").join(names, "node", "left")
              .select("doc_id", "n_shingles",
                      F.when(F.col("n_shingles") > 0, F.col("component"))
                      .otherwise(F.col("doc_id")).alias("component_id")))
    result = scratch.keep(result, "result")
    scratch.drop(*scratch.written - {"result"})
    return result


def one_of_each(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                **rule: int) -> DataFrame:
    """The rows of ``docs``, all columns, without near duplicates.

    Of linked rows the one with the smallest id stays, one without an id only
    if all lack it. Texts without words link with nothing; if such a row is
    repeated with its id, one stays.
    """
    scratch = Scratch(docs.sparkSession, "one-of-each")
    # rows are known by a number, written so that it is the same in every read
    kept = scratch.keep(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "docs")
    doc_id, text = F.col("doc")[id_col].cast("long"), F.col("doc")[text_col]
    found = near_duplicates(kept.select("row", text.alias("text")), id_col="row", text_col="text", **rule)
    blank = F.when(doc_id.isNotNull() & ~F.coalesce(text, F.lit("")).rlike(r"\S"), F.struct(doc_id, text))
    rows = (kept.select("row", doc_id.alias("id"), blank.alias("blank"))
            .join(found.select(F.col("doc_id").alias("row"), "component_id"), "row")
            .withColumn("component", F.when(F.col("blank").isNull(), F.col("component_id"))))
    stay = rows.groupBy("component", "blank").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"].alias("row"))
    gone = scratch.keep(rows.select("row").join(stay, "row", "left_anti"), "gone")
    gone = F.broadcast(gone) if fits_broadcast(gone) else gone
    return kept.join(gone, "row", "left_anti").select("doc.*")
