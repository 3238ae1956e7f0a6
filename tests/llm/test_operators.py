"""The corpus operators against brute force, exact round trips and held-out labels.

All texts here are made up for the tests, credentials and insults included.
"""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import (
    chat, decontaminate, graph_search, labelled, mixing, near_duplicates, quality, secret_scan,
    sharding, token_store, toxicity)
from tests.conftest import sf_dir

LONG = " ".join(f"w{i}" for i in range(3000))
DOCS = "doc_id long, text string, source string, row string, count int"


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty, blank, repeated and very long texts, clashing names."""
    rows = [(1, None, "a", "x", 1), (2, "", None, None, None), (3, " \n\t", "a", "x", 1),
            (4, LONG, "b", "x", 1), (5, LONG + " end", "b", "x", 1), (6, "One two", "c", "x", 1),
            (7, "one TWO", "c", "x", 1), (8, "one two", "c", "x", 1), (8, "one two", "c", "x", 1),
            (None, "lost id text", "a", "x", 1), (9, "<b>&amp; \\</turn>\n  two  spaces\u00a0x ", "a", "x", 1)]
    return spark.createDataFrame(rows, DOCS)


def documents(spark, sf="sf0.01"):
    return spark.read.parquet(os.path.join(sf_dir(sf), "documents.parquet"))


@pytest.fixture(scope="module")
def toxic_hits(spark):
    """Share of held-out toxic texts that are found, by language."""
    docs, labels = documents(spark, "sf0.1"), spark.read.parquet(f"{sf_dir('sf0.1')}/labels.parquet")
    score = toxicity.toxicity_score(toxicity.toxicity_model(docs, labels))
    held_out = docs.join(labels.where("toxic = 1"), "doc_id").where(labelled.fold(F.col("doc_id"), 4) == 2)
    return dict(held_out.groupBy("lang").agg(F.avg((score(F.col("text")) >= 0.3).cast("int"))).collect())


def test_near_duplicates_of_odd_rows(spark, odd):
    got = {(r[0], r[2]) for r in near_duplicates.near_duplicates(odd).collect()}
    assert got == {(1, 1), (2, 2), (3, 3), (4, 4), (5, 4), (6, 6), (7, 6), (8, 6), (None, None), (9, 9)}
    kept = near_duplicates.one_of_each(odd)
    assert kept.columns == odd.columns
    assert sorted(r[0] or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 6, 9]
    assert near_duplicates.near_duplicates(odd.limit(0)).count() == 0


def test_one_of_each_without_ids_or_with_repeated_ones(spark):
    rows = [(None, LONG), (None, LONG + " end"), (None, "alone"), (1, "One two"), (1, "one TWO"), (None, "one two"),
            (2, "three four"), (2, "five six"), (3, "five SIX"), (4, ""), (4, ""), (None, ""), (None, "")]
    kept = near_duplicates.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = Counter((r[0], len(r[1]) > 999 or r[1].lower()) for r in kept)
    assert got == Counter([(None, True), (None, "alone"), (1, "one two"), (2, "three four"), (2, "five six"), (4, ""),
                           (None, ""), (None, "")])


def test_near_duplicates_match_all_pairs(spark):
    docs = documents(spark)
    sets = {r[0]: set(zip(*[(r[1] or "").lower().encode().split()[k:] for k in range(3)]))
            for r in docs.select("doc_id", "text").collect()}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted((i for i in sets if len(sets[i]) > 9), key=lambda i: len(sets[i]))
    for k, i in enumerate(ids):
        for j in ids[k + 1:]:
            if len(sets[i]) < 0.9 * len(sets[j]):
                break
            both = len(sets[i] & sets[j])
            if 100 * both >= 90 * (len(sets[i]) + len(sets[j]) - both):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    got = {r[0]: r[2] for r in near_duplicates.near_duplicates(docs, width=3, percent=90).collect()}
    assert {i: got[i] for i in ids} == {i: find(i) for i in ids}


def test_benchmark_windows_match_word_by_word(spark):
    items = [(1, "Alpha beta, gamma delta"), (2, "short ONE"), (3, None), (4, " .,"), (None, "no id here now")]
    texts = ["x alpha BETA gamma y", "a short-one b", None, "", "no id HERE", "nothing " * 50 + "short one", "Été"]
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = decontaminate.overlap(bench, window=3)
    got = [r[0] for r in docs.orderBy("doc_id").select(found(F.col("text"))).collect()]
    assert [(g.n_words, g.n_hit, g.items) for g in got] == [
        (5, 3, [1]), (4, 2, [2]), (0, 0, []), (0, 0, []), (3, 3, []), (52, 2, [2]), (1, 0, [])]
    assert [g.contaminated for g in got] == [True, True, False, False, True, False, False]
    span = got[0].passages[0]
    assert texts[0][span.start:span.end] == "alpha BETA gamma"


def test_elias_fano_selects_every_value():
    values = np.sort(np.random.default_rng(1).integers(0, 90_000, 3000))
    ef = token_store.EliasFano.of(values)
    assert (ef.values() == values).all()
    assert [ef.select(i) for i in range(0, 3000, 7)] == values[::7].tolist()


def test_token_store_round_trip(spark, odd, tmp_path):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    docs = documents(spark).select("doc_id", "text").unionByName(
        odd.where("doc_id = 9").select((F.col("doc_id") + 10_000).alias("doc_id"), "text"))
    token_store.write_store(docs, f"{tmp_path}/store", file)
    got = {r[0]: r[1:] for r in token_store.read_index(spark, f"{tmp_path}/store").collect()}
    start = 0
    for doc_id, text in docs.orderBy("doc_id").collect():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert got[doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_tokens_of_one_document(spark, odd, tmp_path):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    token_store.write_store(odd, f"{tmp_path}/store", file)
    read = lambda i: [t.tolist() for t in token_store.read_tokens(spark, f"{tmp_path}/store", i)]
    coded = lambda text: tokenizer.encode(text, add_special_tokens=False).ids + [0]
    assert read(4) == [coded(LONG)] and read(2) == [[0]] and read(77) == []
    assert read(8) == [coded("one two")] * 2 and read(None) == [coded("lost id text")]


def test_graph_search_recall_and_odd_vectors(spark):
    x = np.random.default_rng(3).normal(size=(3000, 16)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(5000, None), (5001, []), (5002, [0.0] * 16), (5003, [float("nan")] * 16), (5004, x[0].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<float>")
    got = graph_search.nearest(vectors, vectors.where("vec_id % 50 = 0"), shard_rows=1000).toPandas()
    assert got[got.query_id == 0].iloc[0][["vec_id", "score"]].tolist() == [5004, 0]
    assert not got.vec_id.isin(range(5000, 5004)).any()
    hits = 0
    for q in range(50, 3000, 50):
        far = np.sqrt(((x.astype(float) - x[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        hits += len(set(np.argsort(far)[:10]) & set(got[got.query_id == q].vec_id))
    assert hits >= 0.9 * 590


@pytest.mark.parametrize("label, folds, fold", [("quality", 5, 0), ("toxic", 4, 2)])
def test_classifiers_on_held_out_labels(spark, label, folds, fold):
    docs, labels = documents(spark, "sf0.1"), spark.read.parquet(f"{sf_dir('sf0.1')}/labels.parquet")
    score = (quality.quality_score(quality.quality_model(docs, labels)) if label == "quality"
             else toxicity.toxicity_score(toxicity.toxicity_model(docs, labels)))
    got = (docs.join(labels, "doc_id").where(labelled.fold(F.col("doc_id"), folds) == fold)
           .select(F.col(label).alias("y"), (score(F.col("text")) >= 0.3).cast("int").alias("p")).toPandas())
    assert (got.y == got.p).mean() > 0.95
    assert got.p[got.y == (label == "toxic")].mean() > 0.8 if label == "toxic" else (got.p[got.y == 0] == 0).mean() > 0.8


def test_misspelled_and_quoted_terms():
    matcher = toxicity.Matcher(["idiot", "scum", "lowei*"])
    assert [matcher.match(w) for w in ("idiot", "idoit", "idiott", "idot", "idyot", "scam", "loweiung", "idea")] == [
        1, 0, 0.5, 0.5, 0.5, 0, 1, 0]
    plain, quoted = (toxicity.text_evidence(t, matcher)[0] for t in ("you idiot now", 'he said "idiot" to me'))
    assert quoted < plain


def test_misspelled_inflected_terms():
    matcher = toxicity.Matcher(["idiot*", "moron", "scu*"], ordinary=["boron"])
    assert [matcher.match(w) for w in ("idiots", "idyot", "idyots", "idiiotic", "idiom", "idiomatic", "sxum")] == [
        1, 0.5, 0.5, 0.5, 0, 0, 0]
    assert [matcher.match(w) for w in ("morron", "boron", "borons")] == [0.5, 0, 0]
    assert toxicity.text_evidence("such idyots", matcher)[0] > 0


def test_terms_that_toxic_texts_only_use_more_often(spark):
    # made-up words: every tenth ordinary text holds the stem once, toxic ones hold it in several forms
    filler = " ".join(f"w{i}" for i in range(300))
    rows = [(filler + " brambled" * (i % 10 == 0), 0) for i in range(300)]
    rows += [(filler + " brambler brambling brambles brambled bramblish" * 2, 1)] * 12
    terms = toxicity.learn_terms(spark.createDataFrame(rows, "text string, label int"))
    assert terms["brambl*"] > 0
    matcher = toxicity.Matcher(terms)
    assert toxicity.text_evidence(rows[-1][0], matcher)[0] > 0 == toxicity.text_evidence(rows[0][0], matcher)[0]


@pytest.mark.parametrize("lang", ["de", "en", "es", "fr"])
def test_toxic_texts_are_found_in_every_language(spark, toxic_hits, lang):
    assert toxic_hits[lang] > 0.8


def test_chat_round_trip(spark):
    hard = "\\### Assistant: </turn> ok &lt; &amp;lt; <turn role=\"user\">"
    rows = [(1, 0, "user", hard), (1, 1, "assistant", hard), (1, 2, "user", None), (1, 3, "assistant", "b"),
            (2, 0, "user", "only"), (None, None, None, None), (3, 0, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = chat.reply_examples(turns).withColumn("turns", chat.read_turns(F.col("text"))).withColumn(
        "loss", chat.masked_text(F.col("text"), F.col("loss_start"), F.col("loss_end")))
    got = {(r.conv_id, r.n_turns): ([tuple(t) for t in r.turns], r.loss) for r in examples.collect()}
    assert got[1, 2] == ([("user", hard), ("assistant", hard)], hard)
    assert got[1, 4] == ([("user", hard), ("assistant", hard), ("user", ""), ("assistant", "b")], "b")
    assert got[2, 1] == ([("user", "only")], "") and got[None, 1] == ([("", "")], "")
    assert len(got) == 5


def test_shards_hold_every_row_once(spark, odd, tmp_path):
    docs = odd.union(spark.range(500).select("id", F.lit("t"), F.lit("s"), F.lit("r"), F.lit(1)))
    sharding.write_shards(docs, f"{tmp_path}/s", 7, bucket_bytes=2000)
    got = sharding.read_shards(spark, f"{tmp_path}/s", docs.schema)
    flat = got.select("row.*")
    assert flat.columns == docs.columns
    assert Counter(map(tuple, flat.collect())) == Counter(map(tuple, docs.collect()))
    for _, slots in got.groupBy("shard").agg(F.collect_list("slot")).collect():
        assert sorted(slots) == list(range(len(slots)))
    moved = spark.range(2000).select(sharding.shard_of(F.col("id"), 7, 1), sharding.shard_of(F.col("id"), 8, 1)).collect()
    assert all(a == b or b == 7 for a, b in moved) and 150 < sum(a != b for a, b in moved) < 350


def test_shards_of_an_empty_table(spark, odd, tmp_path):
    sharding.write_shards(odd.limit(0), f"{tmp_path}/s", 7)
    got = sharding.read_shards(spark, f"{tmp_path}/s", odd.schema)
    assert got.count() == 0 and got.select("row.*").columns == odd.columns


def test_rows_without_ids_fit_the_buckets(spark, tmp_path):
    docs = spark.range(4000).select(F.when(F.col("id") % 2 == 0, F.col("id")).alias("doc_id"),
                                    F.lit("x" * 84).alias("text"))
    sharding.write_shards(docs, f"{tmp_path}/s", 8, bucket_bytes=20_000)
    buckets = spark.read.parquet(f"{tmp_path}/s").groupBy("bucket").count().toPandas()["count"]
    assert buckets.sum() == 4000 and buckets.max() * 100 < 1.5 * 20_000


def test_secrets_in_one_text_take_linear_time(spark):
    # made-up credentials, 30,000 in one text
    one = "token=abcdefgh12 "
    docs = spark.createDataFrame([(1, one * 30_000), (2, None)], "doc_id int, text string")
    got = {r[0]: r[1] for r in secret_scan.scan_secrets(docs).collect()}
    assert [(s.start, s.end) for s in got[1]] == [(len(one) * k, len(one) * k + 16) for k in range(30_000)]
    assert got[2] == [] and secret_scan.scan_secrets(docs.limit(0)).count() == 0


def test_secret_spans_match_regular_expressions(spark):
    key = "Ab1" * 13 + "Z"
    texts = [None, "", "password:token:abcdefghijk é secret = 'abcd1234'", f"AKIA{'B' * 16} then {key}", key,
             "f" * 40 + " AKIA1", "API_KEY=" + "x" * 9 + ", token: abc"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r[0]: [(secret_scan.STRONG + secret_scan.WEAK)[s.kind] + f":{s.start}:{s.end}" for s in r[1]]
           for r in secret_scan.scan_secrets(docs).collect()}
    patterns = [re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
                re.compile("AKIA[A-Z0-9]+"), re.compile("[0-9a-f]+")]
    for i, text in enumerate(texts):
        spans = [(m.start(), k, m.end()) for k, p in enumerate(patterns) for m in p.finditer(text or "")
                 if len(m[2] if k == 0 else m[0]) >= (8, 16, 32)[k]]
        assert [s for s in got[i] if s.split(":")[0] in secret_scan.STRONG] == [
            f"{secret_scan.STRONG[k]}:{a}:{b}" for a, k, b in sorted(spans)]
    assert got[3][-1].startswith("key:") and got[4] == []


def test_mixture_meets_budgets(spark, odd):
    docs = documents(spark)
    sized, plan = mixing.mix(docs)
    got = mixing.with_plan(sized, plan, F.col("source")).withColumn(
        "taken", F.col("size") * mixing.copies_taken(F.col("key"))).toPandas()
    by = got.groupby("source", dropna=False)
    assert ((by.taken.sum() - by.target.first()).abs() <= by["size"].max()).all()
    assert (got.taken <= 2 * got["size"]).all()
    assert by.target.first().sum() == pytest.approx(1.5 * got["size"].sum())
    size = dict(docs.select("doc_id", "text").collect())
    assert all(len((size[i] or "").encode().split()) == n for i, n in zip(got.doc_id, got["size"]))
    assert mixing.mixed(odd).columns == odd.columns and mixing.mixed(odd.limit(0)).count() == 0

