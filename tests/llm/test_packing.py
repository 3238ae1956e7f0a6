"""Packed documents against the tokenizers library over whole texts. Texts are made up for the tests."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm import packing, queries
from tests.conftest import sf_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 50), max_size=12))
def test_plan_gives_each_piece_its_own_place(counts):
    plan, used = packing.best_fit(counts, 40), Counter()
    for r in plan.itertuples():
        for k in range(r.sequences * r.each):
            first = r.offset + k % r.each * r.length
            used.update((r.first + k // r.each, first + i) for i in range(r.length))
    assert all(n == 1 for n in used.values())
    sequences = defaultdict(set)
    for s, place in used:
        sequences[s].add(place)
    # filled from the start without gaps, and never more than twice the least number
    assert all(places == set(range(len(places))) and len(places) <= 40 for places in sequences.values())
    total = sum(length * n for length, n in counts.items())
    assert len(used) == total and len(sequences) <= 2 * total / 40 + 1
    assert Counter({k: n for k, n in counts.items()}) == Counter(
        dict(plan.assign(n=plan.sequences * plan.each).groupby("length").n.sum()) if counts else {})


def check(spark, docs, read, capacity):
    tokenizer, own = Tokenizer.from_file(TOKENIZER), defaultdict(list)
    for r in read:
        own[r.doc_id].append(r)
    wanted = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2] for r in docs.collect()}
    assert own.keys() == wanted.keys()
    for doc_id, ids in wanted.items():
        at = 0
        for k, r in enumerate(sorted(own[doc_id], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, at)
            assert r.length == capacity or k == 0
            at += r.length
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:at], "<u4").tobytes())
        assert at == len(ids)
    sequences = defaultdict(list)
    for r in read:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences), -(-sum(map(len, wanted.values())) // capacity)


def test_documents_are_packed_whole(spark):
    docs = spark.read.parquet(os.path.join(sf_dir("sf0.01"), "documents.parquet"))
    used, least = check(spark, docs, queries.packed_documents(spark, sf_dir("sf0.01")).collect(), 1024)
    assert used <= 1.01 * least + 1


def test_odd_rows(spark):
    rows = [(1, None, 1), (2, "", 2), (None, "no id", 3), (3, "word " * 5000, 4), (4, " \n ", 5),
            (5, "w" + " w" * 6, 6), (6, "w" + " w" * 7, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    read = packing.read_pieces(packing.pack(docs, TOKENIZER, capacity=8)).collect()
    check(spark, docs, read, 8)
    copies = spark.createDataFrame([(1, "same text")] * 50, "doc_id long, text string")
    read = packing.read_pieces(packing.pack(copies, TOKENIZER, capacity=8)).collect()
    assert len(read) == 50 and len({(r.sequence_id, r.offset) for r in read}) == 50
    assert len({r.sequence_id for r in read}) == 25
    assert packing.read_pieces(packing.pack(docs.limit(0), TOKENIZER)).count() == 0


@pytest.mark.parametrize("length", [7, 8, 9, 16, 17])
def test_only_longer_documents_are_cut(spark, length):
    docs = spark.createDataFrame([(1, " ".join(["w"] * (length - 1)))], "doc_id long, text string")
    read = packing.read_pieces(packing.pack(docs, TOKENIZER, capacity=8)).collect()
    assert sorted(r.length for r in read) == sorted([length % 8] * (length % 8 > 0) + [8] * (length // 8))
