"""Texts encoded piece by piece against the tokenizers library over whole texts."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm.encoding import Encoder

PARTS = [" ", "  ", "\n", "\n\n", " \n ", "\t", "\r\n", " ", " ", "\x1c", "\x00", "'s", "'", "''ll", "a", "Word",
         "äß", "ÿĀſ", "×", "÷", "中文", "🎵", "é", "12", "½", ",", ".", "--", "(", "<|endoftext|>", "<|", "_"]


@pytest.fixture(scope="module", params=[False, True])
def pair(request):
    definition = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    whole = Tokenizer.from_str(definition)
    whole.encode_special_tokens = request.param
    return Encoder(definition, request.param), whole


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.one_of(st.none(), st.text(), st.lists(st.sampled_from(PARTS)).map("".join)), max_size=6))
def test_same_ids_as_the_library(pair, texts):
    encoder, whole = pair
    # the first row is sliced off, as in a slice of a larger batch
    got = encoder.encode(pa.array(["ab c", *texts], pa.string()).slice(1))
    assert [g.tolist() for g in got] == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_other_tokenizers_encode_whole_texts():
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    encoder, texts = Encoder(definition), ["Some words,  and more.", "", "x\ny"]
    assert not encoder.by_piece
    assert [g.tolist() for g in encoder.encode(pa.array(texts))] == [
        Tokenizer.from_str(definition).encode(t, add_special_tokens=False).ids for t in texts]
