"""Tests for cached encoding and chunking against tokenizing each full text directly."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import bag
from tests.llm.corpus import documents, make_edge_case_rows
from tests.llm.packing import expected_pieces
from tillhouse.llm import tokens

FRAGMENTS = [*" \n\t\r\x85\xa0    　'séíàſ×—日🙂1.,!T", "word", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text("utf-8")
    return tokens.CachingEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_caching_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == [
        enc.ids for enc in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_encoding_is_correct_after_cache_eviction(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 0)
    encoder, tokenizer = encoders
    for text in ("some words", "other words"):
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_chunking_splits_only_long_documents_and_preserves_all_tokens(spark):
    rows = [*make_edge_case_rows(), *((200 + n, " a" * n) for n in (62, 63, 64, 127))]
    docs = documents(spark, rows, clashing=True)
    chunks = tokens.tokenize_and_chunk(
        docs, tokens.default_tokenizer_path(), max_length=64
    )
    assert bag(chunks) == bag(expected_pieces(rows, 64))
