"""Tests that word-by-word encoding produces the same token IDs as tokenizing the full text."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.normalizers import NFC

from kickstand.llm.encoding import Encoder, WordEncoder, tokenizer_file
from kickstand.llm.queries import END_ID, VOCABULARY, corpus_encoder
from tests.llm.support import EDGE_CASE_ROWS, prose, token_ids

PIECES = [
    *"aZ'sé \n\v.,!9ΣİßÿЖ×\u0301\u0338=<\u00a0\x85\x1c\u2028\0中🛴",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "the",
]


@pytest.fixture(scope="module")
def encode():
    return corpus_encoder().load()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(PIECES) | st.characters(codec="utf-8"), max_size=25
        ).map("".join),
        max_size=4,
    )
)
def test_encoder_matches_tokenizer_on_arbitrary_text(encode, texts):
    assert encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(token_ids, texts)
    )


def test_token_ids_are_correct_when_word_cache_is_full(monkeypatch):
    monkeypatch.setattr("kickstand.llm.encoding._REMEMBERED_STRINGS", 20)
    monkeypatch.setattr("kickstand.llm.encoding._SLICE_BYTES", 500)
    texts = [prose(seed % 7) for seed in range(20)]
    assert corpus_encoder().load()(pa.array(texts)).to_pylist() == list(
        map(token_ids, texts)
    )


def test_whitespace_preserving_tokenizer_requires_full_text_encoder():
    vocabulary = "byte_bpe_50k.json"
    texts = [row[1] or "" for row in EDGE_CASE_ROWS[:-1]]
    encoded = Encoder(tokenizer_file(vocabulary), END_ID).load()(pa.array(texts))
    assert encoded.to_pylist() == [token_ids(text, vocabulary) for text in texts]
    with pytest.raises(ValueError, match="ends of words"):
        WordEncoder(tokenizer_file(vocabulary), END_ID).load()


def test_word_encoder_rejects_cased_tokenizer(tmp_path):
    cased_tokenizer = Tokenizer.from_file(tokenizer_file(VOCABULARY))
    path = str(tmp_path / "cased.json")
    cased_tokenizer.normalizer = NFC()
    cased_tokenizer.save(path)
    with pytest.raises(ValueError, match="lower-case bytes"):
        WordEncoder(path, END_ID).load()
