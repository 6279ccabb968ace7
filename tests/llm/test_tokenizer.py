"""Tests that encoding distinct words matches the reference tokenizer's full-text encoding."""

import json
from pathlib import Path
from string import punctuation, whitespace

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import HYPOTHESIS_SETTINGS, EDGE_CASE_TEXTS, generate_text
from wakeline.llm import segments
from wakeline.llm.batches import CHUNK_BYTES, iter_text_chunks
from wakeline.llm.tokenizer import TokenEncoder, resolve_tokenizer_path

# Letters with irregular case mapping or Unicode composition, and case variants of special tokens.
UNICODE_EDGE_CASES = [
    "É",
    "é",
    "e\u0301",
    "İ",
    "ß",
    "ΟΔΟΣ",
    "\u212a",
    "J\u030c",
    "한",
    "\u1112\u1161",
    "ǅ",
]
UNICODE_EDGE_CASES += [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|StartOfText|>",
    "</s>",
    "</S>",
    "<mask>",
    "'S",
]
SPELLINGS = st.lists(
    st.sampled_from(["the", "The", "THE", "a", "Word", "7", *UNICODE_EDGE_CASES])
    | st.sampled_from(whitespace)
    | st.sampled_from(punctuation),
    max_size=30,
).map("".join)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    return TokenEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_matches_reference(encoder, reference_tokenizer, texts):
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (
        encoder.encode(pa.array(texts, pa.string())).to_arrow().to_pylist() == expected
    )


@HYPOTHESIS_SETTINGS
@given(texts=st.lists(EDGE_CASE_TEXTS, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(both, texts):
    assert both[0].splits_words
    assert_matches_reference(*both, texts)


@HYPOTHESIS_SETTINGS
@given(texts=st.lists(SPELLINGS, max_size=4))
def test_mixed_case_and_punctuation_match_full_text_encoding(both, texts):
    assert_matches_reference(*both, texts)


def test_equivalent_word_variants_are_encoded_once(both, monkeypatch):
    encoder, reference_tokenizer = both
    seen_segments = []
    original_encode = encoder.encode_segments
    monkeypatch.setattr(
        encoder,
        "encode_segments",
        lambda batch: seen_segments.extend(batch) or original_encode(batch),
    )
    assert_matches_reference(
        encoder,
        reference_tokenizer,
        ["Quayside quayside!! QUAYSIDE\nquayside$$ quayside"],
    )
    assert encoder.folds_words == (reference_tokenizer.normalizer is not None)
    assert sum("quayside" in word.lower() for word in seen_segments) == (
        1 if encoder.folds_words else 4
    )


def test_added_special_token_is_case_sensitive():
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path("word_bpe_49k.json")
    )
    reference_tokenizer.add_special_tokens(["STOP"])
    assert_matches_reference(
        TokenEncoder(reference_tokenizer.to_str()),
        reference_tokenizer,
        ["STOP", "stop", "nonSTOP Stop"],
    )


def test_full_cache_does_not_change_results(both, monkeypatch):
    monkeypatch.setattr(segments, "MEMO_BYTES", 500)
    for seed in range(4):
        assert_matches_reference(*both, [generate_text(seed, 300)])


def test_falls_back_to_full_text_when_word_splitting_is_unsupported():
    config = json.loads(
        Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = TokenEncoder(json.dumps(config))
    assert not encoder.splits_words
    assert_matches_reference(
        encoder, Tokenizer.from_str(json.dumps(config)), ["", generate_text(0, 200)]
    )


def test_chunk_size_is_bounded_without_splitting_texts():
    texts = [None, "a" * (3 * CHUNK_BYTES), *["b" * (CHUNK_BYTES // 3)] * 7, ""]
    chunks = [chunk.to_pylist() for _, chunk in iter_text_chunks(pa.array(texts))]
    assert [text for chunk in chunks for text in chunk] == [
        text or "" for text in texts
    ]
    assert max(sum(map(len, chunk[1:])) for chunk in chunks) <= CHUNK_BYTES
