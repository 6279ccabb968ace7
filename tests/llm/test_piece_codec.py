"""Test the prefix-table encoder and the decoder against the SentencePiece library."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_ROWS,
    HYPOTHESIS_SETTINGS,
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    normalize_rows,
    make_edge_case_documents,
)
from tests.support import frame, values
from wakeline.llm import piece_codec
from wakeline.llm.batches import RaggedArray
from wakeline.llm.piece_codec import PieceDecoder, PrefixTableEncoder
from wakeline.llm.piece_model import PieceModel
from wakeline.llm.tokenizer import resolve_tokenizer_path


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path("piece_bpe_32k.model")
    )


@pytest.fixture(scope="module")
def model():
    return piece_codec.load_bpe_model(resolve_tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def encoder(model):
    return PrefixTableEncoder(model)


@pytest.fixture(scope="module")
def decoder(model):
    return PieceDecoder(model)


def encode_texts(encoder, texts):
    return encoder.encode(pa.array(texts, pa.string())).to_arrow().to_pylist()


@HYPOTHESIS_SETTINGS
@given(texts=st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=4))
def test_encoding_matches_sentencepiece(encoder, library, texts):
    assert encode_texts(encoder, texts) == library.encode(texts)


def test_tie_breaking_matches_sentencepiece(encoder, library, model):
    piece_triples = np.random.default_rng(0).choice(list(model.ids), (4000, 3))
    texts = [f"a{char * n}b" for char in " -=." for n in range(70)] + list(
        map("".join, piece_triples)
    )
    assert encode_texts(encoder, texts) == library.encode(texts)


@HYPOTHESIS_SETTINGS
@given(
    st.dictionaries(
        st.text("ab ", min_size=2, max_size=4), st.integers(-3, 0), max_size=25
    ),
    st.text("ab ", min_size=1, max_size=25),
)
def test_encoding_matches_reference_bpe_for_any_vocabulary(scores, text):
    scores |= dict.fromkeys("ab ", -9)
    ids = {piece: token_id for token_id, piece in enumerate(scores, 257)}
    symbols = list(f" {text}")
    while merges := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(pairwise(symbols))
        if a + b in scores
    ]:
        _, i = min(merges)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    model = PieceModel(ids, scores, list(range(1, 257)), [], 0, "?", 257 + len(ids))
    assert encode_texts(PrefixTableEncoder(model), [text]) == [
        [ids[symbol] for symbol in symbols]
    ]


def test_consecutive_oov_chars_become_one_unk_without_byte_fallback():
    model = PieceModel({" ": 1, "a": 2}, {" ": 0, "a": 0}, [], [], 0, "?", 3)
    assert encode_texts(PrefixTableEncoder(model), ["axyz a"]) == [[1, 2, 0, 1, 2]]


@HYPOTHESIS_SETTINGS
@given(
    ids=st.lists(
        st.integers(0, 3) | st.integers(0, 280) | st.integers(0, 31_999), min_size=1
    )
)
def test_decoding_matches_sentencepiece(decoder, library, ids):
    assert decoder.decode(RaggedArray.of_lengths(np.array(ids), [len(ids)])) == [
        library.decode(ids)
    ]


def test_edge_case_rows_round_trip(spark, model, library):
    expected = [
        (doc_id, ids, library.decode(ids) or "")
        for doc_id, text in EDGE_CASE_ROWS
        for ids in [library.encode(text or "")]
    ]
    docs = make_edge_case_documents(spark)
    two_step_df = piece_codec.with_decoded_text(
        piece_codec.with_piece_ids(docs, model), model
    )
    for result_df in (piece_codec.with_round_trip(docs, model), two_step_df):
        actual = result_df.select("doc_id", "ids", "decoded").collect()
        assert normalize_rows(actual) == normalize_rows(expected)
        assert_extra_columns_preserved(result_df, "ids")


def test_invalid_utf8_becomes_replacement_character(spark, model):
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert piece_codec.with_round_trip(invalid_df, model).select("decoded").first() == (
        "a\ufffdb",
    )


def test_handles_nulls_and_empty_input(spark, model):
    ids_df = frame(
        spark, [(None,), ([],), ([1, None, model.ids[" the"]],)], "ids array<int>"
    )
    assert values(
        piece_codec.with_decoded_text(ids_df.coalesce(1), model), "decoded"
    ) == [
        "",
        "",
        "the",
    ]
    assert piece_codec.with_round_trip(documents(spark, []), model).collect() == []
