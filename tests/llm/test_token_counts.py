"""Tests for the token-counting automaton against greedy WordPiece tokenization."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.support import (
    EDGE_CASE_ROWS,
    HYPOTHESIS_SETTINGS,
    assert_extra_columns_preserved,
    documents,
    normalize_rows,
    make_edge_case_documents,
    get_physical_plan,
)
from wakeline.llm.token_counts import (
    LongestMatchAutomaton,
    WordPieces,
    with_token_counts,
)
from wakeline.llm.tokenizer import resolve_tokenizer_path

VOCABULARIES = st.frozensets(st.text("abc", min_size=1, max_size=5), max_size=12)


@pytest.fixture(scope="module")
def vocabulary():
    return WordPieces.load(resolve_tokenizer_path("piece_bpe_32k.model"))


def build_reference_tokenizer(vocabulary):
    pieces = {
        "[UNK]",
        *vocabulary.opening,
        *(f"##{piece}" for piece in vocabulary.continuing),
    }
    piece_to_id = {piece: token_id for token_id, piece in enumerate(sorted(pieces))}
    tokenizer = Tokenizer(models.WordPiece(piece_to_id, max_input_chars_per_word=10**9))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tokenizer


def count_greedy_tokens(word, vocabulary):
    candidates, count = vocabulary.opening, 0
    while word:
        piece = max(filter(word.startswith, candidates), key=len, default="")
        if not piece:
            return None
        word = word[len(piece) :]
        candidates = vocabulary.continuing
        count = count + 1
    return count


@HYPOTHESIS_SETTINGS
@given(
    VOCABULARIES,
    VOCABULARIES,
    st.lists(st.text("abc", min_size=1, max_size=12), max_size=10),
)
def test_automaton_counts_match_greedy_reference(
    initial_pieces, continuation_pieces, words
):
    for vocabulary in (
        WordPieces(initial_pieces, continuation_pieces),
        WordPieces(initial_pieces | set("abc"), continuation_pieces | set("ab")),
    ):
        automaton = LongestMatchAutomaton(vocabulary)
        assert list(map(automaton.n_pieces, words)) == [
            count_greedy_tokens(w, vocabulary) for w in words
        ]


def test_repeated_partial_matches_run_in_linear_time():
    automaton = LongestMatchAutomaton(
        WordPieces.of(["a", "##a", "##" + "a" * 5000 + "b"])
    )
    assert automaton.n_pieces("a" * 500_000) == 500_000


def test_text_and_json_vocabularies_load_identically(tmp_path):
    (tmp_path / "vocab.txt").write_text("[UNK]\nship\n##s")
    text_vocabulary = WordPieces.load(f"{tmp_path}/vocab.txt")
    build_reference_tokenizer(text_vocabulary).save(f"{tmp_path}/vocab.json")
    assert WordPieces.load(f"{tmp_path}/vocab.json") == text_vocabulary
    assert text_vocabulary.continuing == {"s"}
    with pytest.raises(ValueError, match="BPE"):
        WordPieces.load(resolve_tokenizer_path("byte_bpe_50k.json"))


def test_edge_case_token_counts_match_reference_tokenizer(spark, vocabulary):
    # Truncate the one very long word because the reference tokenizer takes cubic time on it.
    rows = [
        (doc_id, text[:300] if doc_id == 12 else text)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    reference_tokenizer = build_reference_tokenizer(vocabulary)
    expected = []
    for doc_id, text in rows:
        encoding = reference_tokenizer.encode(text or "")
        expected.append(
            (
                doc_id,
                len(set(encoding.word_ids)),
                len(encoding),
                encoding.tokens.count("[UNK]"),
            )
        )
    counts_df = with_token_counts(make_edge_case_documents(spark, rows), vocabulary)
    actual = counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown").collect()
    assert normalize_rows(actual) == normalize_rows(expected)
    assert_extra_columns_preserved(counts_df, "n_words", "n_tokens")
    assert "Exchange" not in get_physical_plan(counts_df)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert with_token_counts(documents(spark, []), vocabulary).collect() == []
