"""Exact per-text counts of words, symbols and repeated content."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from wakeline.llm.batches import RaggedArray
from wakeline.llm.segments import is_space

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
# 2**64 divided by the golden ratio, for multiplicative hashing.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts; ``codes`` are indices into ``distinct``."""

    codes: RaggedArray
    distinct: pa.StringArray

    @classmethod
    def of(cls, texts: pa.StringArray) -> Words:
        """Split the texts on ASCII whitespace and dictionary-encode the words."""
        parts = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(parts.flatten(), "")
        words = parts.flatten().filter(is_word).dictionary_encode()
        row_ids = parts.value_parent_indices().filter(is_word).to_numpy()
        counts = np.bincount(row_ids, minlength=len(texts))
        return cls(
            RaggedArray.of_lengths(words.indices.to_numpy(), counts), words.dictionary
        )


class TextMeasures(NamedTuple):
    """Text statistics, as arrays with one value per text.

    Attributes:
        n_words: Number of words.
        word_chars: Total number of code points in those words.
        n_symbols: Number of characters that are in ``SYMBOLS``.
        n_dup_lines: Number of non-blank lines that duplicate an earlier line.
        n_repeat_words: Number of words covered by n-grams of length ``REPEAT_WINDOW`` that occur
            more than once in the text.
    """

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, words: Words) -> TextMeasures:
        """Compute the statistics for each text."""
        data, offsets = RaggedArray.of_bytes(texts)

        def count_per_text(mask: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

        is_continuation_byte = (data & 0xC0) == 0x80
        return cls(
            words.codes.lengths(),
            np.diff(offsets) - count_per_text(is_space(data) | is_continuation_byte),
            count_per_text(
                np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
            ),
            _count_duplicate_lines(texts),
            _count_repeated_words(words.codes),
        )


def _count_duplicate_lines(texts: pa.StringArray) -> np.ndarray:
    parts = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_ltrim_whitespace(parts.flatten()), "")
    line_codes = parts.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    row_ids = parts.value_parent_indices().filter(has_word).to_numpy()
    keys = np.sort((row_ids.astype(np.int64) << 32) | line_codes)
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _find_repeat_candidates(codes: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Return start indices of n-grams with duplicate hashes. Only these need a full comparison."""
    start_row_ids = row_ids[: 1 - REPEAT_WINDOW]
    hashes = start_row_ids.astype(np.uint64)
    for offset in range(REPEAT_WINDOW):
        hashes *= MULTIPLIER
        hashes += codes[offset : offset + len(hashes)].view(np.uint32)
    ordered = np.sort(hashes)
    is_duplicate = pc.is_in(hashes, pa.array(ordered[1:][ordered[1:] == ordered[:-1]]))
    in_same_text = start_row_ids == row_ids[REPEAT_WINDOW - 1 :]
    return np.flatnonzero(is_duplicate.to_numpy(zero_copy_only=False) & in_same_text)


def _count_repeated_words(codes: RaggedArray) -> np.ndarray:
    row_ids = codes.row_numbers()
    is_repeated = np.zeros(len(row_ids), dtype=bool)
    if len(row_ids) >= REPEAT_WINDOW:
        starts = _find_repeat_candidates(codes.values, row_ids)
        ngrams = sliding_window_view(codes.values, REPEAT_WINDOW)[starts]
        keys = np.column_stack((row_ids[starts], ngrams))
        key_type = pa.binary(keys.itemsize * keys.shape[1])
        packed_keys = pa.Array.from_buffers(
            key_type, len(keys), [None, pa.py_buffer(keys.ravel())]
        )
        ngram_ids = packed_keys.dictionary_encode().indices.to_numpy()
        repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        for offset in range(REPEAT_WINDOW):
            is_repeated[repeat_starts + offset] = True
    return codes.sums(is_repeated)
