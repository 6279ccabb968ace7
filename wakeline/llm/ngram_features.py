"""Sparse, hashed word and character n-gram features for linear models."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wakeline.llm.batches import RaggedArray
from wakeline.llm.text_measures import Words

BLOCK_BITS = 17
N_FEATURES = 2 << BLOCK_BITS
WORD_ORDERS = (1, 2)
CHARACTER_ORDERS = (3, 4)
# 2**32 divided by the golden ratio, for multiplicative hashing.
MULTIPLIER = np.uint32(0x9E3779B1)
# Replaces any word equal to the previous one, so all consecutive repeats map to one feature.
REPEAT_MARKER = 1
# N-grams are counted in windows of this many symbols, regardless of text length.
WINDOW_SYMBOLS = 1 << 19

# Sorted keys (text index in the high bits, feature index in the low bits) and their counts.
NgramCounts = tuple[np.ndarray, np.ndarray]


class FeatureBlock(NamedTuple):
    """Sparse feature indices and values for each text."""

    features: RaggedArray
    values: np.ndarray


class NgramFeatures(NamedTuple):
    """Word and character n-gram feature blocks.

    Values are square roots of relative n-gram frequencies, so each block has unit L2 norm per text.
    """

    words: FeatureBlock
    characters: FeatureBlock

    @classmethod
    def of(cls, texts: pa.StringArray, words: Words) -> NgramFeatures:
        """Extract n-gram features from the full texts."""
        vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh32_intdigest, vocabulary), np.uint32)[
            words.codes.values
        ]
        same_text = np.diff(words.codes.row_numbers()) == 0
        hashes[1:][same_text & (np.diff(words.codes.values) == 0)] = REPEAT_MARKER

        concatenated = RaggedArray.of_bytes(texts).values.tobytes().decode()
        code_points = np.frombuffer(concatenated.encode("utf-32-le"), "<u4")
        characters = RaggedArray.of_lengths(
            code_points, pc.utf8_length(texts).to_numpy()
        )
        return cls(
            _block(RaggedArray(hashes, words.codes.bounds), WORD_ORDERS, 0),
            _block(characters, CHARACTER_ORDERS, 1 << BLOCK_BITS),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``X @ weights``, the dot product of each text's features with the weights."""
        return sum(
            features.sums(values * weights[features.values])
            for features, values in self
        )

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        """Compute ``X.T @ row_weights``, the weighted sum of the texts' feature vectors."""
        return sum(
            np.bincount(
                features.values,
                values * row_weights.repeat(features.lengths()),
                N_FEATURES,
            )
            for features, values in self
        )


def _count_ngrams(
    symbols: RaggedArray, text_keys: np.ndarray, orders: tuple[int, ...], start: int
) -> NgramCounts:
    """Count the n-grams that begin in the window at ``start``."""
    end = start + WINDOW_SYMBOLS + max(orders) - 1
    values = symbols.values[start:end]
    symbol_text_keys = np.repeat(
        text_keys[:-1], np.diff(np.clip(symbols.bounds, start, end))
    )
    hashes, keys = values * MULTIPLIER, []
    for order in range(1, max(orders) + 1):
        if order > 1:
            hashes = (hashes[:-1] + values[order - 1 :]) * MULTIPLIER
        if order in orders:
            features = hashes[:WINDOW_SYMBOLS] >> (32 - BLOCK_BITS)
            start_keys = symbol_text_keys[: len(features)]
            end_keys = symbol_text_keys[order - 1 :][: len(features)]
            keys.append((start_keys | features)[start_keys == end_keys])
    return np.unique(np.concatenate(keys), return_counts=True)


def _merged(first: NgramCounts, second: NgramCounts) -> NgramCounts:
    keys, counts = map(np.concatenate, zip(first, second))
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, counts).astype(np.int64)


def _block(
    symbols: RaggedArray, orders: tuple[int, ...], feature_offset: int
) -> FeatureBlock:
    n_texts = len(symbols.bounds) - 1
    key_type = np.min_scalar_type(n_texts << BLOCK_BITS)
    text_keys = np.arange(n_texts + 1, dtype=key_type) << BLOCK_BITS
    window_starts = range(0, max(len(symbols.values), 1), WINDOW_SYMBOLS)
    unique_keys, counts = reduce(
        _merged,
        (_count_ngrams(symbols, text_keys, orders, start) for start in window_starts),
    )
    feature_indices = (unique_keys & ((1 << BLOCK_BITS) - 1)).astype(
        np.intp
    ) + feature_offset
    features = RaggedArray(feature_indices, np.searchsorted(unique_keys, text_keys))
    return FeatureBlock(
        features, np.sqrt(counts / np.repeat(features.sums(counts), features.lengths()))
    )
