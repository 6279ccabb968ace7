"""Fuzzy hashing with the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of 4096 codewords. A word's *indices*
identify the codewords that it and its 23 single-bit neighbours decode to; there are either one or
six. Two words within Hamming distance 2 share a neighbour, and therefore share an index.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101
TOLERANCE = 2


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's syndrome: its remainder after division by the generator polynomial."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ ((words >> (CHECK_BITS + shift)) & 1) * (
            GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_index_changes() -> np.ndarray:
    """Build the XOR masks that map a word's index bits to its indices, per syndrome, padded with -1."""
    bits = [1 << position for position in range(WORD_BITS)]
    error_patterns = np.array(
        [sum(subset) for weight in range(4) for subset in combinations(bits, weight)]
    )
    errors_by_syndrome = error_patterns[np.argsort(_syndromes(error_patterns))]
    flips = np.array([0, *bits])
    codeword_masks = (
        flips
        ^ errors_by_syndrome[
            np.arange(len(errors_by_syndrome))[:, None] ^ _syndromes(flips)
        ]
    )
    index_masks = np.full((len(errors_by_syndrome), 6), -1, dtype=np.int16)
    for row, unique_masks in zip(
        index_masks, map(np.unique, codeword_masks >> CHECK_BITS)
    ):
        row[: len(unique_masks)] = unique_masks
    return index_masks


INDEX_CHANGES = _build_index_changes()


def nearby_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all indices of the 23-bit words as parallel arrays of input position and 12-bit index."""
    index_masks = INDEX_CHANGES[_syndromes(words)]
    rows, columns = np.nonzero(index_masks >= 0)
    return rows, (words[rows] >> CHECK_BITS) ^ index_masks[rows, columns]
