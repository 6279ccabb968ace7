"""Interpolated Kneser-Ney bigram models for two text classes, with a shared back-off distribution.

With discount ``D``, each class interpolates three levels to predict word ``w`` after ``v``::

    P(w | v) = (count(v w) - D) / count(v)                + spare(v) * P(w)
    P(w)     = (contexts(w) - D) / all distinct bigrams   + spare    * shared(w)

``contexts(w)`` is the continuation count: the number of distinct words that precede ``w``.
``spare`` is the back-off weight: the probability mass freed by discounting at that level. A class
keeps its own counts only for *discriminative* n-grams; a rare or evenly distributed n-gram passes
its entire count to the next level. The shared distribution pools the backed-off counts of both
classes, so random differences between them cancel out instead of accumulating.

In two-column arrays, column 0 holds the ordinary (negative) class.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import xxhash

from wakeline.llm.batches import RaggedArray
from wakeline.llm.segments import SegmentEncoder, is_space, is_period_or_comma

WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")
STEM_LETTERS = 5
# Word ids are 31-bit hashes. Two ids are reserved: the text boundary and the wildcard.
BOUNDARY, ANY_WORD = 0, 1
WORD_BITS = 31
WORD_MASK = (1 << WORD_BITS) - 1
SHARED_SLOTS = 1 << 21


class BigramEncoder(SegmentEncoder):
    """Tokenizes texts into hashes of case-folded words, ignoring punctuation.

    Long words are split into a stem and a suffix token so that inflected forms share statistics.
    """

    def cuts(self, texts: RaggedArray) -> np.ndarray:
        return is_space(texts.values) | is_period_or_comma(texts.values)

    def encode_segment(self, segment: str) -> list[int]:
        tokens = []
        for word in WORD.findall(segment.casefold()):
            stem = word[:STEM_LETTERS]
            suffix = word[STEM_LETTERS:]
            tokens += (f"{stem}-", f"-{suffix}") if suffix else (stem,)
        hashes = (xxhash.xxh32_intdigest(token.encode()) for token in tokens)
        return [max(value & WORD_MASK, ANY_WORD + 1) for value in hashes]

    def pairs(self, texts: pa.StringArray) -> RaggedArray:
        """Return each text's bigrams, including those at its boundaries, packed into one int64 each."""
        words, bounds = self.encode(texts)
        words = np.insert(words, bounds[1:], BOUNDARY).astype(np.int64)
        return RaggedArray(
            (np.roll(words, 1) << WORD_BITS) | words, bounds + np.arange(len(bounds))
        )


class ClassTable(NamedTuple):
    """Lookup table from sorted ``keys`` to one value per class."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Look up the values for ``keys``, using ``default`` for missing keys."""
        values = np.full((len(keys), 2), default)
        if len(self.keys):
            indices = np.searchsorted(self.keys[:-1], keys)
            found = self.keys[indices] == keys
            values[found] = self.values[indices[found]]
        return values

    def extended(self, keys: np.ndarray, values: np.ndarray) -> ClassTable:
        """Return a copy of the table with the given sorted ``keys`` and their values inserted."""
        indices = np.searchsorted(self.keys, keys)
        return ClassTable(
            np.insert(self.keys, indices, keys),
            np.insert(self.values, indices, values, axis=0),
        )


def term_keys(bigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lookup keys for the bigram, context and unigram terms of each bigram."""
    words = bigrams & WORD_MASK
    return bigrams, (bigrams - words) | ANY_WORD, (ANY_WORD << WORD_BITS) | words


@dataclass(frozen=True)
class ClassModels:
    """Kneser-Ney terms for both classes. ``shared`` is indexed by the low bits of a word hash."""

    pair_terms: ClassTable
    context_spare: ClassTable
    word_terms: ClassTable
    word_spare: np.ndarray
    shared: np.ndarray

    @classmethod
    def back_off(
        cls, backoff_weights: np.ndarray, backoff_counts: np.ndarray, discount: float
    ) -> ClassModels:
        """Build models with only the shared distribution and no discriminative n-gram terms yet.

        Args:
            backoff_weights: Per class, the probability mass not assigned to discriminative words.
            backoff_counts: Per hash bucket, the continuation counts that neither class keeps.
            discount: The discount ``D``, between 0 and 1.
        """
        # Discount the shared distribution too, to reserve probability mass for unseen words.
        seen_probs = np.maximum(backoff_counts - discount, 0) / max(
            backoff_counts.sum(), 1
        )
        shared_probs = (seen_probs + (1 - seen_probs.sum()) / SHARED_SLOTS).astype(
            np.float32
        )
        empty = ClassTable(np.zeros(0, np.int64), np.zeros((0, 2)))
        return cls(empty, empty, empty, backoff_weights, shared_probs)

    def with_terms(self, terms: pa.Table | pa.RecordBatch) -> ClassModels:
        """Return a copy with added rows of ``key`` (see :func:`term_keys`), ``term0`` and ``term1``."""
        keys, first_indices = np.unique(terms["key"].to_numpy(), return_index=True)
        values = np.column_stack(
            [terms[f"term{c}"].to_numpy()[first_indices] for c in (0, 1)]
        )
        is_context = keys & WORD_MASK == ANY_WORD
        is_unigram = keys >> WORD_BITS == ANY_WORD
        is_bigram = ~(is_context | is_unigram)
        contexts = keys[is_context] >> WORD_BITS
        return replace(
            self,
            pair_terms=self.pair_terms.extended(keys[is_bigram], values[is_bigram]),
            context_spare=self.context_spare.extended(contexts, values[is_context]),
            word_terms=self.word_terms.extended(
                keys[is_unigram] & WORD_MASK, values[is_unigram]
            ),
        )

    def probabilities(self, bigrams: np.ndarray) -> np.ndarray:
        """Return ``P(w | v)`` for each bigram under each class."""
        words = bigrams & WORD_MASK
        shared_probs = self.shared[words % SHARED_SLOTS, None]
        unigram_probs = self.word_terms.get(words, 0.0) + self.word_spare * shared_probs
        backoff_weights = self.context_spare.get(bigrams >> WORD_BITS, 1.0)
        return self.pair_terms.get(bigrams, 0.0) + backoff_weights * unigram_probs

    def mean_log_likelihoods(self, bigrams: RaggedArray) -> np.ndarray:
        """Return each text's log-likelihood per token under each class, counting the end token."""
        return (
            bigrams.sums(np.log(self.probabilities(bigrams.values)))
            / bigrams.lengths()[:, None]
        )
