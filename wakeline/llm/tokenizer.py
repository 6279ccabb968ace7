"""Encode text as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
from collections.abc import Iterable
from itertools import chain, compress, product
from pathlib import Path
from string import ascii_letters, punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from wakeline.llm.batches import WorkerSingleton, RaggedArray
from wakeline.llm.segments import SegmentEncoder, is_space

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Punctuation that ends a word. Excludes apostrophes and underscores, which can be part of one.
PUNCTUATION_CHARS = frozenset(punctuation) - set("'_")
# Detects tokenizers that add prefixes, trim their input or merge across whitespace.
PROBE_TEXT = " One of the  words,\tin 12 345 lines.\nIt's here:\n\n  and\r\nthere ! \n"
# A Unicode noncharacter. As an added token it lets one call encode many segments independently.
SEPARATOR = "\uffff"
SEGMENTS_PER_CALL = 128


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TokenEncoder(SegmentEncoder):
    """Encoder that matches the library's ids for full texts, without special tokens or truncation.

    Tokenizers that pre-tokenize into words run on distinct words only; others run on full texts.
    If they also ignore case and whitespace, variants of a word are deduplicated, and words of
    ASCII letters are passed directly to the model, which takes a third of the time.
    """

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__()
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._definition = tokenizer_json
        self._plain: Tokenizer | None = None
        self._separating = self._load()
        self.n_ids = self._separating.get_vocab_size()
        added_tokens = [
            token.content
            for token in self._separating.get_added_tokens_decoder().values()
        ]
        self._separating.add_special_tokens([AddedToken(SEPARATOR, normalized=False)])

        self._opens_word = np.arange(256) > 0x20
        self._opens_word[
            [*UNICODE_SPACE_LEAD_BYTES, *(token.encode()[0] for token in added_tokens)]
        ] = False
        delimiters = sorted(PUNCTUATION_CHARS.difference(*added_tokens))
        self._ends_word = np.isin(np.arange(256), list(map(ord, delimiters)))
        self.folds_words = self._ignores_case_and_space(added_tokens)
        probe = (
            PROBE_TEXT
            + "".join(f"a {token} b" for token in added_tokens)
            + "word".join(delimiters)
        )
        segmented_ids = super().encode(pa.array([probe])).values.tolist()
        self.splits_words = segmented_ids == _encode_ids(self._separating, probe)

    @classmethod
    def on_workers(cls, path: str) -> WorkerSingleton:
        """Create a per-worker encoder. The file only needs to exist on the calling machine."""
        return WorkerSingleton(cls, Path(path).read_text(encoding="utf-8"))

    def encode(self, texts: pa.StringArray) -> RaggedArray:
        if self.splits_words:
            return super().encode(texts)
        return super().encode_segments(texts.to_pylist())

    def encode_documents(self, texts: pa.StringArray, end_id: int) -> RaggedArray:
        """Encode each text and append ``end_id`` to its token ids."""
        ids, offsets = self.encode(texts)
        return RaggedArray(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )

    def cuts(self, texts: RaggedArray) -> np.ndarray:
        """Mark segment starts: punctuation after a letter, and the last whitespace before a word."""
        data = texts.values
        is_boundary = np.zeros(len(data), dtype=bool)
        space_indices = np.flatnonzero(is_space(data[:-1]))
        is_boundary[space_indices] = self._opens_word[data[space_indices + 1]]
        is_boundary[texts.bounds[texts.bounds > 0] - 1] = False
        lowered = data | 0x20
        is_letter = (lowered >= ord("a")) & (lowered <= ord("z"))
        after_letters = (
            np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & (data[1:] > 0x20)) + 1
        )
        is_boundary[after_letters] = self._ends_word[data[after_letters]]
        return is_boundary

    def encode_segment(self, segment: str) -> list[int]:
        self._plain = self._plain or self._load()
        return _encode_ids(self._plain, segment)

    def encode_segments(self, segments: list[str]) -> RaggedArray:
        if not self.folds_words:
            return self._encode_together(segments)
        is_alpha = np.array(
            [segment.isascii() and segment.isalpha() for segment in segments], bool
        )
        alpha_ids = pa.array(
            self._model_ids(compress(segments, is_alpha)), pa.list_(pa.int32())
        )
        other_ids = self._encode_together(
            list(compress(segments, ~is_alpha))
        ).to_arrow()
        indices = (
            np.where(
                is_alpha, np.cumsum(is_alpha), len(alpha_ids) + np.cumsum(~is_alpha)
            )
            - 1
        )
        merged = pa.concat_arrays([alpha_ids, other_ids]).take(indices)
        return RaggedArray(merged.values.to_numpy(), merged.offsets.to_numpy())

    def _recall(self, segments: pa.StringArray) -> pa.BinaryArray:
        if not self.folds_words:
            return super()._recall(segments)
        words = pc.ascii_lower(pc.ascii_ltrim_whitespace(segments))
        normalized = pc.if_else(
            pc.utf8_is_alpha(words), words, segments
        ).dictionary_encode()
        return super()._recall(normalized.dictionary).take(normalized.indices)

    def _ignores_case_and_space(self, added_tokens: list[str]) -> bool:
        """Check whether words reach the model lowercased and without leading whitespace."""
        if any(token.isspace() or token.strip().isalpha() for token in added_tokens):
            return False
        variants = list(
            map("".join, product(["", *whitespace], ["a", "The", ascii_letters]))
        )
        expected = [_encode_ids(self._separating, variant) for variant in variants]
        return self._model_ids(map(str.lstrip, variants)) == expected

    def _model_ids(self, words: Iterable[str]) -> list[list[int]]:
        tokenize = self._separating.model.tokenize
        return [[token.id for token in tokenize(word.lower())] for word in words]

    def _encode_together(self, segments: list[str]) -> RaggedArray:
        starts = range(0, len(segments), SEGMENTS_PER_CALL)
        chunks = (
            SEPARATOR.join([*segments[i : i + SEGMENTS_PER_CALL], ""]) for i in starts
        )
        ids = np.fromiter(
            chain.from_iterable(_encode_ids(self._separating, c) for c in chunks),
            np.int32,
        )
        ends = np.flatnonzero(ids == self._separating.token_to_id(SEPARATOR))
        if len(ends) != len(segments):
            return super().encode_segments(segments)
        return RaggedArray.of_lengths(
            np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        )

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _encode_ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
