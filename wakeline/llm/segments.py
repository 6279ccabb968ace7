"""Cached text encoding that processes each distinct word once instead of at every occurrence."""

from __future__ import annotations

from abc import ABC, abstractmethod
from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wakeline.llm.batches import RaggedArray

MEMO_BYTES = 32 << 20


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_period_or_comma(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are periods or commas."""
    return (data == ord(".")) | (data == ord(","))


class SegmentEncoder(ABC):
    """Base class that encodes texts as 32-bit integers by concatenating per-segment encodings.

    Arrow deduplicates the segments of a chunk and gathers their encodings, so Python only handles
    segments missing from a bounded cache. The cache affects performance only, not results.
    """

    def __init__(self) -> None:
        self._known = pa.array([], pa.string())
        self._results = pa.array([], pa.binary())
        self._uses = np.zeros(0, dtype=np.int32)

    @abstractmethod
    def cuts(self, texts: RaggedArray) -> np.ndarray:
        """Flag the UTF-8 bytes before which a text can be split without changing its encoding."""

    @abstractmethod
    def encode_segment(self, segment: str) -> Sequence[int]:
        """Encode a single segment as a sequence of integers."""

    def encode_segments(self, segments: list[str]) -> RaggedArray:
        """Encode a list of segments, returning one row of integers per segment."""
        values, offsets = array("i"), [0]
        for segment in segments:
            values.extend(self.encode_segment(segment))
            offsets.append(len(values))
        return RaggedArray(np.array(values, np.int32), np.array(offsets))

    def encode(self, texts: pa.StringArray) -> RaggedArray:
        """Encode an array of texts, returning one row of integers per text."""
        data, text_offsets = utf8 = RaggedArray.of_bytes(texts)
        is_boundary = np.append(self.cuts(utf8), True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = (
            RaggedArray(data, boundaries)
            .to_binary()
            .view(pa.string())
            .dictionary_encode()
        )
        packed = RaggedArray.of_bytes(
            self._recall(segments.dictionary).take(segments.indices)
        )
        packed_offsets = packed.bounds[np.searchsorted(boundaries, text_offsets)]
        return RaggedArray(packed.values.view(np.int32), packed_offsets // 4)

    def _recall(self, segments: pa.StringArray) -> pa.BinaryArray:
        """Look up the encodings of distinct segments as bytes, encoding and caching any misses."""
        while self._known.nbytes + self._results.nbytes > MEMO_BYTES:
            self._forget_the_rarest()
        segment_indices = (
            pc.index_in(self._known, value_set=segments).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(segment_indices >= 0)
        cache_indices = np.full(len(segments), -1)
        cache_indices[segment_indices[hits]] = hits
        misses = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))

        encoded = self.encode_segments(misses.to_numpy(zero_copy_only=False).tolist())
        self._known = pa.concat_arrays([self._known, misses])
        self._results = pa.concat_arrays([self._results, encoded.to_binary()])
        self._uses = np.append(self._uses, np.zeros(len(misses), dtype=np.int32))
        self._uses[cache_indices] += 1
        return self._results.take(cache_indices)

    def _forget_the_rarest(self) -> None:
        retained = np.sort(
            np.argsort(self._uses, kind="stable")[len(self._uses) // 3 + 1 :]
        )
        self._known, self._results = self._known.take(retained), self._results.take(
            retained
        )
        self._uses = self._uses[retained]
