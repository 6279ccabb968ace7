"""A token id file format with random access to individual documents.

It follows the Zstandard seekable format, so ``zstd -d`` yields the uncompressed stream of ids::

    one independent frame per document     token ids, little-endian, 2 or 4 bytes each
    a skippable frame, the catalogue       checksum, bytes per id, then a 64-bit id per document
    a skippable frame, the seek table      per frame: compressed size, uncompressed size, checksum
"""

from __future__ import annotations

import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from wakeline.llm.batches import chunk_slices

# Magic numbers and layouts of the Zstandard frame and seekable formats.
CATALOGUE_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
SKIPPABLE_HEADER_FORMAT = "<II"
ENTRY_FORMAT = "<III"
FOOTER_FORMAT = "<IBI"


class CorruptFileError(OSError):
    """Raised when a token file fails an integrity check."""


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(SKIPPABLE_HEADER_FORMAT, magic, len(content)) + content


class SeekableWriter:
    """Appends documents to a stream, keeping 20 bytes of metadata per document in memory."""

    def __init__(self, stream: pa.NativeFile, id_bytes: int, level: int = 3) -> None:
        self.doc_ids = array("q")
        self.n_tokens = 0
        self._stream, self._id_bytes = stream, id_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        """Write one document as an independent frame."""
        uncompressed = ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write_frame(self._compressor.compress(uncompressed), uncompressed)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(ids)

    def finish(self) -> None:
        """Write the catalogue and the seek table."""
        payload = bytes([self._id_bytes]) + np.asarray(self.doc_ids, "<i8").tobytes()
        catalogue = _checksum(payload).to_bytes(4, "little") + payload
        self._write_frame(_pack_skippable_frame(CATALOGUE_MAGIC, catalogue), b"")
        footer = struct.pack(
            FOOTER_FORMAT, len(self.doc_ids) + 1, HAS_CHECKSUMS, FOOTER_MAGIC
        )
        self._stream.write(
            _pack_skippable_frame(SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            ENTRY_FORMAT, len(frame), len(uncompressed), _checksum(uncompressed)
        )


class SeekableReader:
    """Loads a file's seek table and catalogue eagerly and reads documents on demand.

    Attributes:
        doc_ids: Document id of each frame.
        starts: Token offset at which each frame starts.
    """

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        header_size, entry_size, footer_size = map(
            struct.calcsize, (SKIPPABLE_HEADER_FORMAT, ENTRY_FORMAT, FOOTER_FORMAT)
        )
        table_end = file.size() - footer_size
        n_frames, flags, magic = struct.unpack(
            FOOTER_FORMAT, self._bytes(table_end, file.size())
        )
        if (flags, magic) != (HAS_CHECKSUMS, FOOTER_MAGIC):
            raise CorruptFileError("the file does not end in a seek table")
        table_start = table_end - entry_size * n_frames
        entries = np.frombuffer(self._bytes(table_start, table_end), "<u4").astype(
            np.int64
        )
        compressed_sizes, self._plain_sizes, self._checksums = entries.reshape(-1, 3).T
        self._offsets = np.concatenate(([0], np.cumsum(compressed_sizes)))
        if self._offsets[-1] != table_start - header_size:
            raise CorruptFileError("the seek table does not match the file's size")

        catalogue = self._bytes(self._offsets[-2] + header_size, self._offsets[-1])
        if int.from_bytes(catalogue[:4], "little") != _checksum(catalogue[4:]):
            raise CorruptFileError("the catalogue fails its checksum")
        self._id_bytes = catalogue[4]
        self.doc_ids = np.frombuffer(catalogue[5:], "<i8")
        self.starts = (np.cumsum(self._plain_sizes) - self._plain_sizes)[
            :-1
        ] // self._id_bytes

    def read(self, frames: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Yield chunks of frame indices together with their checksum-verified documents.

        ``frames`` must be in ascending order. Only the requested frames are fetched, and reads of
        adjacent frames are coalesced.
        """
        for chunk_slice in chunk_slices(self._plain_sizes[frames]):
            chunk = frames[chunk_slice]
            runs = np.split(chunk, np.flatnonzero(np.diff(chunk) > 1) + 1)
            yield chunk, [
                ids for run in runs for ids in self._read_run(run[0], run[-1] + 1)
            ]

    def _read_run(self, first: int, stop: int) -> Iterator[np.ndarray]:
        decompressor = zstandard.ZstdDecompressor()
        data = self._bytes(self._offsets[first], self._offsets[stop])
        bounds = (self._offsets[first : stop + 1] - self._offsets[first]).tolist()
        for frame, start, end in zip(range(first, stop), bounds, bounds[1:]):
            try:
                uncompressed = decompressor.decompress(data[start:end])
            except zstandard.ZstdError as error:
                raise CorruptFileError(
                    f"frame {frame} cannot be decompressed"
                ) from error
            if (len(uncompressed), _checksum(uncompressed)) != (
                self._plain_sizes[frame],
                self._checksums[frame],
            ):
                raise CorruptFileError(f"frame {frame} fails its checksum")
            yield np.frombuffer(uncompressed, f"<u{self._id_bytes}")

    def _bytes(self, start: int, end: int) -> bytes:
        if not 0 <= start <= end:
            raise CorruptFileError("the file is cut short")
        return self._file.read_at(int(end - start), int(start))
