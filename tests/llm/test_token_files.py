"""Tests for seekable token files: round trips, selective reads and corruption detection."""

import io
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import frame, values
from wakeline.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from wakeline.llm.token_files import TokenFiles, write_token_files
from wakeline.llm.tokenizer import resolve_tokenizer_path

COLUMNS = ("doc_id", "start", "n_tokens", "ids")
ID_LISTS = [[1, 2, 3], [], list(range(60_000)), [7] * 500, [65_535]]


def serialize_token_file(id_lists, id_bytes=2):
    stream = pa.BufferOutputStream()
    writer = SeekableWriter(stream, id_bytes)
    for doc_id, ids in enumerate(id_lists, -2):
        writer.add(doc_id, np.array(ids))
    writer.finish()
    return bytearray(stream.getvalue())


def read(data, frame_indices):
    chunks = SeekableReader(pa.BufferReader(bytes(data))).read(np.array(frame_indices))
    return [ids.tolist() for _, id_arrays in chunks for ids in id_arrays]


def test_standard_zstd_reader_returns_raw_token_ids():
    source = io.BytesIO(serialize_token_file(ID_LISTS))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(source, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token_id for ids in ID_LISTS for token_id in ids
    ]


def test_four_byte_token_ids_round_trip():
    assert read(serialize_token_file([[2**31 - 1, 65_536]], id_bytes=4), [0]) == [
        [2**31 - 1, 65_536]
    ]


def test_corrupt_frame_is_detected_and_other_frames_remain_readable():
    data = serialize_token_file(ID_LISTS)
    data[len(data) // 2] ^= 0x10
    assert read(data, [0, 1, 3, 4]) == [
        ID_LISTS[frame_index] for frame_index in (0, 1, 3, 4)
    ]
    with pytest.raises(CorruptFileError, match="frame 2"):
        read(data, [2])


@pytest.mark.parametrize(
    "kept", [slice(0), slice(-1), slice(1, None), slice(-20, None)]
)
def test_rejects_truncated_file(kept):
    with pytest.raises(CorruptFileError):
        read(serialize_token_file(ID_LISTS)[kept], [0])


def test_edge_case_rows_round_trip_in_order_and_support_lookup(spark, tmp_path):
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    rows = EDGE_CASE_ROWS + [(100 - 3 * n, generate_text(n, n)) for n in range(25)]
    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    start = 0
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        ids = np.array(
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)

    corpus_uri = f"file://{tmp_path}/a corpus"
    write_token_files(
        make_edge_case_documents(spark, rows),
        corpus_uri,
        tokenizer_path,
        2,
        docs_per_file=2,
    )
    # Simulate a partial file left behind by a lost executor.
    Path(tmp_path, "a corpus", "v000001", "tokens-000000-0000-lost.zst").write_bytes(
        b"half"
    )
    files = TokenFiles.open(spark, corpus_uri)
    assert values(files.read(), *COLUMNS) == expected
    assert files.manifest().count() >= len(expected) // 2

    lookup_ids = [5, 5, 97, 2**63 - 1, 6, None]
    matched_df = files.lookup(
        frame(spark, [(doc_id,) for doc_id in lookup_ids], "doc_id bigint")
    )
    assert values(matched_df, *COLUMNS) == [
        row for row in expected if row[0] in lookup_ids
    ]


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    assert (
        write_token_files(documents(spark, []), str(tmp_path), tokenizer_path, 2)
        .read()
        .collect()
        == []
    )
