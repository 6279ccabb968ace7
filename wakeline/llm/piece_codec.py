"""SentencePiece BPE encoding with a prefix table, and the matching decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*:
their concatenation encodes to the same two tokens. Each prefix of a text therefore has a unique last
token. An Aho-Corasick automaton finds the pieces ending at each position, the one compatible with
the preceding token is stored in the table, and the ids are recovered by backtracking. This avoids
running a merge priority queue over the text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wakeline.llm.batches import WorkerSingleton, RaggedArray, chunk_slices, map_texts
from wakeline.llm.columns import with_struct_fields
from wakeline.llm.piece_model import SPACE_MARK, PieceModel
from wakeline.llm.segments import SegmentEncoder

NO_MERGE_SCORE = -math.inf
MAX_CACHED_PAIRS = 200_000
UNDECODED_BYTE = re.compile("[\udc80-\udcff]")
# Detects models that normalize text, drop spaces, add no leading space or do not merge.
PROBE_TEXT = "Unmistakably  \ufb01ne\ttokenization of 12345 overthoughtful \uff37ords, na\u00efvely "

# One step in merging a token's characters into a piece: first symbol, last symbol, next merge score.
Stage = tuple[str, str, float]


class PrefixTableEncoder(SegmentEncoder):
    """Produces the same ids as SentencePiece with sampling and BOS/EOS ids disabled."""

    def __init__(self, model: PieceModel) -> None:
        super().__init__()
        self._model = model
        self._stages: dict[str, list[Stage]] = {}
        self._verdicts: dict[tuple[str, str], bool] = {}
        self._automaton = ahocorasick.Automaton()
        for piece in model.ids:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()

        # Two bytes that are never adjacent in a piece mark a token boundary, except within a character.
        pieces = RaggedArray.of_bytes(pa.array(list(model.ids)))
        same_piece = np.diff(pieces.row_numbers()) == 0
        self._separates = np.ones((256, 256), dtype=bool)
        self._separates[
            pieces.values[:-1][same_piece], pieces.values[1:][same_piece]
        ] = False
        self._separates[:, 0x80:0xC0] = False

    def encode(self, texts: pa.StringArray) -> RaggedArray:
        prefixed = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, SPACE_MARK, " "), " "
        )
        return super().encode(pc.if_else(pc.equal(texts, ""), texts, prefixed))

    def cuts(self, texts: RaggedArray) -> np.ndarray:
        data = texts.values
        is_boundary = np.zeros(len(data), dtype=bool)
        is_boundary[1:] = self._separates.ravel()[
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        ]
        # Without byte fallback, a run of unknown characters maps to one id and must not be split.
        return is_boundary if self._model.byte_ids else is_boundary & (data == 0x20)

    def encode_segment(self, segment: str) -> list[int]:
        model = self._model
        last_tokens = self._last_tokens(segment)
        end, reversed_ids = len(segment), []
        while end:
            token = last_tokens[end]
            end -= len(token)
            if token in model.ids:
                reversed_ids.append(model.ids[token])
            elif model.byte_ids:
                reversed_ids.extend(
                    model.byte_ids[byte] for byte in reversed(token.encode())
                )
            elif reversed_ids[-1:] != [model.unknown_id]:
                reversed_ids.append(model.unknown_id)
        return reversed_ids[::-1]

    def _last_tokens(self, text: str) -> list[str]:
        """Return the last token in the encoding of ``text[:n]`` for each ``n``.

        That token is unique, so it is the final character when no longer piece is compatible.
        """
        table = ["", *text]
        for last_index, piece in self._automaton.iter(text):
            end = last_index + 1
            if len(piece) > 1 and len(table[end]) == 1:
                pair = (table[end - len(piece)], piece)
                is_compatible = self._verdicts.get(pair)
                if is_compatible is None:
                    if len(self._verdicts) >= MAX_CACHED_PAIRS:
                        self._verdicts.clear()
                    is_compatible = self._verdicts[pair] = self._compatible(*pair)
                if is_compatible:
                    table[end] = piece
        return table

    def _compatible(self, left: str, right: str) -> bool:
        """Return whether ``right`` merges into one token and no merge crosses its boundary with ``left``.

        Replays both tokens' merges in descending score order, breaking ties leftmost first.
        """
        right_stages = self._stages_of(right)
        if right_stages[-1][0] != right:
            return False
        if not left:
            return True
        left_stages = self._stages_of(left)
        left_index = right_index = 0
        while True:
            _, left_symbol, left_score = left_stages[left_index]
            right_symbol, _, right_score = right_stages[right_index]
            boundary_score = self._model.scores.get(
                left_symbol + right_symbol, NO_MERGE_SCORE
            )
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == NO_MERGE_SCORE:
                return True
            if left_score >= right_score:
                left_index += 1
            else:
                right_index += 1

    def _stages_of(self, token: str) -> list[Stage]:
        if len(token) == 1:
            return [(token, token, NO_MERGE_SCORE)]
        if token not in self._stages:
            symbols, stages = list(token), []
            while True:
                scores = [
                    self._model.scores.get(a + b, NO_MERGE_SCORE)
                    for a, b in pairwise(symbols)
                ]
                best_score = max(scores, default=NO_MERGE_SCORE)
                stages.append((symbols[0], symbols[-1], best_score))
                if best_score == NO_MERGE_SCORE:
                    break
                index = scores.index(best_score)
                symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            self._stages[token] = stages
        return self._stages[token]


class PieceDecoder:
    """Decodes ids to text as SentencePiece does. Each invalid UTF-8 byte becomes U+FFFD."""

    def __init__(self, model: PieceModel) -> None:
        surfaces = {token_id: piece.encode() for piece, token_id in model.ids.items()}
        surfaces |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(model.byte_ids)
        }
        surfaces[model.unknown_id] = model.unknown_text.encode()
        self._surfaces = pa.array(
            [surfaces.get(token_id, b"") for token_id in range(model.n_ids)]
        )
        self._spaced = {
            token_id for piece, token_id in model.ids.items() if piece[0] == " "
        }
        self._is_control = np.isin(np.arange(model.n_ids), model.control_ids)

    def decode(self, ids: RaggedArray) -> list[str]:
        """Decode each row of ids to text."""
        data, offsets = RaggedArray.of_bytes(self._surfaces.take(ids.values))
        is_control = self._is_control[ids.values]
        texts = []
        for start, end in pairwise(ids.bounds.tolist()):
            while start < end and is_control[start]:
                start += 1
            # A control id ends a run of fallback bytes, even in the middle of a character.
            bounds = offsets[
                [start, *(start + np.flatnonzero(is_control[start:end])), end]
            ]
            bounds[0] += start < end and ids.values[start] in self._spaced
            texts.append(
                "".join(_decode_utf8(data[a:b].tobytes()) for a, b in pairwise(bounds))
            )
        return texts


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return UNDECODED_BYTE.sub("\ufffd", data.decode(errors="surrogateescape"))


def load_bpe_model(path: str) -> PieceModel:
    """Load a BPE model with identity normalization. Raise ``ValueError`` for any other model."""
    model = PieceModel.load(path)
    ids = PrefixTableEncoder(model).encode(pa.array([PROBE_TEXT])).values.tolist()
    if ids != SentencePieceProcessor(model_file=path).encode(PROBE_TEXT):
        raise ValueError(f"{path} is not a BPE model with identity normalization")
    return model


def with_piece_ids(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Add or replace ``ids``, the token ids of each full text, without a shuffle.

    Null and empty texts produce no ids. Runtime is linear in text length, even without spaces.
    Duplicate rows are encoded independently, and empty input produces empty output.
    """
    encoder = WorkerSingleton(PrefixTableEncoder, model)
    ids = map_texts(
        text, "ids array<int>", lambda texts: [encoder.get().encode(texts).to_arrow()]
    )
    return with_struct_fields(docs, ids)


def with_decoded_text(df: DataFrame, model: PieceModel, ids: str = "ids") -> DataFrame:
    """Add or replace ``decoded``, the text decoded from each row's ids.

    A null or empty array decodes to an empty string, and null ids are skipped. An id outside the
    model's vocabulary raises an error.
    """
    decoder = WorkerSingleton(PieceDecoder, model)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
            for chunk_slice in chunk_slices(4 * lengths.astype(np.int64)):
                chunk = RaggedArray.of_lengths(
                    batch[chunk_slice].flatten().to_numpy(), lengths[chunk_slice]
                )
                yield pa.array(decoder.get().decode(chunk), pa.string())

    decoded = F.arrow_udf(decode_batches, "string")(F.array_compact(ids))
    return with_struct_fields(df, F.struct(decoded.alias("decoded")))


def with_round_trip(
    docs: DataFrame, model: PieceModel, text: str = "text"
) -> DataFrame:
    """Combine :func:`with_piece_ids` and :func:`with_decoded_text` in a single Python UDF."""
    encoder = WorkerSingleton(PrefixTableEncoder, model)
    decoder = WorkerSingleton(PieceDecoder, model)

    def round_trip(texts: pa.StringArray) -> tuple[pa.ListArray, list[str]]:
        ids = encoder.get().encode(texts)
        return ids.to_arrow(), decoder.get().decode(ids)

    return with_struct_fields(
        docs, map_texts(text, "ids array<int>, decoded string", round_trip)
    )
