"""Load the vocabulary of a SentencePiece model file into plain Python values."""

from __future__ import annotations

from dataclasses import dataclass

from sentencepiece import SentencePieceProcessor

SPACE_MARK = "\u2581"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary with whitespace markers replaced by regular spaces.

    Attributes:
        ids: Token id of each text piece.
        scores: Merge priority of each piece. Higher scores merge first.
        byte_ids: Ids of the 256 byte-fallback tokens, or empty if the model has none.
        control_ids: Ids of control tokens such as BOS and EOS, which decode to an empty string.
        unknown_id: Id used for unknown characters when the model has no byte fallback.
        unknown_text: Text that ``unknown_id`` decodes to.
        n_ids: Vocabulary size.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    control_ids: list[int]
    unknown_id: int
    unknown_text: str
    n_ids: int

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a ``.model`` file."""
        model = SentencePieceProcessor(model_file=path)
        all_ids = range(model.get_piece_size())
        byte_ids = sorted(filter(model.is_byte, all_ids), key=model.id_to_piece)
        control_ids = list(filter(model.is_control, all_ids))
        reserved_ids = {*byte_ids, *control_ids, model.unk_id()}
        ids = {
            model.id_to_piece(token_id).replace(SPACE_MARK, " "): token_id
            for token_id in all_ids
            if token_id not in reserved_ids
        }
        scores = {piece: model.get_score(token_id) for piece, token_id in ids.items()}
        unknown_text = model.decode([model.unk_id()])
        return cls(
            ids,
            scores,
            byte_ids,
            control_ids,
            model.unk_id(),
            unknown_text,
            len(all_ids),
        )
