"""Count WordPiece tokens in linear time without materializing them.

Longest-match-first tokenization backtracks after every token, which is quadratic in the worst case.
This module uses a vocabulary trie in which each node stores a failure link and the number of tokens
emitted by following it (Song et al., "Fast WordPiece Tokenization", 2021), so each character is
read only once.
"""

from __future__ import annotations

import json
from collections import deque
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from wakeline.llm.batches import WorkerSingleton, RaggedArray, map_texts
from wakeline.llm.columns import with_struct_fields
from wakeline.llm.piece_model import PieceModel
from wakeline.llm.segments import SegmentEncoder, is_space, is_period_or_comma

# Unicode punctuation and all ASCII symbols; each is treated as a separate word.
PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
WORD_PATTERN = regex.compile(rf"[^\p{{White_Space}}{PUNCTUATION}]+|[{PUNCTUATION}]")

WORD_START, CONTINUATION, DEAD_END = 0, 1, -1


@dataclass(frozen=True)
class WordPieces:
    """A vocabulary of word-initial and continuation pieces, with their prefixes stripped."""

    opening: frozenset[str]
    continuing: frozenset[str]

    @classmethod
    def of(cls, pieces: list[str], prefix: str = "##") -> WordPieces:
        """Build a vocabulary from a list in which continuation pieces start with ``prefix``."""
        return cls(
            frozenset(piece for piece in pieces if not piece.startswith(prefix)),
            frozenset(
                piece.removeprefix(prefix)
                for piece in pieces
                if piece.startswith(prefix)
            ),
        )

    @classmethod
    def load(cls, path: str) -> WordPieces:
        """Load a WordPiece ``.json``, a SentencePiece ``.model``, or a file of one piece per line.

        For SentencePiece, single characters and pieces with a leading space are word-initial.
        """
        if path.endswith(".model"):
            pieces = PieceModel.load(path).ids
            initial = (
                piece.strip(" ")
                for piece in pieces
                if piece[0] == " " or len(piece) == 1
            )
            return cls(frozenset(initial), frozenset(p for p in pieces if p[0] != " "))
        content = Path(path).read_text(encoding="utf-8")
        if not path.endswith(".json"):
            return cls.of(content.split("\n"))
        model = json.loads(content)["model"]
        if model["type"] != "WordPiece":
            raise ValueError(f"{path} holds a {model['type']} model, not word pieces")
        return cls.of(list(model["vocab"]), model["continuing_subword_prefix"])


class LongestMatchAutomaton(SegmentEncoder):
    """Two tries, for word-initial and continuation pieces, connected by failure links."""

    def __init__(self, vocabulary: WordPieces) -> None:
        super().__init__()
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(WORD_START, piece) for piece in vocabulary.opening
        }
        terminal_nodes |= {
            self._insert(CONTINUATION, piece) for piece in vocabulary.continuing
        }
        self._failure = [DEAD_END] * len(self._children)
        self._popped = [0] * len(self._children)

        queue = deque((WORD_START, CONTINUATION))
        while queue:
            parent = queue.popleft()
            for char, node in self._children[parent].items():
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = CONTINUATION, 1
                else:
                    self._failure[node], n_emitted = self._step(
                        self._failure[parent], char
                    )
                    self._popped[node] = self._popped[parent] + n_emitted
                queue.append(node)

    def _insert(self, node: int, piece: str) -> int:
        for char in piece:
            node = self._children[node].setdefault(char, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _step(self, node: int, char: str) -> tuple[int, int]:
        """Consume ``char`` and return the next node and the number of tokens emitted."""
        n_emitted = 0
        while node != DEAD_END:
            if char in self._children[node]:
                return self._children[node][char], n_emitted
            n_emitted += self._popped[node]
            node = self._failure[node]
        return DEAD_END, n_emitted

    def n_pieces(self, word: str) -> int | None:
        """Return a word's token count under greedy matching, or None if it cannot be tokenized."""
        node, total = WORD_START, 0
        for char in word:
            node, n_emitted = self._step(node, char)
            total += n_emitted
        while node not in (CONTINUATION, DEAD_END):
            total += self._popped[node]
            node = self._failure[node]
        return total if node == CONTINUATION else None

    def cuts(self, texts: RaggedArray) -> np.ndarray:
        return is_space(texts.values) | is_period_or_comma(texts.values)

    def encode_segment(self, segment: str) -> tuple[int, int, int]:
        counts = [self.n_pieces(word) for word in WORD_PATTERN.findall(segment)]
        return len(counts), sum(count or 1 for count in counts), counts.count(None)

    def count(self, texts: pa.StringArray) -> np.ndarray:
        """Return the word, token and unknown-word counts of each text, as three arrays."""
        values, offsets = self.encode(texts)
        segment_counts = values.reshape(-1, 3)
        return RaggedArray(segment_counts, offsets // 3).sums(segment_counts).T


def with_token_counts(
    docs: DataFrame, vocabulary: WordPieces, text: str = "text"
) -> DataFrame:
    """Add or replace ``n_words``, ``n_tokens`` and ``n_unknown`` on each row, without a shuffle.

    Words are split on whitespace and around punctuation, with no length limit. A word that cannot
    be tokenized counts as one unknown token. Null and empty texts get zero counts, duplicate rows
    are each counted, and empty input yields empty output.
    """
    automaton = WorkerSingleton(LongestMatchAutomaton, vocabulary)
    schema = "n_words bigint, n_tokens bigint, n_unknown bigint"
    return with_struct_fields(
        docs, map_texts(text, schema, lambda texts: automaton.get().count(texts))
    )
