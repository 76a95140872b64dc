"""Greedy WordPiece token counting in linear time (LinMaxMatch: Song et al., "Fast WordPiece Tokenization", 2021).

Longest-match-first tokenization normally backtracks and rescans after each piece. Here each node of the vocabulary
trie stores the number of pieces completed when the next character does not match, and a failure link to the node for
the rest of the prefix. Each character is therefore read once and pieces are never materialized.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from stockferry.llm.documents import map_texts, sanitize_text
from stockferry.llm.words import split_words

CONTINUATION_PREFIX = "##"

_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD_PATTERN = regex.compile(rf"[^\p{{White_Space}}{_PUNCTUATION}]+|[{_PUNCTUATION}]")
_SENTENCEPIECE_SPACE = "▁"
_WORD_START, _WITHIN_WORD, _NOWHERE = 0, 1, -1


def read_vocabulary(path: str) -> list[str]:
    """Read a WordPiece vocabulary from a text file with one piece per line, or from a SentencePiece `.model`.

    SentencePiece pieces with a leading space become word-initial pieces and the others become continuation pieces.
    Single characters can be used as either.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split("\n")
    model = SentencePieceProcessor(model_file=path)
    pieces = set()
    for piece_id in range(model.get_piece_size()):
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            piece = model.id_to_piece(piece_id)
            pieces.add(
                piece[1:]
                if piece.startswith(_SENTENCEPIECE_SPACE)
                else CONTINUATION_PREFIX + piece
            )
            if len(piece) == 1:
                pieces.add(piece)
    return sorted(pieces - {""})


class WordPieceAutomaton:
    """A vocabulary trie with failure links and separate roots for word-initial and continuation pieces."""

    def __init__(self, vocabulary: Iterable[str]):
        self.children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self.failure, self.popped = [_NOWHERE] * len(self.children), [0] * len(
            self.children
        )
        queue = deque([_WORD_START, _WITHIN_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self.children[parent].items():
                link = (
                    (_WITHIN_WORD, 1)
                    if node in terminal_nodes
                    else self._after_failure(parent, character)
                )
                self.failure[node], self.popped[node] = link
                queue.append(node)

    def count(self, word: str) -> int:
        """Return the number of pieces in a non-empty word, or 0 if greedy matching fails."""
        children = self.children
        node = _WORD_START
        n_pieces = 0
        for character in word:
            if character in children[node]:
                node = children[node][character]
                continue
            node, n_popped = self._after_failure(node, character)
            if node == _NOWHERE:
                return 0
            n_pieces += n_popped
        while node > _WITHIN_WORD:
            node, n_pieces = self.failure[node], n_pieces + self.popped[node]
        return n_pieces if node == _WITHIN_WORD else 0

    def _after_failure(self, node: int, character: str) -> tuple[int, int]:
        """Follow failure links until `character` matches. Return the next node and the number of pieces popped."""
        n_popped = 0
        while True:
            node, n_popped = self.failure[node], n_popped + self.popped[node]
            if node == _NOWHERE:
                return _NOWHERE, 0
            if character in self.children[node]:
                return self.children[node][character], n_popped

    def _insert(self, piece: str) -> int:
        node = _WITHIN_WORD if piece.startswith(CONTINUATION_PREFIX) else _WORD_START
        for character in piece.removeprefix(CONTINUATION_PREFIX):
            node = self.children[node].setdefault(character, len(self.children))
            if node == len(self.children):
                self.children.append({})
        return node


def count_pieces(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown` for each row, without a shuffle.

    Words are split on whitespace, and each punctuation mark is a separate word. An out-of-vocabulary word counts as
    one unknown token. There is no limit on word length. All counts are 0 for a null or empty text.
    """
    automaton = WordPieceAutomaton(vocabulary)

    def count_segment(segment: str) -> tuple[int, int, int]:
        counts = (
            [automaton.count(segment)]
            if segment.isalnum()
            else [automaton.count(word) for word in _WORD_PATTERN.findall(segment)]
        )
        n_unknown = counts.count(0)
        return len(counts), sum(counts) + n_unknown, n_unknown

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        segments = split_words(texts)
        segment_counts = np.fromiter(
            map(count_segment, segments.vocabulary.to_numpy(zero_copy_only=False)),
            (np.int64, 3),
        )
        return [
            np.bincount(segments.owners, column[segments.ids], len(texts)).astype(
                np.int64
            )
            for column in segment_counts.T
        ]

    counts_schema = "n_words bigint, n_tokens bigint, n_unknown bigint"
    return map_texts(docs.select("doc_id", sanitize_text()), count_batch, counts_schema)
