"""Byte-pair encoding (BPE) by dynamic programming over the last token of each prefix.

A token sequence is the BPE output if and only if every adjacent pair is *compatible*: encoding
their concatenation yields the same two tokens. Of all the pieces that end at a position, exactly
one is therefore compatible with the last token of the preceding prefix. An Aho-Corasick automaton
enumerates the candidates, the table is filled in linear time, and backtracking recovers the tokens.
"""

import math
from collections.abc import Mapping
from functools import lru_cache

import ahocorasick

_PAIR_CACHE_SIZE = 1 << 18


class PrefixTable:
    """BPE tokenizer. The lowest-ranked merge takes priority, with ties broken leftmost first."""

    def __init__(self, ranks: Mapping[str, float]):
        self._ranks = ranks
        self._automaton = ahocorasick.Automaton()
        for piece in ranks:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._history = lru_cache(None)(self._merge_history)
        self.compatible = lru_cache(_PAIR_CACHE_SIZE)(self._compatible)

    def split(self, text: str) -> list[str]:
        """Split text into pieces. Each out-of-vocabulary character becomes its own piece."""
        last_piece = [""] * (len(text) + 1)
        is_compatible = self.compatible
        for end, piece in self._automaton.iter(text):
            end += 1
            if not last_piece[end] and is_compatible(
                last_piece[end - len(piece)], piece
            ):
                last_piece[end] = piece

        pieces, end = [], len(text)
        while end:
            piece = last_piece[end] or text[end - 1]
            pieces.append(piece)
            end -= len(piece)
        pieces.reverse()
        return pieces

    def _compatible(self, left: str, right: str) -> bool:
        """Return whether `right` can follow `left`, which is empty if there is nothing to merge with.

        Replays the merges of both pieces in rank order. The pieces are compatible unless a merge
        across their boundary would take priority at some step.
        """
        right_history = self._history(right)
        if not right_history or not left:
            return bool(right_history)
        left_history = self._history(left)
        left_step = 0
        right_step = 0
        while True:
            (left_rank, _, tail), (right_rank, head, _) = (
                left_history[left_step],
                right_history[right_step],
            )
            boundary_rank = self._ranks.get(tail + head, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_step += 1
            else:
                right_step += 1

    def _merge_history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (next merge rank, first symbol, last symbol) for each merge step of a piece.

        The history is empty if the piece is unreachable by merging.
        """
        symbols, history = list(piece), []
        while len(symbols) > 1:
            ranks = [
                self._ranks.get(a + b, math.inf) for a, b in zip(symbols, symbols[1:])
            ]
            if (min_rank := min(ranks)) == math.inf:
                return []
            history.append((min_rank, symbols[0], symbols[-1]))
            index = ranks.index(min_rank)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return [*history, (math.inf, piece, piece)]
