"""Smith-Waterman local alignment of two sequences of words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MATCH_SCORE = 2
# Penalty per word substitution, insertion or deletion.
EDIT_PENALTY = 1


class Alignment(NamedTuple):
    """The score of the best local alignment and the indices of the first and last passage words it covers."""

    points: int
    first: int
    last: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Align in O(len(passage)) memory: a forward pass finds the end, and a reverse pass from there finds the start."""
    score, query_end, passage_end = _find_best_cell(query, passage)
    _, _, length = _find_best_cell(query[:query_end][::-1], passage[:passage_end][::-1])
    return Alignment(score, passage_end - length, passage_end - 1)


def _find_best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    row = np.zeros(len(passage) + 1, np.int64)
    best_cell = (0, 0, 0)
    gap_offsets = EDIT_PENALTY * np.arange(len(row))
    for row_index, word in enumerate(query, 1):
        diagonal_scores = row[:-1] + (MATCH_SCORE + EDIT_PENALTY) * (passage == word)
        row[1:] = np.maximum(np.maximum(diagonal_scores, row[1:]) - EDIT_PENALTY, 0)
        # The offsets cancel the penalty for skipping passage words, so one cumulative maximum covers all gap lengths.
        row = np.maximum.accumulate(row + gap_offsets) - gap_offsets
        if row[col_index := int(row.argmax())] > best_cell[0]:
            best_cell = (int(row[col_index]), row_index, col_index)
    return best_cell
