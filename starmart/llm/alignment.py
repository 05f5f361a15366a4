"""Smith-Waterman local alignment of two sequences of words, with a linear gap penalty."""

from typing import NamedTuple

import numpy as np

MATCH = 2
MISMATCH = -1
GAP = -1


class Alignment(NamedTuple):
    """The ``score`` of the best local alignment and its word span in the passage. ``end`` is exclusive."""

    score: int
    start: int
    end: int


def align(
    query: np.ndarray, passage: np.ndarray, min_score: float = 1
) -> Alignment | None:
    """Return the best local alignment, or None if its score is below ``min_score``."""
    score, query_end, end = _best_cell(query, passage)
    if score < min_score:
        return None
    _, _, length = _best_cell(query[:query_end][::-1], passage[:end][::-1])
    return Alignment(score, end - length, end)


def _best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score, row and column of the first maximum in the scoring matrix, keeping one row in memory."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    scores = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for row, word in enumerate(query, 1):
        diagonal = scores[:-1] + np.where(passage == word, MATCH, MISMATCH)
        scores[1:] = np.maximum(np.maximum(diagonal, scores[1:] + GAP), 0)
        # Subtracting the penalties reduces horizontal gap scoring to a cumulative maximum.
        scores = np.maximum.accumulate(scores - gap_penalties) + gap_penalties
        if scores[column := scores.argmax()] > best[0]:
            best = (int(scores[column]), row, int(column))
    return best
