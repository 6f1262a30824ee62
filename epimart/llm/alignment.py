"""Local alignment of word sequences using the Smith-Waterman algorithm (1981)."""

from typing import NamedTuple

import numpy as np

# Per-word match score, substitution penalty and gap (insertion or deletion) penalty.
MATCH, MISMATCH, GAP = 2, 1, 1


class Alignment(NamedTuple):
    """The best alignment score and its span in the passage (``end`` is exclusive)."""

    score: int
    start: int
    end: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the highest-scoring local alignment between the query and the passage."""
    score, query_end, end = _find_best_cell(query, passage)
    # Align the reversed prefixes to find the start without storing a traceback matrix.
    _, _, length = _find_best_cell(query[:query_end][::-1], passage[:end][::-1])
    return Alignment(score, end - length, end)


def _find_best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return (score, row, column) of the scoring matrix's first maximum, storing only one row."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best_cell = (0, 0, 0)
    for row_idx, word in enumerate(query, 1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, -MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] - GAP), 0)
        # A cumulative maximum applies all horizontal gap penalties in one vectorized pass.
        row = np.maximum.accumulate(row + gap_penalties) - gap_penalties
        col_idx = int(row.argmax())
        if row[col_idx] > best_cell[0]:
            best_cell = int(row[col_idx]), row_idx, col_idx
    return best_cell
