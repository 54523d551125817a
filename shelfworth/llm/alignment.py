"""Smith-Waterman local alignment of word sequences, vectorized over a batch of pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shelfworth.llm.texts import ragged_indices

MATCH, MISMATCH, GAP = 2, -1, -1
# Each matrix cell packs the score into its high bits and the alignment's start column into its low bits.
_START_BITS = 12


def align(
    items: pa.ListArray, passages: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each item-passage pair's best local alignment score, with its first and last word index in the passage.

    Words are non-negative codes, and a passage must have fewer than 4,096 of them. The scoring matrix is filled row
    by row for all pairs at once. The gap penalty is linear, so gaps within a row reduce to a running maximum. Ties
    go to the alignment that starts last.
    """
    item_words = _pad_sequences(items, -1)
    passage_words = _pad_sequences(passages, -2)
    n_pairs, width = passage_words.shape
    match, mismatch, gap = (
        np.int32(points << _START_BITS) for points in (MATCH, MISMATCH, GAP)
    )
    col_indices = np.arange(width + 1, dtype=np.int32)
    row = np.tile(col_indices, (n_pairs, 1))
    best = row.copy()
    for word in item_words.T:
        diagonal = row[:, :-1] + np.where(
            passage_words == word[:, None], match, mismatch
        )
        row[:, 1:] = np.maximum(np.maximum(diagonal, row[:, 1:] + gap), col_indices[1:])
        row = np.maximum.accumulate(row - gap * col_indices, axis=1) + gap * col_indices
        np.maximum(best, row, out=best)
    end = best.argmax(axis=1)
    best_cell = best[np.arange(n_pairs), end]
    return best_cell >> _START_BITS, best_cell & ((1 << _START_BITS) - 1), end - 1


def _pad_sequences(sequences: pa.ListArray, pad_value: int) -> np.ndarray:
    lengths = sequences.value_lengths().to_numpy()
    padded = np.full((len(sequences), lengths.max(initial=0)), pad_value, np.int32)
    padded[ragged_indices(lengths)] = sequences.flatten().to_numpy()
    return padded
