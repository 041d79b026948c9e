"""Score rounding and top-k selection. Scores are compared at six decimals so summation order cannot affect ranking.

The Spark and NumPy implementations use the same arithmetic, so they agree on which scores tie.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from paperloom.functions.matrices import positions_within_runs

# Scores that differ by more than this never tie.
TIE_MARGIN = 2e-6


def to_millionths(score_col: str) -> Column:
    """Convert the named column to whole millionths, rounding half away from zero."""
    return F.expr(f"signum({score_col}) * floor(abs({score_col}) * 1e6 + 5e-1)")


def to_millionths_array(scores: np.ndarray) -> np.ndarray:
    return np.sign(scores) * np.floor(np.abs(scores) * 1e6 + 0.5)


def top_k_indices(
    scores: np.ndarray, k: int, groups: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (row, column) indices of each row's top k scores, excluding -inf. The lowest column wins ties.

    ``groups`` holds each column's group ID, ascending from 1. Only the top column in each group is considered.
    """
    group_maxima = scores
    if groups is not None:
        groups = groups.astype(np.int64)
        group_maxima = np.maximum.reduceat(
            scores, np.flatnonzero(np.diff(groups, prepend=0)), axis=1
        )
    n_rows, n_columns = scores.shape
    kth = max(group_maxima.shape[1] - k, 0)
    is_candidate = (
        scores > np.partition(group_maxima, kth, axis=1)[:, [kth]] - TIE_MARGIN
    )
    if groups is None and np.count_nonzero(is_candidate) > 4 * k * n_rows:
        # Many duplicates tie at the cutoff. Breaking ties by column index is cheaper than sorting them all.
        rank_keys = to_millionths_array(scores) - np.arange(n_columns) / n_columns
        is_candidate &= rank_keys >= np.partition(rank_keys, kth, axis=1)[:, [kth]]

    rows, columns = np.divmod(np.flatnonzero(is_candidate), n_columns)
    top_indices = top_k_pair_indices(
        rows, scores[rows, columns], k, None if groups is None else groups[columns]
    )
    return rows[top_indices], columns[top_indices]


def top_k_indices_above_threshold(
    scores: np.ndarray, thresholds: np.ndarray, k: int, groups: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of scores above their row's threshold, using ``top_k_indices`` for rows with more than k."""
    mask = scores > thresholds[:, None]
    rows_over_limit = np.flatnonzero(mask.sum(axis=1, dtype=np.int32) > k)
    mask[rows_over_limit] = False
    rows, columns = top_k_indices(scores[rows_over_limit], k, groups)
    mask[rows_over_limit[rows], columns] = True
    return np.divmod(np.flatnonzero(mask), scores.shape[1])


def top_k_pair_indices(
    rows: np.ndarray, scores: np.ndarray, k: int, groups: np.ndarray | None = None
) -> np.ndarray:
    """Return the indices of each row's top k scored pairs, like ``top_k_indices``. The earlier pair wins ties."""
    order = np.lexsort((-to_millionths_array(scores), rows))
    if groups is not None:
        _, first_indices = np.unique((rows << 32 | groups)[order], return_index=True)
        order = order[np.sort(first_indices)]
    return order[positions_within_runs(rows[order]) < k]
