"""Helpers for converting between Arrow columns and NumPy arrays inside Spark tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

# Maximum number of elements in a temporary matrix allocated by a task.
MATRIX_CELLS = 1 << 20

_MAX_TABLE_BYTES = 8 << 20


def list_lengths(lists: ArrowColumn) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return np.asarray(pc.list_value_length(lists).fill_null(0), dtype=np.int64)


def list_parent_indices(lists: ArrowColumn) -> np.ndarray:
    """Return the parent row index of each element in the flattened lists."""
    return np.repeat(np.arange(len(lists)), list_lengths(lists))


def flat_values(lists: ArrowColumn) -> np.ndarray:
    return np.asarray(pc.list_flatten(lists))


def lookup_term_indices(
    lists: ArrowColumn, vocabulary: ArrowColumn
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and vocabulary index of each term, skipping out-of-vocabulary terms."""
    term_indices = np.asarray(
        pc.index_in(pc.list_flatten(lists), vocabulary).fill_null(-1), dtype=np.int64
    )
    return (
        list_parent_indices(lists)[term_indices >= 0],
        term_indices[term_indices >= 0],
    )


def positions_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values. The input must be sorted."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand and concatenate the ranges, returning each element's range index and value."""
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts + lengths - np.cumsum(lengths))[range_indices],
    )


def to_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    values = np.asarray(pc.list_flatten(vectors), dtype=np.float64)
    return values.reshape(len(vectors), values.size // max(len(vectors), 1))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to an Arrow list array, preserving the dtype."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. All-zero rows are unchanged."""
    norms = np.sqrt(np.einsum("...j,...j->...", matrix, matrix))[..., None]
    return matrix / np.where(norms > 0, norms, 1)


def sum_rows_by_label(
    labels: np.ndarray, matrix: np.ndarray, n_labels: int
) -> np.ndarray:
    """Sum the rows by label, returning one row for each label from 0 to ``n_labels - 1``."""
    width = matrix.shape[1]
    flat_indices = (labels.astype(np.int64)[:, None] * width + np.arange(width)).ravel()
    sums = np.bincount(flat_indices, matrix.ravel(), n_labels * width)
    return sums.astype(np.float64, copy=False).reshape(n_labels, width)


def iter_slices(n_rows: int, step: int) -> Iterator[slice]:
    step = max(step, 1)
    return (slice(start, min(start + step, n_rows)) for start in range(0, n_rows, step))


def batches_to_tables(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of about ``n_rows`` rows, or fewer if the byte limit is reached first."""
    buffer, buffered_rows, buffered_bytes = [], 0, 0
    for batch in _split_large_batches(batches):
        buffer.append(batch)
        buffered_rows += batch.num_rows
        buffered_bytes += batch.nbytes
        if buffered_rows >= n_rows or buffered_bytes >= _MAX_TABLE_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows, buffered_bytes = [], 0, 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def _split_large_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split oversized batches, since a single batch from Spark can be several times the table size limit."""
    for batch in batches:
        step = batch.num_rows * (_MAX_TABLE_BYTES // 4) // max(batch.nbytes, 1)
        yield from (batch[row_slice] for row_slice in iter_slices(batch.num_rows, step))
