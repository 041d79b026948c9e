"""Distributed summation of a fixed-size array over a table, the aggregation behind each training iteration."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paperloom.functions.matrices import to_list_array, to_matrix
from paperloom.functions.vectors import vector_sum
from paperloom.settings import get_parallelism

# Maximum number of model parameters, which also bounds anything that training broadcasts or collects.
MAX_MODEL_VALUES = 1 << 25

_TASKS_PER_CORE = 4
_SEGMENT_WIDTH = 32
# Partial sums are collected directly to the driver if they have at most this many elements in total.
_MAX_COLLECTED_VALUES = 1 << 21


def sum_over_batches(
    rows: DataFrame,
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Accumulate each partition's batches into a zero-initialized array and return the sum across partitions.

    If the partial sums are too large to collect directly, they are first reduced by segment in a shuffle.
    """
    size = math.prod(shape)
    if size > MAX_MODEL_VALUES:
        raise ValueError(
            f"A model of shape {shape} has more than {MAX_MODEL_VALUES} numbers"
        )
    segmented_shape = (math.ceil(size / _SEGMENT_WIDTH), _SEGMENT_WIDTH)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = np.zeros(segmented_shape)
        for batch in batches:
            add_batch(segments.ravel()[:size].reshape(shape), batch)
        nonzero_indices = np.flatnonzero(segments.any(axis=1))
        yield pa.record_batch(
            {
                "segment": nonzero_indices,
                "part": to_list_array(segments[nonzero_indices]),
            }
        )

    n_tasks = _TASKS_PER_CORE * get_parallelism(rows.sparkSession)
    partial_sums = rows.coalesce(n_tasks).mapInArrow(
        sum_partition, "segment bigint, part array<double>"
    )
    if n_tasks * size > _MAX_COLLECTED_VALUES:
        partial_sums = partial_sums.groupBy("segment").agg(
            vector_sum("part", _SEGMENT_WIDTH).alias("part")
        )
    sums = partial_sums.toArrow()
    total = np.zeros(segmented_shape)
    if sums.num_rows:
        np.add.at(total, sums["segment"].to_numpy(), to_matrix(sums["part"]))
    return total.ravel()[:size].reshape(shape)
