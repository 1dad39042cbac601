"""Numeric kernels that run inside Spark tasks, on inputs whose size is bounded by Spark.

The module is pickled by value, so executors need NumPy and Arrow but not this package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_DENSE_ITEMS = 1024


def moment_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial moments and min/max values for each item pair, over the sparse rows that contain both."""
    for items, values, present in _iter_dense_blocks(batches):
        indicators = present.astype(np.float64)
        pair_counts = indicators.T @ indicators
        a, b = np.nonzero(np.triu(pair_counts, 1))
        masked_values = np.where(present, values, np.nan)
        # Entry [i, j] of each matrix aggregates item i over the rows that also contain item j.
        conditional_stats = {
            "sum": values.T @ indicators,
            "squares": (values * values).T @ indicators,
            "low": np.stack(
                [np.fmin.reduce(masked_values[row_mask]) for row_mask in present.T],
                axis=1,
            ),
            "high": np.stack(
                [np.fmax.reduce(masked_values[row_mask]) for row_mask in present.T],
                axis=1,
            ),
        }
        pair_stats = {
            "item_a": items[a],
            "item_b": items[b],
            "row_count": pair_counts[a, b].astype(np.int64),
        }
        pair_stats["sum_ab"] = (values.T @ values)[a, b]
        for name, matrix in conditional_stats.items():
            pair_stats |= {f"{name}_a": matrix[a, b], f"{name}_b": matrix[b, a]}
        yield pa.record_batch(pair_stats)


def exact_least_squares(moments: list[list[int]]) -> list[float] | None:
    """Compute the coefficients and the residual sum of squares from the integer matrix [X y]'[X y].

    Returns None if the solution is not unique. Rational arithmetic makes the zero-pivot check exact.
    """
    matrix = np.array([[Fraction(int(value)) for value in row] for row in moments])
    for pivot_index in range(len(matrix) - 1):
        if matrix[pivot_index, pivot_index] == 0:
            return None
        pivot_row = matrix[pivot_index] / matrix[pivot_index, pivot_index]
        matrix -= np.outer(matrix[:, pivot_index], pivot_row)
        matrix[pivot_index] = pivot_row
    return [float(value) for value in matrix[:, -1]]


def _iter_dense_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Convert sparse rows to dense (sorted items, values, presence mask), halving batches over `MAX_DENSE_ITEMS`."""
    for batch in batches:
        items, col_indices = np.unique(
            batch["items"].flatten().to_numpy(), return_inverse=True
        )
        if len(items) > MAX_DENSE_ITEMS and batch.num_rows > 1:
            midpoint = batch.num_rows // 2
            yield from _iter_dense_blocks(
                iter([batch.slice(0, midpoint), batch.slice(midpoint)])
            )
        elif len(items):
            row_indices = np.repeat(
                np.arange(batch.num_rows), batch["items"].value_lengths().to_numpy()
            )
            values = np.zeros((batch.num_rows, len(items)))
            present = np.zeros(values.shape, dtype=bool)
            values[row_indices, col_indices] = batch["values"].flatten().to_numpy()
            present[row_indices, col_indices] = True
            yield items, values, present
