"""Helpers for splitting a table into contiguous slices of roughly equal size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_QUANTILE_ACCURACY = 100


def compute_slice_boundaries(
    df: DataFrame, split_col: Column, num_slices: int
) -> list[int]:
    """Return inclusive upper bounds of the non-null integer `split_col` that give at most `num_slices` slices."""
    if num_slices < 1:
        raise ValueError(f"Cannot cut a table into {num_slices} slices")
    if num_slices == 1:
        return []
    probabilities = [index / num_slices for index in range(1, num_slices)]
    quantiles = df.select(
        F.percentile_approx(split_col, probabilities, _QUANTILE_ACCURACY * num_slices)
    ).first()[0]
    return sorted(set(quantiles or []))


def in_slice(split_col: Column, boundaries: Sequence[int], slice_index: int) -> Column:
    """Return a filter for the 0-based `slice_index`. It is a plain range, so Parquet predicate pushdown applies."""
    within_lower_bound = (
        split_col > boundaries[slice_index - 1] if slice_index > 0 else F.lit(True)
    )
    within_upper_bound = (
        split_col <= boundaries[slice_index]
        if slice_index < len(boundaries)
        else F.lit(True)
    )
    return within_lower_bound & within_upper_bound
