"""Distributed sorting of a table into ranges that may each be far too large for one task to sort."""

from __future__ import annotations

import math
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame

from markbook.scratch import materialize
from markbook.sources.files import escape_glob

# Narrow rows take ten times their on-disk size in memory, so tasks are sized by row count rather than bytes.
ROWS_PER_TASK = 500_000


def estimate_task_count(df: DataFrame) -> int:
    """Return the number of tasks needed for each to process at most about `ROWS_PER_TASK` rows."""
    return max(math.ceil(df.count() / ROWS_PER_TASK), 1)


def split_into_sorted_ranges(df: DataFrame, num_ranges: int) -> list[DataFrame]:
    """Sort `df` by all columns and split it into at most `num_ranges` single-partition ranges.

    Many tasks each sort and write a small run. Each range then streams consecutive runs in order,
    so its task does not buffer rows, however large the range is.
    """
    partitioned = df.repartitionByRange(
        num_ranges * math.ceil(estimate_task_count(df) / num_ranges), *df.columns
    )
    sorted_runs = materialize(
        partitioned.sortWithinPartitions(*df.columns), "sorted-runs"
    )
    # File names contain the partition id of the task that wrote them.
    files = sorted(sorted_runs.inputFiles(), key=lambda uri: (len(uri), uri))
    reader = df.sparkSession.read.schema(df.schema)
    run_dfs = [reader.parquet(escape_glob(unquote(uri))) for uri in files]
    files_per_range = max(math.ceil(len(files) / num_ranges), 1)
    return [
        reduce(DataFrame.union, run_dfs[start : start + files_per_range]).coalesce(1)
        for start in range(0, len(files), files_per_range)
    ]
