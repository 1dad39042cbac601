"""Skew-tolerant detection of runs of consecutive rows (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markbook.operators.ordered import block_index, preceding_rows_window
from markbook.scratch import materialize_and_measure

# Together with the keys, these output columns of `label_runs` identify a run.
RUN_KEY_COLUMNS = ("run_scope", "run_number")

# Keys with more rows than this are pre-aggregated per block before their rows are sorted.
SKEW_THRESHOLD_ROWS = 2_000
# Use wide blocks, because the leading columns already split a key and ids may not correlate with them.
RUN_BLOCK_BITS = 20


def label_runs(
    df: DataFrame,
    key_sizes: DataFrame,
    order: Sequence[str],
    breaks: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Label each key's runs of consecutive rows, using the rows flagged by `breaks` as delimiters.

    Args:
        df: Input rows for all keys.
        key_sizes: The key columns, with each key's row count as `size`.
        order: Non-null sort columns, the last of which is an integer id. See `ordered`.
        breaks: Name of a non-null boolean column that flags delimiter rows.
        keep: Additional columns to return. They should have low cardinality.

    Returns:
        The rows inside runs, with the keys, `order`, `keep`, `RUN_KEY_COLUMNS`, and `is_last` set on a key's
        final row. Each represents `row_count` input rows that differ only by id, and has their minimum id.
    """
    keys = key_sizes.drop("size").columns
    skewed_keys = key_sizes.filter(F.col("size") > SKEW_THRESHOLD_ROWS)
    skewed_keys, metrics = materialize_and_measure(
        skewed_keys, "crowded-keys", keys=F.count("*")
    )
    segments = df.select(
        *keys,
        *order,
        breaks,
        *keep,
        F.lit(1).alias("row_count"),
        F.lit(None).alias("run_scope"),
    )
    if metrics["keys"]:
        preaggregated = _merge_runs_within_blocks(
            df.join(skewed_keys, keys, "left_semi"), keys, order, breaks, keep
        )
        segments = segments.join(skewed_keys, keys, "left_anti").unionByName(
            preaggregated
        )

    window = Window.partitionBy(*keys, "run_scope").orderBy(*order)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    labels = {
        "run_number": F.count_if(breaks).over(cumulative_window),
        "is_last": F.lead(breaks).over(window).isNull(),
    }
    return segments.withColumns(labels).filter(~F.col(breaks)).drop(breaks)


def _merge_runs_within_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    breaks: str,
    keep: Sequence[str],
) -> DataFrame:
    """Pre-aggregate the rows of each run within a block.

    A run that is fully contained in a block is complete and uses that block as its `run_scope`.
    Only each block's first and last run get a null scope, so that they can be merged across blocks.
    """
    *leading_cols, id_col = order
    block_cols = [*leading_cols, "_block"]
    preceding_window = preceding_rows_window([*keys, *block_cols], [id_col])
    block_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    break_counts = {
        "_breaks_before": F.count_if(breaks).over(preceding_window),
        "_breaks": F.count_if(breaks).over(block_window),
    }
    return (
        df.withColumn("_block", block_index(id_col, RUN_BLOCK_BITS))
        .repartition(*keys, *block_cols)
        .withColumns(break_counts)
        .groupBy(*keys, *block_cols, *break_counts, breaks, *keep)
        .agg(F.count("*").alias("row_count"), F.min(id_col).alias(id_col))
        .withColumn(
            "run_scope",
            F.when(
                F.expr("_breaks_before BETWEEN 1 AND _breaks - 1"),
                F.struct(*block_cols),
            ),
        )
        .drop("_block", *break_counts)
    )
