"""Skew-tolerant window operators that never move an entire key into a single task.

A plain window sorts all rows of a key in one task, which becomes a straggler when a placeholder code
or one huge file accounts for a third of the input. These operators split each key's ordered rows into
blocks, process the blocks in parallel, and combine only one or two rows per block. They repartition by
block explicitly, because Spark would skip the window's shuffle for input already partitioned by key.

Unless documented otherwise, `order` lists non-null columns, the last of which is an integer id that
is unique given the others. Rows in a block share the leading columns and the high bits of that id,
so a block has at most 2 ** BLOCK_BITS rows per key. The result is correct for any ids; sequential
ids, such as line and version numbers, also produce a small number of dense blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

BLOCK_BITS = 14


def block_index(id_col: str, bits: int = BLOCK_BITS) -> Column:
    """Return the index of the block that contains an integer id. It is non-decreasing in the id."""
    return F.shiftright(id_col, bits)


def preceding_rows_window(
    keys: Sequence[Column | str], order: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over all preceding rows with the same key, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    name: str,
) -> DataFrame:
    """Return the first `limit` rows per key by any sort expressions, with a 1-based row number in `name`.

    Spark plans this pattern as a window group limit on both sides of the shuffle, so each input
    partition shuffles at most `limit` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, row_number).filter(F.col(name) <= limit)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. `order` accepts any sort expressions."""
    return top_per_key(rows, keys, order, 1, "_place").drop("_place")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key. `order` accepts any columns; nulls are treated as earliest."""
    return first_per_key(rows, keys, [F.desc(column) for column in order])


def mark_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Keep all rows and flag exactly one per key, the first by any sort expressions, even among duplicates.

    The input partition id is used as the salt, because no column distinguishes exact duplicates.
    Only the first row of each salt bucket is ranked across buckets; the other rows stay distributed.
    """
    local_window = Window.partitionBy(*keys, "_salt").orderBy(*order)
    global_window = Window.partitionBy(
        *keys, F.when(~F.col(name), F.col("_salt"))
    ).orderBy(*order)
    return (
        rows.withColumn("_salt", F.spark_partition_id())
        .repartition(*keys, "_salt")
        .withColumn(name, F.row_number().over(local_window) == 1)
        .withColumn(name, F.col(name) & (F.row_number().over(global_window) == 1))
        .drop("_salt")
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    spans: Sequence[Column] = (),
) -> DataFrame:
    """Add a skew-tolerant `lag`: `value` from the key's previous row, or null for its first row.

    The lag is computed hierarchically, first per block and then per key. Only the boundary rows of a window
    partition are promoted to the next level: the first row, whose lag is unresolved, and the last, which
    the next partition needs. All other rows are already resolved and stay partitioned by block.

    If a key can have very many small blocks, use `spans` to add intermediate levels. Each must be an
    expression that is non-decreasing in `order`, such as a timestamp truncated to the hour.
    """
    *leading_cols, id_col = order
    block_cols = [*leading_cols, "_block"]
    needs_previous = F.col("_seeks")
    is_boundary = F.col("_moves_up")
    interior_salt = F.when(~is_boundary, F.xxhash64(*block_cols))
    partition_levels = [
        block_cols,
        *([interior_salt, F.when(is_boundary, span)] for span in spans),
        [interior_salt],
    ]

    initial_cols = {
        "_block": block_index(id_col),
        name: F.lit(None),
        "_seeks": F.lit(True),
        "_moves_up": F.lit(True),
    }
    rows = rows.withColumns(initial_cols).repartition(*keys, *block_cols)
    for partition_cols in partition_levels:
        window = Window.partitionBy(*keys, *partition_cols).orderBy(*order)
        is_first = F.lag(F.lit(False), default=True).over(window)
        is_last = F.lead(F.lit(False), default=True).over(window)
        rows = rows.withColumns(
            {
                name: F.when(needs_previous, F.lag(value).over(window)).otherwise(
                    F.col(name)
                ),
                "_seeks": needs_previous & is_first,
                "_moves_up": is_boundary & (is_first | is_last),
            }
        )
    return rows.drop("_block", "_seeks", "_moves_up")
