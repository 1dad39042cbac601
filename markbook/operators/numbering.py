"""Consecutive row numbering that never moves an entire table or key into a single task."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markbook.operators.ordered import block_index, preceding_rows_window
from markbook.scratch import materialize


def number_rows(rows: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Add a global 1-based bigint row number. The sort expressions in `order` must have no ties.

    A range-partitioned sort distributes the rows evenly, and each partition is numbered locally. The
    result is materialized so that the numbers stay stable. Only one row per partition is then collected
    to compute the partition offsets.
    """
    helper_cols = {
        "_range": F.spark_partition_id(),
        "_counter": F.monotonically_increasing_id(),
    }
    indexed = materialize(rows.orderBy(*order).withColumns(helper_cols), "numbered")
    offsets, cumulative_count = {}, 0
    for partition_id, max_counter, row_count in sorted(
        indexed.groupBy("_range").agg(F.max("_counter"), F.count("*")).collect()
    ):
        cumulative_count += row_count
        offsets[partition_id] = cumulative_count - max_counter
    offsets_json = json.dumps(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    offset = F.from_json(F.lit(offsets_json), "array<bigint>")[F.col("_range")]
    return indexed.withColumn(name, F.col("_counter") + offset).drop(*helper_cols)


def number_rows_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based bigint row number within each non-null key. See `ordered` for `order` and blocks.

    The number is the row's position in its block plus the sizes of the preceding blocks, so the running sum
    processes one row per block. `rows` is read twice, once for those sizes; materialize it if it is expensive.
    """
    *leading_cols, id_col = order
    block_cols = [*leading_cols, "_block"]
    with_blocks = rows.withColumn("_block", block_index(id_col))
    offsets = (
        with_blocks.groupBy(*keys, *block_cols)
        .count()
        .select(
            *keys,
            *block_cols,
            F.zeroifnull(
                F.sum("count").over(preceding_rows_window(keys, block_cols))
            ).alias("_offset"),
        )
    )
    block_row_number = F.row_number().over(
        Window.partitionBy(*keys, *block_cols).orderBy(id_col)
    )
    return (
        with_blocks.repartition(*keys, *block_cols)
        .join(offsets, [*keys, *block_cols])
        .withColumn(name, F.col("_offset") + block_row_number)
        .drop("_block", "_offset")
    )
