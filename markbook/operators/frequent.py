"""Single-pass heavy hitter detection that avoids shuffling all distinct values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Per-task sketches are merged in this many groups, so that no single task merges them all.
_MERGE_GROUPS = 256
# Each group reports every value whose frequency is at least this fraction of the requested threshold.
_ERROR_FRACTION = 0.1
_TRACKED_PER_REPORTED = 4


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return the non-null values of each column whose estimated fraction of rows exceeds `min_support`.

    The result has `column_name`, `value`, `row_estimate` and the exact `total_rows`. Estimates come
    from Spark's frequent-items sketch, with an error of at most `min_support * total_rows / 5`.
    """
    k = math.ceil(1 / (min_support * _ERROR_FRACTION))
    sketch_args = F.lit(k), F.lit(k * _TRACKED_PER_REPORTED)
    top_k_aggs = [
        F.call_function("approx_top_k", F.col(column), *sketch_args).alias(column)
        for column in columns
    ]
    return (
        df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_group")
        .agg(F.count("*").alias("_rows"), *top_k_aggs)
        .unpivot("_rows", list(columns), "column_name", "_commonest")
        .withColumn(
            "total_rows", F.sum("_rows").over(Window.partitionBy("column_name"))
        )
        .select("column_name", "total_rows", F.inline("_commonest"))
        .groupBy("column_name", F.col("item").alias("value"), "total_rows")
        .agg(F.sum("count").alias("row_estimate"))
        .filter(
            F.isnotnull("value")
            & (F.col("row_estimate") > F.col("total_rows") * min_support)
        )
        .select("column_name", "value", "row_estimate", "total_rows")
    )
