"""Pairwise item statistics for a tall, sparse matrix, such as students by courses.

Each input row holds one entity's `items` (distinct bigints) and their `values`. Tasks multiply
dense blocks of rows and emit partial sums per item pair. Nothing is emitted per entity and
pair, so shuffle size grows with the number of distinct items rather than the number of entities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.operators import kernels
from markbook.schemas import to_ddl

_PAIR_COLUMNS = {"item_a": "bigint", "item_b": "bigint"}

# Maps each partial moment of an item pair to the aggregate function that merges it across blocks.
_MOMENTS = {
    "sum_ab": F.sum,
    "sum_a": F.sum,
    "sum_b": F.sum,
    "squares_a": F.sum,
    "squares_b": F.sum,
    "low_a": F.min,
    "low_b": F.min,
    "high_a": F.max,
    "high_b": F.max,
}


def pairwise_correlations(vectors: DataFrame) -> DataFrame:
    """Compute `row_count`, `mean_a`, `mean_b` and `correlation` for each `item_a` < `item_b` over rows with both.

    The correlation is null if either item is constant. This is detected by comparing min and max,
    since floating-point rounding can leave the variance slightly nonzero.
    """
    schema = {
        **_PAIR_COLUMNS,
        "row_count": "bigint",
        **dict.fromkeys(_MOMENTS, "double"),
    }
    sum_squares_product = _centred_product_sum(
        "squares_a", "sum_a", "sum_a"
    ) * _centred_product_sum("squares_b", "sum_b", "sum_b")
    pearson = F.try_divide(
        _centred_product_sum("sum_ab", "sum_a", "sum_b"),
        F.sqrt(F.abs(sum_squares_product)),
    )
    return (
        vectors.select("items", "values")
        .mapInArrow(kernels.moment_cells, to_ddl(schema))
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            F.sum("row_count").alias("row_count"),
            *(agg_func(name).alias(name) for name, agg_func in _MOMENTS.items()),
        )
        .select(
            *_PAIR_COLUMNS,
            "row_count",
            (F.col("sum_a") / F.col("row_count")).alias("mean_a"),
            (F.col("sum_b") / F.col("row_count")).alias("mean_b"),
            F.when(F.expr("low_a < high_a AND low_b < high_b"), pearson).alias(
                "correlation"
            ),
        )
    )


def _centred_product_sum(sum_xy: str, sum_x: str, sum_y: str) -> Column:
    """Compute the sum of products of deviations from the means, using the raw sums."""
    return F.col(sum_xy) - F.col(sum_x) * F.col(sum_y) / F.col("row_count")
