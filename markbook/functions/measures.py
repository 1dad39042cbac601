"""Exact statistics from additive totals.

Every measure derives from four integers per group: `exam_count`, the sum of the grades in
`tenths`, the sum of their `squares`, and the number of `passes`. Totals can be merged in any
order without losing precision, and each measure is rounded exactly once. `round(avg(...))` would
round twice, since Spark's decimal average is itself rounded, and report 96 of 101 as 95.1%.

When a row holds several sets of totals, `prefix` selects one, such as `f_` for `f_tenths`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_COLUMNS = ("exam_count", "tenths", "squares", "passes")


def grade_tenths() -> Column:
    """Convert `grade_value` to an integer number of tenths."""
    return F.rint(F.col("grade_value").cast("double") * 10).cast("bigint")


def fact_totals() -> list[Column]:
    """Return the aggregate expressions that compute totals from fact rows."""
    tenths = grade_tenths()
    return [
        F.count("*").alias("exam_count"),
        F.sum(tenths).alias("tenths"),
        F.sum(tenths * tenths).alias("squares"),
        F.count_if("is_passing").alias("passes"),
    ]


def merged_totals() -> list[Column]:
    """Return the aggregate expressions that roll up pre-aggregated totals."""
    return [F.sum(column).alias(column) for column in TOTAL_COLUMNS]


def rounded_ratio(numerator: Column, count: Column, decimal_places: int) -> Column:
    """Divide an integer by a count, rounding half away from zero; return null if the count is 0."""
    scale = 10**decimal_places
    rounding_offset = F.when(numerator < 0, -count).otherwise(count)
    return (
        F.call_function(
            "div", numerator * (2 * scale) + rounding_offset, F.nullifzero(count * 2)
        )
        / scale
    )


def percentage(count: Column, total: Column) -> Column:
    """Return `count` as a percentage of `total`, rounded to one decimal place."""
    return rounded_ratio(count * 100, total, 1)


def mean_grade(prefix: str = "") -> Column:
    """Return the unrounded mean grade, or null if there are no exams."""
    return F.try_divide(f"{prefix}tenths", F.col(f"{prefix}exam_count") * 10)


def avg_grade(prefix: str = "") -> Column:
    """Return the mean grade rounded to two decimal places, or null if there are no exams."""
    return rounded_ratio(F.col(f"{prefix}tenths"), F.col(f"{prefix}exam_count") * 10, 2)


def summary_metrics() -> list[Column]:
    """Return the `avg_grade` and `pass_rate_pct` columns."""
    return [
        avg_grade().alias("avg_grade"),
        percentage(F.col("passes"), F.col("exam_count")).alias("pass_rate_pct"),
    ]


def decimal_product(a: str, b: str) -> Column:
    """Multiply two bigint columns as decimals, so the result stays exact beyond 64 bits."""
    return F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")


def scaled_squared_deviations(prefix: str = "") -> Column:
    """Return the count times the sum of squared deviations of the grades in tenths; exactly 0 if all are equal."""
    count_col = f"{prefix}exam_count"
    tenths_col = f"{prefix}tenths"
    squares_col = f"{prefix}squares"
    return (
        decimal_product(count_col, squares_col)
        - decimal_product(tenths_col, tenths_col)
    ).cast("double")


def sample_variance(prefix: str = "") -> Column:
    """Return the unrounded sample variance of the grades, or null if there are fewer than two."""
    count = F.col(f"{prefix}exam_count")
    return F.try_divide(scaled_squared_deviations(prefix), count * 100.0 * (count - 1))
