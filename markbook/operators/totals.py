"""Aggregation of facts into the additive totals defined in `functions.measures`.

Jobs call `aggregate_totals` on surrogate keys before joining a dimension. Map-side aggregation then
reduces a skewed student or school key to a few rows before anything is shuffled by that key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from markbook.functions.dates import academic_start_year
from markbook.functions.measures import fact_totals, merged_totals


def aggregate_totals(facts: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate facts into totals per group. Spark prunes the totals that a plan does not use."""
    return facts.groupBy(*keys).agg(*fact_totals())


def merge_totals(partial_totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up partial totals to a coarser grain."""
    return partial_totals.groupBy(*keys).agg(*merged_totals())


def aggregate_student_totals(
    facts: DataFrame, students: DataFrame, *keys: str
) -> DataFrame:
    """Aggregate totals by `student_code` and `keys`, across all versions of each student."""
    version_totals = aggregate_totals(facts, "student_sk", *keys)
    return merge_totals(
        with_student_code(version_totals, students), "student_code", *keys
    )


def with_student_code(df: DataFrame, students: DataFrame) -> DataFrame:
    """Add `student_code` by joining the student dimension on `student_sk`."""
    return df.join(students.select("student_sk", "student_code"), "student_sk")


def with_academic_start_year(facts: DataFrame) -> DataFrame:
    """Add `first_year`, the calendar year in which each exam's academic year began."""
    return facts.withColumn("first_year", academic_start_year("exam_date_sk"))
