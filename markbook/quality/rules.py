"""Value and uniqueness rules for the star schema, shared by the loaders, quality checks and audit."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from markbook.functions.conditions import all_of
from markbook.functions.grades import LETTERS, on_scale
from markbook.schemas import EXAM_TYPES, GENDERS, SCHOOL_TYPES

VALUE_RULES: Mapping[str, Callable[[Column], Column]] = {
    "school_type": lambda value: value.isin(*SCHOOL_TYPES),
    "gender": lambda value: value.isin(*GENDERS),
    "exam_type": lambda value: value.isin(*EXAM_TYPES),
    "grade_letter": lambda value: value.isin(*LETTERS),
    "grade_value": on_scale,
    "attempt_number": lambda value: value >= 1,
}

UNIQUE_COLUMNS = {
    "dim_date": ("date_sk", "full_date"),
    "dim_school": ("school_sk", "school_code"),
    "dim_course": ("course_sk", "course_code"),
    "dim_student": ("student_sk",),
    "fact_grades": ("grade_id",),
}


def satisfies_value_rules(*columns: str) -> Column:
    """Return whether the columns satisfy their value rules, if any. A rule evaluates to null for a null value."""
    return all_of(
        VALUE_RULES[column](F.col(column))
        for column in columns
        if column in VALUE_RULES
    )
