"""Output formatting helpers shared by several jobs.

Grades are returned as doubles. The end of a validity range is returned as a string, because many
clients cannot represent the open-ended sentinel 9999-12-31 as a date.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.operators.numbering import number_rows_per_key
from markbook.schemas import DIM_STUDENT


def cast_to_double(df: DataFrame, *columns: str) -> DataFrame:
    """Cast decimal columns to double."""
    return df.withColumns({column: F.col(column).cast("double") for column in columns})


def format_dates(df: DataFrame, *columns: str) -> DataFrame:
    """Format date columns as yyyy-MM-dd strings."""
    return df.withColumns({column: F.col(column).cast("string") for column in columns})


def union_with_labels(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, adding each one's label as the first column."""
    return reduce(
        DataFrame.union,
        (df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()),
    )


def format_facts(facts: DataFrame) -> DataFrame:
    """Drop the load timestamp and cast the grade to double."""
    return cast_to_double(facts.drop("loaded_at"), "grade_value")


def format_student_versions(students: DataFrame) -> DataFrame:
    """Add a 1-based version number per student code and format `valid_to` as a string."""
    versions = number_rows_per_key(
        students, ["student_code"], ["student_sk"], "version_no"
    )
    other_cols = [column for column in DIM_STUDENT if column != "student_code"]
    return format_dates(
        versions.selectExpr(
            "student_code", "int(version_no) AS version_no", *other_cols
        ),
        "valid_to",
    )
