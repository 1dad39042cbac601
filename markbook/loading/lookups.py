"""Resolve the natural keys in grade files to dimension surrogate keys."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.operators.intervals import as_of_join

NATURAL_KEYS = ("student_code", "course_code", "school_code", "exam_date")
FOREIGN_KEYS = ("student_sk", "course_sk", "school_sk", "exam_date_sk")


class Dimensions(NamedTuple):
    """The four dimension tables referenced by the fact table.

    No broadcast hints are applied. Spark broadcasts a table if its measured size allows, and otherwise
    uses a shuffle join and splits skewed partitions.
    """

    dim_date: DataFrame
    dim_school: DataFrame
    dim_course: DataFrame
    dim_student: DataFrame

    def resolve(self, lines: DataFrame, how: str) -> DataFrame:
        """Look up `FOREIGN_KEYS` by `NATURAL_KEYS`, using the student version valid on the exam date.

        An `inner` join drops unmatched rows; a `left` join keeps them with nulls for the missing keys.
        """
        date_lookup = self.dim_date.selectExpr(
            "full_date AS exam_date", "date_sk AS exam_date_sk"
        )
        joined = (
            lines.join(date_lookup, "exam_date", how)
            .join(
                self.dim_course.select("course_code", "course_sk"), "course_code", how
            )
            .join(
                self.dim_school.select("school_code", "school_sk"), "school_code", how
            )
        )
        return as_of_join(
            joined,
            self.dim_student,
            ["student_code"],
            F.col("exam_date"),
            ["student_sk"],
            how,
        )

    def key_values(self) -> dict[str, DataFrame]:
        """Return the valid values for each foreign key, using the fact table's column names."""
        return {
            "exam_date_sk": self.dim_date.selectExpr("date_sk AS exam_date_sk"),
            "course_sk": self.dim_course.select("course_sk"),
            "school_sk": self.dim_school.select("school_sk"),
            "student_sk": self.dim_student.select("student_sk"),
        }
