"""Schemas and allowed values for the star schema tables and their source feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

Columns = Mapping[str, str]
"""Mapping of column names to Spark SQL types, in table order."""

DIM_DATE: Columns = {
    "date_sk": "int",
    "full_date": "date",
    "year": "smallint",
    "quarter": "smallint",
    "month": "smallint",
    "month_name": "string",
    "day_of_month": "smallint",
    "day_of_week": "smallint",
    "day_name": "string",
    "week_of_year": "smallint",
    "is_weekend": "boolean",
    "academic_year": "string",
}
DIM_TERM: Columns = {
    "term_sk": "int",
    "academic_year": "string",
    "term": "int",
    "start_date": "date",
    "end_date": "date",
}
DIM_SCHOOL: Columns = {
    "school_sk": "bigint",
    "school_code": "string",
    "school_name": "string",
    "school_type": "string",
    "city": "string",
    "region": "string",
    "updated_at": "timestamp",
}
DIM_COURSE: Columns = {
    "course_sk": "bigint",
    "course_code": "string",
    "course_name": "string",
    "subject_area": "string",
    "credit_hours": "smallint",
    "updated_at": "timestamp",
}
DIM_STUDENT: Columns = {
    "student_sk": "bigint",
    "student_code": "string",
    "first_name": "string",
    "last_name": "string",
    "gender": "string",
    "birth_date": "date",
    "city": "string",
    "study_hours_per_week": "smallint",
    "parent_education": "string",
    "valid_from": "date",
    "valid_to": "date",
    "is_current": "boolean",
}
FACT_GRADES: Columns = {
    "grade_id": "bigint",
    "student_sk": "bigint",
    "course_sk": "bigint",
    "school_sk": "bigint",
    "exam_date_sk": "int",
    "exam_type": "string",
    "grade_value": "decimal(4,1)",
    "grade_letter": "string",
    "is_passing": "boolean",
    "attempt_number": "smallint",
    "loaded_at": "timestamp",
}

# The five star schema tables, dimensions first.
STAR_SCHEMA: Mapping[str, Columns] = {
    "dim_date": DIM_DATE,
    "dim_school": DIM_SCHOOL,
    "dim_course": DIM_COURSE,
    "dim_student": DIM_STUDENT,
    "fact_grades": FACT_GRADES,
}

# Allowed values for the categorical columns.
SCHOOL_TYPES = ("public", "private")
GENDERS = ("F", "M")
EXAM_TYPES = ("quiz", "midterm", "final")

# SCD Type 2 attributes: a change to any of these creates a new student version.
TRACKED_COLUMNS = ("city", "study_hours_per_week", "parent_education")

# Feed lines are applied in this order.
LOAD_ORDER = ("file_id", "line_id")


@dataclass(frozen=True)
class Feed:
    """An input feed definition. Fields arrive as strings; `fields` maps each one to its target type."""

    table: str
    label: str
    fields: Columns


SCHOOL_FEED = Feed(
    "school_feed",
    "schools",
    {
        "school_code": "string",
        "school_name": "string",
        "school_type": "string",
        "city": "string",
        "region": "string",
    },
)
COURSE_FEED = Feed(
    "course_feed",
    "courses",
    {
        "course_code": "string",
        "course_name": "string",
        "subject_area": "string",
        "credit_hours": "smallint",
    },
)
STUDENT_FEED = Feed(
    "student_feed",
    "students",
    {
        "student_code": "string",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "birth_date": "date",
        "city": "string",
        "study_hours_per_week": "smallint",
        "parent_education": "string",
        "snapshot_date": "date",
    },
)
GRADE_FEED = Feed(
    "grade_feed",
    "grades",
    {
        "grade_id": "bigint",
        "student_code": "string",
        "course_code": "string",
        "school_code": "string",
        "exam_date": "date",
        "exam_type": "string",
        "grade_value": "double",
        "attempt_number": "smallint",
    },
)
DIMENSION_FEEDS = (SCHOOL_FEED, COURSE_FEED, STUDENT_FEED)
FEEDS = (*DIMENSION_FEEDS, GRADE_FEED)


def to_ddl(columns: Columns) -> str:
    """Format the schema as a DDL string for readers and CREATE TABLE."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
