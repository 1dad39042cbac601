"""Integrity checks for the star schema and the staging tables loaded from an external system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from markbook.plans.inputs import (
    read_input_dimensions,
    read_input_table,
    read_input_tables,
)
from markbook.plans.shapes import cast_to_double, format_dates, union_with_labels
from markbook.quality import constraints
from markbook.quality.audit import audit_star


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each column of the staging tables. All columns are required."""
    tables = ("staged_students", "staged_grades")
    counts = {
        name: constraints.null_counts(read_input_table(spark, data_dir, name))
        for name in tables
    }
    return union_with_labels("table_name", counts)


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find school types, genders and exam types outside their allowed values."""
    column_by_table = {
        "school_feed": "school_type",
        "staged_students": "gender",
        "staged_grades": "exam_type",
    }
    violations = {
        name: constraints.domain_violations(
            read_input_table(spark, data_dir, name), column
        )
        for name, column in column_by_table.items()
    }
    return union_with_labels("table_name", violations)


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged facts whose grade or attempt number is out of range."""
    return cast_to_double(
        constraints.range_violations(
            read_input_table(spark, data_dir, "staged_grades")
        ),
        "grade_value",
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged primary keys that are duplicated or already exist in the target table."""
    targets = {
        "staged_students": ("dim_student", "student_sk"),
        "staged_grades": ("fact_grades", "grade_id"),
    }
    conflicts = {
        staging_table: constraints.key_conflicts(
            *read_input_tables(spark, data_dir, staging_table, target_table), key
        )
        for staging_table, (target_table, key) in targets.items()
    }
    return union_with_labels("table_name", conflicts)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in staged facts with no matching dimension row or calendar date."""
    return constraints.unmatched_keys(
        read_input_table(spark, data_dir, "staged_grades"),
        read_input_dimensions(spark, data_dir),
    )


def check_no_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged student versions whose validity interval is reversed or overlaps an earlier one."""
    violations = constraints.validity_violations(
        read_input_table(spark, data_dir, "staged_students")
    )
    return format_dates(violations, "valid_from", "valid_to")


def check_one_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged students that do not have exactly one current version."""
    return constraints.current_violations(
        read_input_table(spark, data_dir, "staged_students")
    )


def check_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between validity intervals in each staged student's history."""
    return format_dates(
        constraints.history_gaps(read_input_table(spark, data_dir, "staged_students")),
        "gap_from",
        "gap_to",
    )


def audit_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each constraint on the stored star schema."""
    return audit_star(
        read_input_table(spark, data_dir, "fact_grades"),
        read_input_dimensions(spark, data_dir),
    )
