"""Jobs for the student dimension and its SCD Type 2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from markbook.analytics import duplicates, register
from markbook.operators.intervals import merge_ranges
from markbook.plans.inputs import read_input_table, read_input_tables
from markbook.plans.shapes import format_dates
from markbook.schemas import TRACKED_COLUMNS


def current_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's current version with the previous version's tracked values."""
    return register.get_current_register(
        read_input_table(spark, data_dir, "dim_student")
    )


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incoming grade to the student version that was valid on the exam date."""
    return register.join_student_versions(
        *read_input_tables(spark, data_dir, "grade_feed", "dim_student")
    )


def classify_student_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the snapshot load: classify each row as new, changed or unchanged, and flag the changed columns."""
    return register.detect_student_changes(
        *read_input_tables(spark, data_dir, "student_feed", "dim_student")
    )


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to new students in arrival order, starting after the highest existing key."""
    return register.assign_new_student_keys(
        *read_input_tables(spark, data_dir, "student_feed", "dim_student")
    )


def compact_staged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged history with touching or overlapping versions merged where their tracked values agree."""
    versions = read_input_table(spark, data_dir, "staged_students").filter(
        "student_code IS NOT NULL"
    )
    return format_dates(
        merge_ranges(versions, ["student_code", *TRACKED_COLUMNS]),
        "valid_from",
        "valid_to",
    )


def monthly_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registered students per home city on the first day of each month in the calendar."""
    return register.monthly_headcounts(read_input_table(spark, data_dir, "dim_student"))


def snapshot_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and departed students between consecutive snapshots."""
    return register.turnover(read_input_table(spark, data_dir, "student_feed"))


def duplicate_student_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of student codes with the same birth date and gender, and names within edit distance 1."""
    return duplicates.find_duplicate_pairs(
        read_input_table(spark, data_dir, "dim_student")
    )


def duplicate_student_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group probable duplicate registrations into connected components, each with a master code."""
    return duplicates.find_duplicate_groups(
        read_input_table(spark, data_dir, "dim_student")
    )
