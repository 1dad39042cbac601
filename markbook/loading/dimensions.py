"""Validate school, course and student files and merge them into their dimensions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.loading.verdicts import ValidationResult, validate_files
from markbook.operators.type1 import upsert
from markbook.operators.type2 import Scd2Config, apply_snapshots
from markbook.quality.rules import satisfies_value_rules
from markbook.schemas import (
    COURSE_FEED,
    LOAD_ORDER,
    SCHOOL_FEED,
    STUDENT_FEED,
    TRACKED_COLUMNS,
)
from markbook.sources.feeds import Delivery


def validate_school_files(delivery: Delivery, now: datetime) -> ValidationResult:
    """Validate school files and return the accepted lines with `updated_at` set to `now`."""
    lines, file_statuses = validate_files(
        delivery, SCHOOL_FEED, satisfies_value_rules("school_type")
    )
    return ValidationResult(lines.withColumn("updated_at", F.lit(now)), file_statuses)


def merge_schools(
    stored: DataFrame, delivery: Delivery, now: datetime
) -> ValidationResult:
    """Return the merged `dim_school` with each row's `load_action`. Upserted rows get `now` as `updated_at`."""
    lines, file_statuses = validate_school_files(delivery, now)
    return ValidationResult(
        upsert(stored, lines, "school_code", "school_sk", LOAD_ORDER), file_statuses
    )


def merge_courses(
    stored: DataFrame, delivery: Delivery, now: datetime
) -> ValidationResult:
    """Return the merged `dim_course` with each row's `load_action`. Upserted rows get `now` as `updated_at`."""
    lines, file_statuses = validate_files(delivery, COURSE_FEED)
    updates = lines.withColumn("updated_at", F.lit(now))
    return ValidationResult(
        upsert(stored, updates, "course_code", "course_sk", LOAD_ORDER), file_statuses
    )


def merge_students(stored: DataFrame, delivery: Delivery) -> ValidationResult:
    """Return the SCD Type 2 versions that the snapshots insert or close, and file statuses with those counts.

    Changes to names, gender or birth date never create a version, but a new version takes these values
    from its source line. Students missing from a snapshot remain current.
    """
    lines, file_statuses = validate_files(delivery, STUDENT_FEED)
    snapshots = lines.select(*LOAD_ORDER, *STUDENT_FEED.fields).withColumnRenamed(
        "snapshot_date", "valid_from"
    )
    scd_config = Scd2Config(
        "student_code",
        "student_sk",
        TRACKED_COLUMNS,
        {"illegal_gender": ~satisfies_value_rules("gender")},
    )
    versions, file_stats = apply_snapshots(stored, snapshots, scd_config)
    status_columns = {
        "rejection": F.coalesce("rejection", "fault"),
        "bad_line_id": F.coalesce("bad_line_id", "fault_line_id"),
        "versions_inserted": F.zeroifnull("versions_inserted"),
        "versions_closed": F.zeroifnull("versions_closed"),
    }
    return ValidationResult(
        versions,
        file_statuses.join(file_stats, "file_id", "left").withColumns(status_columns),
    )
