"""Jobs that read and validate deliveries without loading them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from markbook.loading.dimensions import merge_students
from markbook.loading.grades import UNRESOLVED_REASONS, build_file_report
from markbook.loading.loaders import log_validation_results
from markbook.loading.verdicts import validate_files
from markbook.maintenance.quarantine import quarantine_unresolved
from markbook.plans.inputs import (
    read_csv_delivery,
    read_feed_delivery,
    read_input_dimensions,
    read_input_table,
)
from markbook.plans.sandbox import clone_star_schema
from markbook.plans.shapes import cast_to_double, union_with_labels
from markbook.quality.feeds import (
    assign_grade_letters,
    field_errors,
    profile_fields,
    check_csv_readability,
)
from markbook.schemas import FEEDS, GRADE_FEED, STUDENT_FEED
from markbook.sources.feeds import cast_fields
from markbook.warehouse.store import Warehouse

logger = logging.getLogger(__name__)


def read_grade_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse grade CSV data lines into string columns, numbering them per file and flagging malformed ones."""
    lines = read_csv_delivery(spark, data_dir, GRADE_FEED, numbered=True).lines
    return lines.select("line_id", "file_id", "row_no", "is_broken", *GRADE_FEED.fields)


def read_student_csv(
    spark: SparkSession, data_dir: str, log_location: str | None = None
) -> DataFrame:
    """Return typed records from the student CSV files that have no invalid lines.

    Rejected files are recorded in the `load_log` of the warehouse at `log_location`; list them with
    `loaders.get_rejected_files`. Without a location, a warning is logged for each one instead.
    """
    records, file_results = validate_files(
        read_csv_delivery(spark, data_dir, STUDENT_FEED), STUDENT_FEED
    )
    if log_location:
        with Warehouse(spark, log_location).update() as update:
            log_validation_results(update, STUDENT_FEED, file_results)
    else:
        for rejected_file in (
            file_results.filter("rejection IS NOT NULL")
            .select("file_id", "rejection")
            .toLocalIterator()
        ):
            logger.warning("Student file %d failed: %s", *rejected_file)
    return records.select("line_id", "file_id", *STUDENT_FEED.fields)


def csv_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each CSV file can be parsed and where it first fails."""
    feeds = (GRADE_FEED, STUDENT_FEED)
    results = {
        feed.label: check_csv_readability(
            read_csv_delivery(spark, data_dir, feed), feed
        )
        for feed in feeds
    }
    return union_with_labels("feed", results)


def feed_field_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every missing or unparsable field in the four feeds, so they can be fixed upstream."""
    errors = {
        feed.table: field_errors(read_input_table(spark, data_dir, feed.table), feed)
        for feed in FEEDS
    }
    return union_with_labels("feed", errors)


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of the four feeds: missing, padded and distinct counts, and the most frequent value."""
    profiles = {
        feed.table: profile_fields(read_input_table(spark, data_dir, feed.table), feed)
        for feed in FEEDS
    }
    return union_with_labels("feed", profiles)


def grade_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the stored value, letter grade and pass flag for each incoming grade."""
    return cast_to_double(
        assign_grade_letters(read_input_table(spark, data_dir, "grade_feed")),
        "stored_grade",
    )


def grade_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a load would accept each grade file, with its counts of invalid lines."""
    return build_file_report(
        read_input_table(spark, data_dir, "grade_feed"),
        read_input_dimensions(spark, data_dir),
    )


def student_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many versions each snapshot file would insert and close, or the line that causes its rejection."""
    result = merge_students(
        read_input_table(spark, data_dir, "dim_student"),
        read_feed_delivery(spark, data_dir, STUDENT_FEED),
    )
    return result.verdicts.selectExpr(
        "file_id",
        "line_count",
        "coalesce(rejection, 'accepted') AS verdict",
        "bad_line_id",
        "versions_inserted",
        "versions_closed",
    )


def unresolved_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the grades that a load would silently drop, and return them with all failure reasons."""
    warehouse = clone_star_schema(spark, data_dir)
    with warehouse.update() as update:
        quarantine_unresolved(update, read_input_table(spark, data_dir, "grade_feed"))
    quarantined = cast_fields(
        warehouse.table("quarantined_lines"), GRADE_FEED, "grade_id"
    )
    return quarantined.select("line_id", "file_id", "grade_id", *UNRESOLVED_REASONS)
