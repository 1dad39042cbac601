"""Per-table loaders. Each writes a delivery's accepted files and logs the validation status of every file.

Loaders write through an `Update`, so their rows, their log entries and the caller's checkpoint are
committed atomically.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.functions.dates import term_key
from markbook.loading.dimensions import merge_courses, merge_schools, merge_students
from markbook.loading.grades import new_facts
from markbook.loading.lookups import Dimensions
from markbook.loading.verdicts import ValidationResult, with_line_hash
from markbook.operators.joins import broadcast_if_small
from markbook.schemas import (
    COURSE_FEED,
    DIM_DATE,
    GRADE_FEED,
    SCHOOL_FEED,
    STUDENT_FEED,
    Columns,
    Feed,
)
from markbook.scratch import materialize, materialize_and_measure, temporary_scratch
from markbook.session import run_concurrently
from markbook.sources.calendar import DEFAULT_YEARS, YearRange, calendar, build_dim_term
from markbook.sources.deliveries import read_delivery
from markbook.sources.feeds import Delivery
from markbook.warehouse.store import Snapshot, Update, Warehouse

logger = logging.getLogger(__name__)

LOAD_LOG: Columns = {
    "feed": "string",
    "file_id": "bigint",
    "file_name": "string",
    "line_count": "bigint",
    "rejection": "string",
    "bad_line_id": "bigint",
    "versions_inserted": "bigint",
    "versions_closed": "bigint",
    "digest": "bigint",
    "logged_at": "timestamp",
}
GRADE_LINEAGE: Columns = {
    "grade_id": "bigint",
    "file_id": "bigint",
    "line_id": "bigint",
    "loaded_at": "timestamp",
}


class StepReport(NamedTuple):
    """Load metrics for the table named in `step`. `rows_offered` counts the lines in accepted files."""

    step: str
    files_loaded: int = 0
    files_rejected: int = 0
    rows_offered: int = 0
    rows_inserted: int = 0
    rows_closed: int = 0


def load_calendar(update: Update, years: YearRange = DEFAULT_YEARS) -> StepReport:
    """Append the missing dates in `years` to `dim_date`, and their terms to `dim_term` if it exists."""
    update.create("dim_date", DIM_DATE)
    new_dates = calendar(update.spark, years).join(
        update.table("dim_date"), "date_sk", "left_anti"
    )
    if "dim_term" in update:
        update.append(
            "dim_term",
            build_dim_term(new_dates).join(
                update.table("dim_term"), "term_sk", "left_anti"
            ),
        )
    return StepReport(
        "dim_date",
        rows_offered=years.day_count,
        rows_inserted=update.append("dim_date", new_dates),
    )


def load_schools(update: Update, delivery: Delivery) -> StepReport:
    """Upsert school files into `dim_school`."""
    result = merge_schools(update.table("dim_school"), delivery, update.now)
    return _write_dimension(update, "dim_school", SCHOOL_FEED, result)


def load_courses(update: Update, delivery: Delivery) -> StepReport:
    """Upsert course files into `dim_course`."""
    result = merge_courses(update.table("dim_course"), delivery, update.now)
    return _write_dimension(update, "dim_course", COURSE_FEED, result)


def load_students(update: Update, delivery: Delivery) -> StepReport:
    """Apply snapshot files to `dim_student` (SCD Type 2) and log how many versions each inserts and closes.

    Closed versions are written to separate data files, which later loads never rewrite.
    """
    versions, file_statuses = merge_students(update.table("dim_student"), delivery)
    counts, _ = run_concurrently(
        update.spark,
        [
            lambda: log_validation_results(update, STUDENT_FEED, file_statuses),
            lambda: update.upsert(
                "dim_student", versions, "student_sk", _partition_by_current_flag
            ),
        ],
    )
    return StepReport("dim_student", **counts)


def load_grades(
    update: Update, delivery: Delivery, keep_origins: bool = False
) -> StepReport:
    """Append new grades to `fact_grades`. Existing facts are never modified, so reruns are idempotent.

    If `keep_origins` is set, the source file and line of each new fact are recorded in `grade_origins`.
    `term_sk` is written if a migration has added that column.
    """
    facts, file_statuses = new_facts(
        update.table("fact_grades"), read_dimensions(update), delivery
    )
    facts = facts.withColumns(
        {"loaded_at": F.lit(update.now), "term_sk": term_key("exam_date_sk")}
    )
    if keep_origins:
        facts = materialize(facts, "new-facts")
        update.create("grade_origins", GRADE_LINEAGE, staging=True)
        update.append("grade_origins", facts)
    inserted_count, file_counts = run_concurrently(
        update.spark,
        [
            lambda: update.append("fact_grades", facts),
            lambda: log_validation_results(update, GRADE_FEED, file_statuses),
        ],
    )
    return StepReport("fact_grades", rows_inserted=inserted_count, **file_counts)


LOADERS: dict[str, Callable[[Update, Delivery], StepReport]] = {
    SCHOOL_FEED.label: load_schools,
    COURSE_FEED.label: load_courses,
    STUDENT_FEED.label: load_students,
    GRADE_FEED.label: load_grades,
}


def load_files(
    warehouse: Warehouse, feed: Feed, path: str, multiline: bool = False
) -> StepReport:
    """Load one feed from CSV with headers (a file, directory or glob) or from a Parquet table of lines."""
    with temporary_scratch(warehouse.spark), warehouse.update() as update:
        report = LOADERS[feed.label](
            update, read_delivery(warehouse.spark, path, feed, multiline)
        )
    logger.info("Committed %s", report)
    return report


def read_dimensions(snapshot: Snapshot) -> Dimensions:
    """Read the dimension tables from a warehouse snapshot."""
    return Dimensions(*snapshot.tables(*Dimensions._fields))


def log_validation_results(
    update: Update, feed: Feed, file_statuses: DataFrame
) -> dict[str, int]:
    """Append each file's validation status to `load_log` and return the counts for a `StepReport`."""
    update.create("load_log", LOAD_LOG, staging=True)
    is_accepted = F.isnull("rejection")
    missing_cols = {
        column: F.lit(None)
        for column in LOAD_LOG
        if column not in file_statuses.columns
    }
    version_metrics = {
        "rows_inserted": "versions_inserted",
        "rows_closed": "versions_closed",
    }
    counts = update.append_and_measure(
        "load_log",
        file_statuses.withColumns(
            {**missing_cols, "feed": F.lit(feed.label), "logged_at": F.lit(update.now)}
        ),
        **{
            name: F.zeroifnull(F.sum(column))
            for name, column in version_metrics.items()
            if column not in missing_cols
        },
        files_loaded=F.count_if(is_accepted),
        files_rejected=F.count("rejection"),
        rows_offered=F.zeroifnull(F.sum(F.when(is_accepted, F.col("line_count")))),
    )
    file_count = counts.pop("row_count")
    if counts["files_rejected"]:
        logger.info(
            "Rejected %d of %d %s files; load_log names them",
            counts["files_rejected"],
            file_count,
            feed.label,
        )
    return counts


def find_unprocessed_files(
    load_log: DataFrame, delivery: Delivery, feed: Feed
) -> Delivery | None:
    """Return the files with no load log entry matching their name and digest, or None if all are logged.

    Modification time and file order are ignored, so touching or adding files does not cause reprocessing.
    """
    logged_files = load_log.filter(F.col("feed") == feed.label).select(
        F.struct("file_name", "digest").alias("logged")
    )
    if logged_files.isEmpty():
        return delivery
    digests = (
        with_line_hash(delivery.lines, feed)
        .groupBy("file_id")
        .agg(F.bit_xor("line_hash").alias("digest"))
    )
    joined = delivery.describe_files(digests).join(
        logged_files.distinct(),
        F.struct("file_name", "digest") == F.col("logged"),
        "left",
    )
    file_id = F.col("file_id")
    is_new = F.isnull("logged")
    files, stats = materialize_and_measure(
        joined,
        "logged-files",
        new=F.count_if(is_new),
        first=F.min(F.when(is_new, file_id)),
    )
    if not stats["new"]:
        return None
    # Files load in order, so most logged files precede the first new one and can be pruned from the scan.
    in_scan_range = file_id.isNull() | (file_id >= stats["first"])
    processed = files.filter(in_scan_range & ~is_new)
    return delivery.only_files(in_scan_range).without_files(
        broadcast_if_small(processed, processed.count())
    )


def get_rejected_files(warehouse: Warehouse) -> DataFrame:
    """Return the `load_log` entries for all rejected files, including the rejection reason."""
    return warehouse.table("load_log").filter("rejection IS NOT NULL")


def reports_to_dataframe(
    spark: SparkSession, reports: Sequence[StepReport]
) -> DataFrame:
    """Convert step reports to a DataFrame with one row per report."""
    return spark.createDataFrame(
        pa.Table.from_pylist([report._asdict() for report in reports])
    )


def _write_dimension(
    update: Update, table: str, feed: Feed, result: ValidationResult
) -> StepReport:
    """Overwrite an SCD Type 1 dimension and log each file's validation status."""
    inserted_count = F.count_if(F.col("load_action") == "inserted")
    writes = [
        lambda: update.replace(table, result.rows, inserted=inserted_count),
        lambda: log_validation_results(update, feed, result.verdicts),
    ]
    row_counts, file_counts = run_concurrently(update.spark, writes)
    return StepReport(table, rows_inserted=row_counts["inserted"], **file_counts)


def _partition_by_current_flag(versions: DataFrame) -> DataFrame:
    return versions.filter("is_current").union(versions.filter("NOT is_current"))
