"""Maintenance and export jobs. Each job runs against a sandbox clone of the tables it modifies."""

from __future__ import annotations

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.analytics.register import get_register_as_of
from markbook.analytics.research import anonymize_student_records
from markbook.analytics.star import wide_facts
from markbook.loading.loaders import load_files
from markbook.maintenance.backfill import backfill_history
from markbook.maintenance.merging import merge_duplicates
from markbook.maintenance.migrations import migrate
from markbook.maintenance.quarantine import promote_staged
from markbook.maintenance.repairs import merge_corrections, rekey_stale_facts
from markbook.maintenance.retention import PURGED_TABLES, purge_expired
from markbook.maintenance.summary import refresh_summary, compute_summary_metrics
from markbook.plans.inputs import read_input_table, read_input_tables
from markbook.plans.sandbox import clone_tables, clone_star_schema
from markbook.plans.shapes import cast_to_double, format_dates
from markbook.schemas import GRADE_FEED, STUDENT_FEED
from markbook.scratch import materialize_and_measure, new_scratch_path
from markbook.sources.exports import (
    export_feed,
    export_table,
    read_exported_feed,
    read_exported_table,
    wide_export_session,
)
from markbook.sources.tables import table_path

logger = logging.getLogger(__name__)

RETENTION_DATE = date(2024, 9, 1)
EXPORT_DAY = date(2025, 9, 1)
FIRST_REFRESH = datetime(2025, 7, 1, tzinfo=UTC)


def promote_staged_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new, valid staged facts, quarantine the rest, and return each row's outcome."""
    with clone_star_schema(spark, data_dir).update() as update:
        outcomes = promote_staged(
            update, read_input_table(spark, data_dir, "staged_grades")
        )
    return cast_to_double(
        outcomes.select(
            "grade_id", "student_sk", "exam_date_sk", "grade_value", "outcome"
        ),
        "grade_value",
    )


def backfill_student_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild student history in date order, write it to a new table, and return it."""
    warehouse = clone_tables(spark, data_dir, "dim_student")
    with warehouse.update() as update:
        backfill_history(update, read_input_table(spark, data_dir, "student_feed"))
    versions = format_dates(warehouse.table("backfilled_students"), "valid_to")
    leading_cols = ["student_code", "valid_from", "valid_to", "is_current"]
    return versions.select(
        *leading_cols,
        *(column for column in versions.columns if column not in leading_cols),
    )


def repoint_stale_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey and return facts that reference the wrong student version after a late-arriving snapshot."""
    with clone_tables(spark, data_dir, "fact_grades", "dim_student").update() as update:
        return rekey_stale_facts(update)


def merge_grade_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge grade corrections into the fact table and return the old and new values."""
    with clone_tables(spark, data_dir, "fact_grades").update() as update:
        corrections = merge_corrections(
            update, read_input_table(spark, data_dir, "grade_feed")
        )
    return cast_to_double(corrections, "old_grade", "new_grade")


def merge_duplicate_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate registrations into their master records and return the rekeyed facts."""
    warehouse = clone_tables(spark, data_dir, "fact_grades", "dim_student")
    with warehouse.update() as update:
        rekeyed_facts = merge_duplicates(update)
    committed_keys = warehouse.table("fact_grades").selectExpr(
        "grade_id", "student_sk AS new_student_sk"
    )
    return (
        rekeyed_facts.drop("new_student_sk")
        .join(committed_keys, "grade_id")
        .select(*rekeyed_facts.columns)
    )


def purge_expired_students(
    spark: SparkSession, data_dir: str, keep_from: date = RETENTION_DATE
) -> DataFrame:
    """Delete students last active before the retention cutoff and return the deleted row counts."""
    with clone_tables(spark, data_dir, *PURGED_TABLES).update() as update:
        return purge_expired(
            update, read_input_table(spark, data_dir, "student_feed"), keep_from
        )


def migrate_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending schema migrations, load the grade feed, and count migrated and newly loaded facts per term."""
    warehouse = clone_star_schema(spark, data_dir)
    migrate(warehouse)
    migrated_snapshot = warehouse.snapshot()
    load_files(warehouse, GRADE_FEED, table_path(data_dir, GRADE_FEED.table))
    loaded_snapshot = warehouse.snapshot()
    facts_by_metric = {
        "migrated_facts": migrated_snapshot.table("fact_grades"),
        "loaded_facts": loaded_snapshot.appended_since(
            migrated_snapshot, "fact_grades"
        ),
    }
    terms = loaded_snapshot.table("dim_term")
    for name, facts in facts_by_metric.items():
        terms = terms.join(
            facts.groupBy("term_sk").agg(F.count("*").alias(name)), "term_sk", "left"
        )
    return terms.fillna(0, list(facts_by_metric))


def refresh_school_summary(
    spark: SparkSession, data_dir: str, first_refresh: datetime = FIRST_REFRESH
) -> DataFrame:
    """Aggregate facts loaded before `first_refresh`, incrementally merge the rest, and return the summary."""
    warehouse = clone_tables(spark, data_dir, "fact_grades", "dim_school")
    for cutoff in (first_refresh, None):
        with warehouse.update() as update:
            refresh_summary(update, cutoff)
    return compute_summary_metrics(*warehouse.tables("school_summary", "dim_school"))


def export_student_snapshot(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    day: date = EXPORT_DAY,
) -> DataFrame:
    """Export a student snapshot as of `day` to CSV, overwriting any previous export, and read it back."""
    target = target or new_scratch_path(spark, "student-snapshot")
    export_feed(
        get_register_as_of(read_input_table(spark, data_dir, "dim_student"), day),
        target,
        STUDENT_FEED,
    )
    return read_exported_feed(spark, target, STUDENT_FEED)


def export_star_join(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export a denormalized table for dashboards, partitioned by academic year, overwriting any previous export."""
    target = target or new_scratch_path(spark, "wide-facts")
    session = wide_export_session(spark)
    wide_df = wide_facts(
        *read_input_tables(
            session, data_dir, "fact_grades", "dim_student", "dim_course", "dim_school"
        )
    )
    export_table(wide_df, target, "academic_year")
    return cast_to_double(
        read_exported_table(spark, target, wide_df.schema), "grade_value"
    )


def export_research_extract(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export student results for researchers, suppressing quasi-identifiers to reach k-anonymity (k=5).

    Overwrites any previous extract and logs the number of released and withheld students.
    """
    records = anonymize_student_records(
        *read_input_tables(spark, data_dir, "fact_grades", "dim_student")
    )
    records, counts = materialize_and_measure(
        records,
        "judged-records",
        released=F.count("hidden_traits"),
        withheld=F.count_if(F.isnull("hidden_traits")),
    )
    extract = export_table(
        records.filter("hidden_traits IS NOT NULL"),
        target or new_scratch_path(spark, "research-extract"),
    )
    logger.info("Released %(released)d students and withheld %(withheld)d", counts)
    return extract
