"""Purge students whose last activity is before a retention cutoff.

Rows are deleted from all tables in one commit. The superseded files that held them remain in storage
until they are removed; `Warehouse.superseded_files` lists them.
"""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions.dates import key_to_date
from markbook.quality.constraints import IntegrityError
from markbook.scratch import materialize
from markbook.session import run_concurrently
from markbook.warehouse.store import Update

# Maps each table that may hold student data to (student key column, deleted row count column).
PURGED_TABLES = {
    "dim_student": ("student_code", "versions_deleted"),
    "fact_grades": ("student_sk", "facts_deleted"),
    "staged_grades": ("student_sk", "staged_deleted"),
    "grade_feed": ("student_code", "lines_deleted"),
}


def expired_students(
    students: DataFrame, facts: DataFrame, student_lines: DataFrame, cutoff: date
) -> DataFrame:
    """Return students absent from all snapshots whose `last_activity` (new version or exam) is before `cutoff`."""
    last_exams = facts.groupBy("student_sk").agg(
        key_to_date(F.max("exam_date_sk")).alias("last_exam")
    )
    return (
        students.join(last_exams, "student_sk", "left")
        .groupBy("student_code")
        .agg(F.max(F.greatest("valid_from", "last_exam")).alias("last_activity"))
        .filter(F.col("last_activity") < cutoff)
        .join(
            student_lines.select("student_code").distinct(), "student_code", "left_anti"
        )
    )


def purge_expired(update: Update, student_lines: DataFrame, cutoff: date) -> DataFrame:
    """Delete expired students from each existing table in `PURGED_TABLES` and return deleted row counts per student."""
    students, facts = update.tables("dim_student", "fact_grades")
    expired = materialize(
        expired_students(students, facts, student_lines, cutoff), "expired-students"
    )
    versions = students.join(expired, "student_code").select(
        "student_code", "student_sk"
    )
    expired_keys = {
        "student_code": expired.select("student_code"),
        "student_sk": materialize(versions, "expired-versions"),
    }

    def purge_table(table: str, key: str) -> DataFrame:
        deleted = update.table(table).select(key).join(expired_keys[key], key)
        update.drop_keys(table, expired_keys[key], key)
        if not update.table(table).join(expired_keys[key], key, "left_semi").isEmpty():
            raise IntegrityError(f"{table} still holds rows of expired students")
        return deleted.select("student_code", F.lit(table).alias("source"))

    purge_tasks = [
        partial(purge_table, table, key)
        for table, (key, _) in PURGED_TABLES.items()
        if table in update
    ]
    deleted = reduce(DataFrame.union, run_concurrently(update.spark, purge_tasks))
    counts = [
        F.count_if(F.col("source") == table).alias(count_col)
        for table, (_, count_col) in PURGED_TABLES.items()
    ]
    return materialize(
        expired.join(deleted.groupBy("student_code").agg(*counts), "student_code"),
        "purge-account",
    )
