"""Merge students registered under multiple codes into their master record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.analytics.duplicates import find_duplicate_groups
from markbook.functions.dates import key_to_date
from markbook.operators.intervals import as_of_join
from markbook.operators.joins import splittable_join
from markbook.schemas import Columns
from markbook.scratch import materialize
from markbook.session import run_concurrently
from markbook.warehouse.store import Update

RETIRED_CODES: Columns = {
    "student_code": "string",
    "master_code": "string",
    "retired_at": "timestamp",
}


def merge_duplicates(update: Update) -> DataFrame:
    """Reassign facts from duplicate codes to their master records, delete those codes, and return the reassignments.

    Each fact is assigned to the master's version valid on the exam date, falling back to its first version.
    `retired_codes` maps each deleted code to its master. All three tables are updated in one commit to
    preserve referential integrity.
    """
    students, facts = update.tables("dim_student", "fact_grades")
    duplicates = materialize(
        find_duplicate_groups(students).filter("student_code != master_code"),
        "retired-codes",
    )
    reassignments = materialize(
        _build_fact_reassignments(facts, students, duplicates), "moved-facts"
    )
    update.create("retired_codes", RETIRED_CODES)
    writes = [
        lambda: update.patch(
            "fact_grades",
            reassignments.selectExpr("grade_id", "new_student_sk AS student_sk"),
            "grade_id",
        ),
        lambda: update.drop_keys("dim_student", duplicates, "student_code"),
        lambda: update.append(
            "retired_codes", duplicates.withColumn("retired_at", F.lit(update.now))
        ),
    ]
    run_concurrently(update.spark, writes)
    return reassignments


def _build_fact_reassignments(
    facts: DataFrame, students: DataFrame, duplicates: DataFrame
) -> DataFrame:
    old_versions = students.join(duplicates, "student_code").select(
        "student_sk", "student_code", "master_code"
    )
    masters = students.withColumnRenamed("student_code", "master_code").join(
        duplicates, "master_code", "left_semi"
    )
    first_versions = masters.groupBy("master_code").agg(
        F.min("student_sk").alias("first_sk")
    )
    affected = splittable_join(
        facts.join(old_versions, "student_sk"), first_versions, ["master_code"]
    )
    lookup_cols = [F.col("student_sk").alias("covering_sk")]
    return as_of_join(
        affected,
        masters,
        ["master_code"],
        key_to_date("exam_date_sk"),
        lookup_cols,
        "left",
    ).selectExpr(
        "grade_id",
        "student_code AS old_code",
        "student_sk AS old_student_sk",
        "master_code",
        "coalesce(covering_sk, first_sk) AS new_student_sk",
        "covering_sk IS NOT NULL AS covers_exam",
    )
