"""Corrections to stored facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions.dates import key_to_date
from markbook.operators.intervals import as_of_join, contains_date
from markbook.operators.ordered import last_per_key
from markbook.quality.rules import satisfies_value_rules
from markbook.schemas import LOAD_ORDER
from markbook.scratch import materialize
from markbook.sources.feeds import cast_grade_fields
from markbook.warehouse.store import Update


def stale_facts(facts: DataFrame, students: DataFrame) -> DataFrame:
    """Return facts whose student version was not valid on the exam date, with the correct surrogate key, if any."""
    exam_date = F.col("exam_date")
    stale = (
        facts.select(
            "grade_id", "student_sk", key_to_date("exam_date_sk").alias("exam_date")
        )
        .join(students, "student_sk")
        .filter(~contains_date(exam_date))
        .selectExpr(
            "grade_id", "student_code", "exam_date", "student_sk AS old_student_sk"
        )
    )
    new_key = F.col("student_sk").alias("new_student_sk")
    return as_of_join(stale, students, ["student_code"], exam_date, [new_key], "left")


def rekey_stale_facts(update: Update) -> DataFrame:
    """Rekey stale facts to the student version valid on the exam date, if any, and return all that were stale."""
    stale = materialize(
        stale_facts(*update.tables("fact_grades", "dim_student")), "stale-facts"
    )
    key_updates = stale.filter("new_student_sk IS NOT NULL").selectExpr(
        "grade_id", "new_student_sk AS student_sk"
    )
    update.patch("fact_grades", key_updates, "grade_id")
    return stale


def find_grade_corrections(facts: DataFrame, grade_lines: DataFrame) -> DataFrame:
    """Return stored facts whose grade, letter or pass flag differs from the latest valid line for their `grade_id`.

    Most lines have new IDs above the stored maximum. These are filtered out before any format check or shuffle.
    """
    max_grade_id = facts.select(F.max("grade_id")).first()[0]
    candidates = (
        cast_grade_fields(grade_lines)
        .filter(
            (F.col("grade_id") <= max_grade_id)
            & F.col("well_formed")
            & satisfies_value_rules("grade_value")
        )
        .select("grade_id", *LOAD_ORDER, "grade_value", "grade_letter", "is_passing")
        .withColumnsRenamed(
            {
                "grade_value": "new_grade",
                "grade_letter": "new_letter",
                "is_passing": "new_passing",
            }
        )
    )
    return (
        materialize(last_per_key(candidates, ["grade_id"], LOAD_ORDER), "remarks")
        .join(facts, "grade_id")
        .filter(
            "grade_value != new_grade OR grade_letter != new_letter OR is_passing != new_passing"
        )
        .selectExpr(
            "grade_id",
            "line_id",
            "grade_value AS old_grade",
            "new_grade",
            "grade_letter AS old_letter",
            "new_letter",
            "is_passing AS old_passing",
            "new_passing",
        )
    )


def merge_corrections(update: Update, grade_lines: DataFrame) -> DataFrame:
    """Apply grade corrections to the stored facts and return the old and new values."""
    corrections = materialize(
        find_grade_corrections(update.table("fact_grades"), grade_lines), "corrections"
    )
    changes = corrections.selectExpr(
        "grade_id",
        "new_grade AS grade_value",
        "new_letter AS grade_letter",
        "new_passing AS is_passing",
    )
    update.patch("fact_grades", changes, "grade_id")
    return corrections
