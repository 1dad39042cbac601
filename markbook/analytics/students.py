"""Student performance over time. `student_code` identifies a student across all dimension versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markbook.functions.dates import (
    academic_year,
    date_key,
    key_to_date,
    academic_start_year,
)
from markbook.functions.grades import PASS_MARK
from markbook.functions.measures import avg_grade, mean_grade, merged_totals, percentage
from markbook.operators.intervals import as_of_join, is_nonempty_range
from markbook.operators.ordered import last_per_key
from markbook.operators.runs import RUN_KEY_COLUMNS, label_runs
from markbook.operators.totals import (
    aggregate_student_totals,
    aggregate_totals,
    with_academic_start_year,
    with_student_code,
)
from markbook.scratch import materialize

_ATTEMPT_COLUMNS = ("grade_id", "grade_value", "is_passing", "exam_date_sk")
_DATE_KEY_UPPER_BOUND = 100_000_000


def build_transcripts(
    facts: DataFrame, students: DataFrame, courses: DataFrame
) -> DataFrame:
    """Return course counts, credits and the credit-weighted mean course grade per student and academic year."""
    credit_hours = F.greatest("credit_hours", F.lit(0))
    passed = F.col("tenths") >= F.col("exam_count") * (PASS_MARK * 10)
    return (
        aggregate_student_totals(
            with_academic_start_year(facts), students, "course_sk", "first_year"
        )
        .join(courses, "course_sk")
        .groupBy(
            "student_code", academic_year(F.col("first_year")).alias("academic_year")
        )
        .agg(
            F.sum("exam_count").alias("exam_count"),
            F.count("*").alias("course_count"),
            F.sum(credit_hours).alias("credits_taken"),
            F.sum(F.when(passed, credit_hours).otherwise(0)).alias("credits_earned"),
            F.try_divide(F.sum(credit_hours * mean_grade()), F.sum(credit_hours)).alias(
                "weighted_grade"
            ),
        )
    )


def retakes(facts: DataFrame, students: DataFrame) -> DataFrame:
    """Match each retake to the student's previous attempt in the same course and exam type.

    An as-of join finds the latest exam whose attempt number is one lower. Only the few groups that
    have a retake are sorted, and deduplicating to one attempt per day limits skew when many
    candidates share a student code.
    """
    exams = with_student_code(facts, students)
    join_keys = ["student_code", "course_sk", "exam_type", "earlier_attempt"]
    retake_exams = exams.filter("attempt_number > 1").withColumn(
        "earlier_attempt", F.col("attempt_number") - 1
    )
    retake_exams = materialize(
        retake_exams.select(*join_keys, *_ATTEMPT_COLUMNS, "attempt_number"), "retakes"
    )
    retake_key_hashes = (
        retake_exams.select(*join_keys)
        .distinct()
        .select(F.xxhash64(*join_keys).alias("series_hash"))
    )
    attempts = (
        exams.withColumn("earlier_attempt", F.col("attempt_number").cast("int"))
        .withColumn("series_hash", F.xxhash64(*join_keys))
        .join(retake_key_hashes, "series_hash", "left_semi")
    )

    window = Window.partitionBy(*join_keys).orderBy("exam_date_sk")
    latest_per_day = last_per_key(
        attempts, [*join_keys, "exam_date_sk"], ["grade_id"]
    ).withColumns(
        {
            "valid_from": F.col("exam_date_sk"),
            "valid_to": F.lead("exam_date_sk", 1, _DATE_KEY_UPPER_BOUND).over(window),
        }
    )
    attempt_struct = F.struct(*_ATTEMPT_COLUMNS).alias("previous")
    previous = F.col("previous")
    return as_of_join(
        retake_exams,
        latest_per_day,
        join_keys,
        F.col("exam_date_sk"),
        [attempt_struct],
        "left",
    ).select(
        "grade_id",
        "student_code",
        "attempt_number",
        "grade_value",
        previous["grade_id"].alias("previous_grade_id"),
        previous["grade_value"].alias("previous_grade"),
        F.datediff(
            key_to_date("exam_date_sk"), key_to_date(previous["exam_date_sk"])
        ).alias("days_between"),
        (F.col("grade_value") - previous["grade_value"]).alias("gain"),
        F.when(
            previous.isNotNull(), F.col("is_passing") & ~previous["is_passing"]
        ).alias("recovered"),
    )


def find_failure_streaks(
    facts: DataFrame, students: DataFrame, min_length: int = 3
) -> DataFrame:
    """Find streaks of at least `min_length` consecutive failed exams, by date and ID, and flag ongoing ones."""
    exams = with_student_code(facts, students)
    exam_counts = aggregate_student_totals(facts, students).selectExpr(
        "student_code", "exam_count AS size"
    )
    return (
        label_runs(
            exams,
            exam_counts,
            ["exam_date_sk", "grade_id"],
            breaks="is_passing",
            keep=["course_sk"],
        )
        .groupBy("student_code", *RUN_KEY_COLUMNS)
        .agg(
            F.min_by("grade_id", F.struct("exam_date_sk", "grade_id")).alias(
                "first_grade_id"
            ),
            key_to_date(F.min("exam_date_sk")).alias("first_date"),
            key_to_date(F.max("exam_date_sk")).alias("last_date"),
            F.sum("row_count").alias("exam_count"),
            # The collected set is bounded by the total number of courses.
            F.array_size(F.collect_set("course_sk"))
            .cast("bigint")
            .alias("course_count"),
            F.bool_or("is_last").alias("is_ongoing"),
        )
        .filter(F.col("exam_count") >= min_length)
        .drop(*RUN_KEY_COLUMNS)
    )


def cohort_results(facts: DataFrame, students: DataFrame) -> DataFrame:
    """Return the number of students with exams and their mean grade per entry cohort and academic year."""
    entry_years = students.groupBy("student_code").agg(
        academic_start_year(date_key(F.min("valid_from"))).alias("entry_year")
    )
    cohort_sizes = entry_years.groupBy("entry_year").agg(
        F.count("*").alias("cohort_size")
    )
    return (
        aggregate_student_totals(
            with_academic_start_year(facts), students, "first_year"
        )
        .join(entry_years, "student_code")
        .groupBy("entry_year", "first_year")
        .agg(F.count("*").alias("active_students"), *merged_totals())
        .join(cohort_sizes, "entry_year")
        .select(
            academic_year(F.col("entry_year")).alias("cohort"),
            academic_year(F.col("first_year")).alias("academic_year"),
            "cohort_size",
            "active_students",
            percentage(F.col("active_students"), F.col("cohort_size")).alias(
                "active_pct"
            ),
            "exam_count",
            avg_grade().alias("avg_grade"),
        )
    )


def compare_results_across_changes(facts: DataFrame, students: DataFrame) -> DataFrame:
    """Compare results for the student versions before and after each change of city or study hours.

    Versions with an empty validity range are excluded, so the window has at most one row per student and day.
    """
    version = F.struct("city", "study_hours_per_week", "exam_count", "avg_grade")
    return (
        students.filter(is_nonempty_range())
        .join(
            aggregate_totals(facts, "student_sk").withColumn("avg_grade", avg_grade()),
            "student_sk",
            "left",
        )
        .withColumn(
            "earlier",
            F.lag(version).over(
                Window.partitionBy("student_code").orderBy("valid_from")
            ),
        )
        .selectExpr(
            "student_code",
            "valid_from AS change_date",
            "city != earlier.city AS moved",
            "int(study_hours_per_week) - earlier.study_hours_per_week AS hours_change",
            "coalesce(earlier.exam_count, 0) AS exams_before",
            "coalesce(exam_count, 0) AS exams_after",
            "earlier.avg_grade AS avg_before",
            "avg_grade AS avg_after",
        )
        .filter("moved OR hours_change != 0")
    )
