"""Facts joined to their dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions.dates import (
    academic_year,
    is_weekend,
    key_to_date,
    key_to_year,
    key_to_year_month,
    academic_start_year,
)
from markbook.functions.measures import summary_metrics
from markbook.functions.students import full_name
from markbook.operators.id_screen import bit_mask, word_index
from markbook.operators.totals import aggregate_totals
from markbook.schemas import DIM_DATE
from markbook.sources.calendar import DEFAULT_YEARS, YearRange, calendar


def wide_facts(
    facts: DataFrame, students: DataFrame, courses: DataFrame, schools: DataFrame
) -> DataFrame:
    """Return one denormalized row per fact, with its date, student version, course and school attributes."""
    # The student join is the most likely to shuffle, so it runs first, while the rows are still narrow.
    return (
        facts.join(students, "student_sk")
        .join(schools.drop("city"), "school_sk")
        .join(courses, "course_sk")
        .withColumn("exam_date", key_to_date("exam_date_sk"))
        .select(
            "grade_id",
            "exam_date",
            academic_year(academic_start_year("exam_date_sk")).alias("academic_year"),
            is_weekend("exam_date").alias("is_weekend"),
            "student_code",
            full_name().alias("full_name"),
            "gender",
            F.col("city").alias("student_city"),
            "study_hours_per_week",
            "parent_education",
            "is_current",
            "course_code",
            "subject_area",
            "credit_hours",
            "school_code",
            "school_name",
            "school_type",
            "region",
            "exam_type",
            "grade_value",
            "grade_letter",
            "is_passing",
            "attempt_number",
        )
    )


def daily_results(facts: DataFrame) -> DataFrame:
    """Return calendar attributes and results for each day of the years the facts span, including days without exams."""
    min_year, max_year = facts.select(
        key_to_year(F.min("exam_date_sk")), key_to_year(F.max("exam_date_sk"))
    ).first()
    years = DEFAULT_YEARS if min_year is None else YearRange(min_year, max_year)
    return (
        calendar(facts.sparkSession, years)
        .join(
            aggregate_totals(facts, F.col("exam_date_sk").alias("date_sk")),
            "date_sk",
            "left",
        )
        .select(
            *DIM_DATE,
            F.zeroifnull("exam_count").alias("exam_count"),
            *summary_metrics(),
        )
    )


def control_totals(
    facts: DataFrame, students: DataFrame, schools: DataFrame
) -> DataFrame:
    """Compute counts and sums per school and month for reconciling two copies of the star schema.

    The totals are independent of surrogate key values. A duplicate fact makes `fact_count` exceed
    `distinct_grade_ids`.
    """
    group_keys = ["school_sk", "exam_month"]
    facts_with_month = facts.withColumn("exam_month", key_to_year_month("exam_date_sk"))
    # Count distinct ids with a bitmap, so adjacent ids in a school and month share a word and shuffle as one row.
    counts = (
        facts_with_month.groupBy(*group_keys, word_index(F.col("grade_id")))
        .agg(
            F.count("*").alias("facts"),
            F.bit_count(F.bit_or(bit_mask(F.col("grade_id")))).alias("ids"),
        )
        .groupBy(group_keys)
        .agg(
            F.zeroifnull(F.sum("facts")).alias("fact_count"),
            F.zeroifnull(F.sum("ids")).alias("distinct_grade_ids"),
        )
    )
    sums = (
        aggregate_totals(facts_with_month, *group_keys, "student_sk")
        .join(students.select("student_sk", "is_current"), "student_sk")
        .groupBy(group_keys)
        .agg(
            (F.sum("tenths") / 10).alias("grade_sum"),
            F.count("*").alias("student_versions"),
            F.sum(F.when(F.col("is_current"), F.col("exam_count")).otherwise(0)).alias(
                "on_current_version"
            ),
        )
    )
    return (
        schools.select("school_sk", "school_code")
        .join(counts.join(sums, group_keys), "school_sk")
        .drop("school_sk")
    )
