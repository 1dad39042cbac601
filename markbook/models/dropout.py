"""Predict the risk that a student drops out of school.

Absence from a snapshot never closes a student version, so the star schema does not record who left. Labels
come from later snapshots: a student has left if they appear in no snapshot of the latest academic year
with sufficient coverage. Features come from the earlier data in the star schema. Most students who leave
have simply reached the leaving age, so those who could leave early are modelled separately.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.analytics.register import get_snapshot_membership
from markbook.functions.dates import date_key, key_to_date, academic_start_year
from markbook.functions.grades import PASS_MARK
from markbook.functions.measures import fact_totals, mean_grade, merged_totals
from markbook.models.logistic import fit_probability
from markbook.operators.intervals import is_nonempty_range
from markbook.operators.totals import with_academic_start_year, with_student_code
from markbook.scratch import materialize
from markbook.session import run_concurrently

# A student leaves early if their last academic year ends before the calendar year in which they reach this age.
SCHOOL_LEAVING_AGE = 18
# Sentinel value that the register uses for an unknown birth date.
PLACEHOLDER_BIRTH_DATE = date(2000, 1, 1)
# An academic year is used for labels only if its snapshots list at least this fraction of the peak yearly student count.
MIN_COVERAGE = 0.25

# Gaps between scheduled exams are normal, so only a full term without one counts as inactivity.
_INACTIVITY_THRESHOLD_DAYS = 120
# Cap this feature: larger values add no signal and must not dominate the fit.
_MAX_DROPPED_HOURS = 10


def predict_dropout_risk(
    facts: DataFrame, students: DataFrame, student_lines: DataFrame
) -> DataFrame:
    """Return each current student with `dropout_risk`, `leave_probability`, their risk features and `has_left`.

    The risk is the probability of leaving for students below the leaving age or of unknown age, and 0 otherwise.
    Students are split into two folds, each scored by a model trained on the other, to prevent label
    leakage. `has_left` is the label; it is null if there are no snapshots.
    """
    samples = materialize(
        _with_dropout_label(build_risk_features(facts, students), student_lines),
        "dropout-cases",
    )
    in_first_fold = F.xxhash64("student_code") < 0
    is_adult = F.col("age") >= SCHOOL_LEAVING_AGE
    fit_tasks = [
        partial(
            fit_probability,
            samples.filter(F.isnotnull("has_left") & age_group & fold),
            _feature_columns(),
            "has_left",
        )
        for age_group in (~is_adult, is_adult)
        for fold in (~in_first_fold, in_first_fold)
    ]
    minor_fold1, minor_fold2, adult_fold1, adult_fold2 = run_concurrently(
        samples.sparkSession, fit_tasks
    )
    minor_probability = F.when(in_first_fold, minor_fold1).otherwise(minor_fold2)
    adult_probability = F.when(in_first_fold, adult_fold1).otherwise(adult_fold2)
    return (
        samples.withColumn(
            "leave_probability",
            F.when(is_adult, adult_probability).otherwise(minor_probability),
        )
        .withColumn(
            "dropout_risk", F.when(is_adult, 0).otherwise(F.col("leave_probability"))
        )
        .select(
            "student_code",
            "dropout_risk",
            "leave_probability",
            *samples.drop("student_code").columns,
        )
    )


def build_risk_features(facts: DataFrame, students: DataFrame) -> DataFrame:
    """Build dropout risk features for each student from the star schema.

    `grade_trend` is the latest academic year's mean minus the overall mean. `days_idle` counts the days from
    the student's last exam to the latest exam overall. `hours_dropped` is peak minus current study hours.
    `age` is the age reached in the calendar year in which their latest academic year ends, or null for a
    placeholder birth date.
    """
    as_of_date = facts.select(key_to_date(F.max("exam_date_sk"))).scalar()
    last_year_end = (
        academic_start_year(F.coalesce("last_exam_day", "last_change_day")) + 1
    )
    return (
        _build_profile_features(students)
        .join(_build_exam_features(facts, students), "student_code", "left")
        .select(
            "student_code",
            (last_year_end - F.col("birth_year")).alias("age"),
            F.zeroifnull("years_enrolled").alias("years_enrolled"),
            F.zeroifnull("exam_count").alias("exam_count"),
            mean_grade().alias("avg_grade"),
            F.zeroifnull(1 - F.col("passes") / F.col("exam_count")).alias("fail_share"),
            F.zeroifnull(F.col("latest_mean") - mean_grade()).alias("grade_trend"),
            F.zeroifnull(F.datediff(as_of_date, key_to_date("last_exam_day"))).alias(
                "days_idle"
            ),
            "profile_changes",
            "has_moved",
            "hours_dropped",
        )
    )


def _build_exam_features(facts: DataFrame, students: DataFrame) -> DataFrame:
    last_exam_day = F.max("last_exam_day").alias("last_exam_day")
    version_totals = (
        with_academic_start_year(facts)
        .groupBy("student_sk", "first_year")
        .agg(*fact_totals(), F.max("exam_date_sk").alias("last_exam_day"))
    )
    return (
        with_student_code(version_totals, students)
        .groupBy("student_code", "first_year")
        .agg(*merged_totals(), last_exam_day)
        .groupBy("student_code")
        .agg(
            *merged_totals(),
            last_exam_day,
            F.max_by(mean_grade(), "first_year").alias("latest_mean"),
            F.count("*").alias("years_enrolled"),
        )
    )


def _build_profile_features(students: DataFrame) -> DataFrame:
    hours = F.col("study_hours_per_week").cast("int")
    return (
        students.filter(F.col("is_current") | is_nonempty_range())
        .groupBy("student_code")
        .agg(
            (F.count("*") - 1).alias("profile_changes"),
            (F.min("city") != F.max("city")).alias("has_moved"),
            (F.max(hours) - F.max_by(hours, "is_current")).alias("hours_dropped"),
            F.year(
                F.nullif(
                    F.max_by("birth_date", "is_current"), F.lit(PLACEHOLDER_BIRTH_DATE)
                )
            ).alias("birth_year"),
            date_key(F.max("valid_from")).alias("last_change_day"),
        )
    )


def _with_dropout_label(features: DataFrame, student_lines: DataFrame) -> DataFrame:
    year = academic_start_year(date_key("snapshot_date")).alias("year")
    enrolments = materialize(
        get_snapshot_membership(student_lines).select("student_code", year).distinct(),
        "yearly-listings",
    )
    yearly_counts = enrolments.groupBy("year").count()
    eligible_years = yearly_counts.filter(
        F.col("count") >= yearly_counts.select(F.max("count")).scalar() * MIN_COVERAGE
    )
    latest_year = eligible_years.select(F.max("year")).first()[0]
    still_enrolled = enrolments.filter(F.col("year") == latest_year)
    has_left = F.when(F.lit(latest_year is not None), F.isnull("year"))
    return (
        features.join(still_enrolled, "student_code", "left")
        .withColumn("has_left", has_left)
        .drop("year")
    )


def _feature_columns() -> list[Column]:
    return [
        F.coalesce("avg_grade", F.lit(PASS_MARK)),
        F.col("fail_share"),
        F.col("grade_trend"),
        (F.col("days_idle") > _INACTIVITY_THRESHOLD_DAYS).cast("int"),
        F.log1p("profile_changes"),
        F.col("has_moved").cast("int"),
        F.least("hours_dropped", F.lit(_MAX_DROPPED_HOURS)),
        F.when(F.col("age") > SCHOOL_LEAVING_AGE, 1).otherwise(0),
    ]
