"""Exam result forecasts. Each model is trained on exams before a cutoff date and scores those on or after it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markbook.functions.dates import date_key
from markbook.functions.grades import HIGHEST_GRADE, LOWEST_GRADE, PASS_MARK
from markbook.functions.measures import TOTAL_COLUMNS, fact_totals, mean_grade
from markbook.models.effects import fit_effects
from markbook.models.logistic import fit_probability
from markbook.operators.totals import (
    aggregate_student_totals,
    aggregate_totals,
    with_student_code,
)
from markbook.scratch import materialize

# Grouping keys for the exam history features used to forecast a final.
_HISTORY_GROUP_KEYS = {
    "own": ("student_code",),
    "own_subject": ("student_code", "subject_area"),
    "own_course": ("student_code", "course_sk"),
    "course": ("course_sk",),
    "school": ("school_sk",),
}
# Smoothing prior: each group's history starts with this many pseudo-observations at the pass mark.
_PRIOR_EXAMS = 1
_MAX_STUDY_HOURS = 30

_EFFECT_PENALTY = 1.0
_APTITUDE_PENALTY = 6.0


def predict_final_pass_probability(
    facts: DataFrame,
    students: DataFrame,
    courses: DataFrame,
    schools: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Predict the pass probability of first attempts at finals on or after `cutoff`, as of the day before each."""
    history_columns = [
        f"{group}_{metric}"
        for group in _HISTORY_GROUP_KEYS
        for metric in ("level", "doubt")
    ]
    samples = materialize(
        _build_final_exam_features(facts, students, courses)
        .join(schools.select("school_sk", "school_type"), "school_sk")
        .select(
            "grade_id",
            "student_code",
            "is_passing",
            "exam_date_sk",
            F.log1p(_clamp(F.col("study_hours_per_week"), 0, _MAX_STUDY_HOURS)).alias(
                "effort"
            ),
            (F.col("school_type") == "private").cast("int").alias("private_school"),
            *history_columns,
        ),
        "final-cases",
    )
    features = [F.col(name) for name in ("effort", "private_school", *history_columns)]
    probability = fit_probability(
        samples.filter(_is_before_cutoff(cutoff)), features, "is_passing"
    )
    return samples.filter(~_is_before_cutoff(cutoff)).select(
        "grade_id", "student_code", "is_passing", probability.alias("pass_probability")
    )


def forecast_course_grades(
    facts: DataFrame, students: DataFrame, courses: DataFrame, cutoff: date
) -> DataFrame:
    """Return predicted and actual mean grades for courses that a known student first took on or after `cutoff`.

    The prediction adds the student effect, course effect and subject aptitude to the overall mean.
    Aptitude is the student's regularised mean residual in the subject area's other courses.
    """
    model = fit_effects(
        facts.filter(_is_before_cutoff(cutoff)), students, _EFFECT_PENALTY
    )
    student_effects = materialize(
        model.students.selectExpr("student_code", "effect AS ability"), "abilities"
    )
    course_effects = courses.join(model.courses, "course_sk", "left").withColumn(
        "ease", F.zeroifnull("effect")
    )
    course_effects = materialize(
        course_effects.select("course_sk", "course_code", "subject_area", "ease"),
        "eases",
    )
    combined_effect = F.col("ability") + F.col("ease")
    residual_sum = F.sum(F.col("excess") - F.col("exam_count") * combined_effect)
    aptitudes = (
        model.cells.join(course_effects, "course_sk")
        .join(student_effects, "student_code")
        .groupBy("student_code", "subject_area")
        .agg(
            (residual_sum / (F.sum("exam_count") + _APTITUDE_PENALTY)).alias("aptitude")
        )
    )
    forecast = _clamp(
        combined_effect + F.zeroifnull("aptitude") + model.mean,
        LOWEST_GRADE,
        HIGHEST_GRADE,
    )
    return (
        aggregate_student_totals(
            facts.filter(~_is_before_cutoff(cutoff)), students, "course_sk"
        )
        .join(model.cells, ["student_code", "course_sk"], "left_anti")
        .join(course_effects, "course_sk")
        .join(student_effects, "student_code")
        .join(aptitudes, ["student_code", "subject_area"], "left")
        .select(
            "student_code",
            "course_code",
            mean_grade().alias("actual_grade"),
            forecast.alias("predicted_grade"),
        )
    )


def _build_final_exam_features(
    facts: DataFrame, students: DataFrame, courses: DataFrame
) -> DataFrame:
    """Join first attempts at finals to their student version and point-in-time features for `_HISTORY_GROUP_KEYS`.

    History is computed over daily totals, so a window contains at most one row per course and day.
    """
    is_first_final_attempt = F.expr("exam_type = 'final' AND attempt_number = 1")
    student_daily_keys = ["student_code", "course_sk", "exam_date_sk"]
    student_history = (
        with_student_code(facts, students)
        .groupBy(*student_daily_keys)
        .agg(*fact_totals(), F.bool_or(is_first_final_attempt).alias("has_case"))
        .join(courses.select("course_sk", "subject_area"), "course_sk")
        .transform(_with_history_features, "own", "own_subject", "own_course")
        .filter("has_case")
    )
    samples = (
        facts.filter(is_first_final_attempt)
        .join(students, "student_sk")
        .join(student_history, student_daily_keys)
    )
    for group in ("course", "school"):
        daily_keys = [*_HISTORY_GROUP_KEYS[group], "exam_date_sk"]
        samples = samples.join(
            _with_history_features(aggregate_totals(facts, *daily_keys), group),
            daily_keys,
        )
    return samples


def _with_history_features(daily_totals: DataFrame, *records: str) -> DataFrame:
    """Replace daily totals with features from strictly earlier days for each history group in `records`.

    `level` is the smoothed mean margin above the pass mark, and `doubt` is the inverse of the smoothed exam count.
    """
    margin = F.col("tenths") / 10 - F.col("exam_count") * PASS_MARK
    for group in records:
        date_window = Window.partitionBy(*_HISTORY_GROUP_KEYS[group]).orderBy(
            "exam_date_sk"
        )
        history_window = date_window.rangeBetween(Window.unboundedPreceding, -1)
        weight = F.zeroifnull(F.sum("exam_count").over(history_window)) + _PRIOR_EXAMS
        mean_margin = F.zeroifnull(F.sum(margin).over(history_window)) / weight
        daily_totals = daily_totals.withColumns(
            {f"{group}_level": mean_margin, f"{group}_doubt": 1 / weight}
        )
    return daily_totals.drop(*TOTAL_COLUMNS)


def _is_before_cutoff(cutoff: date) -> Column:
    return F.col("exam_date_sk") < date_key(F.lit(cutoff))


def _clamp(value: Column, lower_bound: int, upper_bound: int) -> Column:
    return F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound))
