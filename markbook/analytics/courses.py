"""Results by course.

A stored grade takes one of 201 values, so a grade histogram is an exact and compact summary of any
number of exams. Percentiles and ranks are computed from these histograms to avoid sorting the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markbook.functions.dates import academic_year, term
from markbook.functions.grades import LETTERS, PASS_MARK
from markbook.functions.measures import (
    TOTAL_COLUMNS,
    grade_tenths,
    mean_grade,
    sample_variance,
    scaled_squared_deviations,
    decimal_product,
)
from markbook.operators.co_moments import pairwise_correlations
from markbook.operators.totals import (
    aggregate_student_totals,
    aggregate_totals,
    with_academic_start_year,
)
from markbook.scratch import materialize

QUARTILES = {
    "min_grade": 0.0,
    "lower_quartile": 0.25,
    "median_grade": 0.5,
    "upper_quartile": 0.75,
    "max_grade": 1.0,
}
EXAM_SESSION_KEYS = ("school_sk", "course_sk", "exam_date_sk", "exam_type")


def letter_distribution_by_term(facts: DataFrame, courses: DataFrame) -> DataFrame:
    """Count exams by stored letter grade for each course and academic term."""
    letter_counts = {
        f"count_{letter.lower()}": F.count_if(F.col("grade_letter") == letter)
        for letter in LETTERS
    }
    return (
        with_academic_start_year(facts)
        .groupBy("course_sk", "first_year", term("exam_date_sk").alias("term"))
        .agg(
            F.count("*").alias("exam_count"),
            *(count.alias(name) for name, count in letter_counts.items()),
        )
        .join(courses, "course_sk")
        .withColumn("academic_year", academic_year(F.col("first_year")))
        .select("course_code", "academic_year", "term", "exam_count", *letter_counts)
    )


def grade_quartiles(facts: DataFrame, courses: DataFrame) -> DataFrame:
    """Compute the exact min and max grade and interpolated quartiles per course and exam type."""
    quartile_columns = [
        (F.col("quartiles")[index] / 10).alias(name)
        for index, name in enumerate(QUARTILES)
    ]
    return (
        facts.groupBy("course_sk", "exam_type", grade_tenths().alias("tenths"))
        .count()
        .groupBy("course_sk", "exam_type")
        .agg(
            F.sum("count").alias("exam_count"),
            F.percentile("tenths", list(QUARTILES.values()), F.col("count")).alias(
                "quartiles"
            ),
        )
        .join(courses, "course_sk")
        .select("course_code", "exam_type", "exam_count", *quartile_columns)
    )


def standard_scores(facts: DataFrame) -> DataFrame:
    """Compute each fact's percentile rank and T-score within its course and academic year.

    Scores are computed once per course, year and grade, then joined back to the facts.
    """
    score_keys = ["course_sk", "first_year", "grade"]
    exams = with_academic_start_year(facts).withColumn("grade", grade_tenths())
    peer_window = Window.partitionBy("course_sk", "first_year")
    grade = F.col("grade")
    frequency = F.col("count")
    peer_count = F.col("exam_count")
    cumulative_frequency = F.sum(frequency).over(peer_window.orderBy("grade"))
    deviation = (grade * peer_count - F.col("tenths")) / (peer_count * 10)
    peer_totals = {
        "exam_count": frequency,
        "tenths": frequency * grade,
        "squares": frequency * grade * grade,
    }
    scores = (
        exams.groupBy(*score_keys)
        .count()
        .withColumns(
            {name: F.sum(expr).over(peer_window) for name, expr in peer_totals.items()}
        )
        .select(
            *score_keys,
            academic_year(F.col("first_year")).alias("academic_year"),
            peer_count.alias("peer_count"),
            ((cumulative_frequency * 2 - frequency) * 50 / peer_count).alias(
                "percentile_rank"
            ),
            (F.try_divide(deviation, F.sqrt(sample_variance())) * 10 + 50).alias(
                "t_score"
            ),
        )
    )
    return exams.join(materialize(scores, "standard-scores"), score_keys).select(
        "grade_id",
        "course_sk",
        "academic_year",
        "grade_value",
        "peer_count",
        "percentile_rank",
        "t_score",
    )


def find_outlier_sessions(
    facts: DataFrame, min_exams: int = 3, z_threshold: float = 3
) -> DataFrame:
    """Find exam sessions whose mean grade is more than `z_threshold` standard errors from the rest of the course.

    Only first attempts are included. The baseline is the course totals minus the session totals, which
    avoids a self-join of the facts.
    """
    first_attempts = facts.filter("attempt_number = 1")
    course_totals = aggregate_totals(first_attempts, "course_sk").select(
        "course_sk", F.struct(*TOTAL_COLUMNS).alias("course")
    )
    # The squared z-score is numerator / denominator. Both are whole numbers, so a z of exactly 3 is not flagged.
    scaled_mean_diff = (
        decimal_product("tenths", "others_exam_count")
        - decimal_product("others_tenths", "exam_count")
    ).cast("double")
    numerator = F.col("lead") * F.col("lead") * (F.col("others_exam_count") - 1)
    denominator = (
        scaled_squared_deviations("others_")
        * F.col("exam_count")
        * F.col("others_exam_count")
    )
    return (
        aggregate_totals(first_attempts, *EXAM_SESSION_KEYS)
        .filter(F.col("exam_count") >= min_exams)
        .join(materialize(course_totals, "course-totals"), "course_sk")
        .withColumns(
            {
                f"others_{total}": F.col("course")[total] - F.col(total)
                for total in TOTAL_COLUMNS
            }
        )
        .withColumn("lead", scaled_mean_diff)
        .withColumn("z_squared", F.try_divide(numerator, denominator))
        .filter(F.col("z_squared") > z_threshold**2)
        .select(
            *EXAM_SESSION_KEYS,
            "exam_count",
            mean_grade().alias("sitting_avg"),
            mean_grade("others_").alias("others_avg"),
            (F.signum("lead") * F.sqrt("z_squared")).alias("z_score"),
        )
    )


def course_correlations(
    facts: DataFrame, students: DataFrame, courses: DataFrame, min_students: int = 10
) -> DataFrame:
    """Correlate students' mean grades for each pair of courses with at least `min_students` students in common."""
    # Centre grades on the pass mark to keep the sums of squares small and precise.
    centred_grade = F.struct("course_sk", (mean_grade() - PASS_MARK).alias("mark"))
    # Each student's collected list is bounded by the number of courses.
    student_grades = (
        aggregate_student_totals(facts, students, "course_sk")
        .groupBy("student_code")
        .agg(F.collect_list(centred_grade).alias("marks"))
        .selectExpr("marks.course_sk AS items", "marks.mark AS values")
    )
    pairs = pairwise_correlations(student_grades).filter(
        F.col("row_count") >= min_students
    )
    for side in ("a", "b"):
        course_codes = courses.select(
            F.col("course_sk").alias(f"item_{side}"), F.col("course_code").alias("code")
        )
        course_summary = F.struct(
            "code", (F.col(f"mean_{side}") + PASS_MARK).alias("mean")
        )
        pairs = (
            pairs.join(course_codes, f"item_{side}")
            .withColumn(side, course_summary)
            .drop("code")
        )
    course_a = F.least("a", "b")
    course_b = F.greatest("a", "b")
    return pairs.select(
        course_a["code"].alias("course_a"),
        course_b["code"].alias("course_b"),
        F.col("row_count").alias("student_count"),
        course_a["mean"].alias("avg_a"),
        course_b["mean"].alias("avg_b"),
        "correlation",
    )
