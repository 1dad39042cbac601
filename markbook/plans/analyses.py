"""Analytics jobs for exam results by school, course and student."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from markbook.analytics import courses, schools, star, students, transfers
from markbook.models.value_added import value_added
from markbook.plans.inputs import read_input_table, read_input_tables
from markbook.plans.shapes import cast_to_double


def top_students_per_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each school's top 20 students, including exams from all of a student's SCD2 versions."""
    return schools.top_students(
        *read_input_tables(spark, data_dir, "fact_grades", "dim_student", "dim_school")
    )


def regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results by school, with city and region subtotals and a grand total."""
    return schools.regional_results(
        *read_input_tables(spark, data_dir, "fact_grades", "dim_student", "dim_school")
    )


def gender_gap_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gender gap and its standard error per region and subject area, over all exams."""
    tables = read_input_tables(
        spark, data_dir, "fact_grades", "dim_student", "dim_course", "dim_school"
    )
    return schools.regional_gender_gap(*tables)


def school_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank schools within each region and academic year, with year-over-year changes."""
    return schools.year_over_year(
        *read_input_tables(spark, data_dir, "fact_grades", "dim_school")
    )


def school_value_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each school's value added: actual student grades minus those predicted from the prior year."""
    return value_added(
        *read_input_tables(spark, data_dir, "fact_grades", "dim_student", "dim_school")
    )


def rolling_school_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each school's mean grade and pass rate over a rolling 30-day window."""
    return schools.rolling_results(
        *read_input_tables(spark, data_dir, "fact_grades", "dim_school")
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 25 exams per school for regrading."""
    sample = schools.sample_for_regrading(
        *read_input_tables(spark, data_dir, "fact_grades", "dim_school")
    )
    return cast_to_double(sample, "grade_value")


def school_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count student transfers between schools from one academic year to the next."""
    return transfers.transfer_flows(
        *read_input_tables(spark, data_dir, "fact_grades", "dim_student", "dim_school")
    )


def term_letter_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count letter grades per course and academic term."""
    return courses.letter_distribution_by_term(
        *read_input_tables(spark, data_dir, "fact_grades", "dim_course")
    )


def course_grade_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and exact quartiles of grades per course and exam type."""
    return courses.grade_quartiles(
        *read_input_tables(spark, data_dir, "fact_grades", "dim_course")
    )


def standardised_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grade's percentile rank and T-score within its course and academic year."""
    return cast_to_double(
        courses.standard_scores(read_input_table(spark, data_dir, "fact_grades")),
        "grade_value",
    )


def unusual_sittings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exam sessions whose mean grade is an outlier within the course, for grading review."""
    return courses.find_outlier_sessions(
        read_input_table(spark, data_dir, "fact_grades")
    )


def course_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the grade correlation for each pair of courses, among students who took both."""
    return courses.course_correlations(
        *read_input_tables(spark, data_dir, "fact_grades", "dim_student", "dim_course")
    )


def student_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's credits and credit-weighted grade per academic year."""
    return students.build_transcripts(
        *read_input_tables(spark, data_dir, "fact_grades", "dim_student", "dim_course")
    )


def retake_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retake with its previous attempt and the change in grade."""
    retakes = students.retakes(
        *read_input_tables(spark, data_dir, "fact_grades", "dim_student")
    )
    return cast_to_double(retakes, "grade_value", "previous_grade", "gain")


def failing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive failed exams and flag those that are ongoing."""
    return students.find_failure_streaks(
        *read_input_tables(spark, data_dir, "fact_grades", "dim_student")
    )


def cohort_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exam participation and mean grade per entry cohort and academic year."""
    return students.cohort_results(
        *read_input_tables(spark, data_dir, "fact_grades", "dim_student")
    )


def profile_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare students' grades before and after a change in city or study hours."""
    return students.compare_results_across_changes(
        *read_input_tables(spark, data_dir, "fact_grades", "dim_student")
    )


def exam_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension for years with exams, with daily exam count, mean grade and pass rate."""
    return star.daily_results(read_input_table(spark, data_dir, "fact_grades"))
