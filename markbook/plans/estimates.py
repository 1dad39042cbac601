"""Jobs based on probabilistic sketches, graph algorithms and fitted models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from markbook.analytics import sketches, transfers
from markbook.models.dropout import predict_dropout_risk
from markbook.models.effects import compute_adjusted_grades
from markbook.models.forecasts import (
    forecast_course_grades,
    predict_final_pass_probability,
)
from markbook.models.regression import fit_grade_regression
from markbook.models.segments import segment_students
from markbook.plans.inputs import read_input_table, read_input_tables

TRAINING_CUTOFF = date(2025, 9, 1)

_WHOLE_STAR = ("fact_grades", "dim_student", "dim_course", "dim_school")


def approx_distinct_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct students with exams per academic year, region and subject area, with totals."""
    return sketches.estimate_distinct_students(
        *read_input_tables(spark, data_dir, *_WHOLE_STAR)
    )


def approx_load_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency from exam date to grade load, per region."""
    return sketches.estimate_load_delays(
        *read_input_tables(spark, data_dir, "fact_grades", "dim_school")
    )


def approx_frequent_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter codes in the grade feed, such as shared placeholders."""
    return sketches.find_heavy_hitter_codes(
        read_input_table(spark, data_dir, "grade_feed")
    )


def approx_known_grade_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check incoming grade IDs against a Bloom filter of the stored IDs."""
    return sketches.flag_possibly_stored(
        *read_input_tables(spark, data_dir, "grade_feed", "fact_grades")
    )


def school_transfer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each school's PageRank in the student transfer graph."""
    return transfers.transfer_pagerank(
        *read_input_tables(spark, data_dir, "fact_grades", "dim_student", "dim_school")
    )


def school_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster schools into catchment areas within which most transfers occur."""
    return transfers.detect_catchment_areas(
        *read_input_tables(spark, data_dir, "fact_grades", "dim_student", "dim_school")
    )


def ability_and_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate student ability from course difficulty so students taking different courses can be compared."""
    return compute_adjusted_grades(
        *read_input_tables(spark, data_dir, "fact_grades", "dim_student", "dim_course")
    )


def grade_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress grades on weekly study hours per subject area, controlling for gender, school type and retakes."""
    return fit_grade_regression(*read_input_tables(spark, data_dir, *_WHOLE_STAR))


def predict_final_pass(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each final exam's pass probability from data available before it, as an early warning."""
    return predict_final_pass_probability(
        *read_input_tables(spark, data_dir, *_WHOLE_STAR), cutoff
    )


def predict_course_grades(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return predicted and actual grades for courses that students had not taken before `cutoff`."""
    return forecast_course_grades(
        *read_input_tables(spark, data_dir, "fact_grades", "dim_student", "dim_course"),
        cutoff,
    )


def student_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster students into five segments by performance, consistency, retakes and study effort."""
    return segment_students(
        *read_input_tables(spark, data_dir, "fact_grades", "dim_student")
    )


def predict_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current student's predicted dropout risk and the underlying features."""
    return predict_dropout_risk(
        *read_input_tables(
            spark, data_dir, "fact_grades", "dim_student", "student_feed"
        )
    )
