"""Least-squares regression of grades per subject area, computed from exact sums of products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.functions.measures import decimal_product
from markbook.operators.kernels import exact_least_squares
from markbook.operators.totals import merge_totals, aggregate_totals

TERMS = ("intercept", "study_hours", "female", "private_school", "retake")


def fit_grade_regression(
    facts: DataFrame, students: DataFrame, courses: DataFrame, schools: DataFrame
) -> DataFrame:
    """Return the coefficient and model RMSE per subject area and term, or nulls if the solution is not unique.

    Spark aggregates each subject area to a 6x6 integer matrix, which is the solver's only input.
    """
    solve_udf = F.udf(exact_least_squares, "array<double>", useArrow=True)
    fit = F.col("fit")
    return (
        _aggregate_by_features(facts, students, courses, schools)
        .groupBy("subject_area")
        .agg(_moment_matrix().alias("moments"), F.sum("exam_count").alias("exam_count"))
        .withColumn("fit", solve_udf("moments"))
        .select("*", F.posexplode(F.lit(list(TERMS))).alias("index", "term"))
        .select(
            "subject_area",
            "term",
            "exam_count",
            (fit[F.col("index")] / 10).alias("coefficient"),
            (F.sqrt(fit[len(TERMS)] / F.col("exam_count")) / 10).alias("rmse"),
        )
    )


def _aggregate_by_features(
    facts: DataFrame, students: DataFrame, courses: DataFrame, schools: DataFrame
) -> DataFrame:
    """Aggregate totals by subject area and combination of `TERMS` values."""
    retake = (F.col("attempt_number") > 1).cast("int").alias("retake")
    terms = {
        "intercept": F.lit(1),
        "study_hours": F.col("study_hours_per_week"),
        "female": (F.col("gender") == "F").cast("int"),
        "private_school": (F.col("school_type") == "private").cast("int"),
    }
    exam_totals = aggregate_totals(
        facts.join(courses, "course_sk"),
        "student_sk",
        "school_sk",
        "subject_area",
        retake,
    )
    enriched = (
        exam_totals.join(schools, "school_sk")
        .join(students, "student_sk")
        .withColumns(terms)
    )
    return merge_totals(enriched, "subject_area", *TERMS)


def _moment_matrix() -> Column:
    """Build the Gram matrix [X y]'[X y], where X holds the `TERMS` of each exam and y its grade in tenths."""

    def sum_products(a: str, b: str) -> Column:
        return F.sum(decimal_product(*sorted((a, b))) * F.col("exam_count"))

    xy_sums = [F.sum(decimal_product(term, "tenths")) for term in TERMS]
    rows = [
        F.array(*(sum_products(a, b) for b in TERMS), xy_sum)
        for a, xy_sum in zip(TERMS, xy_sums, strict=True)
    ]
    return F.array(*rows, F.array(*xy_sums, F.sum("squares")))
