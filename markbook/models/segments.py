"""Cluster students by mean grade, grade variability, retake rate and study hours."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.analytics.standard_reports import MIN_RANKED_EXAMS
from markbook.functions.measures import (
    fact_totals,
    mean_grade,
    merged_totals,
    scaled_squared_deviations,
)
from markbook.scratch import materialize_and_measure

FEATURES = ("avg_grade", "grade_spread", "retake_share", "avg_hours")

_MAX_ITERATIONS = 50
# Convergence threshold in standard deviations: fitting stops when no centroid moves further than this.
_TOLERANCE = 0.01


def segment_students(
    facts: DataFrame, students: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Run k-means on scaled features and return the `FEATURES` and `segment` of each student with enough exams."""
    stddev_exprs = {
        name: F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in FEATURES
    }
    profiles, stddevs = materialize_and_measure(
        student_profiles(facts, students), "student-profiles", **stddev_exprs
    )
    scaled_features = [
        F.col(name) / stddev for name, stddev in stddevs.items() if stddev
    ]
    if not scaled_features:
        return profiles.withColumn("segment", F.lit(0))

    samples = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
        predictionCol="segment",
    )
    model = k_means.fit(samples)
    if len(model.clusterCenters()) < num_segments:
        # When most profiles are identical, the default two initialisation steps can find too few centroids.
        model = k_means.setInitSteps(2 * num_segments).fit(samples)
    return model.transform(samples).drop("features")


def student_profiles(facts: DataFrame, students: DataFrame) -> DataFrame:
    """Return the unscaled `FEATURES` of each student with at least `MIN_RANKED_EXAMS` exams."""
    exam_count = F.col("exam_count")
    weighted_hours = exam_count * F.col("study_hours_per_week")
    return (
        facts.groupBy("student_sk")
        .agg(*fact_totals(), F.count_if(F.col("attempt_number") > 1).alias("retakes"))
        .join(students, "student_sk")
        .groupBy("student_code")
        .agg(
            *merged_totals(),
            F.sum("retakes").alias("retakes"),
            F.sum(weighted_hours).alias("hours"),
        )
        .filter(exam_count >= MIN_RANKED_EXAMS)
        .select(
            "student_code",
            mean_grade().alias("avg_grade"),
            F.sqrt(
                scaled_squared_deviations() / (exam_count * 100.0 * exam_count)
            ).alias("grade_spread"),
            (F.col("retakes") / exam_count).alias("retake_share"),
            (F.col("hours") / exam_count).alias("avg_hours"),
        )
    )
