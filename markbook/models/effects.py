"""Student ability and course difficulty: grade = overall mean + student effect + course effect.

The effects minimise the squared error plus a ridge penalty. Given the course effects, each student
effect has a closed-form solution, so the students can be eliminated from the normal equations.
This leaves one equation per course, solved by the conjugate gradient method. The solver is matrix-free:
each iteration computes the matrix-vector product with two joins and collects only four scalars to the driver.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions.grades import PASS_MARK
from markbook.operators.totals import aggregate_student_totals
from markbook.scratch import materialize, materialize_and_measure

PENALTY = 5.0
# Maximum absolute difference between any effect and the exact solution, in grade points.
TOLERANCE = 1e-4


class EffectsModel(NamedTuple):
    """A fitted model of student and course effects.

    Attributes:
        mean: The mean grade of all facts.
        students: The `exam_count` and `effect` per `student_code`.
        courses: The `exam_count` and `effect` per `course_sk`.
        cells: The `exam_count` and `excess` (sum of grade deviations from the mean) per student and course.
    """

    mean: float
    students: DataFrame
    courses: DataFrame
    cells: DataFrame


def fit_effects(
    facts: DataFrame,
    students: DataFrame,
    penalty: float = PENALTY,
    tolerance: float = TOLERANCE,
) -> EffectsModel:
    """Fit student and course effects. The mean defaults to the pass mark if there are no facts."""
    totals, metrics = materialize_and_measure(
        aggregate_student_totals(facts, students, "course_sk").select(
            "student_code", "course_sk", "exam_count", "tenths"
        ),
        "student-courses",
        mean=F.sum("tenths") / F.sum("exam_count") / 10,
    )
    mean = PASS_MARK if metrics["mean"] is None else metrics["mean"]
    cells = totals.withColumn(
        "excess", F.col("tenths") / 10 - F.col("exam_count") * mean
    ).drop("tenths")
    course_effects = _solve_course_effects(cells, penalty, tolerance)
    return EffectsModel(
        mean,
        _solve_student_effects(cells, course_effects, penalty),
        course_effects,
        cells,
    )


def compute_adjusted_grades(
    facts: DataFrame, students: DataFrame, courses: DataFrame
) -> DataFrame:
    """Return the expected grade of each student in an average course, and of an average student in each course."""
    model = fit_effects(facts, students)
    course_effects = model.courses.join(courses, "course_sk")
    student_rows = model.students.selectExpr(
        "'student' AS kind", "student_code AS code", "exam_count", "effect"
    )
    course_rows = course_effects.selectExpr(
        "'course' AS kind", "course_code AS code", "exam_count", "effect"
    )
    return (
        student_rows.union(course_rows)
        .withColumn("adjusted_grade", F.col("effect") + model.mean)
        .drop("effect")
    )


def _solve_student_effects(
    cells: DataFrame, course_effects: DataFrame, penalty: float
) -> DataFrame:
    """Solve for the student effects, holding the course effects fixed."""
    residual_sum = F.sum(F.col("excess") - F.col("exam_count") * F.col("effect"))
    return (
        cells.join(course_effects.select("course_sk", "effect"), "course_sk")
        .groupBy("student_code")
        .agg(
            F.sum("exam_count").alias("exam_count"),
            (residual_sum / (F.sum("exam_count") + penalty)).alias("effect"),
        )
    )


def _solve_course_effects(
    cells: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Solve the reduced system by conjugate gradients, preconditioned with each course's `weight`.

    Each row of the matrix is diagonally dominant by its `margin`, so the maximum of
    `abs(residual) / margin` bounds the error of every effect.
    """
    state = materialize(_init_solver_state(cells, penalty), "course-effects")
    while True:
        directions = cells.join(state.select("course_sk", "direction"), "course_sk")
        coupling_terms = _sum_student_effects_by_course(
            cells, directions, penalty, echo="exam_count * direction"
        )
        state, metrics = materialize_and_measure(
            state.join(coupling_terms, "course_sk")
            .withColumn("image", F.expr("weight * direction - echo"))
            .drop("echo"),
            "course-effects",
            error=F.expr("zeroifnull(max(abs(residual) / margin))"),
            size=F.expr("sum(residual * residual / weight)"),
            curvature=F.expr("sum(direction * image)"),
            image_size=F.expr("sum(image * image / weight)"),
        )
        if metrics["error"] <= tolerance:
            return state.select("course_sk", "exam_count", "effect")
        step_size = metrics["size"] / metrics["curvature"]
        # Successive residuals are orthogonal, so the next residual norm can be derived without an extra pass.
        momentum = max(
            step_size * step_size * metrics["image_size"] / metrics["size"] - 1, 0.0
        )
        residual = F.col("residual") - step_size * F.col("image")
        state = state.withColumns(
            {
                "effect": F.col("effect") + step_size * F.col("direction"),
                "residual": residual,
                "direction": residual / F.col("weight") + momentum * F.col("direction"),
            }
        )


def _init_solver_state(cells: DataFrame, penalty: float) -> DataFrame:
    totals = cells.groupBy("course_sk").agg(
        F.sum("exam_count").alias("exam_count"), F.sum("excess").alias("excess")
    )
    return (
        totals.join(
            _sum_student_effects_by_course(
                cells, cells, penalty, explained="excess", coupling="exam_count"
            ),
            "course_sk",
        )
        .withColumns(
            {
                "weight": F.col("exam_count") + penalty,
                "residual": F.col("excess") - F.col("explained"),
            }
        )
        .selectExpr(
            "course_sk",
            "exam_count",
            "weight",
            "weight - coupling AS margin",
            "0D AS effect",
            "residual",
            "residual / weight AS direction",
        )
    )


def _sum_student_effects_by_course(
    cells: DataFrame, inputs: DataFrame, penalty: float, **exprs: str
) -> DataFrame:
    """Fit student effects to each SQL expression over `inputs` and sum them per course, weighted by exam count."""
    weight = F.sum("exam_count") + penalty
    effects = [
        (F.sum(F.expr(expr)) / weight).alias(name) for name, expr in exprs.items()
    ]
    return (
        cells.join(inputs.groupBy("student_code").agg(*effects), "student_code")
        .groupBy("course_sk")
        .agg(*(F.sum(F.col("exam_count") * F.col(name)).alias(name) for name in exprs))
    )
