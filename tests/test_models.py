"""Test the models against closed-form solutions and on held-out exams."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from markbook.models.dropout import (
    SCHOOL_LEAVING_AGE,
    PLACEHOLDER_BIRTH_DATE,
    predict_dropout_risk,
)
from markbook.models.effects import PENALTY, TOLERANCE, fit_effects
from markbook.models.forecasts import (
    forecast_course_grades,
    predict_final_pass_probability,
)
from markbook.models.regression import TERMS
from markbook.models.segments import FEATURES, segment_students
from markbook.plans import estimates
from markbook.plans.common_sql import EXAMS
from markbook.sources.tables import read_tables
from tests.support.compare import assert_same_rows, query_duckdb
from tests.support.rows import fact, files, student_line, table, values, version

CUTOFF = estimates.TRAINING_CUTOFF


def exams(data_dir, query):
    return query_duckdb(data_dir, f"WITH {EXAMS} {query}")


def roc_auc(scores, labels):
    labels = np.asarray(labels, dtype=bool)
    positives = labels.sum()
    ranks = pd.Series(np.asarray(scores)).rank()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def mean_squared_error(predicted, actual):
    return np.mean(
        (np.asarray(predicted, dtype=float) - np.asarray(actual, dtype=float)) ** 2
    )


def reference_adjusted_grades(data_dir):
    exam_rows = exams(data_dir, "SELECT student_code, course_code, grade FROM exams")
    codes = sorted(
        {("student", row[0]) for row in exam_rows}
        | {("course", row[1]) for row in exam_rows}
    )
    design = np.array(
        [
            [code in (("student", row[0]), ("course", row[1])) for code in codes]
            for row in exam_rows
        ],
        float,
    )
    grades = np.array([row[2] for row in exam_rows])
    effects = np.linalg.solve(
        design.T @ design + PENALTY * np.eye(len(codes)),
        design.T @ (grades - grades.mean()),
    )
    return [
        (*code, int(design[:, i].sum()), float(grades.mean() + effects[i]))
        for i, code in enumerate(codes)
    ]


def perturb_results(facts_df, condition):
    inverted_columns = {
        "grade_value": 20 - F.col("grade_value"),
        "is_passing": ~F.col("is_passing"),
    }
    return (
        facts_df.where(condition)
        .withColumns(inverted_columns)
        .union(facts_df.where(~F.expr(condition)))
    )


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_ability_and_difficulty_match_ridge_solution(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        estimates.ability_and_difficulty(spark, data_dir),
        reference_adjusted_grades(data_dir),
        TOLERANCE,
    )


def test_effects_converge_to_requested_tolerance(spark, odd_dir):
    effects = fit_effects(
        *read_tables(spark, odd_dir, "fact_grades", "dim_student"), tolerance=1e-10
    )
    expected = [
        (code, grade)
        for kind, code, _, grade in reference_adjusted_grades(odd_dir)
        if kind == "student"
    ]
    assert_same_rows(
        effects.students.select("student_code", F.col("effect") + effects.mean),
        expected,
    )


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_regression_matches_least_squares_and_is_null_when_rank_deficient(
    request, spark, folder
):
    data_dir = request.getfixturevalue(folder)
    query = """SELECT subject_area, list(grade),
        list([1, study_hours_per_week, gender = 'F', school_type = 'private', attempt_number > 1])
        FROM exams GROUP BY ALL"""
    expected = []
    for subject_area, grades, design in exams(data_dir, query):
        weights, _, rank, _ = np.linalg.lstsq(design, grades)
        rmse = float(np.sqrt(mean_squared_error(design @ weights, grades)))
        fits = [
            (float(weight), rmse) if rank == len(TERMS) else (None, None)
            for weight in weights
        ]
        expected += [
            (subject_area, term, len(grades), *fit)
            for term, fit in zip(TERMS, fits, strict=True)
        ]
    assert {row[-1] is None for row in expected} == {True, False}
    assert_same_rows(
        estimates.grade_regression(spark, data_dir), expected, tolerance=1e-7
    )


def test_pass_probabilities_outperform_pass_rate_and_prior_mean_baselines(
    spark, medium_dir
):
    query = f"""SELECT grade_id, exam_date < '{CUTOFF}' AS training,
        (SELECT coalesce(avg(grade), 10) FROM exams e
         WHERE e.student_code = f.student_code AND e.exam_date < f.exam_date),
        is_passing FROM exams f WHERE exam_type = 'final' AND attempt_number = 1"""
    finals = pd.DataFrame(
        exams(medium_dir, query),
        columns=["grade_id", "training", "earlier_mean", "passed"],
    )
    predicted = estimates.predict_final_pass(spark, medium_dir).toPandas()
    assert sorted(predicted.grade_id) == sorted(finals.grade_id[~finals.training])

    held_out = predicted.merge(finals)
    probabilities = held_out.pass_probability
    labels = held_out.passed
    assert mean_squared_error(probabilities, labels) < mean_squared_error(
        finals.passed[finals.training].mean(), labels
    )
    assert roc_auc(probabilities, labels) > roc_auc(held_out.earlier_mean, labels)


def test_pass_probabilities_have_no_same_day_leakage(spark, odd_dir):
    facts_df, *dimensions = read_tables(
        spark, odd_dir, "fact_grades", "dim_student", "dim_course", "dim_school"
    )
    original, perturbed = (
        values(
            predict_final_pass_probability(df, *dimensions, CUTOFF),
            "grade_id",
            "pass_probability",
        )
        for df in (facts_df, perturb_results(facts_df, "exam_date_sk = 20251231"))
    )
    assert all(0 <= probability <= 1 for _, probability in original)
    assert_same_rows(perturbed, original, tolerance=1e-6)


def test_course_forecasts_outperform_student_and_course_mean_baselines(
    spark, medium_dir
):
    query = f""", training AS (FROM exams WHERE exam_date < '{CUTOFF}')
        SELECT student_code, course_code, avg(grade),
               (SELECT avg(grade) FROM training t WHERE t.student_code = e.student_code),
               coalesce((SELECT avg(grade) FROM training t WHERE t.course_code = e.course_code),
                        (SELECT avg(grade) FROM training))
        FROM exams e SEMI JOIN training USING (student_code)
        GROUP BY student_code, course_code HAVING min(exam_date) >= '{CUTOFF}'"""
    expected = sorted(exams(medium_dir, query))
    forecasts = sorted(values(estimates.predict_course_grades(spark, medium_dir)))
    assert_same_rows([row[:3] for row in forecasts], [row[:3] for row in expected])

    _, _, actual, *baselines = zip(*expected, strict=True)
    predicted = [row[3] for row in forecasts]
    assert mean_squared_error(predicted, actual) < min(
        mean_squared_error(baseline, actual) for baseline in baselines
    )


def test_course_forecasts_have_no_post_cutoff_leakage(spark, odd_dir):
    facts_df, *dimensions = read_tables(
        spark, odd_dir, "fact_grades", "dim_student", "dim_course"
    )
    original, perturbed = (
        values(forecast_course_grades(df, *dimensions, CUTOFF).drop("actual_grade"))
        for df in (
            facts_df,
            perturb_results(facts_df, f"exam_date_sk >= {CUTOFF:%Y%m%d}"),
        )
    )
    assert original
    assert all(0 <= grade <= 20 for *_, grade in original)
    assert_same_rows(perturbed, original)


def test_segments_have_expected_features_and_compact_clusters(spark, medium_dir):
    query = """SELECT student_code, avg(grade), stddev_pop(grade), avg(CAST(attempt_number > 1 AS INT)),
        avg(study_hours_per_week) FROM exams GROUP BY ALL HAVING count(*) >= 3"""
    rows = estimates.student_segments(spark, medium_dir).collect()
    assert_same_rows([row[:-1] for row in rows], exams(medium_dir, query))

    points = np.array([[row[name] for name in FEATURES] for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    distances = np.array(
        [
            ((points - points[segments == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(5)
        ]
    )
    assert np.mean(distances.argmin(axis=0) == segments) >= 0.95
    assert np.choose(segments, distances).sum() <= 0.55 * (points**2).sum()


@pytest.mark.parametrize(
    ("grades", "segment_count"),
    [([12] * 6, 1), ([0, 20] * 3, 2), ([0, 0.1, 0.2, 1, 20] * 9, 5)],
)
def test_low_cardinality_input_gets_one_segment_per_distinct_point(
    spark, grades, segment_count
):
    facts = [
        fact(3 * key + exam, grade, student_sk=key)
        for key, grade in enumerate(grades)
        for exam in range(3)
    ]
    students_df = table(spark, "dim_student", map(version, range(len(grades))))
    assignments = set(
        values(
            segment_students(table(spark, "fact_grades", facts), students_df),
            "avg_grade",
            "segment",
        )
    )
    assert (
        len(assignments)
        == len({segment for _, segment in assignments})
        == segment_count
    )


def test_dropout_scores_exceed_auc_threshold(spark, medium_dir):
    scored = estimates.predict_dropout(spark, medium_dir).toPandas()
    assert [(len(scored),)] == query_duckdb(
        medium_dir, "SELECT count(*) FROM dim_student WHERE is_current"
    )
    assert roc_auc(scored.leave_probability, scored.has_left) > 0.75
    underage = scored[scored.age < SCHOOL_LEAVING_AGE]
    assert roc_auc(underage.dropout_risk, underage.has_left) > 0.75


def test_dropout_risk_outperforms_single_features_below_leaving_age(spark, large_dir):
    scored = estimates.predict_dropout(spark, large_dir).toPandas()
    underage = scored[scored.age < SCHOOL_LEAVING_AGE].fillna(0)
    features = underage.drop(
        columns=["student_code", "dropout_risk", "leave_probability", "has_left"]
    )
    feature_aucs = [
        roc_auc(underage[feature], underage.has_left) for feature in features
    ]
    assert roc_auc(underage.dropout_risk, underage.has_left) > max(
        *feature_aucs, 1 - min(feature_aucs)
    )


def test_outlier_date_does_not_affect_labels_and_unknown_age_has_nonzero_risk(spark):
    students = [
        *map(version, range(1, 9)),
        version(9, birth_date=PLACEHOLDER_BIRTH_DATE),
    ]
    lines = [student_line(f"P{key}", "2026-09-01") for key in range(1, 7)] + [
        student_line("P7", "2062-09-01")
    ]
    tables = {
        "fact_grades": [fact(1)],
        "dim_student": students,
        "student_feed": files(lines),
    }
    scored = sorted(
        predict_dropout_risk(
            *(table(spark, name, rows) for name, rows in tables.items())
        ).collect()
    )
    assert [student.has_left for student in scored] == [False] * 6 + [True] * 3
    assert scored[-1].age is None
    assert scored[-1].dropout_risk > 0


def test_every_student_gets_valid_dropout_risk_on_edge_case_data(spark, odd_dir):
    risks = dict(
        values(
            estimates.predict_dropout(spark, odd_dir), "student_code", "dropout_risk"
        )
    )
    assert {(code,) for code in risks} == set(
        query_duckdb(odd_dir, "SELECT student_code FROM dim_student")
    )
    assert all(0 <= risk <= 1 for risk in risks.values())
