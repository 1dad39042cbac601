"""Tests for the analysis jobs on small inputs with hand-computed expected results."""

from __future__ import annotations

import math
from datetime import date
from itertools import combinations, product

import pytest

from markbook.operators.near_match import find_one_edit_pairs
from markbook.plans.directory import JOBS
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    fact,
    files,
    create_df,
    school,
    student_line,
    version,
    write_tables,
)

MOVE_DATE = date(2025, 2, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on a data directory containing only the given tables."""
    return lambda job, **tables: JOBS[job](spark, write_tables(tmp_path, **tables))


def test_retake_is_compared_with_latest_prior_attempt(run):
    students = [version(1, until=MOVE_DATE), version(2, MOVE_DATE, student_code="P1")]
    facts = [
        fact(1, 5, exam_date_sk=20250110),
        fact(2, 8, exam_date_sk=20250120),
        fact(3, 19, exam_date_sk=20250401),
        fact(4, 11.5, student_sk=2, attempt_number=2, exam_date_sk=20250219),
        fact(5, 9, attempt_number=2, exam_type="final"),
    ]
    expected = [
        (4, "P1", 2, 11.5, 2, 8.0, 30, 3.5, True),
        (5, "P1", 2, 9.0, None, None, None, None, None),
    ]
    assert_same_rows(
        run("retake_outcomes", dim_student=students, fact_grades=facts), expected
    )


def test_sitting_z_score_uses_other_first_attempts_in_course_as_baseline(run):
    outliers = [fact(grade_id, 18) for grade_id in range(4)]
    baseline = [
        fact(key, grade, school_sk=key) for key, grade in ((4, 8), (5, 10), (6, 12))
    ]
    result_df = run(
        "unusual_sittings",
        fact_grades=[*outliers, *baseline, fact(7, 0, attempt_number=2)],
    )
    assert_same_rows(
        result_df,
        [(1, 1, 20250301, "quiz", 4, 18.0, 10.0, (18 - 10) * math.sqrt(4) / 2)],
    )


def test_snapshot_turnover_counts_retained_new_returning_and_departed_students(run):
    snapshots = {
        "2026-01-01": "abb",
        "2026-02-01": "bc",
        "2026-03-01": "acd",
        "2026-4": "e",
    }
    lines = [
        student_line(code, day) for day, codes in snapshots.items() for code in codes
    ]
    expected = [
        (date(2026, 1, 1), None, 2, 0, 2, 0, 0),
        (date(2026, 2, 1), date(2026, 1, 1), 2, 1, 1, 0, 1),
        (date(2026, 3, 1), date(2026, 2, 1), 3, 1, 1, 1, 1),
    ]
    assert_same_rows(run("snapshot_turnover", student_feed=files(lines)), expected)


def test_cohort_size_includes_students_without_exams(run):
    students = [version(1), version(2), version(3), version(4, date(2024, 8, 31))]
    facts = [
        fact(1, 10),
        fact(2, 11),
        fact(3, 11, student_sk=2),
        fact(4, 7, exam_date_sk=20250901),
    ]
    expected = [
        ("2024-2025", "2024-2025", 3, 2, 66.7, 3, 10.67),
        ("2024-2025", "2025-2026", 3, 1, 33.3, 1, 7.0),
    ]
    assert_same_rows(
        run("cohort_progress", dim_student=students, fact_grades=facts), expected
    )


def test_monthly_headcount_counts_versions_valid_at_month_start(run):
    november = date(2026, 11, 1)
    december = date(2026, 12, 1)
    students = [
        version(1, date(2026, 10, 2), december, study_hours_per_week=-2),
        version(2, december, student_code="P1", city="B"),
        version(3, november, november),
        version(4, november, student_code="P3", gender="M", study_hours_per_week=1),
    ]
    expected = [
        (november, "A", 2, 1, -0.5),
        (december, "A", 1, 0, 1.0),
        (december, "B", 1, 1, 5.0),
    ]
    assert_same_rows(run("monthly_headcount", dim_student=students), expected)


def test_school_value_added_is_mean_regression_residual(run):
    grades = {1: (8, 10, 1), 2: (12, 14, 1), 3: (8, 7, 2), 4: (12, 13, 2)}
    facts = [
        fact(key, before, student_sk=key) for key, (before, _, _) in grades.items()
    ]
    facts += [
        fact(-key, after, student_sk=key, school_sk=school_sk, exam_date_sk=20251001)
        for key, (_, after, school_sk) in grades.items()
    ]
    dimensions = {
        "dim_student": map(version, grades),
        "dim_school": map(school, (1, 2)),
    }
    result_df = run("school_value_added", fact_grades=facts, **dimensions)
    assert_same_rows(
        result_df, [("E1", "2025-2026", 2, 1.0, 0.5), ("E2", "2025-2026", 2, -1.0, 0.5)]
    )


def test_quasi_identifiers_are_suppressed_until_group_has_five_records(run):
    overrides = (
        [{}] * 5
        + [{"city": city} for city in "VWXYZ"]
        + [{"parent_education": level} for level in "abcde"]
    )
    students = [
        version(key, **changes)
        for key, changes in enumerate([*overrides, {"gender": "M"}])
    ]
    facts = [fact(key, student_sk=key) for key in range(len(students))]
    anonymized = [("higher", "A", 0), ("higher", None, 1), (None, None, 2)]
    expected = [("F", 2008, *values, 1, 12.0) for values in anonymized] * 5
    assert_same_rows(
        run("export_research_extract", dim_student=students, fact_grades=facts),
        expected,
    )


def test_one_edit_pairs_are_unique_with_repeated_characters(spark):
    short_texts = [
        "".join(chars) for length in range(6) for chars in product("a😀", repeat=length)
    ]

    def is_one_edit_apart(left, right):
        if len(left) == len(right):
            return sum(a != b for a, b in zip(left, right, strict=True)) == 1
        return any(
            right[:index] + right[index + 1 :] == left for index in range(len(right))
        )

    expected = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(short_texts), 2)
        if is_one_edit_apart(left, right)
    ]
    texts = [
        *enumerate(short_texts),
        (100, "z" * 20_000),
        (101, "z" * 20_001),
        (102, "z" * 20_003),
    ]
    df = create_df(
        spark, [(*row, 0) for row in texts], id="int", text="string", group="int"
    )
    assert_same_rows(
        find_one_edit_pairs(df, "id", "text", ["group"]), [*expected, (100, 101)]
    )
