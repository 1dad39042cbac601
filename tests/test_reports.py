"""Test the business rules and sort order of the standard reports."""

from __future__ import annotations

from datetime import date
from itertools import count

import pytest

from markbook.analytics import standard_reports as reports
from tests.support.rows import TERM_START, course, fact, school, table, values, version

MOVE_DATE = date(2025, 2, 1)


@pytest.fixture
def run(spark):
    def run_report(report, **tables):
        return reports.run_report(
            report, **{name: table(spark, name, rows) for name, rows in tables.items()}
        )

    return run_report


def make_facts_by_key(key_col, grades_by_key):
    """Build one fact row per grade, from a mapping of `key_col` values to lists of grades."""
    ids = count()
    return [
        fact(next(ids), grade, **{key_col: key})
        for key, grades in grades_by_key.items()
        for grade in grades
    ]


def test_ranking_merges_schools_with_same_attributes_and_breaks_ties_by_name(run):
    schools = [
        school(1),
        school(2),
        school(3, school_name="Abbey"),
        school(4, school_name="Zenith"),
    ]
    facts = make_facts_by_key("school_sk", {1: [8], 2: [16], 3: [12], 4: [13]})
    ranking_df = run(reports.SCHOOL_RANKING, fact_grades=facts, dim_school=schools)
    assert values(
        ranking_df, "school_name", "exam_count", "avg_grade", "pass_rate_pct"
    ) == [
        ("Zenith", 1, 13, 100),
        ("Abbey", 1, 12, 100),
        ("Hill", 2, 12, 50),
    ]


def test_means_and_pass_rates_are_rounded_only_once(run):
    facts = make_facts_by_key(
        "school_sk", {1: [12.4] * 5629 + [12.3] * 6880, 2: [10] * 96 + [0] * 5}
    )
    ranking_df = run(
        reports.SCHOOL_RANKING,
        fact_grades=facts,
        dim_school=[school(1), school(2, city="B")],
    )
    assert values(ranking_df, "avg_grade", "pass_rate_pct") == [(12.34, 100), (9.5, 95)]


def test_stddev_is_null_for_one_exam_zero_for_equal_grades_and_rounds_half_up(run):
    # The standard deviation of the last course is exactly 0.025, a rounding tie.
    facts = make_facts_by_key(
        "course_sk", {1: [20], 2: [17.3] * 3, 3: [10, 14], 4: [0.1] + [0] * 15}
    )
    courses = [course(key, subject_area=str(key)) for key in range(1, 5)]
    stats_df = run(reports.SUBJECT_SPREAD, fact_grades=facts, dim_course=courses)
    assert values(stats_df, "stddev_grade") == [None, 0, 2.83, 0.03]


def test_top_students_breaks_tie_at_cutoff_by_lower_code(run):
    keys = range(10, 31)
    facts = make_facts_by_key(
        "student_sk", {key: [12] * 3 for key in keys} | {99: [13] * 3}
    )
    top_students_df = run(
        reports.TOP_STUDENTS, fact_grades=facts, dim_student=map(version, [*keys, 99])
    )
    assert values(top_students_df, "student_code") == [
        "P99",
        *(f"P{key}" for key in range(10, 29)),
    ]


def test_exams_on_closed_version_count_only_in_study_hours_report(run):
    tables = {
        "fact_grades": make_facts_by_key("student_sk", {1: [12] * 3, 2: [12] * 2}),
        "dim_student": [
            version(1, until=MOVE_DATE),
            version(2, MOVE_DATE, student_code="P1"),
        ],
    }
    assert run(reports.TOP_STUDENTS, **tables).isEmpty()
    assert values(run(reports.GENDER_GAP, **tables, dim_course=[course()])) == [
        ("Science", "F", 2, 12)
    ]
    assert values(run(reports.STUDY_HOURS, **tables), "exam_count") == [5]


def test_study_buckets_include_upper_bound_and_are_sorted(run):
    hours = [11, 10, 6, 5, 3, 2, -1]
    students = [version(key, study_hours_per_week=key) for key in hours]
    facts = make_facts_by_key("student_sk", {key: [12] for key in hours})
    buckets = values(
        run(reports.STUDY_HOURS, fact_grades=facts, dim_student=students),
        "study_bucket",
        "exam_count",
    )
    assert buckets == [
        ("0-2 h/wk", 2),
        ("3-5 h/wk", 2),
        ("6-10 h/wk", 2),
        ("10+ h/wk", 1),
    ]


def test_monthly_trend_is_chronological_and_omits_empty_months(run):
    facts = make_facts_by_key(
        "exam_date_sk", {20250201: [10], 20250228: [11], 20241231: [12], 20240430: [13]}
    )
    assert values(run(reports.MONTHLY_TREND, fact_grades=facts)) == [
        (2024, 4, "April", 1, 13),
        (2024, 12, "December", 1, 12),
        (2025, 2, "February", 2, 10.5),
    ]


def test_history_audit_counts_zero_length_versions_and_sorts_by_version_count_desc(run):
    students = [
        version(1, until=MOVE_DATE),
        version(2, until=MOVE_DATE),
        version(3),
        version(4, MOVE_DATE, student_code="P1"),
        version(5, MOVE_DATE, MOVE_DATE, student_code="P2"),
        version(6, MOVE_DATE, student_code="P2"),
    ]
    assert values(run(reports.HISTORY_AUDIT, dim_student=students)) == [
        ("P2", 3, TERM_START, "9999-12-31", True),
        ("P1", 2, TERM_START, "9999-12-31", True),
    ]
