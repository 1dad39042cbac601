"""Test that the data quality checks detect injected violations."""

from __future__ import annotations

from datetime import date

import pytest

from markbook.analytics.duplicates import find_duplicate_groups, find_duplicate_pairs
from markbook.loading.lookups import Dimensions
from markbook.quality.audit import audit_star
from markbook.quality.constraints import (
    IntegrityError,
    validate_student_history,
    validity_violations,
)
from markbook.sources.calendar import calendar
from tests.support.rows import course, fact, school, table, values, version


def january_version(key, start_day, end_day):
    return version(
        key, date(2025, 1, start_day), date(2025, 1, end_day), student_code="P1"
    )


def test_audit_counts_each_injected_violation(spark):
    facts = [
        fact(1),
        fact(1, 20.1),
        fact(2, school_sk=9, exam_type="oral"),
        fact(None, exam_date_sk=20250230),
    ]
    dimensions = Dimensions(
        calendar(spark),
        table(spark, "dim_school", [school(1), school(2, school_code="E1")]),
        table(spark, "dim_course", [course()]),
        table(
            spark,
            "dim_student",
            [version(1), version(2, student_code="P1", gender="f")],
        ),
    )
    failed_checks_df = audit_star(
        table(spark, "fact_grades", facts), dimensions
    ).filter("NOT passed")
    assert sorted(values(failed_checks_df, "table_name", "rule", "violations")) == [
        ("dim_school", "unique school_code", 1),
        ("dim_student", "legal gender", 1),
        ("dim_student", "no overlapping versions", 1),
        ("dim_student", "one current version", 1),
        ("fact_grades", "known exam_date_sk", 1),
        ("fact_grades", "known school_sk", 1),
        ("fact_grades", "legal exam_type", 1),
        ("fact_grades", "legal grade_value", 1),
        ("fact_grades", "no nulls", 1),
        ("fact_grades", "unique grade_id", 1),
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_nested_versions_overlap_but_adjacent_and_zero_length_versions_do_not(
    spark, partitions
):
    ranges = {1: (1, 20), 2: (2, 4), 3: (6, 8), 4: (9, 9), 5: (20, 25), 6: (15, 10)}
    versions = [january_version(key, *days) for key, days in ranges.items()] + [
        january_version(5, 20, 25)
    ] * 2
    violations_df = validity_violations(
        table(spark, "staged_students", versions).repartition(partitions)
    )
    assert sorted(values(violations_df, "student_sk", "problem")) == [
        *((key, "overlap") for key in (2, 3, 5, 5)),
        (6, "reversed"),
    ]


def test_history_without_current_version_fails_validation(spark):
    with pytest.raises(IntegrityError, match="'P1': 0 current versions"):
        validate_student_history(
            table(spark, "dim_student", [january_version(1, 1, 20)])
        )


def test_many_duplicate_names_are_paired_once_and_form_one_group(spark):
    long_name = "n" * 90
    names = [long_name] * 300 + [long_name + "n", long_name + "nn", "other"]
    students_df = table(
        spark,
        "dim_student",
        [version(key, first_name=name) for key, name in enumerate(names)],
    )
    pairs = values(
        find_duplicate_pairs(students_df), "code_a", "code_b", "name_distance"
    )
    distances = [distance for *_, distance in pairs]
    assert len(set(pairs)) == len(pairs)
    assert (distances.count(0), distances.count(1)) == (300 * 299 // 2, 301)
    assert (
        values(find_duplicate_groups(students_df), "master_code", "group_size")
        == [("P0", 302)] * 302
    )
