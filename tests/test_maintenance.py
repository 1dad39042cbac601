"""Tests for the warehouse state after running and rerunning maintenance jobs."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path

import pytest

from markbook.loading.loaders import load_calendar, load_grades
from markbook.maintenance.backfill import backfill_history
from markbook.maintenance.merging import merge_duplicates
from markbook.maintenance.migrations import MIGRATIONS, Migration, migrate
from markbook.maintenance.quarantine import promote_staged, quarantine_unresolved
from markbook.maintenance.repairs import merge_corrections, rekey_stale_facts
from markbook.maintenance.retention import purge_expired
from markbook.maintenance.summary import rebuild_summary, refresh_summary
from markbook.sources.calendar import YearRange
from markbook.sources.feeds import Delivery
from markbook.sources.tables import TABLE_SCHEMAS
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    PAST_TIMESTAMP,
    TERM_START,
    course,
    fact,
    files,
    populate_warehouse,
    grade_line,
    school,
    student_line,
    table,
    values,
    version,
)

MOVE_DATE = date(2025, 2, 1)
MOVED_STUDENT = [
    version(1, until=MOVE_DATE),
    version(2, MOVE_DATE, student_code="P1", city="B"),
]


def assert_facts(warehouse, expected):
    assert_same_rows(
        warehouse.table("fact_grades"),
        table(warehouse.spark, "fact_grades", expected).collect(),
    )


def test_staged_facts_are_promoted_once_and_rejects_are_quarantined(spark, warehouse):
    populate_warehouse(
        warehouse,
        dim_school=[school()],
        dim_course=[course()],
        dim_student=[version()],
        fact_grades=[fact(1)],
    )
    rows = [
        fact(1),
        fact(2, 15),
        fact(2, 11),
        fact(2, 11),
        fact(3, course_sk=9),
        fact(4, 21),
        fact(None),
    ]
    with warehouse.update() as update:
        load_calendar(update)
        promote_staged(update, table(spark, "staged_grades", rows))
    assert sorted(values(warehouse.table("quarantined_facts"), "outcome")) == [
        "already_stored",
        "duplicate",
        "duplicate",
        "illegal_value",
        "null_value",
        "unknown_key",
    ]
    with warehouse.update() as update:
        assert "inserted" not in values(
            promote_staged(update, table(spark, "staged_grades", rows)), "outcome"
        )
    assert_facts(warehouse, [fact(1), fact(2, 11)])


def test_unresolved_lines_are_quarantined_with_raw_values(spark, warehouse):
    with warehouse.update() as update:
        quarantine_unresolved(
            update, table(spark, "grade_feed", files([grade_line(" 007", "1e1")]))
        )
    assert values(
        warehouse.table("quarantined_lines"),
        "grade_id",
        "grade_value",
        "unknown_student",
    ) == [(" 007", "1e1", True)]


def test_stale_facts_are_rekeyed_when_a_version_covers_exam_date(warehouse):
    uncovered_fact = fact(2, exam_date_sk=20240101)
    valid_fact = fact(3, exam_date_sk=20250131)
    populate_warehouse(
        warehouse,
        dim_student=MOVED_STUDENT,
        fact_grades=[fact(1), uncovered_fact, valid_fact],
    )
    for expected_keys in ({1: 2, 2: None}, {2: None}):
        with warehouse.update() as update:
            assert (
                dict(values(rekey_stale_facts(update), "grade_id", "new_student_sk"))
                == expected_keys
            )
        assert_facts(warehouse, [fact(1, student_sk=2), uncovered_fact, valid_fact])


def test_corrections_update_only_grade_value_letter_and_pass_flag(spark, warehouse):
    populate_warehouse(warehouse, fact_grades=[fact(1), fact(2), fact(3)])
    lines = [
        grade_line(3, "18"),
        grade_line(3, "9.96", exam_type="final"),
        grade_line(3, "25"),
    ]
    lines += [grade_line(2), grade_line(4)]
    for expected_ids in ([3], []):
        with warehouse.update() as update:
            assert (
                values(
                    merge_corrections(update, table(spark, "grade_feed", files(lines))),
                    "grade_id",
                )
                == expected_ids
            )
        assert_facts(
            warehouse,
            [fact(1), fact(2), fact(3, 10, grade_letter="F", is_passing=False)],
        )


def test_backfill_applies_late_arriving_snapshot_in_date_order(spark, warehouse):
    populate_warehouse(warehouse, dim_student=MOVED_STUDENT)
    with warehouse.update() as update:
        backfill_history(
            update,
            table(
                spark, "student_feed", files([student_line(day="2024-12-01", city="B")])
            ),
        )
    backfilled_rows = sorted(
        values(
            warehouse.table("backfilled_students"), "city", "valid_from", "is_current"
        )
    )
    assert backfilled_rows == [("A", TERM_START, False), ("B", date(2024, 12, 1), True)]
    assert sorted(values(warehouse.table("dim_student"), "valid_from")) == [
        TERM_START,
        MOVE_DATE,
    ]


def test_summary_counts_each_fact_once_across_refreshes(warehouse):
    def refresh(before=None):
        with warehouse.update() as update:
            return refresh_summary(update, before)

    cutoff = PAST_TIMESTAMP + timedelta(microseconds=1)
    populate_warehouse(
        warehouse, fact_grades=[fact(1, 10), fact(2, 11, loaded_at=cutoff)]
    )
    assert [refresh(before=cutoff), refresh(), refresh(), refresh(before=cutoff)] == [
        1,
        1,
        0,
        0,
    ]
    populate_warehouse(
        warehouse,
        fact_grades=[fact(3, 12, loaded_at=cutoff + timedelta(microseconds=1))],
    )
    assert refresh() == 1
    assert values(
        warehouse.table("school_summary"), "exam_count", "tenths", "added_exams"
    ) == [(3, 330, 1)]
    with warehouse.update() as update:
        assert rebuild_summary(update) == 3
    assert values(warehouse.table("school_summary"), "exam_count", "tenths") == [
        (3, 330)
    ]


def test_summary_reflects_backdated_appends_and_corrections(spark, warehouse):
    def refresh_and_read_summary():
        with warehouse.update() as update:
            return refresh_summary(update), *values(
                update.table("school_summary"), "exam_count", "tenths"
            )

    populate_warehouse(
        warehouse, fact_grades=[fact(1, 10, loaded_at=PAST_TIMESTAMP + timedelta(9))]
    )
    assert refresh_and_read_summary() == (1, (1, 100))
    populate_warehouse(warehouse, fact_grades=[fact(2, 11)])
    assert refresh_and_read_summary() == (1, (2, 210))
    with warehouse.update() as update:
        merge_corrections(
            update, table(spark, "grade_feed", files([grade_line(1, "18")]))
        )
    assert refresh_and_read_summary() == (2, (2, 290))


def test_refresh_after_append_reads_only_new_facts(warehouse):
    populate_warehouse(warehouse, fact_grades=[fact(1)])
    with warehouse.update() as update:
        refresh_summary(update)
    (old_file,) = warehouse.snapshot().files("fact_grades")
    # Deliberately corrupted for the test: reading this file would now fail.
    Path(old_file).write_text("unreadable")
    populate_warehouse(warehouse, fact_grades=[fact(2)])
    with warehouse.update() as update:
        assert refresh_summary(update) == 1


def test_duplicate_students_are_merged_once_and_facts_are_rekeyed(warehouse):
    other_students = [
        version(3, first_name="Firs"),
        version(4, first_name=" FIRST"),
        version(5, first_name="Other"),
    ]
    facts = [
        fact(1, student_sk=3),
        fact(2, student_sk=3, exam_date_sk=20240101),
        fact(3),
        fact(4, student_sk=5),
    ]
    populate_warehouse(
        warehouse, dim_student=MOVED_STUDENT + other_students, fact_grades=facts
    )
    for expected_report in (
        [(1, "P3", 3, "P1", 2, True), (2, "P3", 3, "P1", 1, False)],
        [],
    ):
        with warehouse.update() as update:
            assert sorted(values(merge_duplicates(update))) == expected_report
    assert dict(values(warehouse.table("fact_grades"), "grade_id", "student_sk")) == {
        1: 2,
        2: 1,
        3: 1,
        4: 5,
    }
    assert sorted(values(warehouse.table("dim_student"), "student_sk")) == [1, 2, 5]
    assert dict(
        values(warehouse.table("retired_codes"), "student_code", "master_code")
    ) == {"P3": "P1", "P4": "P1"}


def test_purges_only_inactive_students_missing_from_feed(spark, warehouse):
    old_date = date(2023, 1, 1)
    with warehouse.update() as update:
        update.create("grade_feed", TABLE_SCHEMAS["grade_feed"])
    populate_warehouse(
        warehouse,
        dim_student=[
            version(1, old_date, old_date),
            version(2, old_date, student_code="P1"),
            *(version(n, old_date) for n in (3, 4)),
        ],
        fact_grades=[
            fact(1, exam_date_sk=20240831),
            fact(2, student_sk=3, exam_date_sk=20240901),
        ],
        grade_feed=files(
            [grade_line(5, student_code=code) for code in ("P1", "P1", "p1", None)]
        ),
    )
    malformed_feed_df = table(
        spark, "student_feed", files([student_line("P4", day=None), student_line(None)])
    )
    for expected_report in ([("P1", date(2024, 8, 31), 2, 1, 0, 2)], []):
        with warehouse.update() as update:
            assert (
                values(purge_expired(update, malformed_feed_df, TERM_START))
                == expected_report
            )
    assert [
        df.count()
        for df in warehouse.tables("dim_student", "fact_grades", "grade_feed")
    ] == [2, 1, 2]


def test_migrations_resume_after_failure_and_later_loads_use_new_schema(
    spark, warehouse
):
    populate_warehouse(
        warehouse,
        dim_school=[school()],
        dim_course=[course()],
        dim_student=[version()],
        fact_grades=[fact(1)],
    )
    warehouse.register("school")
    with pytest.raises(ZeroDivisionError):
        migrate(warehouse, [MIGRATIONS[0], Migration("fails", lambda update: 1 / 0)])
    assert [migrate(warehouse), migrate(warehouse)] == [[MIGRATIONS[1].description], []]
    assert sorted(values(warehouse.table("schema_history"), "version")) == [1, 2]
    assert values(warehouse.table("dim_term")) == [
        (20242, "2024-2025", 2, date(2025, 1, 1), date(2025, 3, 31))
    ]

    with warehouse.update() as update:
        load_calendar(update, YearRange(2025, 2025))
        load_grades(
            update,
            Delivery(
                table(
                    spark, "grade_feed", files([grade_line(2, exam_date="2025-09-01")])
                )
            ),
        )
    assert dict(values(spark.table("school.fact_grades"), "grade_id", "term_sk")) == {
        1: 20242,
        2: 20251,
    }
    assert sorted(values(warehouse.table("dim_term"), "term_sk")) == [
        20242,
        20243,
        20251,
    ]
