"""Tests for the full load from a directory of CSV files, including restarts."""

from __future__ import annotations

import os
from itertools import count
from pathlib import Path

import pytest

from markbook.loading.full_load import LoadOptions, LoadStopped, bootstrap, load_all
from markbook.loading.loaders import StepReport
from markbook.sources.calendar import YearRange
from markbook.sources.deliveries import IncompleteDeliveryError
from tests.support.deliveries import write_csv, write_delivery
from tests.support.rows import (
    fact,
    populate_warehouse,
    grade_line,
    school,
    student_line,
    values,
    write_tables,
)

EXPECTED_REPORTS = [
    StepReport("dim_date", rows_offered=1096, rows_inserted=1096),
    StepReport("dim_school", files_loaded=1, rows_offered=2, rows_inserted=2),
    StepReport("dim_course", files_loaded=1, rows_offered=1, rows_inserted=1),
    StepReport(
        "dim_student", files_loaded=2, rows_offered=4, rows_inserted=3, rows_closed=1
    ),
    StepReport("fact_grades", files_loaded=4, rows_offered=8, rows_inserted=6),
]
EXPECTED_FACTS = [(1, 1, 8), (2, 3, 14), (3, 3, 15), (4, 3, 16), (5, 2, 18), (6, 2, 17)]


@pytest.fixture
def source(tmp_path):
    return write_delivery(tmp_path / "delivery [1]")


def stored_facts(warehouse):
    return sorted(
        values(warehouse.table("fact_grades"), "grade_id", "student_sk", "grade_value")
    )


def test_bootstrap_resets_warehouse_and_reload_is_idempotent(spark, warehouse, source):
    populate_warehouse(warehouse, dim_school=[school(9)], fact_grades=[fact(1)])
    assert bootstrap(spark, source, warehouse.root.location) == EXPECTED_REPORTS
    assert stored_facts(warehouse) == EXPECTED_FACTS
    assert sorted(values(warehouse.table("dim_school"), "school_sk")) == [1, 2]

    folders_before = {
        name: warehouse.snapshot().folders(name)
        for name in ("dim_date", "dim_student", "fact_grades")
    }
    reload_reports = load_all(spark, source, warehouse.root.location)
    assert [
        (report.rows_inserted, report.rows_closed) for report in reload_reports
    ] == [(0, 0)] * 5
    assert {
        name: warehouse.snapshot().folders(name) for name in folders_before
    } == folders_before
    assert warehouse.snapshot().marks == {}


def stop_at_second_grade_batch(spark, warehouse, source):
    batch_counter = count(1)
    options = LoadOptions(
        grade_batches=2,
        should_stop=lambda report: report.step == "fact_grades"
        and next(batch_counter) == 2,
    )
    with pytest.raises(LoadStopped):
        load_all(spark, source, warehouse.root.location, options)


def test_interrupted_load_hides_uncommitted_writes_and_resumes(
    spark, warehouse, source
):
    stop_at_second_grade_batch(spark, warehouse, source)
    assert stored_facts(warehouse) == EXPECTED_FACTS[:3]

    assert load_all(spark, source, warehouse.root.location) == EXPECTED_REPORTS
    assert stored_facts(warehouse) == EXPECTED_FACTS
    assert values(warehouse.table("load_log"), "rejection") == [None] * 8


def test_restart_does_not_replay_snapshots_after_files_are_touched_or_added(
    spark, warehouse, source
):
    write_csv(
        Path(source, "students_v3.csv"),
        [student_line("P2", "2025-06-01", city=city) for city in "BC"],
    )
    write_csv(Path(source, "grades", "week0.csv"), [grade_line(7, student_code="P3")])
    stop_at_second_grade_batch(spark, warehouse, source)
    for path in Path(source).rglob("*.csv"):
        os.utime(path, (1, 1))
    write_csv(Path(source, "students_v0.csv"), [student_line("P3")])

    *_, student_report, fact_report = load_all(spark, source, warehouse.root.location)
    assert student_report == StepReport(
        "dim_student", files_loaded=4, rows_offered=7, rows_inserted=6, rows_closed=3
    )
    assert fact_report == StepReport(
        "fact_grades", files_loaded=5, rows_offered=9, rows_inserted=7
    )
    assert [
        table.count() for table in warehouse.tables("dim_student", "fact_grades")
    ] == [6, 7]


def test_extending_calendar_loads_previously_dropped_grades(spark, warehouse, source):
    write_csv(
        Path(source, "grades", "week5.csv"), [grade_line(7, exam_date="2027-01-05")]
    )
    assert load_all(spark, source, warehouse.root.location)[-1].rows_inserted == 6
    reports = load_all(
        spark, source, warehouse.root.location, LoadOptions(YearRange(2024, 2027))
    )
    assert [report.rows_inserted for report in reports] == [365, 0, 0, 0, 1]
    assert [table.count() for table in warehouse.tables("dim_date", "fact_grades")] == [
        1461,
        7,
    ]


@pytest.mark.parametrize(
    "feed", ["school_feed", "course_feed", "grade_feed", "student_feed"]
)
def test_missing_or_ambiguous_feed_fails_before_reset(spark, warehouse, source, feed):
    feed_paths = {
        "school_feed": "schools.csv",
        "course_feed": "courses.csv",
        "grade_feed": "grades",
    }
    if feed in feed_paths:
        Path(source, feed_paths[feed]).rename(Path(source, "misnamed"))
    else:
        write_tables(Path(source), student_feed=[])
    manifest_before = warehouse.snapshot().manifest
    with pytest.raises(IncompleteDeliveryError, match=feed):
        bootstrap(spark, source, warehouse.root.location)
    assert warehouse.snapshot().manifest == manifest_before


def test_bootstrap_from_missing_directory_preserves_warehouse(
    spark, warehouse, tmp_path
):
    populate_warehouse(warehouse, fact_grades=[fact(1)])
    with pytest.raises(FileNotFoundError):
        bootstrap(spark, str(tmp_path / "mistyped"), warehouse.root.location)
    assert warehouse.table("fact_grades").count() == 1
