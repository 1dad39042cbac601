"""Tests for loading the date, school and course dimensions."""

from __future__ import annotations

from pyspark.sql import functions as F

from markbook.loading.loaders import (
    StepReport,
    load_calendar,
    load_courses,
    load_schools,
    get_rejected_files,
)
from markbook.sources.calendar import YearRange
from markbook.sources.feeds import Delivery
from tests.support.rows import (
    PAST_TIMESTAMP,
    course_line,
    files,
    populate_warehouse,
    school,
    school_line,
    table,
    values,
)


def test_calendar_load_inserts_only_missing_dates(warehouse):
    with warehouse.update() as update:
        reports = [
            load_calendar(update, years)
            for years in (
                YearRange(),
                YearRange(),
                YearRange(2026, 2027),
                YearRange(2030, 2020),
            )
        ]
    assert [(report.rows_offered, report.rows_inserted) for report in reports] == [
        (1096, 1096),
        (1096, 0),
        (730, 365),
        (0, 0),
    ]
    assert warehouse.table("dim_date").count() == 1461


def test_school_upsert_preserves_surrogate_keys_and_timestamps_only_upserted_rows(
    spark, warehouse
):
    populate_warehouse(warehouse, dim_school=[school(1), school(2), school(7)])
    lines = files(
        [
            school_line("Z"),
            school_line("E1", school_name="First"),
            school_line("E2"),
            school_line("A"),
        ],
        [school_line("E1", school_name="Last"), school_line("Z", city="")],
        [
            school_line("E1", school_name="Never"),
            school_line("B", school_type="Public"),
        ],
        [school_line("C", region=None)],
    )
    with warehouse.update() as update:
        report = load_schools(update, Delivery(table(spark, "school_feed", lines)))

    assert report == StepReport(
        "dim_school", files_loaded=2, files_rejected=2, rows_offered=6, rows_inserted=2
    )
    schools_df = warehouse.table("dim_school").withColumn(
        "touched", F.col("updated_at") != F.lit(PAST_TIMESTAMP)
    )
    assert sorted(
        values(schools_df, "school_sk", "school_code", "school_name", "city", "touched")
    ) == [
        (1, "E1", "Last", "A", True),
        (2, "E2", "Hill", "A", True),
        (7, "E7", "Hill", "A", False),
        (8, "Z", "Hill", "", True),
        (9, "A", "Hill", "A", True),
    ]
    assert dict(values(get_rejected_files(warehouse), "file_id", "rejection")) == {
        3: "illegal_value",
        4: "malformed_line",
    }


def test_course_load_is_idempotent_except_for_updated_at(spark, warehouse):
    lines = files(
        [course_line("C1", credit_hours=" +04 "), course_line("c1")],
        [course_line(credit_hours="3.5")],
    )
    for expected_inserts in (2, 0):
        with warehouse.update() as update:
            report = load_courses(update, Delivery(table(spark, "course_feed", lines)))
        assert (report.files_rejected, report.rows_inserted) == (1, expected_inserts)
        course_rows = values(
            warehouse.table("dim_course"), "course_sk", "course_code", "credit_hours"
        )
        assert sorted(course_rows) == [(1, "C1", 4), (2, "c1", 3)]
