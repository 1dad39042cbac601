"""Tests for appending grade files to the fact table."""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from markbook.analytics.star import control_totals
from markbook.loading.grades import new_facts
from markbook.loading.loaders import (
    StepReport,
    read_dimensions,
    load_calendar,
    load_grades,
    load_students,
    get_rejected_files,
    find_unprocessed_files,
)
from markbook.loading.lookups import Dimensions
from markbook.operators.keys import absent_rows
from markbook.schemas import GRADE_FEED
from markbook.sources.feeds import Delivery
from tests.support.rows import (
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


@pytest.fixture
def star(warehouse):
    """Return a warehouse with one school, one course and one student with three versions, the second of zero duration."""
    history = [
        version(1, until=MOVE_DATE),
        version(2, MOVE_DATE, MOVE_DATE, student_code="P1"),
        version(3, MOVE_DATE, student_code="P1"),
    ]
    populate_warehouse(
        warehouse, dim_school=[school()], dim_course=[course()], dim_student=history
    )
    with warehouse.update() as update:
        load_calendar(update)
    return warehouse


def load(warehouse, lines):
    with warehouse.update() as update:
        return load_grades(
            update, Delivery(table(warehouse.spark, "grade_feed", lines))
        )


def test_grades_join_student_version_as_of_exam_date_or_are_dropped(star):
    exam_dates = [
        "2024-08-31",
        "2024-09-01",
        "2025-01-31",
        "2025-02-01",
        "2026-12-31",
        "2027-01-01",
    ]
    unmatched_lines = [
        grade_line(9, **{field: "?"})
        for field in ("student_code", "course_code", "school_code")
    ]
    report = load(
        star,
        files(
            [
                grade_line(grade_id, exam_date=day)
                for grade_id, day in enumerate(exam_dates)
            ],
            unmatched_lines,
        ),
    )
    assert report == StepReport(
        "fact_grades", files_loaded=2, rows_offered=9, rows_inserted=4
    )
    student_sk_by_date = dict(
        values(star.table("fact_grades"), "exam_date_sk", "student_sk")
    )
    assert student_sk_by_date == {20240901: 1, 20250131: 1, 20250201: 3, 20261231: 3}


def test_invalid_line_rejects_only_its_own_file(star):
    populate_warehouse(star, fact_grades=[fact(99)])
    edge_case_lines = [
        grade_line(50, "20.04"),
        grade_line(51, "25", course_code="unknown"),
        grade_line(52, "20.05"),
        grade_line(53, "1e9"),
        grade_line(99, attempt_number="0"),
        grade_line(54, "NaN", course_code="unknown"),
        grade_line(55, exam_date="2025-1"),
    ]
    load(
        star,
        files(
            *(
                [grade_line(grade_id), line]
                for grade_id, line in enumerate(edge_case_lines, 1)
            )
        ),
    )
    assert sorted(values(star.table("fact_grades"), "grade_id")) == [1, 2, 50, 99]
    assert dict(values(get_rejected_files(star), "file_id", "rejection")) == {
        **dict.fromkeys([3, 4, 5], "illegal_value"),
        **dict.fromkeys([6, 7], "malformed_line"),
    }


def test_deduplication_keeps_first_resolved_line_from_accepted_files(spark, star):
    lines = files(
        [grade_line(7, "1"), grade_line(8, exam_type="oral")],
        [
            grade_line(7, "2", school_code="unknown"),
            grade_line("007", "3"),
            grade_line(7, "4"),
        ],
        [grade_line(7, "5")],
    )
    with star.update() as update:
        load_grades(
            update,
            Delivery(table(spark, "grade_feed", reversed(lines))),
            keep_origins=True,
        )
    facts_df = star.table("fact_grades").filter(F.col("loaded_at") == F.lit(update.now))
    assert values(facts_df, "grade_id", "grade_value") == [(7, Decimal(3))]
    assert values(star.table("grade_origins"), "grade_id", "file_id", "line_id") == [
        (7, 2, lines[3]["line_id"])
    ]


@pytest.mark.parametrize(
    "max_broadcast_ids", [1, 2], ids=["large delivery", "small delivery"]
)
def test_reload_inserts_dropped_grades_and_preserves_existing_facts(
    spark, star, monkeypatch, max_broadcast_ids
):
    monkeypatch.setattr("markbook.loading.grades.MAX_BROADCAST_IDS", max_broadcast_ids)
    lines = files([grade_line(1), grade_line(2, student_code="P9")])
    assert load(star, lines).rows_inserted == 1
    facts_before = star.table("fact_grades").collect()
    with star.update() as update:
        snapshot = files([student_line(day="2025-02-15", city="B"), student_line("P9")])
        load_students(update, Delivery(table(spark, "student_feed", snapshot)))
    assert [load(star, lines).rows_inserted for _ in range(2)] == [1, 0]
    assert star.table("fact_grades").filter("grade_id = 1").collect() == facts_before


def test_large_delivery_skips_dimension_lookup_for_existing_ids(star, monkeypatch):
    monkeypatch.setattr("markbook.loading.grades.MAX_BROADCAST_IDS", 10)
    populate_warehouse(
        star, fact_grades=[fact(grade_id) for grade_id in range(-100, 100)]
    )
    with patch.object(
        Dimensions, "resolve", autospec=True, side_effect=Dimensions.resolve
    ) as resolve_spy:
        report = load(
            star, files([grade_line(grade_id) for grade_id in range(-100, 103)])
        )
    lookup_inputs = [
        lines_df
        for (_, lines_df, how), _ in resolve_spy.call_args_list
        if how == "inner"
    ]
    assert sorted(
        grade_id
        for lines_df in lookup_inputs
        for grade_id in values(lines_df, "grade_id")
    ) == [100, 101, 102]
    assert report.rows_inserted == 3


@pytest.mark.parametrize("max_blocks", [1, 100])
def test_id_prefilter_does_not_change_new_facts(star, monkeypatch, max_blocks):
    rng = random.Random(5)
    ids = [
        *range(-1500, 1500),
        -(2**63),
        2**63 - 1,
        2**63 - 2,
        *(rng.getrandbits(60) for _ in range(50)),
    ]
    populate_warehouse(
        star, fact_grades=[fact(grade_id) for grade_id in rng.sample(ids, 800)]
    )
    incoming_ids = [
        *rng.sample(ids, 2000),
        *rng.choices(ids, k=300),
        *ids[3000:3003],
        *[7] * 5,
    ]
    lines = [
        grade_line(
            grade_id, str(rng.randrange(20)), student_code=rng.choice(["P1", "?"])
        )
        for grade_id in incoming_ids
    ]
    delivery = Delivery(
        table(
            star.spark,
            "grade_feed",
            files(lines[::2], [*lines[:99], grade_line("x")], lines[1::2]),
        )
    )
    arguments = star.table("fact_grades"), read_dimensions(star.snapshot()), delivery
    expected = sorted(new_facts(*arguments).rows.collect())
    monkeypatch.setattr("markbook.loading.grades.MAX_BROADCAST_IDS", 10)
    monkeypatch.setattr("markbook.operators.id_screen.MAX_BLOCKS", max_blocks)
    assert sorted(new_facts(*arguments).rows.collect()) == expected != []


def test_large_delivery_sorts_only_duplicate_ids(star, monkeypatch):
    monkeypatch.setattr("markbook.loading.grades.MAX_BROADCAST_IDS", 2)
    with patch(
        "markbook.loading.grades.absent_rows", wraps=absent_rows
    ) as absent_rows_spy:
        report = load(
            star,
            files(
                [grade_line(grade_id, "8") for grade_id in range(200)],
                [grade_line(70, "9")],
            ),
        )
    assert values(absent_rows_spy.call_args.args[0], "grade_id") == [70, 70]
    assert (
        report.rows_inserted,
        set(values(star.table("fact_grades"), "grade_value")),
    ) == (200, {8})


def test_restart_skips_processed_files_without_shuffle(star, configure, capsys):
    lines = files(*([grade_line(grade_id)] for grade_id in range(1, 5)))
    load(star, [lines[0], lines[2]])
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    unprocessed = find_unprocessed_files(
        star.table("load_log"),
        Delivery(table(star.spark, "grade_feed", lines)),
        GRADE_FEED,
    )
    unprocessed.lines.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert sorted(values(unprocessed.lines, "grade_id")) == ["2", "4"]


def test_control_totals_distinguish_adjacent_ids_from_duplicates(star):
    ids = [-65, -1, 0, 0, 63, 63, 63, 64, 2**63 - 1]
    populate_warehouse(star, fact_grades=[fact(grade_id) for grade_id in ids])
    totals_df = control_totals(*star.tables("fact_grades", "dim_student", "dim_school"))
    assert values(totals_df, "fact_count", "distinct_grade_ids") == [
        (len(ids), len(set(ids)))
    ]
