"""Test loading snapshot files into the SCD Type 2 student dimension."""

from __future__ import annotations

import copy
from datetime import date, timedelta
from random import Random

import pytest

from markbook.functions.dates import OPEN_END_DATE
from markbook.loading.loaders import load_students, get_rejected_files
from markbook.operators import type2
from markbook.operators.ordered import BLOCK_BITS
from markbook.quality.constraints import history_gaps, validate_student_history
from markbook.sources.feeds import Delivery
from tests.support.rows import (
    TERM_START,
    files,
    populate_warehouse,
    student_line,
    table,
    values,
    version,
)

FEBRUARY = date(2025, 2, 1)
MARCH = date(2025, 3, 1)


def load(warehouse, lines):
    with warehouse.update() as update:
        return load_students(
            update, Delivery(table(warehouse.spark, "student_feed", lines))
        )


def get_student_histories(warehouse, *columns):
    history_by_code = {}
    for code, *row in values(
        warehouse.table("dim_student").orderBy("student_sk"), "student_code", *columns
    ):
        history_by_code.setdefault(code, []).append(tuple(row))
    return history_by_code


def test_only_tracked_column_changes_create_versions(warehouse):
    codes = [
        "moves",
        "renamed",
        "moves twice in a day",
        "moves back",
        "old news",
        "absent",
    ]
    populate_warehouse(
        warehouse,
        dim_student=[
            version(key, student_code=code) for key, code in enumerate(codes, 1)
        ],
    )
    first_file = [
        student_line("moves", city="B", last_name="Married"),
        student_line(
            "renamed", last_name="Married", gender="X", study_hours_per_week=" 05"
        ),
        student_line("moves twice in a day", city="B"),
        student_line("moves twice in a day", city="C"),
        student_line("moves back", city="B"),
        student_line("old news", "2024-08-01"),
        student_line("new"),
    ]
    report = load(
        warehouse, files(first_file, [student_line("moves back", "2025-03-01")])
    )

    assert (report.files_rejected, report.rows_inserted, report.rows_closed) == (
        0,
        6,
        5,
    )
    unchanged = ("A", "Last", TERM_START, OPEN_END_DATE)
    closed = ("A", "Last", TERM_START, FEBRUARY)
    assert get_student_histories(
        warehouse, "city", "last_name", "valid_from", "valid_to"
    ) == {
        "moves": [closed, ("B", "Married", FEBRUARY, OPEN_END_DATE)],
        "renamed": [unchanged],
        "moves twice in a day": [
            closed,
            ("B", "Last", FEBRUARY, FEBRUARY),
            ("C", "Last", FEBRUARY, OPEN_END_DATE),
        ],
        "moves back": [
            closed,
            ("B", "Last", FEBRUARY, MARCH),
            ("A", "Last", MARCH, OPEN_END_DATE),
        ],
        "old news": [unchanged],
        "absent": [unchanged],
        "new": [("A", "Last", FEBRUARY, OPEN_END_DATE)],
    }
    assert sorted(values(warehouse.table("dim_student"), "student_sk")) == list(
        range(1, 13)
    )


def test_file_validation_depends_on_which_earlier_files_were_accepted(warehouse):
    populate_warehouse(warehouse, dim_student=[version(1)])
    lines = files(
        [student_line(day="2025-06-01", city="B"), student_line("P2", gender="X")],
        [student_line(day="2025-03-01", city="C")],
        [student_line(day="2025-02-01", city="D")],
        [student_line(day="2025-01-01", city="D")],
        [student_line(day="2025-01-01", city="C")],
        [student_line(day="2025-07-01", city="E", study_hours_per_week="5.0")],
    )
    load(warehouse, lines)
    log_cols = ("rejection", "bad_line_id", "versions_inserted", "versions_closed")
    assert values(warehouse.table("load_log").orderBy("file_id"), *log_cols) == [
        ("illegal_gender", 1001, 0, 0),
        (None, None, 1, 1),
        ("backdated_change", 1003, 0, 0),
        ("backdated_change", 1004, 0, 0),
        (None, None, 0, 0),
        ("malformed_line", 1006, 0, 0),
    ]
    assert get_student_histories(warehouse, "city", "valid_from") == {
        "P1": [("A", TERM_START), ("C", MARCH)]
    }


def test_load_log_records_first_violation_and_closed_version_count_per_file(warehouse):
    populate_warehouse(warehouse, dim_student=[version(1)])
    backdated = student_line(day="2024-01-01", city="B")
    invalid = student_line("P2", gender="X")
    accepted = [
        student_line(city="B"),
        student_line(city="C"),
        student_line("P2"),
        student_line("P2"),
    ]
    load(
        warehouse,
        files(
            [invalid, backdated],
            [backdated | {"gender": "X"}],
            [invalid, student_line(None)],
            accepted,
        ),
    )
    log_cols = (
        "line_count",
        "rejection",
        "bad_line_id",
        "versions_inserted",
        "versions_closed",
    )
    assert values(warehouse.table("load_log").orderBy("file_id"), *log_cols) == [
        (2, "illegal_gender", 1000, 0, 0),
        (1, "backdated_change", 1002, 0, 0),
        (2, "malformed_line", 1004, 0, 0),
        (4, None, None, 3, 2),
    ]


def test_closed_versions_are_written_once_and_noop_load_rewrites_no_files(
    spark, warehouse
):
    def get_file_paths(condition):
        return set(
            values(
                warehouse.table("dim_student").filter(condition), "_metadata.file_path"
            )
        )

    load(
        warehouse,
        files([student_line(city="A"), student_line("P2"), student_line(city="B")]),
    )
    closed_version_files = get_file_paths("NOT is_current")
    load(warehouse, files([student_line(city="C")]))
    assert closed_version_files < get_file_paths("NOT is_current")
    all_files = get_file_paths("true")
    load(warehouse, files([student_line(city="C")]))
    assert get_file_paths("true") == all_files


def test_replay_passes_process_only_incoming_or_affected_codes(warehouse, monkeypatch):
    original_replay = type2._replay
    codes_per_pass = []

    def replay_spy(candidates_df, *args):
        codes_per_pass.append(set(values(candidates_df, "student_code")))
        return original_replay(candidates_df, *args)

    monkeypatch.setattr(type2, "_replay", replay_spy)
    populate_warehouse(warehouse, dim_student=map(version, range(1, 6)))
    load(
        warehouse,
        files(
            [student_line("P1", city="B")], [student_line("P2", "2020-01-01", city="B")]
        ),
    )
    assert codes_per_pass == [{"P1", "P2"}, {"P2"}]


def random_files(seed):
    """Generate snapshot files skewed toward one student, with some backdated lines."""
    rng = Random(seed)

    def make_line(base_date):
        day = base_date - timedelta(rng.randint(1, 12) if rng.random() < 0.12 else 0)
        gender = "X" if rng.random() < 0.03 else "F"
        code = rng.choice(["P1"] * 4 + ["P2", "P3"])
        return student_line(code, str(day), city=rng.choice("AAB"), gender=gender)

    return [
        [make_line(TERM_START + timedelta(10 * file_index + i)) for i in range(10)]
        for file_index in range(14)
    ]


def reference_student_load(history, file_contents):
    """Reference implementation: apply each file to a copy of the history and keep the copy if the file is valid."""
    rejected_file_ids = []
    for file_id, lines in enumerate(file_contents, 1):
        staged, is_valid = copy.deepcopy(history), True
        for line in lines:
            versions, day = staged.setdefault(
                line["student_code"], []
            ), date.fromisoformat(line["snapshot_date"])
            if [city for city, _ in versions[-1:]] != [line["city"]]:
                is_valid &= line["gender"] != "X" and all(
                    valid_from <= day for _, valid_from in versions
                )
                versions.append((line["city"], day))
        if is_valid:
            history = staged
        else:
            rejected_file_ids.append(file_id)
    return history, rejected_file_ids


@pytest.mark.parametrize(
    ("seed", "block_lines", "files_per_load"),
    [(1, 1, 14), (2, 3, 14), (3, 4, 5), (4, 99, 14)],
)
def test_load_matches_sequential_reference_for_any_block_and_batch_size(
    warehouse, seed, block_lines, files_per_load
):
    file_contents = random_files(seed)
    lines = [
        line | {"line_id": (line["line_id"] << BLOCK_BITS) // block_lines}
        for line in files(*file_contents)
    ]
    populate_warehouse(warehouse, dim_student=[version(1)])
    for first_file_id in range(1, len(file_contents) + 1, files_per_load):
        load(
            warehouse,
            [
                line
                for line in lines
                if first_file_id <= line["file_id"] < first_file_id + files_per_load
            ],
        )

    expected_history, rejected_file_ids = reference_student_load(
        {"P1": [("A", TERM_START)]}, file_contents
    )
    assert 0 < len(rejected_file_ids) < len(file_contents)
    assert sorted(values(get_rejected_files(warehouse), "file_id")) == rejected_file_ids
    assert get_student_histories(warehouse, "city", "valid_from") == expected_history
    validate_student_history(warehouse.table("dim_student"))
    assert history_gaps(warehouse.table("dim_student")).isEmpty()
