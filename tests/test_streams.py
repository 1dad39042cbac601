"""Test streaming queries with restarts, replayed micro-batches and late-arriving data."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from markbook.plans.loads_sql import LOAD_SCHOOLS
from markbook.plans.streams import stream_school_upsert
from markbook.session import create_isolated_session
from markbook.streaming.directory import STREAMS
from markbook.streaming.replay import read_parquet_stream
from markbook.streaming.resends import RESEND_WINDOW
from markbook.streaming.sink import WarehouseSink
from markbook.warehouse.manifest import Manifest
from tests.support.compare import assert_same_rows, query_duckdb
from tests.support.rows import (
    PAST_TIMESTAMP,
    course,
    fact,
    files,
    populate_warehouse,
    grade_line,
    school_line,
    student_line,
    values,
    version,
    write_tables,
)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that writes input rows and runs the named stream until it has processed them."""
    delivery_ids = count()

    def run_stream(name, **tables):
        start_query, input_tables = STREAMS[name]
        for table in input_tables:
            write_tables(
                tmp_path / table / str(next(delivery_ids)),
                **({table: tables[table]} if table in tables else {}),
            )
        streams = [
            read_parquet_stream(spark, str(tmp_path / table), table)
            for table in input_tables
        ]
        start_query(WarehouseSink(warehouse), *streams).awaitTermination()

    return run_stream


@pytest.fixture(params=["before the commit", "after the commit"])
def deliver_and_crash(request, deliver, monkeypatch):
    """Like `deliver`, but fail the batch before Spark commits it to the checkpoint, so a restart replays it."""
    original_publish = Manifest.publish

    def publish_and_crash(manifest, root):
        is_micro_batch = bool(manifest.marks)
        if not is_micro_batch or request.param == "after the commit":
            original_publish(manifest, root)
        if is_micro_batch:
            raise OSError("power cut")

    def run_failing_stream(name, **tables):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Manifest, "publish", publish_and_crash)
            deliver(name, **tables)

    return run_failing_stream


def test_replayed_batch_creates_no_duplicate_versions(
    warehouse, deliver, deliver_and_crash
):
    deliver_and_crash(
        "students", student_feed=files([student_line(city="A"), student_line(city="B")])
    )
    deliver("students")
    assert sorted(values(warehouse.table("dim_student"), "student_sk", "city")) == [
        (1, "A"),
        (2, "B"),
    ]
    assert warehouse.table("load_log").count() == 1


def test_replayed_batch_is_counted_once_in_aggregation_state(
    warehouse, deliver, deliver_and_crash
):
    populate_warehouse(warehouse, dim_course=[course()])
    deliver_and_crash("subject_trend", fact_grades=[fact(1, 8)])
    deliver("subject_trend", fact_grades=[fact(2, 13)])
    assert values(warehouse.table("subject_trend")) == [
        ("Science", 2025, 3, 2, 10.5, 50)
    ]


def test_older_school_file_does_not_overwrite_newer_one(warehouse, deliver):
    deliver("schools", school_feed=files([school_line("E1", city="new")], first_id=5))
    deliver(
        "schools",
        school_feed=files(
            [school_line("E1", city="old"), school_line("E2", city="old")], first_id=4
        ),
    )
    assert sorted(values(warehouse.table("dim_school"), "school_sk", "city")) == [
        (1, "new"),
        (2, "old"),
    ]


def test_streaming_school_upsert_matches_batch_load_except_new_key_assignment(
    spark, odd_dir
):
    columns = ["school_code", "school_name", "school_type", "city", "region"]
    schools_df = stream_school_upsert(spark, odd_dir)
    expected = query_duckdb(
        odd_dir, LOAD_SCHOOLS, [*columns, "load_action = 'untouched'"]
    )
    assert_same_rows(
        schools_df.selectExpr(*columns, "source_line_id IS NULL"), expected
    )
    assert_same_rows(
        schools_df.select("school_sk"),
        query_duckdb(odd_dir, LOAD_SCHOOLS, ["school_sk"]),
    )
    stored_keys = query_duckdb(odd_dir, "SELECT school_code, school_sk FROM dim_school")
    assert set(stored_keys) < set(values(schools_df, "school_code", "school_sk"))


def test_late_line_updates_its_event_time_window(warehouse, deliver):
    def make_line(day, line_id, file_id):
        return {
            **grade_line(1),
            "line_id": line_id,
            "file_id": file_id,
            "received_at": PAST_TIMESTAMP + timedelta(day - 1),
        }

    for lines in (
        [make_line(1, 1, 1), make_line(2, 2, 2)],
        [make_line(9, 3, 3)],
        [make_line(1, 4, 1), make_line(1, 5, 4)],
    ):
        deliver("delivery_windows", grade_feed=lines)
    assert sorted(
        values(
            warehouse.table("delivery_windows"),
            "window_date",
            "line_count",
            "file_count",
        )
    ) == [
        (date(2024, 1, 1), 3, 2),
        (date(2024, 1, 2), 1, 1),
        (date(2024, 1, 9), 1, 1),
    ]


def test_grade_id_is_retained_for_full_resend_window_then_evicted(warehouse, deliver):
    window_end = PAST_TIMESTAMP + RESEND_WINDOW
    after_window = window_end + timedelta(microseconds=1)
    batches = [
        [
            grade_line(1),
            grade_line(2),
            grade_line(3),
            grade_line(4, received_at=window_end),
        ],
        [
            grade_line(1, "12.0", received_at=window_end),
            grade_line(2, received_at=after_window),
        ],
        [grade_line(2, "13", received_at=after_window)],
    ]
    for file_id, lines in enumerate(batches, 1):
        deliver("resent_grades", grade_feed=files(lines, first_id=file_id))
    resent = sorted(values(warehouse.table("resent_grades")))
    assert resent == [(2000, 1, 1000, False, False), (3000, 2, 2001, False, True)]
    assert sorted(values(warehouse.table("recent_deliveries"), "line_id")) == [
        1003,
        2000,
        2001,
        3000,
    ]


def test_outlier_timestamp_evicts_no_state_and_late_delivery_is_recorded(
    warehouse, deliver
):
    batches = [
        [grade_line(1), grade_line(2, received_at=PAST_TIMESTAMP + timedelta(2))],
        [grade_line(3, received_at=PAST_TIMESTAMP.replace(year=2262))],
        [
            grade_line(1, received_at=PAST_TIMESTAMP + timedelta(1)),
            grade_line(2, received_at=PAST_TIMESTAMP + timedelta(3)),
        ],
    ]
    for file_id, lines in enumerate(batches, 1):
        deliver("resent_grades", grade_feed=files(lines, first_id=file_id))
    resent = values(warehouse.table("resent_grades"), "line_id", "previous_line_id")
    assert sorted(resent) == [(3000, 1000), (3001, 1001)]
    assert values(warehouse.table("late_deliveries"), "line_id") == [3000]


def test_single_student_batch_rewrites_only_one_student_standing_file(
    warehouse, deliver, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    populate_warehouse(warehouse, dim_student=map(version, range(40)))
    deliver(
        "student_standing",
        fact_grades=[fact(key, 10, student_sk=key) for key in range(40)],
    )
    files_before = warehouse.snapshot().files("student_standing").keys()
    deliver("student_standing", fact_grades=[fact(99, 20, student_sk=7)])
    assert (
        len(files_before - warehouse.snapshot().files("student_standing").keys())
        == 1
        < len(files_before)
    )
    avg_grades = dict(
        values(warehouse.table("student_standing"), "student_code", "avg_grade")
    )
    assert avg_grades == {f"P{key}": 15 if key == 7 else 10 for key in range(40)}


def test_isolated_session_does_not_modify_shared_session(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    isolated_session = create_isolated_session(
        spark, {"spark.sql.shuffle.partitions": "3"}
    )
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (spark, isolated_session)
    ] == ["8", "3"]
    assert isolated_session.conf.get("spark.sql.session.timeZone") == "Asia/Kathmandu"


def test_pending_grade_is_released_once_regardless_of_arrival_order(warehouse, deliver):
    populate_warehouse(warehouse, dim_student=[version(1)])
    grades = [
        grade_line(grade_id, student_code=code)
        for grade_id, code in enumerate(["P1", "later", "too late"], 1)
    ]
    deliver(
        "pending_grades",
        grade_feed=files(grades),
        student_feed=files([student_line("earlier")]),
    )
    assert warehouse.table("released_grades").isEmpty()

    snapshots = [
        student_line("later", "2025-03-01"),
        student_line("later"),
        student_line("too late", "2025-03-02"),
    ]
    grades = [grade_line(4, student_code="earlier")]
    deliver(
        "pending_grades",
        grade_feed=files(grades, first_id=2),
        student_feed=files(snapshots, first_id=2),
    )
    assert sorted(values(warehouse.table("released_grades"), "grade_id")) == [2, 4]
    assert values(warehouse.table("waiting_grades"), "grade_id") == [3]


def test_stream_reprocesses_input_after_warehouse_reset(warehouse, deliver):
    deliver("schools", school_feed=files([school_line()]))
    warehouse.reset()
    deliver("schools")
    assert values(warehouse.table("dim_school"), "school_code") == ["E1"]
