"""End-to-end CLI tests, from initial load to reporting."""

from __future__ import annotations

from datetime import date

import pytest

from markbook.cli import FAILURE, FINDINGS, SUCCESS, main
from markbook.plans.directory import JOBS
from tests.support.deliveries import write_csv, write_delivery
from tests.support.rows import (
    fact,
    files,
    populate_warehouse,
    grade_line,
    school_line,
    values,
    version,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_bootstrap_then_report_and_query(spark, warehouse, tmp_path, capsys):
    location = warehouse.root.location
    assert (
        main(["bootstrap", location, write_delivery(tmp_path / "delivery")]) == SUCCESS
    )
    assert capsys.readouterr().out.splitlines()[-1].split() == [
        "fact_grades",
        "4",
        "0",
        "8",
        "6",
        "0",
    ]
    initial_manifest = warehouse.snapshot().manifest

    assert (
        main(
            [
                "report",
                location,
                "v_avg_grade_by_school",
                "--output",
                str(tmp_path / "ranking"),
            ]
        )
        == SUCCESS
    )
    ranking = values(
        spark.read.parquet(str(tmp_path / "ranking")),
        "school_name",
        "avg_grade",
        "pass_rate_pct",
    )
    assert sorted(ranking) == [("Hill", 13.25, 75), ("Vale", 17.5, 100)]

    main(["sql", location, "SELECT full_name, avg_grade FROM warehouse.v_top_students"])
    assert "|First Last|15.0" in capsys.readouterr().out
    assert main(["audit", location]) == SUCCESS
    assert warehouse.snapshot().manifest == initial_manifest

    main(["publish", location])
    main(
        [
            "load-grades",
            location,
            write_csv(tmp_path / "more.csv", [grade_line(7, "19")]),
        ]
    )
    assert values(spark.table("warehouse.v_top_students"), "avg_grade") == [16]


def test_missing_warehouse_is_reported_and_not_created(tmp_path, capsys):
    assert main(["report", str(tmp_path / "mistyped"), "v_top_students"]) == FAILURE
    assert "holds no warehouse" in capsys.readouterr().err
    assert not (tmp_path / "mistyped").exists()


def test_rejected_file_is_listed_and_sets_exit_code(warehouse, tmp_path, capsys):
    path = write_csv(tmp_path / "charter.csv", [school_line(school_type="charter")])
    assert main(["load-schools", warehouse.root.location, path]) == FINDINGS
    main(["rejected", warehouse.root.location])
    [line] = [
        line for line in capsys.readouterr().out.splitlines() if "charter.csv" in line
    ]
    assert "illegal_value" in line


def test_audit_sets_exit_code_on_integrity_violations(warehouse):
    populate_warehouse(warehouse, fact_grades=[fact(1)])
    assert main(["audit", warehouse.root.location]) == FINDINGS


def test_calendar_compact_and_reset(warehouse):
    location = warehouse.root.location
    for year in ("2020", "2021"):
        main(["calendar", location, "--first-year", year, "--last-year", year])
    main(["compact", location, "dim_date"])
    assert (
        warehouse.table("dim_date").count(),
        len(warehouse.table("dim_date").inputFiles()),
    ) == (731, 1)
    main(["reset", location])
    assert warehouse.table("dim_date").isEmpty()


def test_command_preserves_active_session_config(spark, configure, warehouse):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    main(["reset", warehouse.root.location])
    assert spark.conf.get("spark.sql.session.timeZone") == "Asia/Kathmandu"


def test_calendar_rejects_out_of_range_year(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["calendar", str(tmp_path), "--first-year", "1899"])
    assert "between 1900 and 2100" in capsys.readouterr().err


def test_stream_ingests_available_files(warehouse, tmp_path):
    write_tables(tmp_path / "inbox" / "school_feed", school_feed=files([school_line()]))
    main(["stream", warehouse.root.location, "schools", str(tmp_path / "inbox")])
    assert values(warehouse.table("dim_school"), "school_code") == ["E1"]


@pytest.mark.parametrize("flags", [[], ["--multiline"]])
def test_watch_loads_each_csv_file_once(warehouse, tmp_path, flags):
    for name in ("first", "second"):
        write_csv(
            tmp_path / "inbox" / f"{name}.csv",
            [school_line(city="overwritten"), school_line(city=name)],
        )
        assert (
            main(
                [
                    "watch",
                    warehouse.root.location,
                    "schools",
                    str(tmp_path / "inbox"),
                    *flags,
                ]
            )
            == SUCCESS
        )
    assert values(warehouse.table("dim_school"), "city") == ["second"]
    assert values(warehouse.table("load_log"), "line_count") == [2, 2]


def test_job_reads_warehouse_and_modifies_only_a_copy(warehouse, capsys):
    move_date = date(2025, 2, 1)
    populate_warehouse(
        warehouse,
        dim_student=[
            version(1, until=move_date),
            version(2, move_date, student_code="P1"),
        ],
        fact_grades=[fact(77)],
    )
    for job, expected in {
        "report_monthly_trend": "March",
        "repoint_stale_facts": "|77 ",
    }.items():
        assert main(["run", job, warehouse.root.location]) == SUCCESS
        assert expected in capsys.readouterr().out
    assert values(warehouse.table("fact_grades"), "student_sk") == [1]


def test_jobs_are_listed_and_run_by_name(small_dir, capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    main(["run", "report_study_hours", small_dir])
    assert "6-10 h/wk" in capsys.readouterr().out
