"""Tests for reading CSV deliveries and writing exports. All malformed text is synthetic."""

from __future__ import annotations

import gzip
from datetime import date
from pathlib import Path

import pytest

from markbook.loading.loaders import get_rejected_files
from markbook.plans.intake import read_student_csv
from markbook.plans.intake_sql import READ_STUDENT_CSV
from markbook.plans.upkeep import export_star_join, export_student_snapshot
from markbook.schemas import COURSE_FEED, STUDENT_FEED
from markbook.sources.csv_files import read_csv_delivery, read_lines
from markbook.sources.exports import (
    current_export_path,
    export_feed,
    new_edition,
    read_exported_feed,
)
from markbook.sources.feeds import well_formed_lines
from tests.support.compare import assert_same_rows, query_duckdb
from tests.support.odd_tables import TEXTS
from tests.support.rows import (
    course,
    fact,
    create_df,
    school,
    values,
    version,
    write_tables,
)


def test_columns_are_mapped_by_header_per_file(spark, tmp_path):
    header = "course_code,course_name,subject_area,credit_hours"
    contents = {
        "v1.csv": f'\ufeff{header}\r\n\r\nC1,"Say ""hi"", all",,3\r\nC2,short\r\n',
        "v2.csv": 'note,credit_hours,subject_area,course_name,course_code\nx, 4 ,Arts,12" vinyl,C3',
        "v10.csv": "course_code,Course_Name\nC4,Maths\n",
        "v11.csv": f"{header}\n",
    }
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())
    delivery = read_csv_delivery(spark, str(tmp_path), COURSE_FEED)

    files = [
        (file_id, Path(name).name, bad_header)
        for file_id, name, bad_header in sorted(values(delivery.files))
    ]
    assert files == [
        (1, "v1.csv", False),
        (2, "v2.csv", False),
        (3, "v10.csv", True),
        (4, "v11.csv", False),
    ]
    assert values(delivery.lines.orderBy("file_id", "line_id")) == [
        (3, 1, False, "C1", 'Say "hi", all', "", "3"),
        (4, 1, True, None, None, None, None),
        (2, 2, False, "C3", '12" vinyl', "Arts", " 4 "),
        (2, 3, False, "C4", None, None, None),
    ]


def test_line_numbers_are_preserved_across_input_splits(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    text = "".join(f"{number}\n" for number in range(1, 2001)).encode()
    (tmp_path / "a.csv").write_bytes(text)
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(text))
    expected = [
        (file_id, number, str(number))
        for file_id in (1, 2)
        for number in range(1, 2001)
    ]
    assert_same_rows(read_lines(spark, str(tmp_path)).drop("file_name"), expected)


def test_exported_text_round_trips_through_both_readers(spark, tmp_path):
    cities = [
        *TEXTS,
        '"',
        '""',
        "\\",
        '\\"',
        "#",
        "\t",
        "a\nb",
        "a\r\nb",
        "\r",
        "\n",
        "null",
    ]
    rows = [
        (city, city, "", "F", date(1, 1, 1), city, -1, city, date(2025, 9, 1))
        for city in cities
    ]
    export_feed(
        create_df(spark, rows, **STUDENT_FEED.fields), str(tmp_path), STUDENT_FEED
    )
    assert_same_rows(read_exported_feed(spark, str(tmp_path), STUDENT_FEED), rows)

    delivery = read_csv_delivery(
        spark, current_export_path(spark, str(tmp_path)), STUDENT_FEED, multiline=True
    )
    assert_same_rows(
        well_formed_lines(delivery.lines, STUDENT_FEED).select(*STUDENT_FEED.fields),
        rows,
    )


def test_snapshot_export_overwrites_previous_export(spark, odd_dir, tmp_path):
    assert not export_student_snapshot(spark, odd_dir, str(tmp_path)).isEmpty()
    assert export_student_snapshot(
        spark, odd_dir, str(tmp_path), day=date(2000, 1, 1)
    ).isEmpty()


def test_wide_export_is_idempotent_and_partitioned_by_academic_year(
    spark, odd_dir, tmp_path
):
    counts = [export_star_join(spark, odd_dir, str(tmp_path)).count() for _ in range(2)]
    counts += [
        spark.read.parquet(str(path)).count()
        for path in (tmp_path, tmp_path / "current")
    ]
    counts += [
        spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path)).count()
    ]
    assert [(count,) for count in counts] == 5 * query_duckdb(
        odd_dir, "SELECT count(*) FROM fact_grades"
    )
    partitions = sorted(tmp_path.glob("current/academic_year=*"))
    assert [path.name for path in partitions] == [
        f"academic_year={year}-{year + 1}" for year in (2023, 2024, 2025)
    ]
    assert (
        sum(spark.read.parquet(str(path)).count() for path in partitions) == counts[0]
    )


def test_wide_export_avoids_sort_regardless_of_session_config(
    spark, configure, tmp_path
):
    configure({"spark.sql.maxConcurrentOutputFileWriters": "0"})
    facts = [
        fact(grade_id, exam_date_sk=20240301 + grade_id % 3 * 10_000)
        for grade_id in range(9)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        fact_grades=facts,
        dim_student=[version(1)],
        dim_course=[course()],
        dim_school=[school()],
    )
    exported_df = export_star_join(spark, data_dir, str(tmp_path / "wide"))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort (" not in plan
    assert sorted(values(exported_df, "grade_id")) == list(range(9))
    assert (
        exported_df.sparkSession is spark
        and spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    )


def test_read_student_csv_logs_rejected_files(spark, odd_dir, warehouse):
    read_student_csv(spark, odd_dir, warehouse.root.location)
    statement = f"SELECT DISTINCT file_id FROM csv_lines ANTI JOIN ({READ_STUDENT_CSV}) USING (file_id)"
    unmatched_file_ids = {
        file_id
        for (file_id,) in query_duckdb(odd_dir, f"{statement} WHERE feed = 'students'")
    }
    assert (
        set()
        < set(values(get_rejected_files(warehouse), "file_id"))
        <= unmatched_file_ids
    )


def test_failed_export_keeps_previous_version_current(spark, tmp_path):
    with new_edition(spark, str(tmp_path)) as first_path:
        spark.range(1).write.parquet(first_path)
    with pytest.raises(OSError, match="disk full"), new_edition(
        spark, str(tmp_path)
    ) as second_path:
        spark.range(2).write.parquet(second_path)
        raise OSError("disk full")
    assert values(spark.read.parquet(current_export_path(spark, str(tmp_path)))) == [0]
