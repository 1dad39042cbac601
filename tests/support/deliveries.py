"""A small delivery of CSV files. The people in it are made up."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from pathlib import Path

from tests.support.rows import Row, course_line, grade_line, school_line, student_line


def write_csv(path: Path, rows: Sequence[Row]) -> str:
    """Write a CSV file with a header row and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, rows[0])
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def write_delivery(directory: Path) -> str:
    """Write two schools, one course, two snapshots of two students (one changes city) and six grades in four files."""
    write_csv(
        directory / "schools.csv",
        [school_line("E1"), school_line("E2", school_name="Vale")],
    )
    write_csv(directory / "courses.csv", [course_line()])
    write_csv(
        directory / "students_v1.csv",
        [student_line(code, "2024-09-01") for code in ("P1", "P2")],
    )
    write_csv(
        directory / "students_v2.csv",
        [student_line("P1", city="B"), student_line("P2")],
    )
    grade_files = [
        [grade_line(1, "8", exam_date="2024-10-01"), grade_line(2, "14")],
        [grade_line(3, "15"), grade_line(2, "0")],
        [grade_line(4, "16"), grade_line(5, "18", student_code="P2", school_code="E2")],
        [grade_line(6, "17", student_code="P2", school_code="E2"), grade_line(1, "0")],
    ]
    for week, rows in enumerate(grade_files, 1):
        write_csv(directory / "grades" / f"week{week}.csv", rows)
    return str(directory)
