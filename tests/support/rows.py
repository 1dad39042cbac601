"""Row and table builders for tests. Callers override the relevant fields; the rest get default values."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from markbook.functions.dates import OPEN_END_DATE
from markbook.schemas import Columns
from markbook.sources.tables import TABLE_SCHEMAS, table_path
from markbook.warehouse.store import Warehouse

Row = dict[str, Any]

PAST_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)
TERM_START = date(2024, 9, 1)

_ARROW_TYPES = {
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(4,1)": pa.decimal128(4, 1),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def to_arrow_table(columns: Columns, rows: Iterable[Row | tuple]) -> pa.Table:
    """Build an Arrow table with the given schema from dicts or from tuples in column order."""
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def create_df(
    spark: SparkSession, rows: Iterable[Row | tuple], **columns: str
) -> DataFrame:
    """Create a DataFrame with the given column types."""
    return spark.createDataFrame(to_arrow_table(columns, rows))


def table(spark: SparkSession, name: str, rows: Iterable[Row]) -> DataFrame:
    """Create a DataFrame with the schema of the named table."""
    return create_df(spark, rows, **TABLE_SCHEMAS[name])


def write_tables(data_dir: Path, **tables: Iterable[Row]) -> str:
    """Write the tables to `data_dir` as Parquet and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            to_arrow_table(TABLE_SCHEMAS[name], rows), table_path(str(data_dir), name)
        )
    return str(data_dir)


def populate_warehouse(warehouse: Warehouse, **tables: Iterable[Row]) -> None:
    """Append rows to the given warehouse tables."""
    with warehouse.update() as update:
        for name, rows in tables.items():
            update.append(name, table(warehouse.spark, name, rows).coalesce(1))


def values(rows: DataFrame, *columns: str) -> list[Any]:
    """Collect rows in DataFrame order as tuples, or as scalars for a single column."""
    collected = (rows.select(*columns) if columns else rows).collect()
    return [tuple(row) if len(row) > 1 else row[0] for row in collected]


def files(*contents: Iterable[Row], first_id: int = 1) -> list[Row]:
    """Flatten the lines of each file into feed rows with sequential file and line IDs."""
    line_ids = count(first_id * 1000)
    return [
        {
            "file_id": file_id,
            "line_id": next(line_ids),
            "received_at": PAST_TIMESTAMP,
            **line,
        }
        for file_id, lines in enumerate(contents, first_id)
        for line in lines
    ]


def school_line(code: str | None = "E1", **changes: Any) -> Row:
    return {
        "school_code": code,
        "school_name": "Hill",
        "school_type": "public",
        "city": "A",
        "region": "R",
        **changes,
    }


def course_line(code: str | None = "C1", **changes: Any) -> Row:
    return {
        "course_code": code,
        "course_name": "Maths",
        "subject_area": "Science",
        "credit_hours": "3",
        **changes,
    }


def student_line(
    code: str | None = "P1", day: str | None = "2025-02-01", **changes: Any
) -> Row:
    return {
        "student_code": code,
        "first_name": "First",
        "last_name": "Last",
        "gender": "F",
        "birth_date": "2008-05-17",
        "city": "A",
        "study_hours_per_week": "5",
        "parent_education": "higher",
        "snapshot_date": day,
        **changes,
    }


def grade_line(identifier: int | str, grade: str | None = "12", **changes: Any) -> Row:
    return {
        "grade_id": str(identifier),
        "student_code": "P1",
        "course_code": "C1",
        "school_code": "E1",
        "exam_date": "2025-03-01",
        "exam_type": "quiz",
        "grade_value": grade,
        "attempt_number": "1",
        **changes,
    }


def school(key: int = 1, **changes: Any) -> Row:
    return {
        **school_line(f"E{key}"),
        "school_sk": key,
        "updated_at": PAST_TIMESTAMP,
        **changes,
    }


def course(key: int = 1, **changes: Any) -> Row:
    return {
        **course_line(f"C{key}"),
        "course_sk": key,
        "credit_hours": 3,
        "updated_at": PAST_TIMESTAMP,
        **changes,
    }


def version(
    key: int = 1,
    since: date | None = TERM_START,
    until: date | None = OPEN_END_DATE,
    **changes: Any,
) -> Row:
    return {
        **student_line(f"P{key}"),
        "student_sk": key,
        "birth_date": date(2008, 5, 17),
        "study_hours_per_week": 5,
        "valid_from": since,
        "valid_to": until,
        "is_current": until == OPEN_END_DATE,
        **changes,
    }


def fact(identifier: int | None, grade: float = 12, **changes: Any) -> Row:
    return {
        "grade_id": identifier,
        "student_sk": 1,
        "course_sk": 1,
        "school_sk": 1,
        "exam_date_sk": 20250301,
        "exam_type": "quiz",
        "grade_value": Decimal(f"{grade:.1f}"),
        "grade_letter": "C" if grade >= 10 else "F",
        "is_passing": grade >= 10,
        "attempt_number": 1,
        "loaded_at": PAST_TIMESTAMP,
        **changes,
    }
