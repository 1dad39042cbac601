"""Readers for a data folder with one Parquet file or directory per table, named `<table>.parquet`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from markbook.schemas import (
    COURSE_FEED,
    GRADE_FEED,
    SCHOOL_FEED,
    STAR_SCHEMA,
    STUDENT_FEED,
    Columns,
    Feed,
    to_ddl,
)


def _raw_schema(feed: Feed, **extra_columns: str) -> Columns:
    return {
        "line_id": "bigint",
        "file_id": "bigint",
        **extra_columns,
        **dict.fromkeys(feed.fields, "string"),
    }


TABLE_SCHEMAS: Mapping[str, Columns] = {
    **STAR_SCHEMA,
    "school_feed": _raw_schema(SCHOOL_FEED),
    "course_feed": _raw_schema(COURSE_FEED),
    "student_feed": _raw_schema(STUDENT_FEED),
    "grade_feed": _raw_schema(GRADE_FEED, received_at="timestamp"),
    "csv_lines": {
        "line_id": "bigint",
        "file_id": "bigint",
        "feed": "string",
        "line": "string",
    },
    "staged_students": STAR_SCHEMA["dim_student"],
    "staged_grades": STAR_SCHEMA["fact_grades"],
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, resolving columns by name."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def empty_table(spark: SparkSession, schema: Columns) -> DataFrame:
    """Create an empty DataFrame with `schema`. `limit(0)` lets the optimizer eliminate joins against it."""
    return spark.createDataFrame([], to_ddl(schema)).limit(0)
