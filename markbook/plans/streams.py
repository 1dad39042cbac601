"""Streaming jobs that replay the data directory into a sandbox warehouse.

Each replay runs as several batches, stopping and restarting from the checkpoint between them. The load
jobs accept an unused `location` for the warehouse, so its `load_log` can be checked for rejected files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.plans.inputs import read_input_table
from markbook.plans.sandbox import clone_tables, clone_star_schema
from markbook.plans.shapes import (
    format_facts,
    union_with_labels,
    format_student_versions,
)
from markbook.session import create_isolated_session
from markbook.streaming.loads import (
    start_grade_load,
    start_school_load,
    start_student_load,
)
from markbook.streaming.pending import start_pending_grades
from markbook.streaming.replay import Backlog, replay
from markbook.streaming.resends import start_resend_watch
from markbook.streaming.results import start_student_standing, start_subject_trend
from markbook.streaming.windows import start_delivery_windows

# The trend query's state is small on any cluster, and each state store adds a task and a file per micro-batch.
TREND_STATE_STORES = 8


def stream_load_grades(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Ingest grade files as they arrive, exactly once across restarts, and return the new facts."""
    warehouse = clone_star_schema(spark, data_dir, location)
    initial_snapshot = warehouse.snapshot()
    replay(
        start_grade_load,
        warehouse,
        _create_backlog(spark, data_dir, "grade_feed", F.col("file_id")),
    )
    return format_facts(
        warehouse.snapshot().appended_since(initial_snapshot, "fact_grades")
    )


def stream_student_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Apply student snapshot files as they arrive and return the full SCD Type 2 history."""
    warehouse = clone_tables(spark, data_dir, "dim_student", location=location)
    replay(
        start_student_load,
        warehouse,
        _create_backlog(spark, data_dir, "student_feed", F.col("file_id")),
    )
    return format_student_versions(warehouse.table("dim_student"))


def stream_school_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert school files that may arrive out of order and return each school with its source line ID."""
    warehouse = clone_tables(spark, data_dir, "dim_school", location=location)
    replay(
        start_school_load,
        warehouse,
        _create_backlog(spark, data_dir, "school_feed", F.hash("file_id")),
    )
    schools, origins = warehouse.tables("dim_school", "school_origins")
    source_lines = origins.selectExpr("school_code", "line_id AS source_line_id")
    return schools.drop("updated_at").join(source_lines, "school_code", "left")


def stream_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streaming facts by subject area and month and return the final table."""
    warehouse = clone_tables(spark, data_dir, "dim_course")
    stream_session = create_isolated_session(
        spark, {"spark.sql.shuffle.partitions": str(TREND_STATE_STORES)}
    )
    replay(
        start_subject_trend,
        warehouse,
        _create_backlog(stream_session, data_dir, "fact_grades", F.col("grade_id")),
    )
    return warehouse.table("subject_trend")


def stream_student_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each student's average grade and recent results as facts arrive and return the final standing."""
    warehouse = clone_tables(spark, data_dir, "dim_student")
    replay(
        start_student_standing,
        warehouse,
        _create_backlog(spark, data_dir, "fact_grades", F.col("grade_id")),
    )
    return warehouse.table("student_standing").drop("tenths", "recent")


def stream_delivery_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming grade lines per school in daily windows and return all windows."""
    warehouse = clone_tables(spark, data_dir)
    replay(
        start_delivery_windows,
        warehouse,
        _create_backlog(spark, data_dir, "grade_feed", F.unix_micros("received_at")),
    )
    return warehouse.table("delivery_windows")


def stream_resent_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect grade IDs that are resent within 30 days and return all resends."""
    warehouse = clone_tables(spark, data_dir)
    replay(
        start_resend_watch,
        warehouse,
        _create_backlog(spark, data_dir, "grade_feed", F.unix_micros("received_at")),
    )
    return warehouse.table("resent_grades")


def stream_pending_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer grades until their student snapshot arrives and return each buffered line as released or waiting."""
    warehouse = clone_tables(spark, data_dir, "dim_student")
    backlogs = [
        _create_backlog(spark, data_dir, table, F.col("file_id"))
        for table in ("grade_feed", "student_feed")
    ]
    replay(start_pending_grades, warehouse, *backlogs)
    released_df, waiting_df = warehouse.tables("released_grades", "waiting_grades")
    buffered_df = union_with_labels(
        "status", {"released": released_df, "waiting": waiting_df}
    )
    return buffered_df.select("line_id", "student_code", "exam_date", "status")


def _create_backlog(
    spark: SparkSession, data_dir: str, table: str, position: Column
) -> Backlog:
    return Backlog(read_input_table(spark, data_dir, table), table, position)
