"""Streaming loaders. Micro-batches contain complete files; invalid files are logged without stopping the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from markbook.loading.dimensions import validate_school_files
from markbook.loading.loaders import (
    LOADERS,
    load_grades,
    load_students,
    log_validation_results,
)
from markbook.operators.joins import splittable_join
from markbook.operators.ordered import last_per_key
from markbook.operators.type1 import upsert
from markbook.schemas import LOAD_ORDER, SCHOOL_FEED, Columns, Feed
from markbook.session import run_concurrently
from markbook.sources.csv_files import parse_csv_fields, add_file_metadata, number_lines
from markbook.sources.feeds import Delivery
from markbook.streaming.sink import WarehouseSink
from markbook.warehouse.store import Update

SCHOOL_LINEAGE: Columns = {
    "school_code": "string",
    "file_id": "bigint",
    "line_id": "bigint",
}


def start_csv_load(
    sink: WarehouseSink, feed: Feed, input_dir: str, multiline: bool = False
) -> StreamingQuery:
    """Load each new CSV file in `input_dir` once. Files must be fully written before they are moved there."""

    def load_batch(update: Update, text_df: DataFrame) -> None:
        LOADERS[feed.label](update, parse_csv_fields(number_lines(text_df), feed))

    scan_df = sink.warehouse.spark.readStream.text(input_dir, wholetext=multiline)
    return sink.start(
        f"{feed.label}_csv", add_file_metadata(scan_df, multiline), load_batch
    )


def start_grade_load(sink: WarehouseSink, grade_lines: DataFrame) -> StreamingQuery:
    """Append grade files to `fact_grades`, deduplicating against the table however late a duplicate arrives."""
    return sink.start(
        "grades",
        grade_lines,
        lambda update, batch: load_grades(update, Delivery(batch)),
    )


def start_student_load(sink: WarehouseSink, student_lines: DataFrame) -> StreamingQuery:
    """Apply snapshot files to `dim_student` in arrival order."""
    return sink.start(
        "students",
        student_lines,
        lambda update, batch: load_students(update, Delivery(batch)),
    )


def start_school_load(sink: WarehouseSink, school_lines: DataFrame) -> StreamingQuery:
    """Upsert school files into `dim_school`. Files may arrive out of order.

    `school_origins` tracks the source file and line of each school's values, so that an older file
    never overwrites a newer one.
    """
    with sink.warehouse.update() as update:
        update.create("school_origins", SCHOOL_LINEAGE, staging=True)
    return sink.start("schools", school_lines, _upsert_newer_schools)


def _upsert_newer_schools(update: Update, batch: DataFrame) -> None:
    valid_df, validation_df = validate_school_files(Delivery(batch), update.now)
    schools_df, lineage_df = update.tables("dim_school", "school_origins")
    position = F.struct(*LOAD_ORDER)
    stored_position = F.col("origin")
    joined_df = splittable_join(
        valid_df,
        lineage_df.select("school_code", position.alias("origin")),
        ["school_code"],
        "left",
    )
    newer_df = joined_df.filter(stored_position.isNull() | (stored_position < position))
    new_lineage_df = last_per_key(
        lineage_df.union(valid_df.select(*SCHOOL_LINEAGE)), ["school_code"], LOAD_ORDER
    )
    write_jobs = [
        lambda: update.replace(
            "dim_school",
            upsert(schools_df, newer_df, "school_code", "school_sk", LOAD_ORDER),
        ),
        lambda: update.replace("school_origins", new_lineage_df),
        lambda: log_validation_results(update, SCHOOL_FEED, validation_df),
    ]
    run_concurrently(update.spark, write_jobs)
