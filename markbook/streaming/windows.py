"""Daily window aggregations over the stream of delivered grade lines.

Each micro-batch is aggregated by day, school and file, and the counts are stored in a table. This
gives an exact distinct file count without holding all of a school's file ids in one state row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from markbook.functions.dates import utc_date
from markbook.schemas import GRADE_FEED, Columns
from markbook.sources.feeds import cast_fields
from markbook.streaming.sink import WarehouseSink
from markbook.warehouse.store import Update

LATE_AFTER_DAYS = 30

DELIVERY_FILES: Columns = {
    "window_date": "date",
    "school_code": "string",
    "file_id": "bigint",
    "line_count": "bigint",
    "malformed_lines": "bigint",
    "late_lines": "bigint",
}
DELIVERY_WINDOWS: Columns = {
    "window_date": "date",
    "school_code": "string",
    "line_count": "bigint",
    "file_count": "bigint",
    "malformed_lines": "bigint",
    "late_lines": "bigint",
}


def start_delivery_windows(
    sink: WarehouseSink, grade_lines: DataFrame
) -> StreamingQuery:
    """Stream line, file, malformed and late counts per UTC day and school into `delivery_windows`.

    A window is visible as soon as its first line arrives and never closes, so late files are still counted.
    """
    with sink.warehouse.update() as update:
        update.create("delivery_files", DELIVERY_FILES, staging=True)
        update.create("delivery_windows", DELIVERY_WINDOWS)
    return sink.start("delivery_windows", grade_lines, _update_windows)


def _update_windows(update: Update, batch: DataFrame) -> None:
    """Append the batch's per-file counts, then recompute the windows in its date range."""
    window_date = F.col("window_date")
    metrics = update.append_and_measure(
        "delivery_files",
        _aggregate_by_file(batch),
        first=F.unix_date(F.min(window_date)),
        last=F.unix_date(F.max(window_date)),
    )
    if not metrics["row_count"]:
        return
    in_range = window_date.between(
        F.date_from_unix_date(F.lit(metrics["first"])),
        F.date_from_unix_date(F.lit(metrics["last"])),
    )
    line_counts = [
        F.sum(column).alias(column)
        for column in ("line_count", "malformed_lines", "late_lines")
    ]
    windows_df = (
        update.table("delivery_files")
        .filter(in_range)
        .groupBy("window_date", "school_code")
        .agg(F.count_distinct("file_id").alias("file_count"), *line_counts)
    )
    update.drop_rows("delivery_windows", in_range)
    update.append("delivery_windows", windows_df)


def _aggregate_by_file(lines_df: DataFrame) -> DataFrame:
    well_formed = F.col("well_formed")
    return (
        cast_fields(lines_df, GRADE_FEED)
        .withColumn("window_date", utc_date("received_at"))
        .groupBy("window_date", "school_code", "file_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(~well_formed).alias("malformed_lines"),
            F.count_if(
                well_formed & (F.datediff("window_date", "exam_date") > LATE_AFTER_DAYS)
            ).alias("late_lines"),
        )
    )
