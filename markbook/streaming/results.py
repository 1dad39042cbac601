"""Streaming aggregates over facts arriving in any order. There is no watermark, so late facts are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from markbook.functions.dates import key_to_date, key_to_month, key_to_year
from markbook.functions.measures import (
    avg_grade,
    grade_tenths,
    summary_metrics,
    rounded_ratio,
)
from markbook.operators.ordered import top_per_key
from markbook.operators.totals import merge_totals, aggregate_totals, with_student_code
from markbook.schemas import Columns
from markbook.scratch import materialize
from markbook.streaming.sink import WarehouseSink
from markbook.warehouse.store import Update

RECENT_EXAMS = 5

SUBJECT_TREND: Columns = {
    "subject_area": "string",
    "year": "smallint",
    "month": "smallint",
    "exam_count": "bigint",
    "avg_grade": "double",
    "pass_rate_pct": "double",
}
# `tenths` and `recent` hold the aggregation state that later batches are merged into.
STUDENT_STANDING: Columns = {
    "student_code": "string",
    "exam_count": "bigint",
    "avg_grade": "double",
    "last_exam_date": "date",
    "recent_avg": "double",
    "recent_fails": "int",
    "tenths": "bigint",
    "recent": "array<struct<exam_date_sk: int, grade_id: bigint, tenths: bigint, is_passing: boolean>>",
}


def start_subject_trend(sink: WarehouseSink, facts: DataFrame) -> StreamingQuery:
    """Start a query that maintains `subject_trend`.

    Spark keeps a few integers of state per course and month, with one state store per shuffle partition
    of the `facts` session. Use `create_isolated_session` with few partitions to reduce per-batch overhead.
    """
    with sink.warehouse.update() as update:
        update.create("subject_trend", SUBJECT_TREND)
    year = key_to_year("exam_date_sk").alias("year")
    month = key_to_month("exam_date_sk").alias("month")
    return sink.start(
        "subject_trend",
        aggregate_totals(facts, "course_sk", year, month),
        _write_subject_trend,
        "complete",
    )


def start_student_standing(sink: WarehouseSink, facts: DataFrame) -> StreamingQuery:
    """Start a query that maintains `student_standing`: each student's overall average and last-five-exam metrics."""
    with sink.warehouse.update() as update:
        update.create("student_standing", STUDENT_STANDING)
    return sink.start("student_standing", facts, _merge_standing)


def _write_subject_trend(update: Update, course_months: DataFrame) -> None:
    """Roll up the running totals by each course's current subject area and overwrite `subject_trend`."""
    trend_df = merge_totals(
        course_months.join(update.table("dim_course"), "course_sk"),
        "subject_area",
        "year",
        "month",
    )
    update.replace("subject_trend", trend_df.select("*", *summary_metrics()))


def _merge_standing(update: Update, facts: DataFrame) -> None:
    """Upsert the standing of each student in the batch, merging at most five stored and five new recent exams."""
    standing_df, students_df = update.tables("student_standing", "dim_student")
    newest_first = [F.desc("exam_date_sk"), F.desc("grade_id")]
    exam = F.struct(
        "exam_date_sk", "grade_id", grade_tenths().alias("tenths"), "is_passing"
    )
    new_totals_df = with_student_code(
        aggregate_totals(facts, "student_sk"), students_df
    )
    new_exams_df = top_per_key(
        with_student_code(facts, students_df),
        ["student_code"],
        newest_first,
        RECENT_EXAMS,
        "age",
    )
    merged_df = (
        standing_df.join(new_totals_df, "student_code", "left_semi")
        .unionByName(
            new_totals_df.select("student_code", "exam_count", "tenths"),
            allowMissingColumns=True,
        )
        .unionByName(
            new_exams_df.select("student_code", F.array(exam).alias("recent")),
            allowMissingColumns=True,
        )
        .groupBy("student_code")
        .agg(
            F.sum("exam_count").alias("exam_count"),
            F.sum("tenths").alias("tenths"),
            F.slice(
                F.sort_array(F.flatten(F.collect_list("recent")), asc=False),
                1,
                RECENT_EXAMS,
            ).alias("recent"),
        )
    )
    changes_df = materialize(_with_measures(merged_df), "standing-changes")
    update.upsert(
        "student_standing",
        changes_df,
        "student_code",
        lambda df: df.repartition("student_code"),
    )


def _with_measures(standing_df: DataFrame) -> DataFrame:
    recent_tenths = F.aggregate(
        "recent.tenths", F.lit(0).cast("bigint"), lambda total, tenths: total + tenths
    )
    return standing_df.withColumns(
        {
            "avg_grade": avg_grade(),
            "last_exam_date": key_to_date(F.col("recent.exam_date_sk")[0]),
            "recent_avg": rounded_ratio(recent_tenths, F.array_size("recent") * 10, 2),
            "recent_fails": F.array_size(F.array_remove("recent.is_passing", True)),
        }
    )
