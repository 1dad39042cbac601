"""Buffering for grades that arrive before their student is registered (early-arriving facts).

Pending grades never expire, so the state of a stream-stream join would grow without bound. They are
stored in a table instead, where they can also be queried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from markbook.schemas import GRADE_FEED, STUDENT_FEED, Columns
from markbook.scratch import materialize
from markbook.session import run_concurrently
from markbook.sources.feeds import well_formed_lines
from markbook.streaming.sink import WarehouseSink
from markbook.warehouse.store import Update

HELD_GRADES: Columns = {"line_id": "bigint", "file_id": "bigint", **GRADE_FEED.fields}
ANNOUNCED_STUDENTS: Columns = {"student_code": "string", "snapshot_date": "date"}


def start_pending_grades(
    sink: WarehouseSink, grade_lines: DataFrame, student_lines: DataFrame
) -> StreamingQuery:
    """Buffer grades of unregistered students in `waiting_grades` until they can move to `released_grades`.

    A grade is released once its student appears in a snapshot dated on or before the exam, regardless
    of whether the grade or the snapshot arrives first.
    """
    with sink.warehouse.update() as update:
        update.create("announced_students", ANNOUNCED_STUDENTS, staging=True)
        update.create("waiting_grades", HELD_GRADES, staging=True)
        update.create("released_grades", HELD_GRADES)
    combined_df = grade_lines.withColumn("is_grade", F.lit(True)).unionByName(
        student_lines.withColumn("is_grade", F.lit(False)), allowMissingColumns=True
    )
    return sink.start("pending_grades", combined_df, _process_pending_grades)


def _process_pending_grades(update: Update, batch: DataFrame) -> None:
    """Record each unregistered student's earliest snapshot date, then use it to release or buffer their grades.

    Only files that contain a released grade or a student whose snapshot date moved earlier are rewritten.
    """
    registered_df = update.table("dim_student").filter("is_current")
    unregistered_df = materialize(
        batch.join(registered_df, "student_code", "left_anti"), "unregistered"
    )
    snapshots_df = well_formed_lines(
        unregistered_df.filter("NOT is_grade"), STUDENT_FEED
    ).select(*ANNOUNCED_STUDENTS)
    grades_df = well_formed_lines(
        unregistered_df.filter("is_grade"), GRADE_FEED
    ).select(*HELD_GRADES)

    announced_df = update.table("announced_students").withColumnRenamed(
        "snapshot_date", "announced"
    )
    earliest_df = snapshots_df.groupBy("student_code").agg(
        F.min("snapshot_date").alias("snapshot_date")
    )
    changes_df = earliest_df.join(announced_df, "student_code", "left").filter(
        "announced IS NULL OR snapshot_date < announced"
    )
    changes_df = materialize(changes_df.drop("announced"), "announcements")
    update.upsert("announced_students", changes_df, "student_code")

    pending_df, announced_df = update.tables("waiting_grades", "announced_students")
    is_ready = F.coalesce(F.col("snapshot_date") <= F.col("exam_date"), F.lit(False))
    ready_df = pending_df.join(changes_df, "student_code").filter(is_ready)
    incoming_df = grades_df.join(announced_df, "student_code", "left")

    def update_pending() -> None:
        update.drop_keys("waiting_grades", ready_df, "line_id")
        update.append("waiting_grades", incoming_df.filter(~is_ready))

    run_concurrently(
        update.spark,
        [
            update_pending,
            lambda: update.append(
                "released_grades", ready_df.union(incoming_df.filter(is_ready))
            ),
        ],
    )
