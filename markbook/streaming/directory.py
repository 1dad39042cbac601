"""Registry of streaming jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery

from markbook.streaming.loads import (
    start_grade_load,
    start_school_load,
    start_student_load,
)
from markbook.streaming.pending import start_pending_grades
from markbook.streaming.resends import start_resend_watch
from markbook.streaming.results import start_student_standing, start_subject_trend
from markbook.streaming.windows import start_delivery_windows


class StreamingJob(NamedTuple):
    """A streaming job definition. `start` takes a sink and one input stream per entry in `tables`."""

    start: Callable[..., StreamingQuery]
    tables: tuple[str, ...]


STREAMS = {
    "schools": StreamingJob(start_school_load, ("school_feed",)),
    "students": StreamingJob(start_student_load, ("student_feed",)),
    "grades": StreamingJob(start_grade_load, ("grade_feed",)),
    "delivery_windows": StreamingJob(start_delivery_windows, ("grade_feed",)),
    "resent_grades": StreamingJob(start_resend_watch, ("grade_feed",)),
    "pending_grades": StreamingJob(
        start_pending_grades, ("grade_feed", "student_feed")
    ),
    "subject_trend": StreamingJob(start_subject_trend, ("fact_grades",)),
    "student_standing": StreamingJob(start_student_standing, ("fact_grades",)),
}
