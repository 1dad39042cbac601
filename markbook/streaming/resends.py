"""Detection of grade ids that are delivered more than once.

Recent deliveries are stored in a table: each batch appends new rows and evicts expired ones.
A per-key stateful function would suffer from skew, sending every line of a hot key to one task.
"""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from markbook.operators.joins import splittable_join
from markbook.operators.ordered import with_previous
from markbook.schemas import GRADE_FEED, Columns
from markbook.sources.feeds import well_formed_lines
from markbook.streaming.sink import WarehouseSink
from markbook.warehouse.store import Update

logger = logging.getLogger(__name__)

RESEND_WINDOW = timedelta(hours=720)

RECENT_DELIVERIES: Columns = {
    "grade_id": "bigint",
    "received_at": "timestamp",
    "line_id": "bigint",
    "file_id": "bigint",
    "grade_value": "double",
    "noted_at": "timestamp",
}
RESENT_GRADES: Columns = {
    "line_id": "bigint",
    "grade_id": "bigint",
    "previous_line_id": "bigint",
    "same_file": "boolean",
    "grade_changed": "boolean",
}

# Key of the high-water mark: the latest `received_at` so far, in microseconds, excluding future timestamps.
_WATERMARK_KEY = "resent_grades clock"
_WINDOW_MICROS = RESEND_WINDOW // timedelta(microseconds=1)


def start_resend_watch(sink: WarehouseSink, grade_lines: DataFrame) -> StreamingQuery:
    """Append to `resent_grades` each line whose grade id was last delivered within `RESEND_WINDOW`.

    Batches should arrive in `received_at` order. A delivery is evicted only once an entire batch is past
    its window, so a single outlier or any future timestamp does not trigger eviction. Lines older than
    the high-water mark are compared with the retained deliveries and also recorded in
    `late_deliveries`, because results for their grade ids may be incomplete.
    """
    with sink.warehouse.update() as update:
        update.create("recent_deliveries", RECENT_DELIVERIES, staging=True)
        update.create("late_deliveries", RECENT_DELIVERIES, staging=True)
        update.create("resent_grades", RESENT_GRADES)
    return sink.start("resent_grades", grade_lines, _process_resend_batch)


def _process_resend_batch(update: Update, batch: DataFrame) -> None:
    now = F.lit(update.now)
    incoming_df = well_formed_lines(
        batch, GRADE_FEED, "grade_id", "grade_value"
    ).withColumn("noted_at", now)
    event_time = F.unix_micros(
        F.when(F.col("received_at") <= now, F.col("received_at"))
    )
    stats = update.append_and_measure(
        "recent_deliveries",
        incoming_df,
        oldest=F.min(event_time),
        newest=F.max(event_time),
    )
    if not stats["row_count"]:
        return
    recent_df = update.table("recent_deliveries")
    is_new = F.col("noted_at") == now
    update.append("resent_grades", _find_resends(recent_df, is_new))
    if stats["oldest"] is None:
        return
    watermark = update.marks.get(_WATERMARK_KEY, stats["oldest"])
    if stats["oldest"] < watermark:
        late_count = update.append(
            "late_deliveries", recent_df.filter(is_new & (event_time < watermark))
        )
        logger.warning(
            "%d grade lines came out of order; late_deliveries lists them", late_count
        )
    update.marks[_WATERMARK_KEY] = max(watermark, stats["newest"])
    retention_cutoff = F.timestamp_micros(F.lit(stats["oldest"] - _WINDOW_MICROS))
    update.drop_rows("recent_deliveries", F.col("received_at") < retention_cutoff)


def _find_resends(deliveries_df: DataFrame, is_new: Column) -> DataFrame:
    """Return new deliveries that repeat a grade id within `RESEND_WINDOW`. Only the few duplicate ids are sorted."""
    duplicate_ids_df = (
        deliveries_df.groupBy("grade_id")
        .agg((F.bool_or(is_new) & (F.count("*") > 1)).alias("again"))
        .filter("again")
    )
    delivery = F.struct("received_at", "line_id", "file_id", "grade_value")
    minute_bucket = F.floor(F.unix_seconds("received_at") / 60)
    return (
        splittable_join(deliveries_df, duplicate_ids_df, ["grade_id"], "left_semi")
        .transform(
            with_previous,
            ["grade_id"],
            ["received_at", "line_id"],
            delivery,
            "previous",
            spans=[minute_bucket],
        )
        .filter(
            is_new
            & (
                F.unix_micros("received_at") - F.unix_micros("previous.received_at")
                <= _WINDOW_MICROS
            )
        )
        .selectExpr(
            "line_id",
            "grade_id",
            "previous.line_id AS previous_line_id",
            "file_id = previous.file_id AS same_file",
            "grade_value != previous.grade_value AS grade_changed",
        )
    )
