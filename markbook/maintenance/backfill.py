"""Rebuild the student history in date order to incorporate late-arriving snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markbook.functions.dates import OPEN_END_DATE
from markbook.operators.ordered import last_per_key
from markbook.quality.constraints import validate_student_history
from markbook.quality.rules import satisfies_value_rules
from markbook.schemas import (
    DIM_STUDENT,
    LOAD_ORDER,
    STUDENT_FEED,
    TRACKED_COLUMNS,
    Columns,
)
from markbook.scratch import materialize
from markbook.sources.feeds import well_formed_lines
from markbook.warehouse.store import Update

# No facts reference these versions, so they have no surrogate key.
BACKFILLED_HISTORY: Columns = {
    name: data_type for name, data_type in DIM_STUDENT.items() if name != "student_sk"
}


def rebuilt_history(students: DataFrame, student_lines: DataFrame) -> DataFrame:
    """Rebuild each student's SCD Type 2 history from stored versions and valid snapshot lines.

    Records are deduplicated to one per student and day, preferring the last delivered line and falling
    back to the latest stored version. This bounds the size of the window partitions.
    """
    snapshots = (
        well_formed_lines(student_lines, STUDENT_FEED)
        .filter(satisfies_value_rules("gender"))
        .withColumnRenamed("snapshot_date", "valid_from")
    )
    records = students.drop("valid_to", "is_current").unionByName(
        snapshots, allowMissingColumns=True
    )
    history_window = Window.partitionBy("student_code").orderBy("valid_from")
    tracked_values = F.struct(*TRACKED_COLUMNS)
    return (
        last_per_key(
            records, ["student_code", "valid_from"], [*LOAD_ORDER, "student_sk"]
        )
        .withColumn(
            "unchanged",
            tracked_values.eqNullSafe(F.lag(tracked_values).over(history_window)),
        )
        .filter("NOT unchanged")
        .withColumn("next_start", F.lead("valid_from").over(history_window))
        .withColumns(
            {
                "valid_to": F.coalesce("next_start", F.lit(OPEN_END_DATE)),
                "is_current": F.isnull("next_start"),
            }
        )
        .select(*BACKFILLED_HISTORY)
    )


def backfill_history(update: Update, student_lines: DataFrame) -> int:
    """Validate the rebuilt history, write it to the separate `backfilled_students` table, and return its row count."""
    versions = materialize(
        rebuilt_history(update.table("dim_student"), student_lines), "rebuilt-history"
    )
    validate_student_history(
        versions.withColumn("student_sk", F.lit(None).cast("bigint"))
    )
    update.create("backfilled_students", BACKFILLED_HISTORY)
    return update.replace("backfilled_students", versions)["row_count"]
