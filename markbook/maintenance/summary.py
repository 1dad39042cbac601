"""An incrementally refreshed summary table with one row per school and month."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions.dates import key_to_year_month
from markbook.functions.measures import (
    TOTAL_COLUMNS,
    fact_totals,
    summary_metrics,
    merged_totals,
)
from markbook.schemas import Columns
from markbook.warehouse.store import Update

SCHOOL_SUMMARY: Columns = {
    "school_sk": "bigint",
    "exam_month": "int",
    **dict.fromkeys(TOTAL_COLUMNS, "bigint"),
    "added_exams": "bigint",
}

# Tracks the summary's progress through the list of fact folders, which appends only extend. The state holds
# a hash of the folders seen ("digest") and splits them into ranges ("runs"). Each range has an exclusive end
# index and a watermark: the load time in microseconds from which its facts are still pending, or null if none are.
_WATERMARK_KEY = "school_summary covers"
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def refresh_summary(update: Update, cutoff: datetime | None = None) -> int:
    """Merge pending facts into the summary, optionally only those loaded before `cutoff`, and return their count.

    The summary holds additive totals and is committed together with its watermarks, so each fact is
    counted exactly once regardless of its `loaded_at`, and fully merged files are not read again. If a
    correction or compaction has replaced any tracked files, the summary is fully rebuilt.
    """
    update.create("school_summary", SCHOOL_SUMMARY)
    folders = update.folders("fact_grades")
    ranges = update.marks.get(_WATERMARK_KEY, {}).get("runs")
    if not ranges or update.marks[_WATERMARK_KEY]["digest"] != _hash_folder_names(
        folders[: ranges[-1][0]]
    ):
        update.truncate("school_summary")
        ranges = []
    cutoff_us = (
        None if cutoff is None else (cutoff - _EPOCH) // timedelta(microseconds=1)
    )
    loaded_at = F.col("loaded_at")

    pending, start = [], 0
    for end, watermark in ranges:
        if watermark is not None:
            range_facts = update.read_folders("fact_grades", folders[start:end])
            pending.append(
                range_facts.filter(loaded_at >= F.timestamp_micros(F.lit(watermark)))
            )
        start = end
    facts = reduce(
        DataFrame.union, pending, update.read_folders("fact_grades", folders[start:])
    )
    if cutoff_us is not None:
        facts = facts.filter(loaded_at < F.timestamp_micros(F.lit(cutoff_us)))

    merged = _merge_new_facts(update.table("school_summary"), facts)
    added_count = update.replace(
        "school_summary", merged, added=F.zeroifnull(F.sum("added_exams"))
    )["added"]
    # Earlier ranges are merged at least as far as later ones, so equal watermarks are adjacent and can be combined.
    range_ends = {
        None if None in (watermark, cutoff_us) else max(watermark, cutoff_us): end
        for end, watermark in [*ranges, (len(folders), cutoff_us)]
    }
    update.marks[_WATERMARK_KEY] = {
        "digest": _hash_folder_names(folders),
        "runs": [[end, watermark] for watermark, end in range_ends.items()],
    }
    return added_count


def rebuild_summary(update: Update) -> int:
    """Rebuild the summary from all facts and return their count."""
    update.marks.pop(_WATERMARK_KEY, None)
    return refresh_summary(update)


def compute_summary_metrics(summary: DataFrame, schools: DataFrame) -> DataFrame:
    """Compute means and pass rates from the stored totals. `added_exams` counts exams added by the last refresh."""
    return summary.join(schools, "school_sk").select(
        "school_code", "exam_month", "exam_count", "added_exams", *summary_metrics()
    )


def _merge_new_facts(summary: DataFrame, new_facts: DataFrame) -> DataFrame:
    new_totals = new_facts.groupBy(
        "school_sk", key_to_year_month("exam_date_sk").alias("exam_month")
    ).agg(*fact_totals(), F.count("*").alias("added_exams"))
    return (
        new_totals.unionByName(summary.withColumn("added_exams", F.lit(0)))
        .groupBy("school_sk", "exam_month")
        .agg(*merged_totals(), F.sum("added_exams").alias("added_exams"))
    )


def _hash_folder_names(folders: Sequence[str]) -> str:
    return hashlib.sha256("\n".join(folders).encode()).hexdigest()
