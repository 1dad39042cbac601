"""Orchestrate a full load: calendar, schools, courses and students, then grades.

The dimensions are independent, so they load concurrently. Each step commits its rows atomically with
its `load_log` entries and a checkpoint that marks the load as in progress. After a crash or a requested
stop, rerunning the same call skips the files logged since the load began and resumes with the rest,
even if files were touched or added in the meantime.

The final commit removes the checkpoint. A later call starts a new load: it extends the calendar,
reprocesses schools, courses and grades, which is safe, and reports only its own work. Student snapshots
are not safe to replay, so any snapshot previously logged with the same name and content is skipped.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from markbook.loading.loaders import (
    LOADERS,
    StepReport,
    load_calendar,
    load_grades,
    find_unprocessed_files,
)
from markbook.operators.slices import compute_slice_boundaries, in_slice
from markbook.schemas import (
    DIMENSION_FEEDS,
    GRADE_FEED,
    STAR_SCHEMA,
    STUDENT_FEED,
    Feed,
)
from markbook.scratch import temporary_scratch
from markbook.session import run_concurrently
from markbook.sources.calendar import DEFAULT_YEARS, YearRange
from markbook.sources.deliveries import find_feeds, read_delivery
from markbook.sources.feeds import Delivery
from markbook.sources.files import Folder
from markbook.warehouse.store import Snapshot, Update, Warehouse

logger = logging.getLogger(__name__)


class LoadStopped(Exception):
    """Raised when a stop is requested. Completed steps are committed; the current step is not."""


@dataclass(frozen=True)
class LoadOptions:
    """Options for a full load.

    Attributes:
        years: Calendar years to generate. Grades dated outside the stored calendar are dropped.
        grade_batches: Number of commits to split the grade files across; a restart loses at most one batch.
        multiline: Whether quoted CSV fields may contain line breaks.
        should_stop: Callback invoked before each commit with the report of the step just written.
    """

    years: YearRange = DEFAULT_YEARS
    grade_batches: int = 1
    multiline: bool = False
    should_stop: Callable[[StepReport], bool] | None = None


DEFAULT_OPTIONS = LoadOptions()


def load_all(
    spark: SparkSession,
    source: str,
    location: str,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> list[StepReport]:
    """Load the Parquet or CSV feeds in the `source` directory into the warehouse at `location`.

    Returns one report per table, accumulated across all attempts of the load.
    Raises `IncompleteDeliveryError` before writing anything if a feed is missing or ambiguous.
    """
    return _LoadAttempt(Warehouse(spark, location), source, options).run()


def bootstrap(
    spark: SparkSession,
    source: str,
    location: str,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> list[StepReport]:
    """Reset the warehouse, discarding any existing data, then load it as `load_all` does."""
    warehouse = Warehouse(spark, location)
    # Discover the feeds first so that an incomplete delivery fails before the warehouse is reset.
    attempt = _LoadAttempt(warehouse, source, options)
    warehouse.reset()
    return attempt.run()


class _LoadAttempt:
    """A single attempt at a resumable load.

    Its checkpoint holds the cumulative `reports` and a per-feed `since` watermark. Files logged at or
    after the watermark count as processed.
    """

    def __init__(self, warehouse: Warehouse, source: str, options: LoadOptions) -> None:
        self._warehouse = warehouse
        self._paths = find_feeds(warehouse.spark, source)
        self._options = options
        self._mark = f"load from {Folder(warehouse.spark, source).location}"

    def run(self) -> list[StepReport]:
        with temporary_scratch(self._warehouse.spark):
            self._load_dimensions()
            self._load_grades()
        with self._warehouse.update() as update:
            return [
                StepReport(*report)
                for report in update.marks.pop(self._mark)["reports"].values()
            ]

    def _load_dimensions(self) -> None:
        with self._warehouse.update() as update:
            for name, columns in STAR_SCHEMA.items():
                update.create(name, columns)
            initial_checkpoint = {
                "since": dict.fromkeys(LOADERS, update.now.isoformat()),
                "reports": {name: list(StepReport(name)) for name in STAR_SCHEMA},
            }
            checkpoint = update.marks.setdefault(self._mark, initial_checkpoint)
            snapshot = self._warehouse.snapshot()

            def load_feed(feed: Feed) -> StepReport | None:
                pending_files = self._remaining_files(snapshot, feed, checkpoint)
                return pending_files and LOADERS[feed.label](update, pending_files)

            steps = [
                partial(load_feed, feed)
                for feed in DIMENSION_FEEDS
                if feed.label in self._paths
            ]
            reports = run_concurrently(
                update.spark,
                [partial(load_calendar, update, self._options.years), *steps],
            )
            _reset_offered_counts(checkpoint, "dim_date")
            self._record(update, filter(None, reports))
            if any(report and report.rows_inserted for report in reports):
                # Grades dropped by an earlier attempt may match the new dimension rows, so reprocess all grade files.
                _reset_offered_counts(checkpoint, "fact_grades")
                checkpoint["since"][GRADE_FEED.label] = update.now.isoformat()

    def _load_grades(self) -> None:
        """Load the pending grade files in batches by `file_id` range, committing each batch."""
        snapshot = self._warehouse.snapshot()
        if pending_files := self._remaining_files(
            snapshot, GRADE_FEED, snapshot.marks[self._mark]
        ):
            boundaries = compute_slice_boundaries(
                pending_files.lines, F.col("file_id"), self._options.grade_batches
            )
            for batch_index in range(len(boundaries) + 1):
                with self._warehouse.update() as update:
                    batch_files = pending_files.only_files(
                        in_slice(F.col("file_id"), boundaries, batch_index)
                    )
                    self._record(update, [load_grades(update, batch_files)])

    def _remaining_files(
        self, snapshot: Snapshot, feed: Feed, checkpoint: dict
    ) -> Delivery | None:
        delivery = read_delivery(
            snapshot.spark, self._paths[feed.label], feed, self._options.multiline
        )
        if "load_log" not in snapshot:
            return delivery
        load_log = snapshot.table("load_log")
        if feed is not STUDENT_FEED:
            load_log = load_log.filter(
                F.col("logged_at")
                >= datetime.fromisoformat(checkpoint["since"][feed.label])
            )
        return find_unprocessed_files(load_log, delivery, feed)

    def _record(self, update: Update, reports: Iterable[StepReport]) -> None:
        """Add reports to the running totals, or raise `LoadStopped` before the commit if a stop is requested."""
        totals = update.marks[self._mark]["reports"]
        for report in reports:
            if self._options.should_stop and self._options.should_stop(report):
                raise LoadStopped(f"Stopped before committing {report}")
            totals[report.step] = [
                report.step,
                *map(sum, zip(totals[report.step][1:], report[1:], strict=True)),
            ]
            logger.info("Committing %s", report)


def _reset_offered_counts(checkpoint: dict, table: str) -> None:
    """Reset a table's counts except `rows_inserted`, because all its input is about to be reprocessed."""
    inserted_count = StepReport(*checkpoint["reports"][table]).rows_inserted
    checkpoint["reports"][table] = list(StepReport(table, rows_inserted=inserted_count))
