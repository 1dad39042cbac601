"""File-level validation.

Each file's status row has `file_id`, `file_name`, a content `digest`, `line_count`, a `rejection` reason
(null if the file is accepted), and the `bad_line_id` of its first malformed line.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.functions.conditions import first_matching_label
from markbook.schemas import Feed
from markbook.scratch import materialize
from markbook.sources.feeds import Delivery, cast_fields


class ValidationResult(NamedTuple):
    """A delivery's output `rows` and the validation status of each of its files (`verdicts`)."""

    rows: DataFrame
    verdicts: DataFrame


def validate_files(
    delivery: Delivery, feed: Feed, is_valid: Column | None = None
) -> ValidationResult:
    """Reject files with a line that is malformed or fails `is_valid`, and return the typed lines of the rest."""
    is_invalid = F.lit(False) if is_valid is None else ~is_valid
    file_stats = (
        cast_fields(with_line_hash(delivery.lines, feed), feed)
        .groupBy("file_id")
        .agg(*line_stats_aggregates(), F.count_if(is_invalid).alias("illegal_lines"))
    )
    file_statuses = materialize(
        add_validation_status(file_stats, delivery), "file-verdicts"
    )
    return ValidationResult(
        filter_accepted_lines(cast_fields(delivery.lines, feed), file_statuses),
        file_statuses,
    )


def with_line_hash(lines: DataFrame, feed: Feed) -> DataFrame:
    """Add `line_hash` to raw lines. A file's `digest` is the XOR of its line hashes."""
    return lines.withColumn("line_hash", F.xxhash64("line_id", *feed.fields))


def line_stats_aggregates() -> list[Column]:
    """Return the aggregates over typed, hashed lines that every file status requires."""
    return [
        F.count("*").alias("line_count"),
        F.bit_xor("line_hash").alias("digest"),
        F.min(F.when(~F.col("well_formed"), F.col("line_id"))).alias("bad_line_id"),
    ]


def add_validation_status(file_stats: DataFrame, delivery: Delivery) -> DataFrame:
    """Add each file's validation status, based on its `line_stats_aggregates` and `illegal_lines`."""
    rejection_rules = {
        "bad_header": F.col("bad_header"),
        "malformed_line": F.isnotnull("bad_line_id"),
        "illegal_value": F.col("illegal_lines") > 0,
    }
    status_columns = {
        "line_count": F.zeroifnull("line_count"),
        "rejection": first_matching_label(rejection_rules),
    }
    return delivery.describe_files(file_stats).withColumns(status_columns)


def filter_accepted_lines(lines: DataFrame, file_statuses: DataFrame) -> DataFrame:
    """Return the lines of accepted files. Uses an anti-join because rejected files are the smaller set."""
    return lines.join(
        file_statuses.filter("rejection IS NOT NULL"), "file_id", "left_anti"
    )
