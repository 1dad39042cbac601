"""Delivered feed lines and their conversion from text to typed values."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.functions.conditions import all_of
from markbook.functions.grades import to_letter_grade, passes, stored_grade
from markbook.functions.parsing import is_valid
from markbook.schemas import GRADE_FEED, Feed


@dataclass(frozen=True)
class Delivery:
    """A set of whole files of one feed.

    Attributes:
        lines: The data lines, with `file_id`, `line_id` and the feed's fields as text.
        files: Where the source knows more than the lines tell, a row per file with `file_id`,
            `file_name` and `bad_header`. It also lists the files that have no data lines.
    """

    lines: DataFrame
    files: DataFrame | None = None

    def only_files(self, condition: Column) -> Delivery:
        """The files whose `file_id` meets a condition."""
        return Delivery(
            self.lines.filter(condition),
            None if self.files is None else self.files.filter(condition),
        )

    def without_files(self, file_ids: DataFrame) -> Delivery:
        """The files whose `file_id` is not among the given ones."""
        files = (
            None
            if self.files is None
            else self.files.join(file_ids, "file_id", "left_anti")
        )
        return Delivery(self.lines.join(file_ids, "file_id", "left_anti"), files)

    def describe_files(self, per_file: DataFrame) -> DataFrame:
        """Add `file_name` and `bad_header` to aggregates per `file_id`, and a row for each file without lines."""
        if self.files is None:
            return per_file.withColumns(
                {"file_name": F.lit(None).cast("string"), "bad_header": F.lit(False)}
            )
        return self.files.join(per_file, "file_id", "left")


def cast_fields(lines: DataFrame, feed: Feed, *only: str) -> DataFrame:
    """Convert the feed's fields, or `only` some, in place, and add `well_formed`: whether all of them are valid.

    The values on a line that is not well-formed mean nothing. A plan that never reads the flag,
    because its lines were vetted before, does not pay for the format checks.
    """
    fields = {name: feed.fields[name] for name in only or feed.fields}
    well_formed = all_of(is_valid(F.col(name), kind) for name, kind in fields.items())
    values = {
        name: F.col(name).try_cast(kind)
        for name, kind in fields.items()
        if kind != "string"
    }
    return lines.withColumns({**values, "well_formed": well_formed})


def well_formed_lines(lines: DataFrame, feed: Feed, *only: str) -> DataFrame:
    """The typed lines on which the feed's fields, or `only` some, are valid."""
    return cast_fields(lines, feed, *only).filter("well_formed").drop("well_formed")


def cast_grade_fields(lines: DataFrame, *only: str) -> DataFrame:
    """Like `typed`, with the values that a fact stores.

    `grade_value` is rounded to one decimal. `raw_grade` is the number as delivered, from which
    `grade_letter` and `is_passing` derive.
    """
    raw_grade = F.col("grade_value")
    derived = {
        "raw_grade": raw_grade,
        "grade_value": stored_grade(F.col("grade_text"), raw_grade),
        "grade_letter": to_letter_grade(raw_grade),
        "is_passing": passes(raw_grade),
    }
    with_text = lines.withColumn("grade_text", F.col("grade_value"))
    return (
        cast_fields(with_text, GRADE_FEED, *only)
        .withColumns(derived)
        .drop("grade_text")
    )
